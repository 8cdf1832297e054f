"""Score texts for toxicity by logistic regression on words and word pairs.

Features are hashed words, pairs of neighbours, and pairs with one word between
them.  FTRL-proximal learns one text at a time with a rate of its own for each
feature; its L1 term leaves most weights at zero, so the model is small enough
to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import learning_sample
from ledgerlens.llm.texts import LETTER_WORDS, STEP, TextReader, Words, map_batches, mix

FEATURE_BITS = 20
LEARNING_TEXTS = 10_000
PASSES = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.1
#: One in so many texts is kept back to calibrate the scores.
CALIBRATED_ON = 5
TOXIC_FROM = 0.7


@dataclass
class ToxicityModel:
    bias: float
    features: np.ndarray  # those with a weight
    weights: np.ndarray


def hashed_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text of each, repeats included."""
    hashes, owner = words.hashes, words.text_of_word
    found, owners = [hashes], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append((hashes[:-gap] * np.uint64(STEP) + hashes[gap:] * np.uint64(2 * gap + 1))[same])
        owners.append(owner[gap:][same])
    return (mix(np.concatenate(found)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> ToxicityModel:
    """``texts`` are arrays of distinct feature numbers."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias_at = 0  # the bias uses the first feature's place, without L1
    order = np.random.default_rng(seed)

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.where(at == bias_at, 0.0, L1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - free, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            at = np.append(texts[i][texts[i] != bias_at], bias_at)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    every = weights(np.arange(1 << FEATURE_BITS))
    bias, every[bias_at] = every[bias_at], 0.0
    kept = np.flatnonzero(every)
    return ToxicityModel(float(bias), kept, every[kept])


def calibrate(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Stretch and shift the model's sums so that scores are probabilities on
    texts it has not seen (Platt scaling, drawn towards no change)."""
    every = np.zeros(1 << FEATURE_BITS)
    every[model.features] = model.weights
    told = np.array([every[at].sum() for at in texts])
    inputs, start = np.stack([told, np.ones(len(told))]), np.array([1.0, model.bias])
    found = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(found @ inputs, -35, 35)))
        slope = inputs @ (p - labels) + found - start
        found = found - np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + np.eye(2), slope)
    if not 0.5 < found[0] < 10:
        return model
    return ToxicityModel(float(found[1]), model.features, model.weights * found[0])


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = LEARNING_TEXTS) -> ToxicityModel:
    """Learn from at most so many labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null label
    teach nothing.  One task learns from the bounded sample.  Without any labels
    every text scores one half.
    """
    sample = learning_sample(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), most)
    rows = documents.select("doc_id", "text").join(sample, "doc_id")

    def fit(batches):
        reader, texts, answers = TextReader(fold=True, kinds=LETTER_WORDS), [], []
        for batch in batches:
            answers += batch.column("toxic").to_pylist()
            for words in reader.read(batch.column("text")):
                features, owners = hashed_features(words)
                by_text = np.unique(owners * (1 << FEATURE_BITS) + features)
                cuts = np.searchsorted(by_text, np.arange(1, len(words.first) - 1) << FEATURE_BITS)
                texts += np.split((by_text % (1 << FEATURE_BITS)).astype(np.int32), cuts)
        answers = np.array(answers)
        aside = np.arange(len(texts)) % CALIBRATED_ON == 0
        model = fit_ftrl([x for x, out in zip(texts, aside) if not out], answers[~aside])
        model = calibrate(model, [x for x, out in zip(texts, aside) if out], answers[aside])
        yield pa.RecordBatch.from_pydict({
            "bias": [model.bias], "features": [model.features.tolist()], "weights": [model.weights.tolist()]})

    row = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(
        fit, "bias double, features array<long>, weights array<double>").first()
    if row is None:
        return ToxicityModel(0.0, np.zeros(0, np.int64), np.zeros(0))
    return ToxicityModel(row.bias, np.array(row.features, np.int64), np.array(row.weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7).  Each feature
    counts once for a text; null and empty texts get the score of the bias."""

    def start():
        reader = TextReader(fold=True, kinds=LETTER_WORDS)
        every = np.zeros(1 << FEATURE_BITS)
        every[model.features] = model.weights

        def work(batch: pa.RecordBatch) -> dict:
            scores = []
            for words in reader.read(batch.column("text")):
                features, owners = hashed_features(words)
                told = np.flatnonzero(every[features])
                once = np.unique(owners[told] * (1 << FEATURE_BITS) + features[told])
                total = np.bincount(once >> FEATURE_BITS, every[once % (1 << FEATURE_BITS)], len(words.first) - 1)
                scores.append(1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35))))
            return {"doc_id": batch.column("doc_id"), "score": np.concatenate(scores)}

        return work

    scored = map_batches(documents.select("doc_id", "text"), "doc_id long, score double", start)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))

"""Score text quality by a small neural network on random-indexing vectors.

Every word has a fixed sparse random vector.  A word's meaning vector is the sum
of the random vectors of its neighbours over the whole corpus.  A document is
the mean of its words' meaning vectors, and a two-layer network turns that into
a probability, whose temperature is set on examples kept aside.

Words are hashed to a fixed number of rows, so that the table of vectors has the
same size for any corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.learning import learning_sample
from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import SPLIT_SYMBOLS, TextReader, Words, map_batches

WORD_BITS = 14
SIZE = 48
REACH = 2  # neighbours on each side
LEARNING_TEXTS = 20_000
HIDDEN = 32
STEPS = 1500
BATCH = 256


def word_rows(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def random_places() -> tuple[np.ndarray, np.ndarray]:
    """Where the random vector of each word row has its 1 and its -1."""
    draw = np.random.default_rng(17)
    up = draw.integers(0, SIZE, 1 << WORD_BITS)
    return up, (up + draw.integers(1, SIZE, 1 << WORD_BITS)) % SIZE


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Meaning vectors of all word rows, of length 1, from all documents.

    Tasks add up their own share first and return a row for each word row they
    met.  The table that reaches the driver has 2**WORD_BITS rows for any input.
    """

    def run(batches):
        reader, (up, down) = TextReader(kinds=SPLIT_SYMBOLS), random_places()
        table = np.zeros((1 << WORD_BITS) * SIZE, np.int64)
        for batch in batches:
            for words in reader.read(batch.column("text")):
                row, owner = word_rows(words), words.text_of_word
                for gap in range(1, REACH + 1):
                    same = owner[gap:] == owner[:-gap]
                    a, b = row[:-gap][same], row[gap:][same]
                    for word, other in ((a, b), (b, a)):
                        table += np.bincount(word * SIZE + up[other], minlength=len(table))
                        table -= np.bincount(word * SIZE + down[other], minlength=len(table))
        table = table.reshape(-1, SIZE)
        met = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_pydict({"word": met} | {f"v{i}": table[met, i] for i in range(SIZE)})

    columns = [f"v{i}" for i in range(SIZE)]
    parts = documents.select("text").mapInArrow(run, "word long, " + ", ".join(f"{c} long" for c in columns))
    total = parts.groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    out = np.zeros((1 << WORD_BITS, SIZE), np.float32)
    values = total[columns].to_numpy(np.float64)
    out[total["word"]] = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)
    return out


def document_vectors(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``vector``: the mean of the words' vectors and its length.
    Texts without words get zeros."""

    def start():
        reader = TextReader(kinds=SPLIT_SYMBOLS)

        def work(batch: pa.RecordBatch) -> dict:
            found = []
            for words in reader.read(batch.column("text")):
                out = np.zeros((len(words.first) - 1, SIZE + 1), np.float32)
                full = np.flatnonzero(np.diff(words.first))
                if len(full):
                    total = np.add.reduceat(vectors[word_rows(words)], words.first[full], axis=0)
                    out[full, :SIZE] = total / np.diff(words.first)[full, None]
                    out[full, SIZE] = np.linalg.norm(out[full, :SIZE], axis=1)
                found.append(out)
            flat = np.concatenate(found).ravel()
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * (SIZE + 1)
            return {"doc_id": batch.column("doc_id"), "vector": pa.ListArray.from_arrays(ends, pa.array(flat))}

        return work

    return map_batches(documents.select("doc_id", "text"), "doc_id long, vector array<float>", start)


@dataclass
class Network:
    """Two layers, with the inputs' mean and spread and the output's temperature."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of both layers
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -35, 35)))


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 23) -> Network:
    """Adam on the log loss; a fifth of the examples sets the temperature."""
    draw = np.random.default_rng(seed)
    aside = np.arange(len(y)) % 5 == 0
    seen, answers = x[~aside], y[~aside].astype(float)
    if not len(seen):
        seen, answers = np.zeros((1, x.shape[1])), np.array([0.5])
    inputs = x.shape[1]
    net = Network(seen.mean(axis=0), seen.std(axis=0) + 1e-6, [
        draw.normal(0, np.sqrt(2 / inputs), (inputs, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.1, HIDDEN), np.zeros(1)])
    seen = (seen - net.mean) / net.spread
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, STEPS + 1):
        at = draw.integers(0, len(seen), BATCH)
        w1, b1, w2, b2 = net.layers
        hidden = np.maximum(seen[at] @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -35, 35))) - answers[at]) / BATCH
        back = np.outer(error, w2) * (hidden > 0)
        slopes = [seen[at].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            net.layers[i] = net.layers[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, answers = net.logits(x[aside]), y[aside]
        loss = lambda t: np.logaddexp(0, np.where(answers == 1, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def score_quality(documents: DataFrame, labels: DataFrame, most: int = LEARNING_TEXTS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, or null).  The network
    learns from at most so many labelled documents that are not held out; word
    vectors come from all documents.
    """
    vectors = stored(document_vectors(documents, word_vectors(documents)), "document-vectors")
    sample = learning_sample(labels.where("quality IS NOT NULL").select("doc_id", "quality"), most)
    rows = vectors.join(sample, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("vector", "quality").toPandas()
    x = np.stack(rows["vector"]) if len(rows) else np.zeros((0, SIZE + 1))
    net = train_network(x, rows["quality"].to_numpy())

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, SIZE + 1)
            return {"doc_id": batch.column("doc_id"), "score": net.probability(x)}

        return work

    scored = map_batches(vectors, "doc_id long, score double", start)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

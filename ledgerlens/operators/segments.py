"""Customer segments by what customers spend their money on: k-means on
category shares, as passes over the customers with small sums in return."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import spend_rows
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.session import shared_dir

#: Customers whose profiles the starting centres are drawn from, at most.
SEED_SAMPLE = 20_000

#: Centres that move less than this have settled.
SETTLED = 1e-6

PASS = [("run", pa.int64()), ("at", pa.int64()), ("value", pa.float64()),
        ("far", pa.struct([("away", pa.float64()), ("profile", pa.list_(pa.float64()))]))]


def spending_profiles(tx: DataFrame) -> DataFrame:
    """``total_spend`` and ``profile`` (shares of the categories, in one fixed
    order) of every customer who spent more than 0; null is a category."""
    sums = spend_rows(tx).groupBy("customer_id", "category").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"))
    categories = sums.select(F.sort_array(F.collect_set(F.struct("category"))).alias("all"))
    spent = sums.groupBy("customer_id").agg(
        F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("category"), F.col("spend")))).alias("_by")).where("total_spend > 0")
    share = F.transform(F.col("all"), lambda c: (
        F.coalesce(F.try_element_at("_by", c), F.lit(0)) / F.col("total_spend")).cast("double"))
    return spent.withColumn("all", categories.scalar()).select("customer_id", "total_spend", share.alias("profile"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, rows by centres."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _cluster_sums(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float, float, np.ndarray]:
    """Per cluster its members and their sum, in one row; then the total squared
    distance, the largest one, and the profile it belongs to."""
    away = _distances(x, centres)
    own, nearest = away.argmin(axis=1), away.min(axis=1)
    member = np.eye(len(centres))[own]
    return np.hstack([member.sum(0)[:, None], member.T @ x]), nearest.sum(), nearest.max(), x[nearest.argmax()]


def _moved(centres: np.ndarray, sums: np.ndarray, furthest: np.ndarray) -> np.ndarray:
    """Every centre at the mean of its members.  One without members starts
    again at the profile that lies furthest from its own centre."""
    members = sums[:, :1]
    moved = np.where(members > 0, sums[:, 1:] / np.maximum(members, 1), centres)
    for empty in np.flatnonzero(members == 0)[:1]:
        moved[empty] = furthest
    return moved


def starting_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means on the sample alone, from centres drawn with a chance in
    proportion to their squared distance from those before."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.integers(len(sample))][None]
    while len(centres) < k:
        away = _distances(sample, centres).min(axis=1)
        at = rng.choice(len(sample), p=away / away.sum()) if away.sum() > 0 else rng.integers(len(sample))
        centres = np.vstack([centres, sample[at]])
    for _ in range(100):
        sums, _, _, furthest = _cluster_sums(sample, centres)
        before, centres = centres, _moved(centres, sums, furthest)
        if np.abs(centres - before).max() < SETTLED:
            break
    return centres


def _pass(profiles: DataFrame, sets: list[np.ndarray]) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """One look at all customers, for all sets of centres: cluster sums, total
    squared distance and furthest profile of each set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("profile"))
            for t, centres in enumerate(sets if len(x) else []):
                sums, cost, away, furthest = _cluster_sums(x, centres)
                values = [cost, *sums.ravel()]
                far = [{"away": away, "profile": furthest.tolist()}] + [None] * sums.size
                yield pa.RecordBatch.from_pydict({"run": [t] * len(values), "at": range(len(values)), "value": values, "far": far},
                                                 pa.schema(PASS))

    # One row for each run, cluster and category comes back, whatever the number of customers.
    rows = (profiles.select("profile").mapInArrow(work, "run long, at long, value double, far struct<away: double, profile: array<double>>")
            .groupBy("run", "at").agg(F.sum("value").alias("value"), F.max("far").alias("far")).orderBy("run", "at").collect())
    size = len(rows) // len(sets)
    runs = [rows[at:at + size] for at in range(0, len(rows), size)]
    return [(np.array([r.value for r in run[1:]]).reshape(len(sets[0]), -1), run[0].value, np.array(run[0].far.profile))
            for run in runs]


def fit_centres(profiles: DataFrame, k: int, runs: int, most_passes: int, seed: int) -> np.ndarray:
    """The best centres of several k-means runs.  Each run starts from centres
    that fit a bounded sample; then all of them share passes over all customers."""
    count = profiles.count()
    if not count:
        return np.zeros((k, 0))
    drawn = F.pmod(F.xxhash64("customer_id"), F.lit(count)) < SEED_SAMPLE
    sample = _matrix(profiles.where(drawn).limit(2 * SEED_SAMPLE).select("profile").toArrow().column("profile"))
    if not len(sample):
        sample = _matrix(profiles.limit(SEED_SAMPLE).select("profile").toArrow().column("profile"))
    sets = [starting_centres(sample, k, seed + t) for t in range(runs)]
    for _ in range(most_passes):
        found = _pass(profiles, sets)
        moved = [_moved(centres, sums, furthest) for centres, (sums, _, furthest) in zip(sets, found)]
        settled = max(np.abs(a - b).max() for a, b in zip(moved, sets)) < SETTLED
        sets = moved
        if settled:
            break
    return sets[min(range(runs), key=lambda t: ((found[t][0][:, 0] == 0).sum(), found[t][1]))]


def customer_segments(tx: DataFrame, k: int = 5, runs: int = 10, most_passes: int = 30, seed: int = 1) -> DataFrame:
    """``customer_id``, ``total_spend``, ``segment`` (0 to k - 1) and ``profile``.

    Every customer weighs the same.  Segment numbers carry no meaning.
    """
    shared_dir(tx.sparkSession)
    profiles = spending_profiles(tx).checkpoint()
    centres = fit_centres(profiles, k, runs, most_passes, seed)

    def assign(column: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.array(column.tolist()), centres).argmin(axis=1).astype("int32"))

    return profiles.select("customer_id", "total_spend", F.pandas_udf(assign, "int")("profile").alias("segment"), "profile")


def segment_profiles(segments: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers and mean share per category of every segment."""
    spend = spend_rows(tx).groupBy("customer_id", "category").agg(F.sum("amount").alias("spend"))
    sizes = segments.groupBy("segment").agg(F.count("*").alias("customers"))
    return (segments.join(spend, "customer_id").groupBy("segment", "category")
            .agg(F.sum(F.col("spend") / F.col("total_spend")).alias("_shares")).join(F.broadcast(sizes), "segment")
            .select("segment", "customers", "category", (F.col("_shares") / F.col("customers")).cast("double").alias("mean_share")))

"""Suggestions for labels that cleaning can't settle by itself: known labels
for unknown spellings, and categories for uncategorised transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import labels as L
from ledgerlens.functions.text import is_blank
from ledgerlens.operators.sizing import broadcast_if_small

#: Spellings further than this from every known label get no suggestion.
FURTHEST = 2


def _shortened(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.char_length(text))))


def shortened_forms(text: Column, most: int = FURTHEST) -> Column:
    """``text`` and all that is left of it when up to ``most`` characters go.

    Two texts at an edit distance of ``most`` or less share at least one form.
    """
    levels = [F.array(text)]
    for _ in range(most):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], _shortened))))
    return F.array_distinct(reduce(F.concat, levels))


def unknown_spellings(raw: DataFrame, known: DataFrame) -> DataFrame:
    """Trimmed, lower-cased categories and cities of ``raw`` that ``known``
    (column_name, spelling) lacks, with the number of rows of each."""
    both = F.array(*[F.struct(F.lit(c).alias("column_name"), L.lookup_key(c).alias("spelling")) for c in ("category", "city")])
    return (raw.select(F.inline(both)).where("spelling != ''")
            .groupBy("column_name", "spelling").agg(F.count("*").alias("rows"))
            .join(broadcast_if_small(known), ["column_name", "spelling"], "left_anti"))


def _known_spellings(spark, branches: DataFrame) -> DataFrame:
    listed = [("category", s) for s in [*L.CATEGORY_MAP, L.UNCATEGORIZED.lower()]] + [("city", s) for s in L.CITY_MAP]
    return (spark.createDataFrame(listed, "column_name string, spelling string")
            .union(branches.select(F.lit("city"), F.lower("city"))).distinct())


def suggest_label_aliases(raw: DataFrame, branches: DataFrame, furthest: int = FURTHEST) -> DataFrame:
    """The known label that each unknown category or city spelling most likely means.

    That is the canonical category or branch city at the smallest edit
    distance, ignoring case, ties to the first in byte order.  Spellings whose
    smallest distance exceeds ``furthest`` stay, without a suggestion.

    Spellings are counted first, so later steps see each only once.  They meet
    labels by shared shortened forms, not pair by pair; a spelling longer than
    every label by more than ``furthest`` is out of reach and needs no forms.
    """
    spark = raw.sparkSession
    unknown = unknown_spellings(raw, _known_spellings(spark, branches))
    labels = (spark.createDataFrame([("category", c) for c in L.CATEGORIES], "column_name string, label string")
              .union(branches.select(F.lit("city"), "city")).where("label IS NOT NULL").distinct())
    longest = labels.select(F.max(F.char_length("label"))).scalar()
    forms = (unknown.where(F.char_length("spelling") <= longest + furthest)
             .select("column_name", "spelling", F.explode(shortened_forms(F.col("spelling"), furthest)).alias("form")))
    by_form = labels.select("column_name", "label", F.explode(shortened_forms(F.lower("label"), furthest)).alias("form"))
    distance = F.levenshtein(F.col("spelling"), F.lower("label"))
    nearest = (forms.join(broadcast_if_small(by_form), ["column_name", "form"]).withColumn("distance", distance)
               .where(F.col("distance") <= furthest).groupBy("column_name", "spelling")
               .agg(F.min(F.struct("distance", "label")).alias("_nearest")))
    return (unknown.join(nearest, ["column_name", "spelling"], "left")
            .select("column_name", "spelling", "rows", F.col("_nearest.label").alias("suggestion"),
                    F.col("_nearest.distance").alias("distance")))


# ------------------------------------------------------------ uncategorised transactions

#: What tells transactions apart, from the closest match to the widest.
HABITS = [["transaction_type", "payment_mode", "size"], ["transaction_type"], []]

#: A narrow group's shares count as much as the wider group's at so many rows.
WIDER_WEIGHT = 20.0


def suggest_categories(tx: DataFrame) -> DataFrame:
    """The likeliest category of every uncategorised transaction, and how likely it is.

    Categorised transactions of the same type, payment mode and size (whole
    part of the amount's base-2 logarithm) vote.  Small groups lean on the
    shares that a category has among all transactions of the type, so that a
    handful of rows isn't trusted too much.  Without any of the type, all
    categorised transactions vote.  Both results are null if there are none.
    """
    size = F.when(F.col("amount") >= 1, F.floor(F.log2("amount")).cast("int"))
    label_missing = is_blank("category") | (F.col("category") == L.UNCATEGORIZED)
    rows = tx.select("transaction_id", "transaction_type", "payment_mode", size.alias("size"), "category",
                     label_missing.alias("_open"))
    counts = rows.where(~F.col("_open")).groupBy(*HABITS[0], "category").agg(F.count("*").alias("_n"))
    of_type, of_group = Window.partitionBy("transaction_type"), Window.partitionBy(*HABITS[0])
    both = Window.partitionBy("transaction_type", "category")
    wide = F.sum("_n").over(both) / F.sum("_n").over(of_type)
    share = (F.col("_n") + WIDER_WEIGHT * wide) / (F.sum("_n").over(of_group) + WIDER_WEIGHT)
    best = F.max_by(F.struct("category", "confidence"), F.struct("confidence", "category")).alias("_best")
    narrow = counts.withColumn("confidence", share).groupBy(*HABITS[0]).agg(best)
    out = rows.where("_open").drop("category", "_open")
    for keys, name in [(HABITS[0], "_narrow"), (HABITS[1], "_type")]:
        table = narrow if name == "_narrow" else _shares(counts, keys)
        table = table.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_best").alias(name))
        out = out.join(broadcast_if_small(table), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").drop(*[f"_{k}" for k in keys])
    anything = _shares(counts, []).select("_best").scalar()
    return out.withColumn("_best", F.coalesce("_narrow", "_type", anything)).select(
        "transaction_id", F.col("_best.category").alias("suggested_category"), F.col("_best.confidence").alias("confidence"))


def _shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent category of each group and its share."""
    sums = counts.groupBy(*keys, "category").agg(F.sum("_n").alias("_n"))
    return (sums.groupBy(*keys).agg(F.max_by("category", F.struct("_n", "category")).alias("category"),
                                    (F.max("_n") / F.sum("_n")).alias("confidence"))
            .select(*keys, F.struct("category", "confidence").alias("_best")))

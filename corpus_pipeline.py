"""Prepare a training corpus: from raw documents to sentence pieces.

    from corpus_pipeline import run
    run(spark, "/data/corpus")      # reads /data/corpus/documents.parquet

Every stage takes all documents that the one before kept.  Its result is written
to the shared folder and read again, so that a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_copies import distinct_texts, exact_copies
from ledgerlens.llm.languages import has_letter, identify_languages, learn_languages
from ledgerlens.llm.mixing import mixed_texts, plan_mix
from ledgerlens.llm.near_copies import similar_documents
from ledgerlens.llm.queries import arrival_batches, read_documents, tokenizer_file
from ledgerlens.llm.sentence_pieces import encode_texts
from ledgerlens.llm.stored import stored

#: Below this share of known n-grams a text is in none of the learned languages.
LEAST_KNOWN = 0.05
#: Texts of fewer characters have too few n-grams to tell.
LEAST_CHARACTERS = 100


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, least_known: float = LEAST_KNOWN,
                    least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Drop texts without letters, and those in no known language.

    A text is in none if it has at least ``least_characters`` and its language
    knows less than ``least_known`` of its n-grams.  If no language could be
    learned, all texts with letters stay.
    """
    learned = learn_languages(docs)
    if not learned.languages:
        return docs.where(has_letter())
    found = identify_languages(docs.select("text", F.struct(*docs.columns).alias("row")), learned, ["row"])
    known = (F.col("score") >= least_known) | (F.length("row.text") < least_characters)
    return found.where((F.col("lang_pred") != "und") & known).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of equal texts, once and under an id of its own."""
    return distinct_texts(docs, exact_copies(docs, arrival_batches(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return docs.join(similar_documents(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what the target weights give it; texts may repeat."""
    return mixed_texts(docs, plan_mix(docs))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into ids of sentence pieces."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("sentence pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

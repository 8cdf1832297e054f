"""The corpus jobs as functions of a session and a folder of Parquet tables.

Each applies one job, with its production settings, to every document of the
table ``documents`` in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bit_slices import search_vectors
from ledgerlens.llm.exact_copies import exact_copies
from ledgerlens.llm.languages import identify_languages, learn_languages
from ledgerlens.llm.learning import is_held_out
from ledgerlens.llm.licences import scan_licences
from ledgerlens.llm.mixing import plan_mix
from ledgerlens.llm.near_copies import similar_documents
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.quality_network import score_quality
from ledgerlens.llm.quality_rules import judge_quality, text_statistics
from ledgerlens.llm.sentence_pieces import decode_ids, encode_texts
from ledgerlens.llm.token_files import read_token_files, token_index, write_token_files
from ledgerlens.llm.toxicity import learn_toxicity, score_toxicity
from ledgerlens.llm.stored import stored
from ledgerlens.session import run_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder in the environment variable TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text into sentence pieces and decode it again."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_ids(encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), model), model)


def arrival_batches(documents: DataFrame) -> list:
    """Conditions for the older and the newer half of the documents, by ``doc_id``; null is older."""
    middle = documents.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    return [F.col("doc_id").isNull() | (F.col("doc_id") <= middle), F.col("doc_id") > middle]


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equal texts, the newer documents held against a snapshot of the older."""
    documents = read_documents(spark, data_dir)
    return exact_copies(documents, arrival_batches(documents))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every text by base rules and rules learned from ``labels``."""
    statistics = stored(text_statistics(read_documents(spark, data_dir)), "text-statistics")
    judged = judge_quality(statistics, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for quality, as the table ``labels`` marks it."""
    scored = score_quality(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licences that every text states."""
    return scan_licences(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, as the table ``labels`` marks it."""
    documents = read_documents(spark, data_dir)
    model = learn_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every text's language."""
    documents = read_documents(spark, data_dir)
    predicted = identify_languages(documents, learn_languages(documents))
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return plan_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most runs of five words."""
    return similar_documents(read_documents(spark, data_dir))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC files and index what the files hold."""
    path = run_dir(spark, "token-ids")
    write_token_files(read_documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json").decode())
    return token_index(read_token_files(spark, path))


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the table ``embeddings``."""
    return search_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read_documents(spark, data_dir))

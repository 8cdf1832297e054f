"""Token ids of documents in ORC files, sorted by document.

Each file holds a range of document ids in ascending order.  ORC packs the ids
by integer run-length encoding.  Its row index and Bloom filter on ``doc_id``
let a reader skip stripes and row groups by their metadata, and Spark reads the
stripes of a file in parallel.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.chunks import ChunkEncoder, worker_memory
from ledgerlens.llm.stored import stored
from ledgerlens.llm.texts import map_batches

END_ID = 0

#: Kinds of bytes: 1 ASCII letters, 2 other visible ASCII characters, 3 first
#: bytes of characters that are never white space, 4 line feeds, 0 all others.
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = 2
KINDS[[ord(c) for c in string.ascii_letters]] = 1
KINDS[0xC3:0xE0] = 3
KINDS[10] = 4
DIGIT = np.isin(np.arange(256), list(string.digits.encode()))


def chunk_cuts(data: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Bytes at which byte-level vocabularies begin a new word: a space before a
    visible character, a symbol after a letter, and what follows a single line feed.

    Special tokens, with the white space before them, are never cut.
    """
    kind = KINDS[data]
    visible = (kind > 0) & (kind < 4)
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = (data[:-1] == 32) & visible[1:]
    cuts[1:] |= (kind[:-1] == 1) & (kind[1:] == 2) & ~DIGIT[data[1:]]
    cuts[2:] |= visible[:-2] & (kind[1:-1] == 4) & visible[2:]
    text = data.tobytes() if special else b""
    for token in special:
        for found in re.finditer(rb"\s*" + re.escape(token), text) if token in text else ():
            cuts[found.start() + 1:found.end()] = False
    return cuts


#: Words that byte-level tokenizers never split: Latin letters, with a space before them or not.
PLAIN_WORD = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+")
#: How byte-level vocabularies write bytes that are no visible Latin-1 characters.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN)}

ORC_OPTIONS = {
    "compression": "lz4",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def token_encoder(tokenizer: str) -> ChunkEncoder:
    """An encoder of texts by ``tokenizer``, the JSON of a byte-level tokenizer.

    Special tokens in a text get their own id, as the tokenizers library gives it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    model = Tokenizer.from_str(tokenizer)
    merge = model.model.tokenize
    special = [token["content"].encode() for token in json.loads(tokenizer)["added_tokens"]]

    def encode(chunks: list[str]) -> list[list[int]]:
        # Most new chunks are plain words, which the vocabulary's merges can take directly.
        plain = [PLAIN_WORD.fullmatch(chunk) is not None for chunk in chunks]
        rest = model.encode_batch_fast([c for c, word in zip(chunks, plain) if not word], add_special_tokens=False)
        others = iter(rest)
        return [[token.id for token in merge(chunk.encode().decode("latin-1").translate(BYTE_LETTERS))] if word else next(others).ids
                for chunk, word in zip(chunks, plain)]

    return ChunkEncoder(encode, lambda data: chunk_cuts(data, special), {})


def encode_documents(df: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids``: the text's ids and then ``end_id``.

    Null counts as an empty text, which has only the end id.
    """
    memory = worker_memory(df.sparkSession)

    def start():
        kept = memory.value
        if "encoder" not in kept:  # starting one takes as long as encoding a megabyte
            kept["encoder"] = token_encoder(tokenizer)
        encoder = kept["encoder"]
        return lambda batch: {"doc_id": batch.column("doc_id"), "ids": encoder(batch.column("text"), end_id)}

    return map_batches(df.select("doc_id", "text"), "doc_id long, ids array<int>", start)


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of all documents to new ORC files in ``path``, in ascending
    ``doc_id`` order within and across files."""
    ranges = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ranges, tokenizer).write.options(**ORC_OPTIONS).mode("errorifexists").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` as stored; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def token_index(token_files: DataFrame) -> DataFrame:
    """Where each document's ids lie in the sequence of all ids, with their
    number and the CRC-32 of their little-endian 32-bit form.

    The files' token counts give each file's offset, one row for each file;
    document offsets are sums within a file.
    """

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            return {"doc_id": batch.column("doc_id"), "file": batch.column("file"),
                    "n_tokens": np.diff(ends).astype(np.int64), "ids_crc32": np.array(sums, np.int64)}

        return work

    rows = stored(map_batches(token_files.select("doc_id", "ids", F.col("_metadata.file_path").alias("file")),
                              "doc_id long, file string, n_tokens long, ids_crc32 long", start), "token-index")
    files = rows.groupBy("file").agg(F.min("doc_id").alias("from_id"), F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("from_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))

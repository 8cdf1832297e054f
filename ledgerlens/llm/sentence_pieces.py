"""Encode texts into sentence pieces and decode them again.

The pieces of a vocabulary form an Aho-Corasick automaton.  One pass over the
text follows its output links, which name every piece that ends at the current
character, and keeps the best total score for each position (Viterbi).  The
path back from the end gives the pieces.

Spaces are part of the pieces.  Characters without a piece become one piece for
each of their UTF-8 bytes, so decoding gives back the exact text.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.llm.chunks import ChunkEncoder, worker_memory
from ledgerlens.llm.texts import map_batches

UNKNOWN_PENALTY = 10.0


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Each first space or line feed after other bytes.  No piece goes on past
    such a place, unless the vocabulary has pieces with a space after a letter."""
    gap = (data == 32) | (data == 10)
    cuts = gap.copy()
    cuts[1:] &= ~gap[:-1]
    return cuts


class PieceModel:
    """Vocabulary and scores of a SentencePiece model file, given as bytes.

    Viterbi needs log-probabilities.  Vocabularies of merges score a piece by
    minus its rank instead; with ``ranked`` (the default) Zipf's law turns ranks
    into log-probabilities.  Set it to False for unigram models.
    """

    def __init__(self, model: bytes, ranked: bool = True):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        mass = math.log(math.log(size))
        self.bytes_of = [b""] * size
        self.byte_ids = [source.unk_id()] * 256
        self.unknown = source.unk_id()
        self.automaton = ahocorasick.Automaton()
        self.single: set[str] = set()
        lowest = 0.0
        for i in range(size):
            piece, score = source.id_to_piece(i), source.get_score(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                text = piece.replace("▁", " ")
                score = -math.log1p(-score) - mass if ranked else score
                lowest = min(lowest, score)
                self.bytes_of[i] = text.encode()
                self.automaton.add_word(text, (i, len(text), score))
                if len(text) == 1:
                    self.single.add(text)
        self.automaton.make_automaton()
        spanning = any(re.search(r"[^ \n][ \n]", text) for text in self.automaton)
        self.cuts = (lambda data: np.zeros(len(data), bool)) if spanning else word_cuts
        self.bytes = pa.array(self.bytes_of, pa.large_binary())
        self.unknown_score = lowest - UNKNOWN_PENALTY

    def encode(self, text: str) -> list[int]:
        """The ids of the pieces with the best total score."""
        best = [0.0] + [-math.inf] * len(text)
        step = [(-1, 1)] * (len(text) + 1)  # the piece that ends here and its length
        if self.single.issuperset(text):
            for last, (piece, length, score) in self.automaton.iter(text):
                total = best[last + 1 - length] + score
                if total > best[last + 1]:
                    best[last + 1] = total
                    step[last + 1] = piece, length
        else:
            self._search_with_unknown(text, best, step)
        ids, at = [], len(text)
        while at:
            piece, length = step[at]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            else:
                ids.append(piece)
            at -= length
        return ids[::-1]

    def _search_with_unknown(self, text: str, best: list[float], step: list[tuple[int, int]]) -> None:
        """As the loop in ``encode``, where some characters are no piece."""
        checked = 0
        for last, match in [*self.automaton.iter(text), (len(text) - 1, None)]:
            while checked <= last:
                total = best[checked] + self.unknown_score
                if text[checked] not in self.single and total > best[checked + 1]:
                    best[checked + 1], step[checked + 1] = total, (-1, 1)
                checked += 1
            if match:
                piece, length, score = match
                total = best[last + 1 - length] + score
                if total > best[last + 1]:
                    best[last + 1], step[last + 1] = total, (piece, length)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the space that ``encode_texts`` puts first."""
        found = self.bytes.take(ids.flatten())
        _, at, data = found.buffers()
        at = np.frombuffer(at, np.int64)[:len(found) + 1]
        ends = at[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))]
        full = np.diff(ends) > 0
        data = np.delete(np.frombuffer(data or b"", np.uint8)[:ends[-1]], ends[:-1][full])
        ends = ends - np.append(0, np.cumsum(full))
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text gives
            return pa.array([text.as_py().decode(errors="replace") for text in texts], pa.string())


def with_space(texts: pa.Array) -> pa.Array:
    """A space before each text, as these vocabularies expect; none where it is empty or null."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(pc.if_else(pc.equal(texts, nothing), nothing, space), texts, nothing)


def encode_texts(df: DataFrame, model: bytes, ranked: bool = True) -> DataFrame:
    """Replace ``text`` by ``ids``, its pieces with a space put first, as these
    vocabularies expect, and ``n_pieces``.  Null and empty texts have no ids.

    Other columns stay; those named ids or n_pieces are replaced.
    """
    keep = [c for c in df.columns if c not in ("text", "ids", "n_pieces")]
    source = df.select(*(F.col(f"`{c}`") for c in keep), "text")
    memory = worker_memory(df.sparkSession)

    def start():
        pieces = PieceModel(model, ranked)
        encoder = ChunkEncoder(lambda chunks: [pieces.encode(x) for x in chunks], pieces.cuts, memory.value)

        def work(batch: pa.RecordBatch) -> dict:
            ids = encoder(with_space(batch.column("text")))
            return {c: batch.column(c) for c in keep} | {"ids": ids, "n_pieces": pc.list_value_length(ids)}

        return work

    new = [StructField("ids", ArrayType(IntegerType())), StructField("n_pieces", IntegerType())]
    schema = StructType([*source.drop("text").schema, *new])
    return map_batches(source, schema, start)


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``; null and empty lists give an empty text."""
    source = df.drop("text")
    names = source.columns

    def start():
        pieces = PieceModel(model)

        def work(batch: pa.RecordBatch) -> dict:
            return {c: batch.column(c) for c in names} | {"text": pieces.decode(batch.column("ids"))}

        return work

    return map_batches(source, StructType([*source.schema, StructField("text", StringType())]), start)

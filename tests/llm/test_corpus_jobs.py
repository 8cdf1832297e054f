"""The corpus jobs on small made-up texts, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import chunks, near_copies, queries
from ledgerlens.llm.chunks import ChunkEncoder
from ledgerlens.llm.components import components
from ledgerlens.llm.exact_copies import exact_copies
from ledgerlens.llm.fuse_filter import FuseFilter
from ledgerlens.llm.languages import identify_languages, learn_languages
from ledgerlens.llm.learning import is_held_out, learning_sample
from ledgerlens.llm.licences import RULES, SENTENCES, TELLING, scan_licences
from ledgerlens.llm.mixing import highest_quotients, mixed_texts, plan_mix, taken_texts
from ledgerlens.llm.near_copies import choose_bands, part_groups, similar_documents
from ledgerlens.llm.quality_network import score_quality
from ledgerlens.llm.quality_rules import judge_quality, text_statistics
from ledgerlens.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from ledgerlens.llm.token_files import read_token_files, token_encoder, token_index, write_token_files
from ledgerlens.llm.toxicity import learn_toxicity, score_toxicity
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed=0, size=5000):
    draw = np.random.default_rng(seed)
    return [f"w{i}" for i in draw.integers(0, size, n)]


def changed(text, places):
    out = text.split(" ")
    for i in places:
        out[i] = f"new{i}"
    return " ".join(out)


BASE = " ".join(words(300))
#: Nulls, blanks, ties, copies that differ in case, near copies, odd white space and one very long text.
TEXTS = [None, "", " \n\t ", "One", "one", "ONE", "É", "é", "a b c d", BASE, BASE.upper(), changed(BASE, [10]), changed(BASE, [10, 90]),
         changed(BASE, range(0, 300, 9)), " ".join(words(300, 1)), "x  y  z\x1c \n\n w's 1²3 ▁ 梦", " ".join(words(30000, 2)),
         "line one\nline one\n\nline two", "!!! ???"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", ["b", "a", None][i % 3], len(t or "")) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def piece_model():
    return queries.tokenizer_file("piece_bpe_32k.model")


def test_pieces_match_the_unigram_library():
    """A unigram model with the same pieces and scores must cut texts in the same way."""
    ours = PieceModel(piece_model())
    model = model_pb2.ModelProto()
    model.ParseFromString(piece_model())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for text in ours.automaton:
        number, _, score = ours.automaton.get(text)
        model.pieces[number].score = score
        model.pieces[number].type = model_pb2.ModelProto.SentencePiece.NORMAL
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in ["Hello world, this is tokenization.", "A  few   spaces", "naïve café 梦想", BASE[:500], "unaffordable antidisestablishment"]:
        assert ours.encode(" " + text) == theirs.encode(text), text


def test_pieces_give_back_every_text(docs, empty):
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text", F.lit(1).alias("ids")), piece_model()), piece_model())
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert encode_texts(empty, piece_model()).count() == 0


def test_fuse_filter_never_misses_a_key():
    draw = np.random.default_rng(0)
    for n in (0, 1, 2, 5, 1000, 50000):
        keys = draw.integers(0, 1 << 64, n, dtype=np.uint64)
        held = FuseFilter.from_bytes(FuseFilter.build(np.r_[keys, keys[:3]]).to_bytes())
        assert held.may_hold(keys).all()
        assert held.may_hold(draw.integers(0, 1 << 64, 100_000, dtype=np.uint64)).mean() < 0.001


@pytest.mark.parametrize("cuts", [[], [8], [5, 10]])
def test_exact_copies(docs, cuts):
    edges = [-1, *cuts, 1000]
    batches = [F.col("doc_id").between(a + 1, b) for a, b in zip(edges, edges[1:])]
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[hashlib.sha256((t or "").encode().lower()).hexdigest()].append(i)
    assert rows(exact_copies(docs, batches)) == sorted(
        (i, max(own), len(own), i == max(own), digest) for digest, own in groups.items() for i in own)


def test_near_copies(docs, empty):
    found = {r.doc_id: (r.class_id, r.links) for r in similar_documents(docs).collect()}
    assert len(found) == len(TEXTS)
    assert [found[i] for i in (9, 10, 11, 12)] == [(9, 3)] * 4
    assert [found[i] for i in (3, 4, 5)] == [(3, 2)] * 3
    assert all(found[i] == (i, 0) for i in range(len(TEXTS)) if i not in (3, 4, 5, 9, 10, 11, 12))
    assert similar_documents(empty).count() == 0


def test_large_groups_are_parted_by_rare_ngrams(spark, monkeypatch):
    """Texts made up from one template: only the last three are near copies."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)
    draw = random.Random(3)
    texts = [[f"w{i}" if draw.random() < 0.93 else f"x{draw.random()}" for i in range(200)] for _ in range(12)]
    texts += [texts[5] + ["end"], texts[5][1:]]
    made = [(i, " ".join(words), 1, 0) for i, words in enumerate(texts)] + [(20, "a b", 1, 20), (21, "a b c", 1, 20)]
    candidates = spark.createDataFrame(made, "rep long, text string, copies long, group long")
    parted = part_groups(candidates, 5, 0.8)
    assert rows(parted.select("rep", "group")) == [(5, 5), (12, 5), (13, 5), (20, 20), (21, 20)]


def test_encoding_takes_little_memory_besides_the_text():
    encoder = ChunkEncoder(lambda chunks: [[len(x)] for x in chunks], lambda data: data == 32, {})
    texts = pa.array([" word other" * 1000] * 400)
    tracemalloc.start()
    assert len(encoder(texts)) == 400
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100e6


def test_bands_reach_the_recall():
    bands, deep = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**deep) ** bands >= 0.999
    with pytest.raises(ValueError):
        choose_bands(0.01, 0.999, 10)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert rows(components(links)) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]


def test_text_statistics(docs):
    got = {r.doc_id: r for r in text_statistics(docs).collect()}
    for i, text in enumerate(TEXTS):
        found = WORD.findall(text or "")
        runs = collections.Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        repeated = {k + j for k in range(len(found) - 2) if runs[tuple(found[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated)), text


def test_mix_follows_the_targets(docs, empty):
    plan = plan_mix(docs)
    first = {r.doc_id: r for r in plan.collect()}
    assert first == {r.doc_id: r for r in plan_mix(docs).collect()}
    assert all(r["size"] == len(WORD.findall(TEXTS[i] or "")) and 0 <= r.taken <= 3 * r["size"] for i, r in first.items())
    taken = collections.Counter()
    for r in mixed_texts(docs, plan).collect():
        taken[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
    assert taken == collections.Counter({i: r.taken for i, r in first.items() if r.taken})
    assert plan_mix(empty).count() == 0


def test_mix_cuts_only_the_ends_of_a_run(spark):
    texts = {i: " ".join(words(300, i)) for i in range(40)}
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()], SCHEMA)
    plan = plan_mix(docs)
    taken = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 128 for r in taken) and min(r.target for r in taken) < 6000
    mixed = mixed_texts(docs, plan).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    assert all(sum(r.text != texts[r.doc_id] for r in mixed if r.source == s) <= 2 for s in "ab")


def test_a_text_with_both_ends_of_a_run_gives_two_parts():
    text = " ".join(words(640))
    parts = taken_texts(text, 0, 640, 10, 14, 8)
    assert [len(part.split()) for part in parts] == [640, 128, 128]
    assert parts[1] + parts[2] == " ".join(text.split()[:128]) + " " + " ".join(text.split()[512:])


def test_highest_quotients_one_by_one(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 240.0, "d": 0.0, "e": 11.0}
    table = spark.createDataFrame(list(targets.items()), "source string, target double")
    for blocks in (0, 1, 2, 3, 7, 100, 101):
        won = dict.fromkeys(targets, 0)
        for _ in range(blocks):
            won[min(won, key=lambda s: (-targets[s] / (2 * won[s] + 1), s))] += 1
        assert {r.source: r.quota for r in highest_quotients(table, blocks).collect()} == won


def test_chunks_give_the_ids_of_whole_texts():
    """Invented texts of what tokenizers join or cut: spaces, contractions, symbols, special tokens."""
    name = queries.tokenizer_file("byte_bpe_50k.json").decode()
    parts = ["a", "B", "é", "1", " ", "  ", "\n", "\t", "'s", "'ll", ".", "(", "\u00a0", "\u2003", "\x1c", "<|endoftext|>", "<|end", "ß", "\u0301", "|", "word", " the"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    encode = token_encoder(name)
    library = Tokenizer.from_str(name)
    assert encode(pa.array(texts), 0).to_pylist() == [[*x.ids, 0] for x in library.encode_batch(texts, add_special_tokens=False)]


def test_known_chunks_are_looked_up_at_once():
    """A second reading encodes almost nothing again and makes no calls for single chunks."""
    asked = []

    def encode(chunks):
        asked.extend(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    memory = {}
    texts = [" ".join(words(300, seed, 40_000)) for seed in range(100)] + ["", None, "\u00e9t\u00e9 " + "long" * 20]
    expected = [[*(text or "").encode(), 0] for text in texts]
    for _ in range(2):
        encoder = ChunkEncoder(encode, lambda data: data == 32, memory)
        first, asked[:], calls = len(asked), [], []
        sys.setprofile(lambda frame, event, arg: calls.append(event))
        try:
            got = encoder(pa.array(texts), 0)
        finally:
            sys.setprofile(None)
        assert got.to_pylist() == expected
    assert len(asked) < first / 50
    assert len(calls) < first / 5


def test_chunks_at_one_place_are_told_apart(monkeypatch):
    monkeypatch.setattr(chunks, "PLACE_BITS", 1)
    monkeypatch.setattr(chunks, "KEPT_CHUNKS", 3)
    encoder = ChunkEncoder(lambda new: [list(chunk.encode()) for chunk in new], lambda data: data == 32, {})
    for _ in range(3):
        for text in ["ab cd ef", "cd ab gh", "ef xy ab", ""]:
            assert encoder(pa.array([text])).to_pylist() == [list(text.encode())]


def test_letters_with_accents_keep_their_ids():
    """Every pair of Latin letters and signs up to U+0180, as words of their own."""
    name = queries.tokenizer_file("byte_bpe_50k.json").decode()
    texts = [f"{chr(a)}{chr(b)} x{chr(a)}" for a in range(0xA0, 0x181) for b in range(0xA0, 0x181, 7)]
    library = Tokenizer.from_str(name)
    assert token_encoder(name)(pa.array(texts)).to_pylist() == [
        x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_token_files(spark, docs, tmp_path):
    name = queries.tokenizer_file("byte_bpe_50k.json").decode()
    write_token_files(docs, str(tmp_path / "ids"), name)
    library, start, expected = Tokenizer.from_str(name), 0, []
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(token_index(read_token_files(spark, str(tmp_path / "ids")))) == expected


def test_licences(spark, docs):
    every = [t for known in SENTENCES.values() for t in known]
    assert all(re.search(TELLING.removeprefix("(?i)"), t, re.I) or "SPDX" in t or "CC0" in t for t in every)
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file\n"
              "# except in compliance with the License.")
    texts = ["Some text without a stop\nReleased under the MIT License.", apache, "We talk about the MIT License here.",
             "Licensed under CC BY-NC 4.0. All rights reserved."]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.licences for r in found.orderBy("doc_id").collect()] == [
        ["MIT"], ["Apache-2.0"], [], ["CC-BY-NC-4.0", "all-rights-reserved"]]
    assert scan_licences(docs).where("size(licences) > 0").count() == 0
    assert {n for _, names in RULES for n in names} == set(SENTENCES)


def licences_of(spark, texts):
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r.licences for r in found.orderBy("doc_id").collect()]


def test_each_known_sentence_gives_its_own_licence(spark):
    alone = {names[0]: licence for licence, names in RULES if len(names) == 1}
    known = [(text, alone.get(name)) for name, texts in SENTENCES.items() for text in texts]
    assert licences_of(spark, [f"Some words.\n{text}.\nMore words" for text, _ in known]) == [[x] if x else [] for _, x in known]
    gpl = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU General Public License "
           "as published by\nthe Free Software Foundation{1} either version {2} of the License, or\n(at your option) any later version.")
    texts = [gpl.format(":", ",", 3), gpl.format(";", ";", 3), gpl.format(";", ";", 2), "// SPDX-License-Identifier: Zlib\nint x;"]
    assert licences_of(spark, texts) == [["GPL-3.0-or-later"], ["GPL-3.0-or-later"], ["GPL-2.0-or-later"], []]


#: Whole licence files as they are usually wrapped; the holder is made up for the test.
MIT_FILE = """Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
ISC_FILE = """Copyright (c) 2020 Jane Doe

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE.
"""
BSD_FILE = """Copyright (c) 2020, Jane Doe

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_whole_licence_files(spark):
    files = [MIT_FILE, ISC_FILE, BSD_FILE.format(""), BSD_FILE.format(BSD_NAMES)]
    commented = ["".join(f" * {line}".rstrip() + "\r\n" for line in file.splitlines()) for file in files]
    assert licences_of(spark, files + commented) == [["MIT"], ["ISC"], ["BSD-2-Clause"], ["BSD-3-Clause"]] * 2


@pytest.fixture(scope="module")
def corpus(spark):
    folder = scale_dir("sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def held_out(scored, truth):
    return scored.join(truth, "doc_id").where("crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1")


def test_languages_of_held_out_texts(corpus, docs, empty):
    learned = learn_languages(corpus[0])
    judged = held_out(identify_languages(corpus[0], learned), corpus[0].select("doc_id", "lang"))
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count()
    odd = {r.doc_id: r.lang_pred for r in identify_languages(docs, learned).collect()}
    assert all(odd[i] == "und" for i in (0, 1, 2, 18)) and odd[3] != "und"
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(empty)).collect()} == {"und"}


def test_rare_languages_are_learned_beside_a_common_one(spark):
    texts = [(i, "the common words of many texts", "en") for i in range(3000)] + [(3000 + i, "слова редкого языка", "ru") for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    learned = learn_languages(docs, 20)
    assert learned.languages == ["en", "ru"]
    assert identify_languages(docs, learned).join(docs, "doc_id").where("lang != lang_pred").count() == 0


def test_scores_of_held_out_texts(corpus, docs):
    documents, labels = corpus
    toxicity = learn_toxicity(documents, labels)
    judged = held_out(score_toxicity(documents, toxicity), labels)
    assert judged.where("predicted = toxic").count() >= 0.9 * judged.count()
    assert judged.where("predicted = 1 AND toxic = 0").count() <= 0.02 * judged.count()
    assert score_toxicity(docs, toxicity).where("score BETWEEN 0 AND 1").count() == len(TEXTS)
    judged = held_out(score_quality(documents, labels), labels)
    assert judged.where("predicted = quality").count() >= 0.9 * judged.count()
    rules = judge_quality(text_statistics(documents), labels)
    clean = rules.join(labels, "doc_id").where("NOT base_failed AND quality = 1")
    assert clean.where("kept").count() >= 0.98 * clean.count()


def test_models_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(docs, labels).count() == len(TEXTS)
    assert judge_quality(text_statistics(docs), labels).where("kept OR base_failed").count() == len(TEXTS)
    assert score_toxicity(docs, learn_toxicity(docs, labels)).count() == len(TEXTS)


def test_pipeline_stages(spark, docs):
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [5, 6, 7, 8, 10, 13, 14, 15, 16, 17]
    for _, stage in corpus_pipeline.STAGES[3:]:
        left = stage(spark, left, "")
    assert left.where("n_pieces > 0").count() == left.count() > 0


def test_texts_without_labels_stay(docs, spark):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.known_languages(spark, unlabelled, "")
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(len(TEXTS)) if i not in (0, 1, 2, 18)]


def test_repeated_rows_and_rows_without_id(spark):
    texts = [" ".join(words(200, i)) for i in range(6)]
    ids = [(1, 0)] * 3 + [(2, 1), (2, 2), (9, 1), (2, 1)] + [(None, 3)] * 2 + [(None, 0), (None, 4), (0, 5)]
    docs = spark.createDataFrame([(i, texts[t], "en", "a", len(texts[t])) for i, t in ids], SCHEMA)
    copies = exact_copies(docs, queries.arrival_batches(docs)).collect()
    assert len(copies) == len(ids)
    kept = [(-1 if r.keep_id is None else r.keep_id, r.group_size) for r in copies if r.kept]
    assert sorted(kept) == [(-1, 1), (-1, 2), (0, 1), (1, 4), (2, 1), (9, 3)]
    left = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, "")
    left = left.collect()
    assert sorted(r.text for r in left) == sorted(texts)
    named = {texts.index(r.text): r.doc_id for r in left}
    assert [named[t] for t in (0, 1, 2, 5)] == [1, 9, 2, 0] and len(set(named.values())) == 6 and named[3] < 0 and named[4] < 0


def test_languages_of_short_and_long_texts(spark):
    texts = ["the words of a known language " * 9, "кириллица " * 9, "кириллица " * 10]
    taught = [(i, texts[0], "en", "a", 1) for i in range(9)]
    docs = spark.createDataFrame(taught + [(10 + i, t, None, "a", 1) for i, t in enumerate(texts)], SCHEMA)
    left = lambda **limits: {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "", **limits).collect()} - set(range(9))
    assert left() == {10, 11}
    assert left(least_characters=101) == {10, 11, 12}
    assert left(least_characters=0) == {10}
    assert left(least_known=0) == {10, 11, 12}


def test_learning_sample_is_that_of_a_full_sort(spark):
    labels = spark.range(30_000).withColumnRenamed("id", "doc_id")
    for most in (0, 50, 5_000, 40_000):
        expected = labels.where(~is_held_out()).orderBy(F.xxhash64("doc_id")).limit(most)
        assert rows(learning_sample(labels, most)) == rows(expected)


def test_extra_columns_pass_through(spark, docs, tmp_path):
    extra = ["size", "score", "digest", "lang_pred", "_text", "row", "start", "rep", "bands", "ids", "n"]
    wide = docs.select("*", *(F.lit("x").alias(c) for c in extra))
    wide.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(12)], "doc_id long, quality int, toxic int, text string").write.parquet(
        f"{tmp_path}/labels.parquet")
    for query in (queries.piece_round_trip, queries.exact_copy_groups, queries.quality_rules, queries.licence_scan,
                  queries.toxicity_scores, queries.language_predictions, queries.source_mix, queries.near_copy_classes,
                  queries.quality_scores, queries.stored_token_ids, queries.phrase_collocations):
        found = query(spark, str(tmp_path))
        assert len(found.collect()) == (0 if query is queries.phrase_collocations else len(TEXTS))
    left = wide
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, "")
        assert left.columns == wide.columns
        assert left.where("row = 'x' AND size = 'x'").count() == left.count() > 0
    assert corpus_pipeline.sentence_pieces(spark, left, "").where("score = 'x' AND n_pieces > 0").count() > 0


def test_named_holders_and_other_wordings(spark):
    """The holders are made up for the test."""
    holders = ["Example Inc.", "the Example\n   University, Dept. of Tests,", "Jane Doe"]
    named = [BSD_FILE.format(BSD_NAMES.replace("the copyright holder", holder)) for holder in holders]
    assert licences_of(spark, named) == [["BSD-3-Clause"]] * 3
    gnu = ("This {0} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {1} General Public\n"
           " * License{2} as published by the Free Software Foundation{3}.")
    later = "; either\n * version {} of the License, or (at your option) any later version"
    texts = {
        gnu.format("library", "Lesser", "", later.format("2.1")): "LGPL-2.1-or-later",
        gnu.format("library", "Lesser", "", later.format("3")): "LGPL-3.0-or-later",
        gnu.format("library", "Library", "", later.format("2")): "LGPL-2.0-or-later",
        gnu.format("program", "Affero", "", later.format("3")): "AGPL-3.0-or-later",
        gnu.format("program", "", " version 2", ""): "GPL-2.0-only",
        gnu.format("program", "", ", version 3,", ""): "GPL-3.0-only",
        "This library is licensed under the terms of the MIT license.": "MIT",
        "The software is distributed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    assert licences_of(spark, list(texts)) == [[licence] for licence in texts.values()]


def test_quality_rules_hold_for_texts_they_did_not_learn_from(corpus):
    documents, labels = corpus
    judged = held_out(judge_quality(text_statistics(documents), labels), labels).where("NOT base_failed")
    poor, clean = (judged.where(f"quality = {q}").groupBy().agg(F.count("*"), F.count_if("kept")).first() for q in (0, 1))
    assert poor[0] > 0 and poor[1] <= 0.1 * poor[0]
    assert clean[1] >= 0.98 * clean[0] > 0

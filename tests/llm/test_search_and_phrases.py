"""Vector search, periodic runs and collocations against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import phrases
from ledgerlens.llm.bit_slices import Block, build_index, digits, search_vectors, top_matches, whole_numbers
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.word_runs import find_runs, periodic_runs
from tests.conftest import scale_dir


# ------------------------------------------------------------------ vector search

def best_products(vectors, every, k):
    """(query_id, rank, vec_id, score) by plain products; ``vectors`` are pairs."""
    sound = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in vectors
             if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in sound:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vector_search_equals_brute_force(spark, scale):
    table = spark.read.parquet(f"{scale_dir(scale)}/embeddings.parquet")
    expected = best_products([(r.vec_id, r.embedding) for r in table.collect()], 50, 5)
    assert sorted(map(tuple, search_vectors(table).collect())) == expected


def test_vector_search_with_ties_gaps_and_clashing_columns(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.004, 0.0, 0.25, 2.0]) for _ in range(3)]) for i in range(150)]
    rows += [(150, None), (151, [1.0, None, 0.0]), (152, [float("nan"), 1.0, 1.0]), (153, [float("inf"), 0.0, 0.0]), (200, [0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS parts", "2 AS block", "'x' AS score")
    expected = best_products(rows, 10, 7)
    assert sorted(map(tuple, search_vectors(table, 10, 7).collect())) == expected
    numbers = whole_numbers(table)
    some = top_matches(numbers.where("vec_id % 10 = 0"), build_index(numbers, block_vectors=20), 7)
    assert sorted(map(tuple, some.collect())) == expected
    assert search_vectors(table.limit(0)).count() == 0
    assert search_vectors(table.where("vec_id = 50")).count() == 0


def test_powers_add_up():
    for number in range(-300, 300):
        assert sum(sign << exponent for exponent, sign in digits(number)) == number


def test_repeated_vectors_count_but_never_match_their_own_id():
    block = Block(np.array([4, 7, 7]), np.array([0]), [[np.packbits([1] * 3 + [0] * 61, bitorder="little").tobytes()]])
    ids, scores = block.search(4, np.array([5]), 5)
    assert ids.tolist() == [7, 7] and scores.tolist() == [5, 5]
    assert block.search(7, np.array([-5]), 5)[0].tolist() == [4]


# ------------------------------------------------------------------ periodic runs

def slow_runs(words):
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if size >= max(6, 4 * q) and not any(words[i:i + size - p] == words[i + p:i + size] for p in range(1, q)):
                out.append((i, size, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def looping(rng):
    n, letters = rng.randint(1, 80), rng.choice("a ab ab abc abcde".split())
    words = [rng.choice(letters) for _ in range(n)]
    start = rng.randrange(n)
    period = 1 + rng.randrange((n - start) // 3 + 1)
    return [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]


def test_runs_equal_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = looping(rng)
        assert [tuple(r) for r in find_runs(np.unique(words, return_inverse=True)[1]).tolist()] == slow_runs(words)


def test_runs_of_texts(spark):
    rng = random.Random(6)
    texts = [rng.choice([" ", "\n", " \t "]).join(looping(rng)) for _ in range(200)] + [None, "", " \n", "é " * 9, "A a " * 3, "x " * 30000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "b " * 7)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS start")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = slow_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, size, q in runs for i in range(start + q, start + size)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert r.n_runs == len(runs) and (r.start, r.length, r.period) == best and r.collapsed == collapsed
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


# ------------------------------------------------------------------ collocations

def slow_collocations(rows, least, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    f = {g: a for g, a in f.items() if a >= least}
    inner = {(g[0], *g[i:j]) for g, a in f.items() for i in range(1, len(g)) for j in range(i + 2, len(g) + 1)
             if j - i < len(g) - 1 and f[g[0], *g[i:j]] <= a}
    ranked = defaultdict(list)
    for (lang, *words), a in f.items():
        if len(words) > 1 and (lang, *words) not in inner:
            cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return sorted((lang, i, phrase.decode(), -a, l, r, n[lang], -score) for lang, found in ranked.items()
                  for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("sample", [0.2, 0.0])
def test_collocations_equal_brute_force(spark, sample):
    """Also where the sample proposes nothing, so that everything is found from the border."""
    table = spark.read.parquet(f"{scale_dir('odd')}/documents.parquet")
    expected = slow_collocations([(r.text, r.lang) for r in table.collect()], 20, 50)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations(table, 50, least=20, sample=sample).collect())) == expected


def test_collocations_of_small_tables(spark):
    texts = ["New York, new  york. NEW\tYORK\nnew york", "a a a a a a", None, "", "É é É é", "new! york"] * 3
    rows = [(i, t, lang) for lang in ("en", None, "und") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS f", "2 AS phrase", "3 AS key")
    expected = slow_collocations([r[1:] for r in rows], 6, 9)
    assert sorted(map(tuple, collocations(table, 9, least=6).collect())) == expected
    assert collocations(table.limit(0)).count() == 0


def test_filter_never_forgets(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    held = phrases.build_filter(spark.createDataFrame(pa.table({"key": keys})))
    assert phrases.known(held, keys.view(np.uint64)).all()
    assert phrases.known(held, np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64)).mean() < 0.01


def test_a_row_of_the_index_holds_a_bounded_part_of_the_vectors(spark):
    table = spark.range(40_000).selectExpr("id AS vec_id", "array(float(id % 7), 1f) AS embedding")
    assert max(len(row.ids) for row in build_index(whole_numbers(table)).select("ids").collect()) < 20_000

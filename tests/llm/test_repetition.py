"""Benchmark passages, periodic runs and clusters against brute force."""

import random
import re
from hashlib import sha256
from math import floor

import numpy as np
import pytest

from paylake.llm import contamination, words
from paylake.llm.clusters import Bisectors, cluster_vectors
from paylake.llm.contamination import find_contamination
from paylake.llm.periodic import find_runs, periodic_runs, strongest_run

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def contaminated(text, items):
    """(number of words, hit words, items found) by looking for every window everywhere."""
    own, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        parts = plain_words(item)
        size = min(10, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_contamination_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(words, "BLOCK_BYTES", block)
    rng = random.Random(block)
    # Made-up words, few enough that fingerprints and parts of items recur.
    vocabulary = ["a", "B", "über", "日本", "c3", "d", "Eé", "f", "g"]

    def some(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([2, 4, 5, 7, 9, 10, 11, 30]))) for i in range(30)]
    items += [(30, None), (31, "?!"), (None, some(12)), (32, items[7][1]), (32, some(10)), (100, "same " * 40)]
    texts = [some(rng.randrange(1, 60)) for _ in range(30)]
    texts += [f"{some(8)} {items[i % 36][1]} {some(3)}" for i in range(50)] + [None, "", "...", "same " * 100, texts[3], texts[3]]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int").repartition(3)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    got = sorted((r.doc_id, r.n_words, sorted(i for s in r.spans for i in range(s.start, s.end)), r["items"]) for r in found.collect())
    expected = [(i // 2, *contaminated(t, items)) for i, t in enumerate(texts)]
    assert got == sorted((i, n, sorted(hit), names) for i, n, hit, names in expected)
    assert all(a.end < b.start for r in found.collect() for a, b in zip(r.spans, r.spans[1:]))


def test_contamination_of_odd_and_empty_tables(spark, odd_docs):
    items = odd_docs.selectExpr("doc_id as item_id", "text")
    assert find_contamination(odd_docs, items).count() == odd_docs.count()
    assert find_contamination(odd_docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert find_contamination(odd_docs.limit(0), items).count() == 0


def test_fingerprints_are_shared_by_equal_windows():
    hashes = np.random.default_rng(1).integers(0, 1 << 32, 200).astype(np.uint64)
    both = contamination.fingerprints(hashes, 10, 10), contamination.fingerprints(hashes[57:], 10, 10)
    assert len(both[0]) == 191 and (both[0][57:] == both[1]).all()
    assert len(set(both[0].tolist())) < 100  # neighbouring windows mostly have one fingerprint


def all_runs(text, min_length=6, min_exponent=4):
    """Every maximal run, by trying every period at every place."""
    runs, n = {}, len(text)
    for p in range(1, n // min_exponent + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and text[end] == text[end + p]:
                end += 1
            length = end + p - start
            if end > start and length >= max(min_length, min_exponent * p):
                runs.setdefault((start, length), p)  # the smallest period comes first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in runs.items())


def test_runs_against_brute_force():
    rng = random.Random(4)
    for turn in range(1500):
        letters, text = rng.choice([1, 2, 2, 3, 8]), []
        for _ in range(rng.randrange(0, 6)):
            part = [rng.randrange(letters) for _ in range(rng.randrange(1, rng.choice([3, 9, 30])))]
            text += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[:rng.randrange(len(part))]
        limits = rng.choice([(6, 4), (6, 4), (20, 4), (3, 3), (9, 5)])
        assert find_runs(np.array(text, np.int64), *limits) == all_runs(text, *limits), (text, limits)


def test_collapsed_texts(spark, odd_docs):
    texts = {1: "x  again again again again again again\ny", 2: None, 3: " \t", 4: "a b A b a b a b", 5: "é ü " * 5000 + "end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in docs.select("doc_id", periodic_runs("text").alias("f")).select("doc_id", "f.*").select(
        "*", strongest_run("runs").alias("best")).collect()}
    assert {i: r.collapsed for i, r in found.items()} == {1: "x again y", 2: "", 3: "", 4: "a b A b a b a b", 5: "é ü end"}
    assert found[5].best.asDict() == {"start": 0, "length": 10000, "period": 2} and found[2].best is None
    assert odd_docs.select(periodic_runs("text")).count() == odd_docs.count()
    assert odd_docs.limit(0).select(periodic_runs("text")).count() == 0


def test_strongest_run_is_exact_and_the_first_of_equals(spark):
    rows = spark.sql("select array(named_struct('start', 0L, 'length', 9L, 'period', 2L), named_struct('start', 3L, 'length', 14L, 'period', 3L),"
                     "named_struct('start', 5L, 'length', 28L, 'period', 6L)) as runs")
    assert rows.select(strongest_run("runs")["start"]).first()[0] == 3


def test_bisectors_prefer_the_smaller_number():
    planes = Bisectors(np.array([[5, 0], [-1, 0], [1, 0], [1, 0]]))
    assert planes.nearest(np.array([[0, 0], [3, 7], [1, 1], [2, 0], [-9, 3]])).tolist() == [1, 0, 2, 2, 1]


def test_clusters_against_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rng.normal(size=(60, 3)).round(1))}
    odd = {70: None, 71: [1.0, 2.0], 72: [1.0, None, 0.0], 73: [float("nan"), 0.0, 0.0], 74: [float("inf"), 0.0, 0.0], 75: []}
    table = spark.createDataFrame([(i, v, "x") for i, v in (vectors | odd).items()], "vec_id bigint, embedding array<double>, cluster string")
    whole = {i: [floor(16 * x) for x in v] for i, v in vectors.items()}
    drawn = sorted(whole, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in drawn[:5]]

    def nearest():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in whole.items()}
    for _ in range(4):
        now = nearest()
        for k in range(5):
            members = [whole[i] for i in whole if now[i][1] == k]
            centroids[k] = [sum(c) // len(members) for c in zip(*members)] or centroids[k]
    now = nearest()
    spread = [sum(d for d, c in now.values() if c == k) for k in range(5)]
    found = cluster_vectors(table.repartition(4), clusters=5, rounds=4, dimensions=3, scale=16)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == {i: (k, d, spread[k], sum(spread), centroids[k]) for i, (d, k) in now.items()}
    assert cluster_vectors(table.where("vec_id < 3"), dimensions=3).where("distance = 0").count() == 3
    assert cluster_vectors(table.limit(0)).count() == 0

"""Near-duplicates, repeats and components against brute force."""

import random
import uuid
import zlib

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from paylake.llm import embeddings, repeats, simhash
from paylake.llm.groups import connected_components
from paylake.llm.suffixes import common_prefixes, suffix_array


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        new = [min([label[j] for j in range(n) if linked(i, j)] + [label[i]]) for i in range(n)]
        if new == label:
            return label
        label = new
    return label


def test_components_of_chains_stars_and_nothing(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(20)] + [(50, j) for j in range(51, 60)] + [(70, 70), (None, 3)]
    rng.shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(21)}, **{i: 50 for i in range(50, 60)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprint_counts_bits_of_every_shingle():
    for text in ["", "One two", "A b c d e f g a b c d", "Ünï  cödé\nwords here Ok"]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 4) == expected


@pytest.mark.parametrize("scale", [1, 10**4, 10**7])
def test_close_fingerprints_are_all_linked(spark, monkeypatch, scale):
    # Small buckets and tiles, so that every way of dealing rows out is taken.
    monkeypatch.setattr(simhash, "ROWS_PER_BUCKET", 16)
    monkeypatch.setattr(simhash, "ROWS_PER_TILE", 8)
    monkeypatch.setattr(simhash, "ROWS_PER_BLOCK", 4)
    shared_bits = simhash._shared_bits  # dealt out as if there were ``scale`` times the rows
    monkeypatch.setattr(simhash, "_shared_bits", lambda rows, radius: shared_bits(scale * rows, radius))
    rng = random.Random(1)
    values = {0, 1, (1 << 64) - 1}
    for _ in range(25):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (3, 4, 5)}
    values = sorted(values)
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    found = connected_components(simhash.close_fingerprints(rows, 4)).collect()
    label = components(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= 4)
    groups = {frozenset(values[i] for i in range(len(values)) if label[i] == k) for k in set(label)}
    got = {}
    for row in found:
        got.setdefault(row.component, set()).add(row.node % (1 << 64))
    assert {frozenset(g) for g in got.values()} == {g for g in groups if len(g) > 1}


def test_close_fingerprints_agree_on_some_of_the_shared_bits():
    rng = random.Random(4)
    for radius in (0, 1, 3, 4, 7):
        for rows in (0, 10, 10**5, 10**8, 10**10, 10**13):
            masks = simhash._shared_bits(rows, radius)
            for _ in range(50):
                flipped = sum(1 << b for b in rng.sample(range(64), radius))
                assert any(mask & flipped == 0 for mask in masks)
    for rows in (10**6, 10**8, 10**10, 10**11):
        assert rows >> simhash._shared_bits(rows, 4)[0].bit_count() <= 4 * simhash.ROWS_PER_BUCKET


def test_one_odd_document_of_each_group_stays(spark, odd_docs):
    groups = simhash.near_duplicates(odd_docs)
    assert groups.count() == odd_docs.count()
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == groups.select("component").distinct().count()
    assert simhash.keep_one_of_each(odd_docs.limit(0)).count() == 0


def test_suffix_array_and_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(97 + rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 60))) * rng.choice([1, 1, 3])
        array = np.frombuffer(text, np.uint8)
        order = suffix_array(array).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(array, np.array(order), 11)
        for a, b in zip(order, order[1:]):
            assert shared[b] == next((k for k in range(11) if text[a + k:a + k + 1] != text[b + k:b + k + 1]), 11)


def removed(docs, length):
    first = {}
    for doc_id, text in sorted(docs.items()):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], doc_id)
    return {d: bytes(b for k, b in enumerate(t) if not any(
        first[t[i:i + length]] < d for i in range(max(0, k - length + 1), min(k, len(t) - length) + 1))) for d, t in docs.items()}


def test_repeats_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcd é") for _ in range(n)) for n in (45, 50, 51, 80, 200)]
    docs = {i: "".join(rng.choice([*passages, f"own {rng.random()} words "]) for _ in range(6)) for i in range(40)}
    docs |= {40: docs[3], 41: "a" * 120, 42: "a" * 90, 43: "short"}
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}
    assert found == removed({i: t.encode() for i, t in docs.items()}, 50)


def test_common_passage_is_compared_in_bounded_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    whole_shard = repeats._repeats_in_shard

    def bounded(shard, *args, **kwargs):
        (tmp_path / uuid.uuid4().hex).write_text(str(shard["piece"].map(len).sum()))
        return whole_shard(shard, *args, **kwargs)
    monkeypatch.setattr(repeats, "_repeats_in_shard", bounded)
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(150))
    # Made-up neighbours; some agree for a few bytes beyond the passage, in documents far apart.
    ends = ["".join(rng.choice("xyz") for _ in range(30)) for _ in range(40)]
    docs = {i: f"{rng.random()}{rng.choice(ends)}{passage}{rng.choice(ends)}{rng.random()}" for i in range(400)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(rows).collect()}
    assert found == removed({i: t.encode() for i, t in docs.items()}, 50)
    sizes = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert len(sizes) > 10 and max(sizes) < 5 * 2000


def test_texts_without_an_id_keep_their_own_cuts(spark):
    # Made-up texts, chosen so that the low 16 bits of their checksums are equal.
    rng, seen = random.Random(6), {}
    passage = "".join(rng.choice("abcdefgh ") for _ in range(80))
    while True:
        clean, copied = f"{rng.random()} " * 8, passage + str(rng.random())
        seen[zlib.crc32(clean.encode()) & 0xFFFF] = clean
        if twin := seen.get(zlib.crc32(copied.encode()) & 0xFFFF):
            break
    for doc_id in (None, 7):
        rows = spark.createDataFrame([(1, passage), (doc_id, twin), (doc_id, copied), (doc_id, copied)], "doc_id bigint, text string")
        found = sorted((r.text, bytes(r.kept).decode()) for r in repeats.remove_repeats(rows).collect())
        assert found == sorted([(passage, passage), (twin, twin)] + 2 * [(copied, copied[80:])])


def test_cuts_at_character_borders_keep_replacement_characters(spark):
    # Made-up texts: the characters before and after the passage share some bytes, and one text holds U+FFFD.
    passage = "0123456789 abcdefghij " * 3
    rows = [(1, f"é{passage}日", "s", "en", 0), (2, f"own \ufffd text ©{passage}旦 end", "s", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: rows[0][1], 2: "own \ufffd text  end"}


def test_repeats_of_odd_documents(spark, odd_docs):
    rows = repeats.remove_repeats(odd_docs)
    assert rows.count() == odd_docs.count()
    assert rows.where("n_bytes != n_removed + octet_length(kept)").count() == 0
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_embeddings_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 12)
    monkeypatch.setattr(embeddings, "ROWS_PER_TILE", 7)
    monkeypatch.setattr(embeddings, "ROWS_PER_BLOCK", 4)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 4))
    vectors = np.concatenate([base, base[:20] + 0.12 * rng.normal(size=(20, 4)), base[:5], 3 * base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 4, 1), (102, [float("nan")] * 4, 1), (103, [1.0, None, 0.0, 0.0], 1),
           (104, rows[0][1], None), (105, [], 1), (106, [1.0, 2.0], 1), (107, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").repartition(3)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    label = components(len(rows), lambda i, j: linked[i, j])
    expected = {i: (int(linked[i].sum()) - 1, label[i], label[i] == i) for i in range(len(rows))}
    expected |= {i: (0, i, True) for i in range(100, 106)} | {106: (1, 106, True), 107: (1, 106, False)}
    assert {r[0]: tuple(r)[1:] for r in embeddings.near_duplicates(table).collect()} == expected
    assert embeddings.near_duplicates(table.limit(0)).count() == 0

"""Encoding, archives, licences, models, fingerprints and mixing on small made-up rows."""

import hashlib
import io
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paylake.llm import bpe, langid, licenses, minhash, mixing, quality, warc
from paylake.llm.queries import tokenizer_path


def test_tokens_equal_those_of_the_library(odd_docs):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aeintrsth  '.,é1\n") for _ in range(300)) for _ in range(150)]
    texts += ["".join(map(chr, range(1, 700))), "a" * 999, "ab" * 300, "<|endoftext|>x<|endoftext|>", ""]
    vocabulary, library = bpe.load_byte_bpe(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    ids = vocabulary.encode_with_specials(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [vocabulary.decode(i) for i in ids] == texts
    for row in odd_docs.select("text", bpe.encode_and_decode("text", vocabulary).alias("f")).collect():
        assert row.f.decoded == (row.text or "")


def test_archives_keep_pages_and_mark_revisits(spark):
    pages = spark.createDataFrame([(1, "http://a/ b\n", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9),
                                   (None, "u", "same")], "page_id bigint, url string, html string")
    found = {r.page_id: r for r in warc.round_trip(pages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert found[5].payload.decode() == "é" * 9 and found[5].payload_bytes == 18
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    record = warc.build_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(record + record[:-9])))
    with pytest.raises(ValueError, match="digest"):  # made up: one byte of the payload is changed
        warc.parse_record(b"WARC/1.1\r\nWARC-Record-ID: x\r\nWARC-Block-Digest: sha1:A\r\nContent-Length: 1\r\n\r\nZ\r\n\r\n")


def test_licence_phrases_and_notices(spark, odd_docs):
    texts = {1: "Released under the MIT-License.\nmit LICENSE, mit license", 2: "Licensed under CC BY-NC 4.0.", 3: "mit licensed", 4: None,
             5: "x\nwords before: Licensed under the Apache License, Version 2.0, and after", 6: "Licensed under CC BY-SA 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(docs).collect()}
    assert found[1] == (9, 3, 3, 7, "mit", "mit,mit-notice", 1.0)
    assert found[2] == (7, 0, None, None, "", "cc-by-nc-4.0", 1.0)
    assert found[3] == (2, 0, None, None, "", "", 0.0) and found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][1:6] == (1, 6, 6, "apache", "apache,apache-2.0") and found[6][4] == ""
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_wrapped_licence_notices(spark):
    # Made-up files with the usual headers, wrapped at different widths and behind other words.
    bsd = "Redistribution and use in source and binary forms, with or without\n modification, are permitted provided that"
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    texts = [f"{'word ' * k}\n{notice}\n{'more ' * 40}" for notice in (bsd, mpl, bsd.replace(" ", "\n")) for k in range(0, 40, 3)]
    apart = "Redistribution and use in source and binary forms,\n" + "word\n" * 9 + "with or without modification, are permitted"
    docs = spark.createDataFrame(list(enumerate([*texts, apart])), "doc_id bigint, text string")
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [("bsd", 1.0)] * 14 + [("mpl-2.0", 1.0)] * 14 + [("bsd", 1.0)] * 14
    assert found[len(texts)] == ("", 0.0)


def plain_code_length(text, learned):
    """Bits for the text by the rules of partial matching, byte by byte from the learned texts alone."""
    after = {}
    for data in (langid.START + t.encode() for t in learned):
        for i in range(langid.ORDER, len(data)):
            for length in range(langid.ORDER + 1):
                after.setdefault(data[i - length:i], Counter())[data[i]] += 1
    bits, data = 0.0, langid.START + text.encode()
    for i in range(langid.ORDER, len(data)):
        for length in range(langid.ORDER, -1, -1):
            seen = after.get(data[i - length:i], Counter())
            if sum(seen.values()) < langid.LEAST_SEEN and length:
                continue
            every = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits += math.log2(every / seen[data[i]])
                break
            bits += math.log2(every / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_reading(spark, monkeypatch):
    # Made-up sentences; the two Slavic ones differ in letters whose first bytes are equal.
    learned = {"cs": ["ťuká ťuká na dveře " * 4, "dveře"], "pl": ["mąż bądzie w domu " * 5]}
    rows = [(i, text, lang) for i, (lang, texts) in enumerate(learned.items()) for text in texts]
    models = langid.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = ["", "mąż ťuká", "x", "\U0001f600 dveře " * 50, "na domu"]
    plain = [[plain_code_length(text, learned[lang]) for lang in models.languages] for text in asked]
    assert models.languages == ["cs", "pl"] and np.allclose(models.code_lengths(asked), plain, rtol=1e-5)
    monkeypatch.setattr(langid, "BYTES_AT_ONCE", 7)  # long texts are read in parts
    assert np.allclose(models.code_lengths(asked), plain, rtol=1e-5)


def test_language_of_odd_documents(spark, odd_docs):
    # Made-up sentences, a few for each language.
    rows = [(i, t * 5, lang) for i, (t, lang) in enumerate([("the cat and the dog ", "en"), ("der hund und die katze ", "de")] * 5)]
    models = langid.fit_languages(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    ask = spark.createDataFrame([("the dog",), ("die katze",), (None,), ("12 !",)], "text string")
    assert [r.f.lang_pred for r in ask.select(langid.predict_language("text", models).alias("f")).collect()] == ["en", "de", "und", "und"]
    nothing = langid.fit_languages(odd_docs.limit(0))
    assert {r.f.lang_pred for r in odd_docs.select(langid.predict_language("text", nothing).alias("f")).collect()} == {"und"}


def test_pairwise_part_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    machine, x = quality.FactorisationMachine(0.5, rng.normal(size=6), rng.normal(size=(6, 3))), rng.normal(size=(4, 6))
    pairs = [sum(machine.factors[i] @ machine.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(machine.margins(x), 0.5 + x @ machine.weights + pairs)


def test_models_predict_held_out_documents(spark, data_root):
    from paylake.llm import queries
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = queries.document_language(spark, folder).where("held_out").join(docs, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_fingerprints_estimate_likeness(spark, odd_docs):
    rng = random.Random(8)
    words = [str(rng.random()) for _ in range(1200)]
    rows = [(" ".join(words[:600]), " ".join(words[k:600 + k])) for k in (0, 150, 300, 600)] + [("", None), ("", "a"), ("a b", "a b")]
    table = minhash.add_fingerprint(minhash.add_fingerprint(spark.createDataFrame(rows, "a string, b string").coalesce(1), "a", "f"), "b", "g")
    found = [r[0] for r in table.select(minhash.likeness("f", "g")).collect()]
    shared = [{tuple(t.split()[i:i + 5]) for i in range(596)} for row in rows[:4] for t in row]
    expected = [len(a & b) / len(a | b) for a, b in zip(shared[::2], shared[1::2])]
    assert np.allclose(found[:4], expected, atol=0.15) and found[0] == 1
    assert found[4] == 1 and found[5] < 0.3 and found[6] == 1
    assert minhash.add_fingerprint(odd_docs).where("length(fingerprint) = 128").count() == odd_docs.count()


def test_targets_and_flow():
    assert mixing.share_out({"a": 10, "b": 100, None: 90}, {"a": 3, "b": 1, None: 2}, 1.5, 2) == pytest.approx(
        {"a": 20, "b": 100, None: 180})
    # Both sources want 10 words; the shared documents serve b, so that nothing is taken twice.
    patterns = {'["a"]': 10, '["a","b"]': 10}
    assert mixing.route(patterns, {"a": 10, "b": 10}, 2) == patterns
    assert mixing.route(patterns, {"a": 25, "b": 10}, 2) in ({'["a"]': 20, '["a","b"]': 15}, {'["a"]': 15, '["a","b"]': 20})


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 30), f"s{i % 3}") for i in range(900)], "doc_id bigint, text string, source string")
    taken = mixing.take_mix(docs, [3, 1, 2])
    words = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    mixed = mixing.mix(docs.withColumn("sources", F.array("source")), [3, 1, 2])
    for row in mixed.select("pattern", "target").distinct().collect():
        assert abs(words[json.loads(row.pattern)[0]] - row.target) <= 15
    assert taken.columns == docs.columns and sorted(taken.collect()) == sorted(mixing.take_mix(docs, [3, 1, 2]).collect())
    assert mixing.take_mix(odd_docs, [3, 1, 2]).columns == odd_docs.columns
    assert mixing.take_mix(docs.limit(0), [1]).count() == 0


def test_mix_passes_over_documents_that_do_not_fit(spark):
    rng = random.Random(3)
    # In every source one made-up document holds a third of all words.
    docs = [(i, "w " * (9000 if i < 3 else rng.randrange(20, 100)), f"s{i % 3}") for i in range(900)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(5)
    for seed in range(3):
        mixed = mixing.mix(docs.withColumn("sources", F.array("source")), [3, 1, 2], seed=seed)
        for row in mixed.groupBy("pattern").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
            assert abs(row.taken - row.target) <= 0.01 * row.target
        assert mixed.where("taken > 2 * size").count() == 0


def test_repeated_rows_are_taken_each_on_its_own(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 40, "doc_id bigint, text string, source string")
    assert mixing.take_mix(docs, [1], share=1.5).count() == 60


def test_stages_keep_clashing_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = ["id", "chosen_print", "kept", "spans", "n_removed", "n_bytes", "n_spans", "i", "c", "s", "component", "component_id", "fingerprint",
             "row", "document", "size", "pattern", "target", "taken", "hash", "turn", "score", "label", "ids", "found", "sources"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in names if name not in docs.columns))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        changed = [F.col(n) != F.concat(F.lit(f"{n} "), F.col("doc_id")) for n in names if n not in ("component",)]
        assert found.where(F.greatest(*(c.cast("int") for c in changed)) > 0).count() == 0, name
    tokens = corpus_pipeline.encode_texts(spark, docs.drop("ids"), folder)
    assert tokens.where("n_tokens != size(ids)").count() == 0


def test_pipeline_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(30), folder).columns == docs.columns
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("n_tokens != size(ids)").count() == 0 and tokens.count() > 500

"""Payloads that are not one JSON object, and numbers where text belongs. All texts are made up for the test."""

import json

from pyspark.sql import functions as F

from paylake.functions.wire import decode_wire
from paylake.operators import ingest
from paylake.schemas import PAYMENT_WIRE

WHOLE = '{"channel":"a","amount_thb":1.5}'


def test_only_whole_objects_decode(spark):
    good = [WHOLE, f"  {WHOLE}\n", '{"channel":"a","amount_thb":1.5,"x":[1,{"y":2}]}']
    bad = [WHOLE + WHOLE, WHOLE + " junk}", f"{WHOLE},{WHOLE}", "{'channel':'a','amount_thb':1.5}", f"[{WHOLE}]", "{", "", None,
           WHOLE + "]", WHOLE + ',{"_end_of_payload":true}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "n int, text string")
    found = {r.n: (r.channel, r.amount_thb) for r in decode_wire(rows, "text", PAYMENT_WIRE, ["n"]).collect()}
    assert all(found[i] == ("a", 1.5) for i in range(len(good)))
    assert all(found[i] == (None, None) for i in range(len(good), len(good + bad)))


def test_numbers_in_text_fields_keep_their_spelling(spark):
    spelled = ["12.50", "1e2", "1E+400", "-0", "-0.0", "0", "7", "0.1000", "12345678901234567890.12345678901", "NaN", "true"]
    payloads = {f'{{"memo":"\\"channel\\": 9.90, [{{","x":[{{"channel":8.80}}], "channel" : {v} ,"amount_thb":12.50}}': v for v in spelled}
    payloads |= {'{"x":{"channel":1.50},"channel":"2.5"}': "2.5", '{"channel":1.50,"channel":"2.5"}': "2.5", '{"channel":"0"}': "0",
                 '{"anomaly_type":"channel","channel":3.0}': "3.0", '{"memo":3.10,"channel":null}': None}
    rows = spark.createDataFrame(list(payloads.items()), "text string, expected string")
    found = decode_wire(rows, "text", PAYMENT_WIRE, ["expected"]).collect()
    assert [r.channel for r in found] == [r.expected for r in found]
    assert {r.amount_thb for r in found} == {12.5, None}


def test_rejects_that_are_no_whole_object_leave_a_digest_only(spark):
    payloads = ['{"transaction_id":"a"} junk', '{"transaction_id":"a"}', "{}", "[1]", '{"unknown":1}']
    feed = spark.createDataFrame([(p.encode(), "instant_payments", 0, i) for i, p in enumerate(payloads)],
                                 "value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.now())
    rows = ingest.quarantine_payments(ingest.stage_payments(feed), "run", F.now()).orderBy("source_offset").collect()
    keys = [set(json.loads(r.original_record)) for r in rows]
    fields = {f.name for f in PAYMENT_WIRE.fields}
    assert keys == [{"raw_sha256", "raw_length"}, fields, fields, {"raw_sha256", "raw_length"}, fields]

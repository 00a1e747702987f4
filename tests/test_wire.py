"""Decoding and validation against a plain-Python decoder, plus edge cases."""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylake.functions.timeparse import parse_instant, parse_iso_date
from paylake.operators import ingest
from paylake.plans import payments
from tests import wire_bruteforce as W

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _feed(spark, payloads, topic="instant_payments"):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(None, None if p is None else p.encode(), topic, 0, i, ts, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, ENVELOPE)


GOOD = {"transaction_id": "t1", "sender_national_id": "1234567890123", "sender_account": "TH1234567890",
        "receiver_account": "TH0987654321", "amount_thb": 500.0, "merchant_category": "retail",
        "channel": "web", "event_timestamp": "2026-03-31T01:00:00+07:00", "is_anomaly": False, "anomaly_type": None}


def _with(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is _ABSENT:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_ABSENT = object()


def test_payment_rule_order_and_edge_cases(spark):
    payloads = [
        _with(),
        _with(transaction_id=None, amount_thb=-5),
        "{bad", "", None, "<html>", _with() + " junk",
        _with(amount_thb="12.5"),
        _with(amount_thb=0),
        _with(amount_thb=0.5),
        _with(transaction_id=""),
        _with(event_timestamp="yesterday"),
        _with(is_anomaly="true"),
        _with(merchant_category=_ABSENT),
        _with(sender_national_id=1234567890123),
        _with().replace("500.0", "NaN"),
        _with().replace("500.0", "-Infinity"),
        _with().replace("500.0", '"NaN"'),
    ]
    got = [r["rejection_reason"] for r in ingest.validate_payments(_feed(spark, payloads)).orderBy("offset").collect()]
    assert got == [
        None, "missing transaction_id",
        "missing transaction_id", "missing transaction_id", "missing transaction_id", "missing transaction_id",
        "missing transaction_id",
        "missing amount_thb", "amount_thb must be positive", None, None,
        "invalid event_timestamp", "missing is_anomaly", "missing merchant_category", None,
        "amount_thb must be finite", "amount_thb must be positive", "missing amount_thb",
    ]


def test_payments_are_judged_by_compiled_code(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes on every row instead of compiling them."""
    ingest.stage_payments(_feed(spark, [_with()])).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_price_rules(spark):
    good = {"ticker": "ABC.XB", "trade_date": "2026-03-02", "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5,
            "volume": 10, "ingested_at": "2026-03-02T11:00:00+00:00", "is_correction": False,
            "correction_for_date": None}

    def w(**c):
        body = dict(good)
        body.update(c)
        return json.dumps(body)

    payloads = [w(), w(is_correction=None), w(volume=1.5), w(volume="10"), w(trade_date="2026-02-30"),
                w(trade_date="2026-3-02"), w(ingested_at=None), w(ingested_at="noon"),
                w().replace('"close": 1.5', '"close": NaN'), w(volume=-4, high=0.1, low=9.0), "{trunc"]
    got = [r["rejection_reason"] for r in
           ingest.validate_prices(_feed(spark, payloads, "equity_prices")).orderBy("offset").collect()]
    assert got == [None, "missing is_correction", "missing volume", "missing volume", "invalid trade_date",
                   "invalid trade_date", "invalid ingested_at", "invalid ingested_at", "price must be finite",
                   None, "missing ticker"]


INSTANTS = ['2026-03-31T10:00:00.123456+00:00', '2026-03-31T01:00:00+07:00', '2026-03-31 10:00',
            '2026-03-31T10:00Z', '2026-03-31', '2026-02-30T10:00:00Z', '2026-03-31T24:00:00Z',
            '2026-03-31T10:00:60Z', '2026-03-31T10:00:00.1234567891Z', '2026-3-31T10:00:00Z',
            '2026-03-31T10:00:00+0700', '2026-03-31T10:00:00 UTC', 'garbage', '2026-03-31T10:00:00.Z',
            '2026-03-31T10:00:00+07:00Z', '2026-03-31T10:00:00.5-03:30', '2024-02-29T23:59:59.999999Z',
            '2026-03-31T23:60Z', None, '', '2026-03-31T10:00:00+19:00', '2026-02-30 10:00:00.5+07:00',
            '2026-03-31 10:00:00.999999999-11:00', ' 2026-03-31T10:00:00Z', '2026-03-31T10:00:00Z ']


def test_parse_instant_matches_bruteforce(spark):
    df = spark.createDataFrame([(v,) for v in INSTANTS], "v string").select("v", parse_instant(F.col("v")).alias("p"))
    for r in df.collect():
        got = r.p.replace(tzinfo=dt.timezone.utc) if r.p else None
        assert got == W.parse_instant(r.v), r.v


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        df = spark.createDataFrame([("2026-03-31T01:00:00",)], "v string")
        micros = df.select(F.unix_micros(parse_instant(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 3, 31, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_parse_iso_date(spark):
    vals = ["2026-03-02", "2026-02-30", "2026-3-02", "2026-03-02T00:00", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(parse_iso_date(F.col("v"))).collect()]
    assert got == [dt.date(2026, 3, 2), None, None, None, None]


def test_bronze_rows_mask_and_type(spark):
    feed = _feed(spark, [_with(), _with(sender_account="12", receiver_account="")])
    staged = ingest.stage_payments(feed)
    out = ingest.bronze_payment_rows(staged, "run-x", parse_instant(F.lit("2026-05-01T00:00:00Z"))).orderBy(
        "source_offset").collect()
    first = out[0]
    assert first.event_date == dt.date(2026, 3, 30)
    assert first.sender_account_masked == "****7890"
    assert first.is_pii_masked and first.pipeline_run_id == "run-x"
    assert "1234567890123" not in repr(first)
    assert out[1].sender_account_masked == "****12" and out[1].receiver_account_masked == "****"


def test_quarantine_never_holds_raw_pii(spark):
    payloads = [_with(transaction_id=None), "{\"sender_national_id\": \"1234567890123\", broken", None]
    staged = ingest.stage_payments(_feed(spark, payloads))
    q = ingest.quarantine_payments(staged, "r", F.current_timestamp()).collect()
    assert len(q) == 3
    for row in q:
        assert "1234567890123" not in (row.original_record or "")
        assert "TH1234567890" not in (row.original_record or "")
    decoded = json.loads(q[0].original_record)
    assert decoded["sender_account"] == "****7890" and decoded["transaction_id"] is None


def test_encoded_bars_decode_back_in_any_session_zone(spark, sf001):
    from paylake.sources.tables import read_table
    bars = read_table(spark, sf001, "bronze_prices")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        encoded = ingest.encode_price_messages(bars)
        log = encoded.select("key", "value", "topic", F.lit(0).alias("partition"),
                             F.monotonically_increasing_id().alias("offset"),
                             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        staged = ingest.stage_prices(log)
        assert staged.where("rejection_reason is not null").count() == 0
        back = ingest.bronze_price_rows(staged, lineage=False)
        assert back.exceptAll(bars).count() == 0 and bars.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_salt_is_redacted_from_plans(spark, sf001):
    plan = payments.mask_pii(spark, sf001)._jdf.queryExecution().toString()
    assert "lake-salt-5d81c2" not in plan


def test_quarantine_audit_counts_raw_data(spark):
    from paylake.operators import monitor
    # Made-up records for the test: one redacted, one holding a raw id and account.
    rows = [('{"sender_national_id":"' + "a" * 64 + '","sender_account":"****7890"}', "missing x", "t"),
            ('{"sender_national_id":"1234567890123","sender_account":"TH1234567890"}', "missing x", "t")]
    audit = monitor.quarantine_pii_audit(spark.createDataFrame(
        rows, "original_record string, rejection_reason string, source_topic string")).first()
    assert (audit.rejected, audit.with_raw_national_id, audit.with_raw_account) == (2, 1, 1)


def test_stored_quarantine_holds_no_raw_data(spark, odd):
    audit = payments.quarantine_pii_audit(spark, odd).collect()
    assert audit and all(r.with_raw_national_id == 0 and r.with_raw_account == 0 for r in audit)

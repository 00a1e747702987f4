"""Lake jobs and streams: effects on tables, idempotence, restart and replay."""

import glob
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paylake.functions.timeparse import fixed_instant
from paylake.operators import  prices
from paylake.plans import jobs
from paylake.schemas import BRONZE_PAYMENTS, BRONZE_PRICES, PAYMENT_COLUMNS, PRICE_COLUMNS, as_nullable
from paylake.sources.lake import Lake
from paylake.sources.tables import read_table

ENVELOPE = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
            "timestampType int")
T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
AVAILABLE_NOW = {"availableNow": True}


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=spark.conf.get("spark.checkpoint.dir")))


def _payment(i, sender="5495696174899", at=None, tid=None, amount=100.0):
    at = at or T0 + dt.timedelta(minutes=i)
    return json.dumps({"transaction_id": tid or f"t{i}", "sender_national_id": sender,
                       "sender_account": "TH1234567890", "receiver_account": f"TH00000000{i % 10}0",
                       "amount_thb": amount, "merchant_category": "retail", "channel": "web",
                       "event_timestamp": at.isoformat(), "is_anomaly": False, "anomaly_type": None})


def _log(spark, payloads, topic="instant_payments", start=0):
    rows = [(None, p.encode() if p is not None else None, topic, i % 2, start + i,
             T0 + dt.timedelta(minutes=i + 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


def _write_batches(spark, folder, frames):
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(os.path.join(folder, f"b{i:04d}"))
    return os.path.join(folder, "b*", "*.parquet")


def test_create_tables_is_idempotent(lake):
    first = jobs.create_bronze_tables(lake).collect()
    lake.append(lake.spark.createDataFrame([], as_nullable(BRONZE_PAYMENTS)), jobs.PAYMENTS, "event_date")
    second = jobs.create_bronze_tables(lake).collect()
    assert first == second
    by_table = {}
    for r in first:
        by_table.setdefault(r.table_name, []).append(r)
    assert [r.column_name for r in by_table["payments"]] == PAYMENT_COLUMNS
    assert [r.nullable for r in by_table["prices"]] == [False] * 9 + [True]
    assert [r.column_name for r in by_table["quarantine"] if r.nullable] == ["source_partition", "source_offset"]


def test_batch_ingest_splits_and_appends(spark, lake):
    payloads = [_payment(i) for i in range(6)] + ["{bad", _payment(9, tid="")]
    feed = _log(spark, payloads)
    counts = jobs.ingest_payments(lake, feed, "run-1", fixed_instant("2026-05-01T00:00:00Z"))
    assert counts == {"bronze": 7, "quarantine": 1}
    stored = jobs.read_payments(lake)
    assert stored.count() == 7
    assert stored.where(F.col("sender_national_id_hash") == "5495696174899").count() == 0
    assert jobs.read_quarantine(lake).count() == 1


def _price(ticker, day, close, ingested, correction=False):
    return json.dumps({"ticker": ticker, "trade_date": day, "open": close, "high": close, "low": close,
                       "close": close, "volume": 5, "ingested_at": ingested, "is_correction": correction,
                       "correction_for_date": day if correction else None})


def test_erasure_rewrites_only_touched_dates(spark, lake):
    jobs.create_bronze_tables(lake)
    feed = _log(spark, [_payment(0, sender="5495696174899", at=T0),
                        _payment(1, sender="5495696174899", at=T0 + dt.timedelta(days=1)),
                        _payment(2, sender="1111111111111", at=T0 + dt.timedelta(days=1)),
                        _payment(3, sender="2222222222222", at=T0 + dt.timedelta(days=2)),
                        json.dumps({"sender_national_id": "5495696174899"})])
    jobs.ingest_payments(lake, feed, "r", fixed_instant("2026-05-01T00:00:00Z"))
    untouched_before = sorted(os.listdir(lake.location("payments/event_date=2026-03-04")))
    requests = spark.createDataFrame([(1, "5-4956-96174-89-9", T0, None), (2, "bogus", T0, None)],
                                     "request_id bigint, national_id string, requested_at timestamp, reason string")
    report = {r.table_name: r.rows_removed for r in jobs.erase_subjects(lake, requests).collect()}
    assert report == {"payments": 2, "quarantine": 1}
    left = jobs.read_payments(lake)
    assert sorted(r.transaction_id for r in left.collect()) == ["t2", "t3"]
    assert sorted(os.listdir(lake.location("payments/event_date=2026-03-04"))) == untouched_before
    assert left.where("event_date = '2026-03-02'").count() == 0
    again = {r.table_name: r.rows_removed for r in jobs.erase_subjects(lake, requests).collect()}
    assert again == {"payments": 0, "quarantine": 0}


def test_compaction_keeps_rows_and_is_stable(spark, lake, sf001):
    from paylake.sources.tables import read_table
    jobs.create_bronze_tables(lake)
    rows = read_table(spark, sf001, "bronze_payments").select(*PAYMENT_COLUMNS)
    # Many small files per date, as short micro-batches leave them.
    rows.repartition(16, "source_offset").write.mode("append").partitionBy("event_date") \
        .parquet(lake.location(jobs.PAYMENTS))
    lake.refresh(jobs.PAYMENTS)
    before = sorted((tuple(r) for r in jobs.read_payments(lake).collect()), key=repr)
    plan = {r.event_date: r for r in jobs.compact_payments(lake).collect()}
    assert any(r.rewrite for r in plan.values())
    after = sorted((tuple(r) for r in jobs.read_payments(lake).collect()), key=repr)
    assert after == before
    stats = {r.event_date: r.files for r in lake.file_stats(jobs.PAYMENTS, "event_date").collect()}
    assert all(n == 1 for n in stats.values())
    assert not any(r.rewrite for r in jobs.compact_payments(lake).collect())


def test_compaction_settles_with_several_files_per_date(spark, lake, sf001):
    from paylake.sources.tables import read_table
    jobs.create_bronze_tables(lake)
    assert lake.compact(jobs.PAYMENTS, BRONZE_PAYMENTS, "event_date").count() == 0
    rows = read_table(spark, sf001, "bronze_payments").select(*PAYMENT_COLUMNS).where("event_date is not null")
    dates = [r[0] for r in rows.groupBy("event_date").count().orderBy(F.desc("count")).limit(2).collect()]
    rows.where(F.col("event_date").isin(dates)).repartition(24).write.mode("append").partitionBy("event_date") \
        .parquet(lake.location(jobs.PAYMENTS))
    lake.refresh(jobs.PAYMENTS)
    target = lake.file_stats(jobs.PAYMENTS, "event_date").agg(F.max("bytes")).first()[0] // 4
    plan = lake.compact(jobs.PAYMENTS, BRONZE_PAYMENTS, "event_date", target).collect()
    assert all(r.rewrite for r in plan) and max(r.target_files for r in plan) > 1
    assert not any(r.rewrite for r in lake.compact(jobs.PAYMENTS, BRONZE_PAYMENTS, "event_date", target).collect())


def test_compaction_packs_a_few_halves_once(spark, lake):
    # Three files of about half the target each fit into two.
    day = dt.date(2026, 3, 2)
    rows = spark.range(30000).select(F.lit(day).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(3).write.partitionBy("day").parquet(lake.location("halves"))
    schema = lake.read("halves").schema
    target = int(lake.file_stats("halves", "day").first()["bytes"] / 3 * 2 * 0.99)
    assert [(r.files, r.target_files, r.rewrite) for r in lake.compact("halves", schema, "day", target).collect()] == [(3, 2, True)]
    assert lake.read("halves").exceptAll(rows.select("text", "day")).count() == 0 and lake.read("halves").count() == 30000
    assert not any(r.rewrite for r in lake.compact("halves", schema, "day", target).collect())


def test_upsert_replaces_key_everywhere(spark, lake):
    jobs.create_bronze_tables(lake)
    d = dt.date(2026, 3, 2)
    lake.append(spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1, T0, False, None)] * 2,
                                      as_nullable(BRONZE_PRICES)), jobs.PRICES, "trade_date")
    winners = spark.createDataFrame([("A", d, 2.0, 2.0, 2.0, 2.0, 1, T0, True, d)], as_nullable(BRONZE_PRICES))
    jobs.upsert_bars(lake, winners)
    jobs.upsert_bars(lake, winners)
    assert [(r.ticker, r.close) for r in jobs.read_prices(lake).collect()] == [("A", 2.0)]
    assert prices.replace_keys(jobs.read_prices(lake), winners).count() == 1


def test_tables_scan_by_name(spark, lake):
    from paylake.schemas import BRONZE_TABLES
    feed = _log(spark, [_payment(i) for i in range(3)])
    jobs.ingest_payments(lake, feed, "r", fixed_instant("2026-05-01T00:00:00Z"))
    database = "lake_" + os.path.basename(lake.root).replace("-", "_")
    names = lake.register(database, BRONZE_TABLES)
    assert spark.table(f"{database}.payments").count() == 3
    lake.register(database, BRONZE_TABLES)
    assert spark.table(f"{database}.quarantine").count() == 0
    assert names[0] == f"{database}.payments"


def test_models_are_packed_and_written_as_they_lie(spark, lake):
    lake.replace(spark.range(100).repartition(3), "numbers", cluster=False)
    files = glob.glob(lake.location("numbers").removeprefix("file:") + "/*.parquet")
    assert len(files) == 3 and all(".zstd." in f for f in files)
    assert lake.read("numbers").count() == 100

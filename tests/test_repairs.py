"""Replay, salt rotation, repair, reconciliation, erasure reports and risk scores keep their laws."""

import datetime as dt
import json
import tempfile
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paylake.functions.masking import LAKE_SALT
from paylake.operators import customers, monitor, privacy, risk
from paylake.plans import jobs, repairs
from paylake.schemas import BRONZE_PAYMENTS, PAYMENT_COLUMNS, QUARANTINE, as_nullable
from paylake.sources.lake import Lake
from paylake.sources.tables import read_table

DAY = dt.datetime(2026, 3, 2, 20, tzinfo=dt.timezone.utc)
REJECT = ("original_record string, rejection_reason string, rejected_at timestamp, pipeline_run_id string, source_topic string, "
          "source_partition int, source_offset bigint")


@pytest.fixture()
def lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="repairs-", dir=spark.conf.get("spark.checkpoint.dir")))


def hashed(national_id, salt=LAKE_SALT):
    return sha256((salt + national_id).encode()).hexdigest()


def payment(tid, sender, offset, **changes):
    row = dict(zip(PAYMENT_COLUMNS, (tid, hashed(sender), "****1111", "****2222", 10.0, "food", "web", DAY, False, None, DAY, "run",
                                     True, DAY.date(), 0, offset)))
    return tuple((row | changes).values())


def store(lake, rows):
    jobs.create_bronze_tables(lake)
    lake.append(lake.spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)), jobs.PAYMENTS, "event_date")


def stored(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def record(**changes):
    """A made-up rejected payment as quarantine keeps it."""
    return json.dumps({"transaction_id": "t", "sender_national_id": hashed("1111111111111"), "sender_account": "****1234",
                       "receiver_account": "****9876", "amount_thb": 5, "merchant_category": None, "channel": "web",
                       "event_timestamp": DAY.isoformat(), "is_anomaly": False, "anomaly_type": None} | changes)


def test_replay_lands_each_passing_position_once(spark, lake):
    store(lake, [payment("old", "1111111111111", 5)])
    before = stored(jobs.read_payments(lake))
    later = DAY + dt.timedelta(minutes=5)
    rejects = [(record(), "missing merchant_category", DAY, 1), (record(transaction_id="b"), "missing merchant_category", later, 1),
               (record(), "some other reason", DAY, 2), (record(amount_thb=0), "missing merchant_category", DAY, 3),
               (record(), "missing merchant_category", DAY, 5), ('{"raw_sha256":"x","raw_length":3}', "missing transaction_id", DAY, 6),
               (record(), "missing merchant_category", DAY, None)]
    rejects = spark.createDataFrame([(r, why, at, "run", "instant_payments", 0, o) for r, why, at, o in rejects], REJECT)

    def replay():
        return repairs.replay_quarantine(lake, rejects, ("missing merchant_category",), "again", F.lit(later))
    assert replay() == 2
    new = jobs.read_payments(lake).where("pipeline_run_id = 'again'").orderBy("source_offset").collect()
    assert [(r.transaction_id, r.source_offset, r.merchant_category) for r in new] == [("b", 1, None), ("t", 2, None)]
    assert {(r.sender_national_id_hash, r.sender_account_masked) for r in new} == {(hashed("1111111111111"), "****1234")}
    assert stored(jobs.read_payments(lake).where("pipeline_run_id = 'run'")) == before
    assert replay() == 0 and jobs.read_payments(lake).count() == 3


def test_rotated_salt_keeps_people_apart_and_together(spark, lake):
    known, unknown = "1111111111111", "2222222222222"
    store(lake, [payment("a", known, 1), payment("b", known, 2, event_date=dt.date(2026, 3, 1)), payment("c", unknown, 3),
                 payment("d", known, 4, sender_national_id_hash=known, is_pii_masked=False)])
    rejects = [(record(), 1), (record(sender_national_id=hashed(unknown)), 2), ('{"raw_length":1}', 3)]
    lake.append(spark.createDataFrame([(r, "why", DAY, "run", "instant_payments", 0, o) for r, o in rejects], REJECT), jobs.QUARANTINE_TABLE)
    feed = spark.createDataFrame([(json.dumps({"sender_national_id": i}).encode(), 0, n) for n, i in enumerate([known, known, None])],
                                 "value binary, partition int, offset bigint")
    found = {r.transaction_id: r for r in repairs.rotate_salt(lake, feed, LAKE_SALT, "new salt").collect()}
    assert {k: (r.sender_national_id_hash, r.is_rekeyed) for k, r in found.items()} == {
        "a": (hashed(known, "new salt"), True), "b": (hashed(known, "new salt"), True), "c": (hashed(unknown), False), "d": (known, False)}
    records = [r.original_record for r in lake.read(jobs.QUARANTINE_TABLE, QUARANTINE).orderBy("source_offset").collect()]
    assert records == [record(sender_national_id=hashed(known, "new salt")), rejects[1][0], rejects[2][0]]
    before = stored(jobs.read_payments(lake))
    repairs.rotate_salt(lake, feed, LAKE_SALT, "new salt")
    assert stored(jobs.read_payments(lake)) == before


def test_repair_masks_moves_and_drops_copies(spark, lake):
    next_day, later = dt.date(2026, 3, 3), DAY + dt.timedelta(hours=1)
    raw = {"sender_national_id_hash": "1111111111111", "sender_account_masked": "TH0000001111", "receiver_account_masked": "TH0000002222"}
    good = payment("ok", "3333333333333", 9, event_timestamp=DAY - dt.timedelta(days=5), event_date=dt.date(2026, 2, 25))
    store(lake, [payment("a", "1111111111111", 1, event_date=next_day), payment("a", "1111111111111", 1, ingestion_timestamp=later, pipeline_run_id="r2"),
                 payment("b", "1111111111111", 2, is_pii_masked=False, **raw), payment("a", "1111111111111", 3), good,
                 payment(None, "1111111111111", None), payment(None, "1111111111111", None)])
    assert repairs.repair_payments(lake) == 2
    expected = [payment("a", "1111111111111", 1), payment("b", "1111111111111", 2), payment("a", "1111111111111", 3), good,
                payment(None, "1111111111111", None), payment(None, "1111111111111", None)]
    assert stored(jobs.read_payments(lake)) == stored(spark.createDataFrame(expected, as_nullable(BRONZE_PAYMENTS)))
    assert repairs.repair_payments(lake) == 0
    assert monitor.event_date_mismatches(jobs.read_payments(lake)).count() == 0


def test_reconciliation_shows_losses_and_doubles(spark):
    def positions(rows, names):
        return spark.createDataFrame(rows, f"{names[0]} int, {names[1]} bigint")
    feed = positions([(0, o) for o in (10, 11, 13, 14, 15)] + [(1, 7)], ("partition", "offset"))
    bronze = positions([(0, 10), (0, 11), (0, 11), (0, 13), (0, 99)], repairs.POSITION)
    quarantine = positions([(0, 13), (1, 7)], repairs.POSITION)
    found = {r.partition: tuple(r)[1:] for r in monitor.reconcile_topic(feed, bronze, quarantine).collect()}
    assert found == {0: (5, 10, 15, 1, 3, 1, 2, 2), 1: (1, 7, 7, 0, 0, 1, 0, 0)}


def test_erasure_report_adds_up(spark, lake):
    person, other = "1111111111111", "4444444444444"
    store(lake, [payment("a", person, 1), payment("b", person, 2, sender_national_id_hash=person), payment("c", "3333333333333", 3)])
    rejects = [record(), record(), record(sender_national_id=person), record(sender_national_id=None), "junk"]
    rejects = spark.createDataFrame([(r, "why", DAY, "run", "instant_payments", 0, i) for i, r in enumerate(rejects)], REJECT)
    asked = [(1, "1-1111-11111-11-1", DAY), (2, f" {person} ", DAY), (3, person, DAY - dt.timedelta(1)), (4, "12", DAY), (5, None, DAY), (6, other, DAY)]
    requests = spark.createDataFrame(asked, "request_id bigint, national_id string, requested_at timestamp")
    report = privacy.erasure_report(requests, jobs.read_payments(lake), rejects)
    assert {r.request_id: (r.status, r.bronze_rows, r.quarantine_rows) for r in report.collect()} == {
        1: ("repeated", 0, 0), 2: ("repeated", 0, 0), 3: ("erased", 2, 3), 4: ("invalid_id", 0, 0), 5: ("invalid_id", 0, 0), 6: ("not_found", 0, 0)}
    total = report.agg(F.sum("bronze_rows")).first()[0]
    assert jobs.erase_subjects(lake, requests).where("table_name = 'payments'").first().rows_removed == total


def test_bronze_tables_take_over_stored_rows_once(spark, lake, sf001):
    given = {jobs.PAYMENTS: read_table(spark, sf001, "bronze_payments"), jobs.PRICES: read_table(spark, sf001, "bronze_prices")}
    first = jobs.adopt_bronze_tables(lake, given).collect()
    assert first == jobs.adopt_bronze_tables(lake, given).collect()
    assert jobs.read_payments(lake).count() == given[jobs.PAYMENTS].count()
    assert jobs.read_prices(lake).exceptAll(given[jobs.PRICES]).count() == 0
    with pytest.raises(ValueError, match="amount_thb"):
        jobs.adopt_bronze_tables(lake, {jobs.PAYMENTS: given[jobs.PAYMENTS].withColumn("amount_thb", F.lit("1"))})


def test_risk_scores_rank_well_and_ignore_later_labels(spark, sf001):
    silver = customers.silver_payments(read_table(spark, sf001, "bronze_payments"), risk.RISK_COLUMNS).persist()
    split = F.lit("2026-02-12 00:00:00").cast("timestamp")

    def scores(rows):
        return {r.transaction_id: r for r in risk.risk_scores(risk.risk_features(rows), split).collect()}
    found = scores(silver)
    assert len(found) == silver.where(F.col("event_timestamp") >= split).count()
    assert all(0 <= r.risk_score <= 1 for r in found.values())
    labelled = [r.risk_score for r in found.values() if r.is_anomaly]
    others = [r.risk_score for r in found.values() if not r.is_anomaly]
    wins = sum((a > b) + (a == b) / 2 for a in labelled for b in others)
    assert len(labelled) > 20 and wins / len(labelled) / len(others) > 0.95
    swapped = scores(silver.withColumn("is_anomaly", F.when(F.col("event_timestamp") >= split, ~F.col("is_anomaly")).otherwise(F.col("is_anomaly"))))
    assert all(abs(swapped[k].risk_score - r.risk_score) < 1e-9 for k, r in found.items())
    assert {r.risk_score for r in scores(silver.withColumn("is_anomaly", F.lit(False))).values()} == {0.5}

"""Two-sigma scoring, rounding, freshness and quality messages."""

import datetime as dt

from pyspark.sql import functions as F

from paylake.functions.timeparse import fixed_instant
from paylake.operators import monitor, quality
from paylake.schemas import BRONZE_PAYMENTS as _BP, as_nullable

BRONZE_PAYMENTS = as_nullable(_BP)


def _series(spark, values, start=dt.date(2026, 1, 5)):
    rows = [(start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "dt date, row_count bigint")


def test_two_sigma_examples(spark):
    last = lambda vals: monitor.volume_anomaly_series(_series(spark, vals)).orderBy(F.desc("current_date")).first()
    assert last([8, 10, 12, 14]).is_anomalous is False
    flagged = last([8, 10, 12, 15])
    assert flagged.is_anomalous is True and flagged.status == "ok"
    assert abs(flagged.z - 2.5) < 1e-12
    flat = last([10, 10, 10, 50])
    assert flat.status == "zero_variance" and flat.z is None and flat.is_anomalous is False
    short = last([10, 50])
    assert short.status == "insufficient_history" and short.baseline_std is None


def test_latest_equals_series_row(spark):
    vol = _series(spark, [100 + (i % 5) * 3 for i in range(20)] + [400])
    as_of = dt.date(2026, 1, 5) + dt.timedelta(days=7 * 20)
    latest = monitor.volume_anomaly_latest(vol, as_of).first()
    series = monitor.volume_anomaly_series(vol).where(F.col("current_date") == as_of).first()
    assert latest.current_value == series.current_value == 400
    assert latest.baseline_n == 13 and series.baseline_n == 13
    assert latest.is_anomalous and series.is_anomalous


def test_round_half_even_tenths_on_exact_values(spark):
    vals = [0.15, 0.25, -0.25, 0.35, 2.45, 1.05, -1.15, 54.68, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double")
           .select(monitor.round_half_even_tenths(F.col("x"))).collect()]
    assert got == [round(v, 1) if v is not None else None for v in vals]


def test_alert_record(spark):
    vol = _series(spark, [8, 10, 12, 15])
    alert = monitor.volume_alerts(vol).orderBy(F.desc("alert_date")).first()
    assert alert.expected_range == "6-14"
    assert alert.deviation == 2.5
    assert alert.last_7 == [15, 12, 10, 8]


def test_outage_day_raises_an_alert(spark):
    days = [(dt.date(2026, 1, 5) + dt.timedelta(days=i), 100 + i % 3) for i in range(60) if i != 49]
    volume = spark.createDataFrame(days, "dt date, row_count bigint")
    assert monitor.volume_alerts(volume).where("current_value = 0").count() == 0
    filled = monitor.with_empty_days(volume)
    assert filled.count() == 60
    outages = monitor.volume_alerts(filled).where("current_value = 0").collect()
    assert [r.alert_date for r in outages] == [dt.date(2026, 2, 23)]
    assert monitor.with_empty_days(volume.where("false")).count() == 0


def test_volume_check_of_billions_of_rows_a_day(spark):
    vals = [4_000_000_000 + i for i in (0, 6, 2, 4)]
    assert monitor.volume_anomaly_series(_series(spark, vals)).where("is_anomalous").count() == 0
    assert monitor.volume_anomaly_series(_series(spark, [*vals, 5_000_000_000])).where("is_anomalous").count() == 1


def test_freshness_boundaries(spark):
    base = dt.datetime(2026, 3, 1, 5, 50, tzinfo=dt.timezone.utc)
    as_of = fixed_instant("2026-03-01T06:00:00Z")

    def check(ingested):
        rows = [] if ingested is None else [("t", "h", "a", "b", 1.0, "retail", "web", base, False, None,
                                             ingested, "r", True, base.date(), 0, 1)]
        return monitor.freshness(spark.createDataFrame(rows, BRONZE_PAYMENTS), as_of).first()

    fresh = check(base)
    assert fresh.minutes_since == 10.0 and fresh.is_stale is False and fresh.message is None
    stale = check(base - dt.timedelta(seconds=1))
    assert stale.is_stale and stale.message == "ALERT: Bronze ingestion inactive for 10 minutes"
    empty = check(None)
    assert empty.is_stale and empty.newest_ingestion is None and empty.message is None


def test_quality_counts_and_messages(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def row(tid, amount, category, masked=True):
        return (tid, "h", "a", "b", amount, category, "web", t, False, None, t, "r", masked, t.date(), 0, 1)

    rows = [row("a", 0.99, "retail"), row("b", 1.0, "food"), row("c", 999999.0, None),
            row("d", 999999.01, "Retail"), row(None, 5.0, "food"), row(None, 5.0, "food", masked=False)]
    bronze = spark.createDataFrame(rows, BRONZE_PAYMENTS)
    checks = quality.quality_checks(bronze).first()
    assert (checks.null_transaction_ids, checks.duplicate_transaction_ids, checks.unmasked_rows,
            checks.amount_out_of_range, checks.invalid_categories) == (2, 1, 1, 2, 1)
    verdict = quality.quality_verdict(quality.quality_checks(bronze)).first()
    assert verdict.passed is False
    assert verdict.critical_failures == ["2 records have null transaction_id",
                                         "1 records have duplicate transaction_id",
                                         "1 records have is_pii_masked = False"]
    assert verdict.soft_failures == ["2 records have amount outside 1.0-999999.0",
                                     "1 records have invalid merchant_category"]
    clean = quality.quality_verdict(quality.quality_checks(bronze.where("transaction_id = 'b'"))).first()
    assert clean.passed is True and clean.critical_failures == [] and clean.soft_failures == []

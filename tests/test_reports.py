"""Reports on small tables of payments and bars made up for these tests."""

import datetime as dt

import pytest

from paylake.operators import reports
from paylake.schemas import BRONZE_PAYMENTS, BRONZE_PRICES, as_nullable

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 5)  # a Thursday
NOON = dt.datetime(2026, 3, 5, 12, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def _bar(ticker, at, close, corrects=False, day=DAY):
    return ticker, day, 1.0, 1.0, 1.0, close, 10, at, corrects, day if corrects else None


def test_correction_lag_compares_with_the_newest_earlier_bar(spark):
    bars = [_bar("A", NOON, 10.0), _bar("A", NOON + HOUR, 8.0), _bar("A", NOON + 3 * HOUR, 10.0, True),
            _bar("A", NOON + 3 * HOUR, 10.0, True), _bar("A", NOON + 4 * HOUR, 99.0),  # a repeated copy, a later bar
            _bar("B", NOON, 5.0, True), _bar("C", NOON, 0.0), _bar("C", NOON + HOUR, 1.0, True), _bar("D", NOON, 1.0)]
    found = reports.correction_lag(spark.createDataFrame(bars, as_nullable(BRONZE_PRICES))).collect()
    assert [tuple(r) for r in found] == [(DAY, 3, 1, 1.5, 2.0, 0.25, 0.25)]


def test_price_delivery_shows_late_partial_and_missing_days(spark):
    friday, monday = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=4)
    due = dt.datetime(2026, 3, 5, 11, tzinfo=UTC)
    rows = [("A", DAY, False, due - HOUR), ("A", DAY, False, due + HOUR), ("B", DAY, False, due + HOUR / 6),
            ("X", DAY, False, due), ("B", monday, True, due), ("A", monday, False, due + dt.timedelta(days=4) + HOUR)]
    accepted = spark.createDataFrame(rows, "ticker string, trade_date date, is_correction boolean, timestamp timestamp")
    found = reports.price_delivery(accepted, spark.createDataFrame([("A",), ("B",)], "ticker string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (DAY, 2, 0, 0.0, -60.0, 10.0, False), (friday, 0, 2, 1.0, None, None, True), (monday, 1, 1, 0.5, 60.0, 60.0, True)]
    assert reports.price_delivery(accepted.limit(0), accepted.select("ticker")).count() == 0


def test_payment_revisions_name_what_changed(spark):
    def stored(hours, offset, amount=5.0, category=None, masked=True, run="r"):
        return ("t1", "s", "****1", "****2", amount, category, "web", NOON, False, None, NOON + hours * HOUR, run,
                masked, DAY, 0, offset)
    rows = [stored(0, 1), stored(0, 2, 6.0), stored(1, 3, 6.0, run="q"), stored(2, 4, float("nan"), "food"),
            stored(3, 5, float("nan"), "food", masked=False)]
    rows += [(None, *row[1:]) for row in rows]
    found = reports.payment_revisions(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS))).orderBy("revised_at").collect()
    assert [(r.transaction_id, r.changed_columns, r.left_silver) for r in found] == [
        ("t1", ["amount_thb", "merchant_category"], False), ("t1", ["is_pii_masked"], True)]
    assert found[0].old_amount_thb == 6.0


def test_null_rates_flag_a_day_unlike_its_weekday(spark):
    rows = []
    for week, missing in enumerate([1, 2, 1, 2, 9]):
        rows += [(NOON + dt.timedelta(weeks=week), None if i < missing else "x", "y") for i in range(10)]
    decoded = spark.createDataFrame(rows, "timestamp timestamp, a string, b string")
    found = {(r.field, r.arrival_date): r for r in reports.null_rates(decoded, "feed", ["a", "b"]).collect()}
    last = found["a", DAY + dt.timedelta(weeks=4)]
    assert (last.messages, last.nulls, last.baseline_n, last.is_anomalous, last.status) == (10, 9, 4, True, "ok")
    assert last.null_rate == 0.9 and last.baseline_mean == pytest.approx(0.15)
    assert [r.field for r in found.values() if r.is_anomalous] == ["a"]
    assert found["b", last.arrival_date].status == "zero_variance"

"""Edge cases of Silver payments, tiers, tier history, prices and returns."""

import datetime as dt

from pyspark.sql import functions as F

from paylake.operators import customers, prices
from paylake.schemas import BRONZE_PAYMENTS as _BP, BRONZE_PRICES as _BPR, as_nullable

BRONZE_PAYMENTS = as_nullable(_BP)
BRONZE_PRICES = as_nullable(_BPR)

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _payment(tid, sender="s1", amount=100.0, at=T0, ingested=T0, offset=0, masked=True, receiver="****0001"):
    return (tid, sender, "****1111", receiver, amount, "retail", "web", at, False, None, ingested, "run",
            masked, at.date(), 0, offset)


def test_latest_copy_wins_and_unmasked_latest_drops(spark):
    later = T0 + dt.timedelta(minutes=1)
    rows = [
        _payment("txn_001", amount=500.0, ingested=T0, offset=1),
        _payment("txn_001", amount=500.0, ingested=later, offset=2),
        _payment("txn_002", amount=200.0, ingested=T0, offset=3),
        _payment("txn_003", amount=1.0, ingested=T0, offset=4),
        _payment("txn_003", amount=2.0, ingested=T0, offset=5),
        _payment("txn_004", amount=1.0, ingested=T0, offset=6),
        _payment("txn_004", amount=1.0, ingested=later, offset=7, masked=False),
        _payment(None, amount=3.0, offset=8),
        _payment(None, amount=4.0, offset=9),
    ]
    silver = customers.silver_payments(spark.createDataFrame(rows, BRONZE_PAYMENTS))
    got = {r.transaction_id: (r.amount_thb, r.ingestion_timestamp) for r in silver.collect()}
    assert got["txn_001"][1] == later.replace(tzinfo=None) or got["txn_001"][1].minute == 1
    assert got["txn_003"][0] == 2.0
    assert "txn_004" not in got
    assert got[None][0] == 4.0
    assert len(got) == 4


def _silver_of(spark, rows):
    return customers.silver_payments(spark.createDataFrame(rows, BRONZE_PAYMENTS))


def test_tier_boundaries(spark):
    cases = {"a": (5000, 100), "b": (5000, 99), "c": (2000, 1), "d": (1, 50), "e": (1999.99, 49)}
    rows, off = [], 0
    for sender, (avg, n) in cases.items():
        for i in range(n):
            rows.append(_payment(f"{sender}{i}", sender=sender, amount=float(avg),
                                 at=T0 + dt.timedelta(seconds=i), offset=off))
            off += 1
    profile = customers.customer_risk_profile(_silver_of(spark, rows))
    got = {r.customer_hash: r.risk_tier for r in profile.collect()}
    assert got == {"a": "HIGH", "b": "MEDIUM", "c": "MEDIUM", "d": "MEDIUM", "e": "LOW"}


def test_history_intervals_and_change_instant(spark):
    # 49 small payments (LOW), then the 50th makes the sender MEDIUM; two payments share the last instant.
    rows = [_payment(f"p{i}", amount=10.0, at=T0 + dt.timedelta(hours=i), offset=i) for i in range(49)]
    change_at = T0 + dt.timedelta(hours=60)
    rows.append(_payment("p49", amount=10.0, at=change_at, offset=49))
    rows.append(_payment("p50", amount=10.0, at=change_at + dt.timedelta(days=3), offset=50))
    rows.append(_payment("p51", amount=10.0, at=change_at + dt.timedelta(days=3), offset=51))
    silver = _silver_of(spark, rows)
    history = customers.customer_risk_history(silver, bucket_seconds=3600 * 7).orderBy("valid_from").collect()
    assert [h.risk_tier for h in history] == ["LOW", "MEDIUM"]
    assert history[0].valid_to == history[1].valid_from
    assert history[1].valid_from.replace(tzinfo=None) == change_at.replace(tzinfo=None)
    assert history[1].is_current and not history[0].is_current
    facts = customers.fact_transactions_history(silver, customers.customer_risk_history(silver))
    tiers = {r.transaction_id: r.risk_tier for r in facts.collect()}
    assert len(tiers) == 52
    assert tiers["p49"] == "MEDIUM" and tiers["p48"] == "LOW"


def test_history_bucket_width_does_not_change_result(spark, sf001):
    from paylake.sources.tables import read_table
    silver = customers.silver_payments(read_table(spark, sf001, "bronze_payments"))
    a = sorted(tuple(r) for r in customers.customer_risk_history(silver, bucket_seconds=3600).collect())
    b = sorted(tuple(r) for r in customers.customer_risk_history(silver, bucket_seconds=86400 * 200).collect())
    assert a == b


def _bar(ticker, day, close, ingested, correction=False):
    return (ticker, day, close, close, close, close, 10, ingested, correction, None)


def test_corrections_apply_or_drop(spark):
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    t1 = dt.datetime(2026, 3, 2, 11, tzinfo=dt.timezone.utc)
    rows = [_bar("A", d1, 10.0, t1), _bar("A", d1, 11.0, t1 + dt.timedelta(days=1), True),
            _bar("A", d2, 12.0, t1 + dt.timedelta(days=1))]
    bronze = spark.createDataFrame(rows, BRONZE_PRICES)
    applied = {r.trade_date: r.close for r in prices.silver_prices(bronze).collect()}
    dropped = {r.trade_date: r.close for r in prices.silver_prices(bronze, corrections="drop").collect()}
    assert applied == {d1: 11.0, d2: 12.0}
    assert dropped == {d2: 12.0}


def test_returns_count_bars_and_null_on_zero(spark):
    start = dt.date(2026, 1, 5)
    t = dt.datetime(2026, 1, 5, 11, tzinfo=dt.timezone.utc)
    closes = [0.0] + [float(i) for i in range(1, 9)]
    rows = [_bar("A", start + dt.timedelta(days=i), c, t) for i, c in enumerate(closes)]
    rows.append(_bar("ZZZ", start, 1.0, t))
    silver = prices.silver_prices(spark.createDataFrame(rows, BRONZE_PRICES))
    dim = spark.createDataFrame([("A", "Co", None, "LARGE")], "ticker string, company_name string, "
                                "sector string, market_cap_tier string")
    out = {r.trade_date: r.return_7d for r in prices.daily_returns(silver, dim).collect()}
    assert len(out) == 9
    assert out[start + dt.timedelta(days=6)] is None
    assert out[start + dt.timedelta(days=7)] is None
    assert out[start + dt.timedelta(days=8)] == (8.0 - 1.0) / 1.0


def test_merge_keeps_multiplicity_and_inserts_once(spark):
    d1 = dt.date(2026, 3, 2)
    t1 = dt.datetime(2026, 3, 2, 11, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([_bar("A", d1, 1.0, t1), _bar("A", d1, 1.0, t1 + dt.timedelta(seconds=5)),
                                    _bar("B", d1, 2.0, t1)], BRONZE_PRICES)
    source = spark.createDataFrame([_bar("A", d1, 9.0, t1 + dt.timedelta(hours=1), True),
                                    _bar("C", d1, 3.0, t1 + dt.timedelta(hours=1), True)], BRONZE_PRICES)
    merged = sorted((r.ticker, r.close) for r in prices.merge_corrections(target, source).collect())
    assert merged == [("A", 9.0), ("A", 9.0), ("B", 2.0), ("C", 3.0)]
    again = sorted((r.ticker, r.close) for r in
                   prices.merge_corrections(prices.merge_corrections(target, source), source).collect())
    assert again == merged
    audit = {r.ticker: (r.old_close, r.new_close, r.is_insert) for r in
             prices.correction_audit(target, source).collect()}
    assert audit == {"A": (1.0, 9.0, False), "C": (None, 3.0, True)}


def test_overwrite_dates_replaces_whole_day(spark):
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    t1 = dt.datetime(2026, 3, 2, 11, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([_bar("A", d1, 1.0, t1), _bar("B", d1, 2.0, t1), _bar("A", d2, 3.0, t1)],
                                   BRONZE_PRICES)
    batch = spark.createDataFrame([_bar("B", d1, 5.0, t1)], BRONZE_PRICES)
    out = sorted((r.ticker, r.trade_date, r.close) for r in prices.overwrite_dates(target, batch).collect())
    assert out == [("A", d2, 3.0), ("B", d1, 5.0)]

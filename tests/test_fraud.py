"""Fraud detectors against a brute-force evaluation, on planted shapes."""

import datetime as dt
from decimal import Decimal

from paylake.operators import customers, fraud
from paylake.schemas import BRONZE_PAYMENTS, as_nullable

# A bucket boundary of the detectors' time buckets (2 days), so planted bursts straddle it.
EDGE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _rows():
    rows, n = [], 0

    def add(sender, at, amount, receiver, label=None):
        nonlocal n
        n += 1
        rows.append((f"t{n:04d}", sender, "****0000", receiver, amount, "retail", "web", at, label is not None,
                     label, at, "run", True, at.date(), 0, n))

    # An ordinary sender: one payment an hour over four days.
    for h in range(96):
        add("steady", EDGE - dt.timedelta(days=2) + dt.timedelta(hours=h), 100.0 + h, "****1000")
    # A velocity burst across the bucket edge: 10 payments in 45 s to three receivers.
    for i in range(10):
        add("burst", EDGE - dt.timedelta(seconds=20) + dt.timedelta(seconds=5 * i), 50.0,
            f"****200{i % 3}", "velocity_burst")
    # An amount spike: 40x the earlier mean exactly, and one just below.
    for i in range(5):
        add("spiky", EDGE - dt.timedelta(hours=10 - i), 100.0, "****3000")
    add("spiky", EDGE + dt.timedelta(hours=1), 4000.0, "****3001", "amount_spike")
    add("spiky", EDGE + dt.timedelta(hours=2), 3999.99, "****3001")
    # A dormant sender: two payments the day before, then 16 within 50 s; several at one instant.
    add("dormant", EDGE - dt.timedelta(hours=20), 900.0, "****4000")
    add("dormant", EDGE - dt.timedelta(hours=2), 900.0, "****4000")
    for i in range(16):
        add("dormant", EDGE + dt.timedelta(seconds=10 + 3 * (i // 2)), 1000.0, "****4001", "dormant_spike")
    return rows


def _brute(rows, p=fraud.FraudParams()):
    out = {}
    for r in rows:
        tid, sender, at, amount, receiver = r[0], r[1], r[7], r[4], r[3]
        mine = [x for x in rows if x[1] == sender]
        burst = [x for x in mine if at - dt.timedelta(seconds=p.burst_seconds) <= x[7] <= at]
        spike = [x for x in mine if at - dt.timedelta(seconds=p.dormant_spike_seconds) <= x[7] <= at]
        start = at - dt.timedelta(seconds=p.dormant_spike_seconds)
        quiet = [x for x in mine if start - dt.timedelta(seconds=p.dormant_lookback_seconds) <= x[7] < start]
        prior = [x for x in mine if x[7] < at]
        prior_sum = sum(Decimal(str(x[4])) for x in prior)
        out[tid] = (
            len(burst) >= p.burst_min_payments and len({x[3] for x in burst}) >= p.burst_min_receivers,
            bool(prior) and Decimal(str(amount)) * len(prior) >= p.spike_factor * prior_sum,
            len(spike) >= p.dormant_min_payments and len(quiet) <= p.dormant_max_prior,
        )
    return out


def test_detectors_match_brute_force(spark):
    rows = _rows()
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    signals = fraud.fraud_signals(fraud.fraud_features(silver))
    got = {r.transaction_id: (r.velocity_burst, r.amount_spike, r.dormant_spike) for r in signals.collect()}
    expected = _brute(rows)
    assert got == expected
    assert sum(v[0] for v in got.values()) >= 3
    assert sum(v[1] for v in got.values()) == 1
    assert sum(v[2] for v in got.values()) >= 2


def test_bucket_width_does_not_change_flags(spark):
    rows = _rows()
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    wide = fraud.FraudParams(bucket_seconds=30 * 86400)
    a = sorted(tuple(r) for r in fraud.fraud_signals(fraud.fraud_features(silver)).collect())
    b = sorted(tuple(r) for r in fraud.fraud_signals(fraud.fraud_features(silver, wide), wide).collect())
    assert a == b


def test_agreement_counts(spark):
    rows = _rows()
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    agreement = {r.detector: r for r in
                 fraud.detector_label_agreement(fraud.fraud_signals(fraud.fraud_features(silver))).collect()}
    assert list(agreement) == ["velocity_burst", "amount_spike", "dormant_spike"]
    spike = agreement["amount_spike"]
    assert (spike.flagged, spike.labelled, spike.both, spike.precision, spike.recall) == (1, 1, 1, 1.0, 1.0)


def test_burst_profile_matches_features(spark):
    rows = _rows()
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    profile = {r.sender_national_id_hash: r for r in fraud.sender_burst_profile(fraud.fraud_features(silver)).collect()}
    assert profile["burst"].max_payments_in_window == 10 and profile["burst"].max_receivers_in_window == 3
    assert profile["steady"].payments == 96 and profile["steady"].max_payments_in_window == 1


def test_amounts_below_a_cent_give_a_mean(spark):
    rows = [r for r in _rows() if r[1] == "spiky"][:3]
    rows = [r[:4] + (amount,) + r[5:] for r, amount in zip(rows, [0.004, 0.002, 500.0])]
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    spikes = {r.amount_thb: r for r in fraud.amount_spikes(fraud.fraud_features(silver)).collect()}
    assert abs(spikes[500.0].prior_mean - 0.003) < 1e-12 and spikes[500.0].prior_count == 2


def test_window_counts_match_brute_force_for_a_busy_sender(spark):
    """One sender pays at every second or twice, to few receivers, some unknown."""
    start = EDGE - dt.timedelta(seconds=200)
    rows = [(f"t{i}", "busy", "****0000", None if i % 7 == 0 else f"****{i * i % 23}", 10.0, "retail", "web",
             start + dt.timedelta(seconds=i * 2 // 3), False, None, EDGE, "run", True, EDGE.date(), 0, i)
            for i in range(600)]
    silver = customers.silver_payments(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS)))
    got = {r.transaction_id: (r.payments_in_window, r.receivers_in_window)
           for r in fraud.fraud_features(silver).collect()}
    for r in rows:
        window = [x[3] for x in rows if r[7] - dt.timedelta(seconds=90) <= x[7] <= r[7]]
        assert got[r[0]] == (len(window), len({x for x in window if x is not None}))


def test_features_move_payments_once(spark):
    """Beside payments only totals are exchanged: per sender and bucket, then per sender."""
    silver = spark.createDataFrame(_rows(), as_nullable(BRONZE_PAYMENTS))
    plan = fraud.fraud_features(silver)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 3


def test_totals_and_lookbacks_cross_bucket_edges(spark):
    """One payment every five hours over 20 days: each sees all earlier ones and those of a day."""
    start = EDGE - dt.timedelta(days=10)
    rows = [(f"t{i}", "slow", "****0000", "****1", 10.0 + i, "retail", "web", start + dt.timedelta(hours=5 * i),
             False, None, EDGE, "run", True, EDGE.date(), 0, i) for i in range(96)]
    got = {r.transaction_id: r for r in fraud.fraud_features(spark.createDataFrame(rows, as_nullable(BRONZE_PAYMENTS))).collect()}
    for i in range(96):
        r = got[f"t{i}"]
        assert (r.prior_count, r._prior_sum) == (i, sum(10 + j for j in range(i)))
        assert (r.payments_prior_24h, r.payments_in_window, r.receivers_in_window) == (min(i, 4), 1, 1)

"""Detectors for three fraud shapes over Silver payments.

* velocity burst: many payments by one sender within a short window, to more
  than one receiver;
* amount spike: a payment far above the sender's mean over earlier payments;
* dormant spike: a burst of payments by a sender that was almost silent in
  the day before.

No sliding frame is evaluated per payment: every count is a difference of two
running totals, up to the payment and up to the start of its window. So the work
grows with the number of payments however busy a sender is. Payments are moved
once, to their sender's time bucket, so no task holds a whole sender's history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.customers import cents
from paylake.operators.timeline import MICROS_PER_SECOND, bucket_of, with_halo

DETECTORS = ("velocity_burst", "amount_spike", "dormant_spike")


@dataclass(frozen=True)
class FraudParams:
    burst_seconds: int = 90
    burst_min_payments: int = 8
    burst_min_receivers: int = 2
    spike_factor: int = 40
    dormant_spike_seconds: int = 60
    dormant_lookback_seconds: int = 24 * 3600
    dormant_min_payments: int = 15
    dormant_max_prior: int = 2
    bucket_seconds: int = 4 * 24 * 3600


#: What the detectors read of a Silver payment.
FRAUD_COLUMNS = ["transaction_id", "sender_national_id_hash", "event_timestamp", "amount_thb",
                 "receiver_account_masked", "is_anomaly", "anomaly_type"]
SENDER = "sender_national_id_hash"


def _placed(silver: DataFrame, p: FraudParams) -> DataFrame:
    """Payments by sender and time bucket, with all that their windows and totals need.

    Beside its own payments (``_home``) a bucket holds copies of those that the
    longest window reaches back to, and one row, just before the bucket starts,
    with the sender's totals over all earlier buckets (``_n``, ``_cents``, ``_amount``).
    """
    reach = max(p.burst_seconds, p.dormant_spike_seconds + p.dormant_lookback_seconds)
    width = max(p.bucket_seconds, reach)
    own = ("transaction_id", "amount_thb", "is_anomaly", "anomaly_type")
    payments = with_halo(silver.select(*FRAUD_COLUMNS).where(F.col("event_timestamp").isNotNull()), "event_timestamp", reach, width)
    payments = payments.withColumns({c: F.when(F.col("_home"), F.col(c)) for c in own})

    per_bucket = silver.where(F.col("event_timestamp").isNotNull()).groupBy(
        SENDER, bucket_of(F.col("event_timestamp"), width).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("amount_thb"))).alias("cents"), F.sum("amount_thb").alias("amount"))
    earlier = Window.partitionBy(SENDER).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opening = per_bucket.select(
        SENDER, "_bucket", F.timestamp_micros(F.col("_bucket") * (width * MICROS_PER_SECOND) - 1).alias("event_timestamp"),
        F.lit(False).alias("_home"), *(F.sum(c).over(earlier).alias(f"_{c}") for c in ("n", "cents", "amount")))
    # A sender's first bucket has nothing before it.
    return payments.unionByName(opening.where(F.col("_n").isNotNull()), allowMissingColumns=True).repartition(SENDER, "_bucket")


def fraud_features(silver: DataFrame, p: FraudParams = FraudParams()) -> DataFrame:
    """Per Silver payment: the window counts and prior totals the detectors use.

    A receiver enters the burst window with a payment unless it is in there
    already, and leaves it with its last payment, so the distinct receivers are
    those that entered less those that left.
    """
    at = F.unix_micros("event_timestamp")
    is_payment = F.col("_n").isNull()
    of_receiver = Window.partitionBy(SENDER, "_bucket", "receiver_account_masked").orderBy("event_timestamp")
    known = is_payment & F.col("receiver_account_masked").isNotNull()
    burst = p.burst_seconds * MICROS_PER_SECOND
    placed = _placed(silver, p).withColumns({
        "_at": at, "_payment": is_payment.cast("long"),
        "_enters": (known & F.coalesce(at - F.lag(at).over(of_receiver) > burst, F.lit(True))).cast("long"),
        "_leaves": (known & F.coalesce(F.lead(at).over(of_receiver) - at > burst, F.lit(True))).cast("long")})
    own_cents = cents(F.col("amount_thb"))

    def total(value, seconds: int = 0, before: int = 1):
        """Sum over the rows more than ``seconds`` ago (with ``before=0``: at least)."""
        upto = (Window.partitionBy(SENDER, "_bucket").orderBy("_at")
                .rangeBetween(Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - before))
        return F.coalesce(F.sum(value).over(upto), F.lit(0))

    until_now = total("_payment", before=0)
    until_spike = total("_payment", p.dormant_spike_seconds)
    counted = placed.select(
        *(c for c in FRAUD_COLUMNS if c != "receiver_account_masked"), "_home", own_cents.alias("_cents"),
        (until_now - total("_payment", p.burst_seconds)).alias("payments_in_window"),
        (until_now - until_spike).alias("payments_60s"),
        (until_spike - total("_payment", p.dormant_spike_seconds + p.dormant_lookback_seconds)).alias("payments_prior_24h"),
        total(F.when(F.col("_home"), 1).otherwise(F.col("_n"))).alias("prior_count"),
        total(F.coalesce("_cents", own_cents)).alias("_prior_sum"),
        total(F.coalesce("_amount", "amount_thb")).alias("_prior_amount"),
        (total("_enters", before=0) - total("_leaves", p.burst_seconds)).alias("receivers_in_window"))
    return counted.where("_home").drop("_home")


def velocity_flag(p: FraudParams = FraudParams()):
    return (F.col("payments_in_window") >= p.burst_min_payments) & \
        (F.col("receivers_in_window") >= p.burst_min_receivers)


def spike_flag(p: FraudParams = FraudParams()):
    # amount >= factor * sum / n, decided exactly as amount * n >= factor * sum.
    return (F.col("prior_count") >= 1) & \
        (F.col("_cents") * F.col("prior_count") >= F.lit(p.spike_factor) * F.col("_prior_sum"))


def dormant_flag(p: FraudParams = FraudParams()):
    return (F.col("payments_60s") >= p.dormant_min_payments) & \
        (F.col("payments_prior_24h") <= p.dormant_max_prior)


def velocity_bursts(features: DataFrame, p: FraudParams = FraudParams()) -> DataFrame:
    return features.where(velocity_flag(p)).select(
        "transaction_id", "sender_national_id_hash", "event_timestamp", "payments_in_window",
        "receivers_in_window", F.col("is_anomaly").alias("is_labelled"))


def amount_spikes(features: DataFrame, p: FraudParams = FraudParams()) -> DataFrame:
    prior_mean = F.col("_prior_amount") / F.col("prior_count")
    return features.where(F.coalesce(spike_flag(p), F.lit(False))).select(
        "transaction_id", "sender_national_id_hash", "event_timestamp", "amount_thb", "prior_count",
        prior_mean.alias("prior_mean"), F.try_divide("amount_thb", prior_mean).alias("ratio"),
        F.col("is_anomaly").alias("is_labelled"))


def dormant_spikes(features: DataFrame, p: FraudParams = FraudParams()) -> DataFrame:
    return features.where(dormant_flag(p)).select(
        "transaction_id", "sender_national_id_hash", "event_timestamp", "payments_60s",
        "payments_prior_24h", F.col("is_anomaly").alias("is_labelled"))


def fraud_signals(features: DataFrame, p: FraudParams = FraudParams()) -> DataFrame:
    """Every Silver payment with the three detector flags beside the producer label."""
    v = velocity_flag(p)
    a = F.coalesce(spike_flag(p), F.lit(False))
    d = dormant_flag(p)
    return features.select(
        "transaction_id", "sender_national_id_hash", "event_timestamp",
        v.alias("velocity_burst"), a.alias("amount_spike"), d.alias("dormant_spike"),
        (v | a | d).alias("any_signal"), "is_anomaly", "anomaly_type")


def detector_label_agreement(signals: DataFrame) -> DataFrame:
    """Per detector: flagged, labelled, both, precision and recall."""
    aggs = []
    for name in DETECTORS:
        flag = F.col(name)
        label = F.col("anomaly_type") == name
        aggs += [F.count_if(flag).alias(f"{name}__flagged"),
                 F.count_if(F.coalesce(label, F.lit(False))).alias(f"{name}__labelled"),
                 F.count_if(flag & F.coalesce(label, F.lit(False))).alias(f"{name}__both")]
    totals = signals.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("detector"), F.lit(i).alias("pos"),
                              F.col(f"{name}__flagged").alias("flagged"),
                              F.col(f"{name}__labelled").alias("labelled"),
                              F.col(f"{name}__both").alias("both"))
                     for i, name in enumerate(DETECTORS)])
    out = totals.select(F.inline(rows))
    return out.select(
        "detector", "flagged", "labelled", "both",
        F.try_divide(F.col("both").cast("double"), F.col("flagged").cast("double")).alias("precision"),
        F.try_divide(F.col("both").cast("double"), F.col("labelled").cast("double")).alias("recall"),
        "pos").orderBy("pos").drop("pos")


def sender_burst_profile(features: DataFrame) -> DataFrame:
    """Per sender: how bursty ordinary activity is, to tune the burst thresholds.

    payments, the greatest and the approximate 99th percentile of payments in a
    trailing burst window, and the greatest number of receivers in one window.
    """
    return features.groupBy("sender_national_id_hash").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max("payments_in_window").alias("max_payments_in_window"),
        F.percentile_approx("payments_in_window", 0.99, 1000).cast("long").alias("p99_payments_in_window"),
        F.max("receivers_in_window").alias("max_receivers_in_window"))

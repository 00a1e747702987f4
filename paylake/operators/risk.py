"""Fraud risk of payments, learned from earlier labelled ones.

The detectors in ``fraud`` apply fixed thresholds as payments arrive. Here a
logistic regression weighs the same shapes by what was labelled before a given
time, and may also look at what followed a payment, so the first payment of a
burst scores like the last.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.operators.timeline import bucket_of

SENDER = "sender_national_id_hash"
#: What the scores read of a Silver payment.
RISK_COLUMNS = ["transaction_id", SENDER, "event_timestamp", "amount_thb", "receiver_account_masked", "is_anomaly"]
BURST_SECONDS = 90
DAY_SECONDS = 24 * 3600
#: The regression is fitted to about so many payments of each class at most; all payments count in the features.
FIT_ROWS = 200_000
_HASH_RANGE = 1 << 30
FEATURES = ["burst", "strong_burst", "receivers", "unusual_burst", "quiet_before", "amount", "large_amount"]


def _around(payments: DataFrame, seconds: int, reach: list[int], **sums: Column) -> DataFrame:
    """Sums over the sender's payments in the same stretch of time and the ones ``reach`` stretches away."""
    per_stretch = payments.groupBy(SENDER, bucket_of(F.col("event_timestamp"), seconds).alias("stretch")).agg(
        *(total.alias(name) for name, total in sums.items()))
    near = per_stretch.select(SENDER, *sums, F.explode(F.array(*(F.col("stretch") + r for r in reach))).alias(f"of_{seconds}"))
    return near.groupBy(SENDER, f"of_{seconds}").agg(*(F.sum(name).alias(name) for name in sums))


def risk_features(silver: DataFrame) -> DataFrame:
    """``RISK_COLUMNS`` and ``FEATURES`` of every payment; labels play no part in the features.

    Payments are counted per sender and stretch of time, so a busy sender's
    payments never meet in one task; a sender's own averages are a few numbers.
    """
    payments = silver.select(*RISK_COLUMNS).withColumns({
        f"of_{seconds}": bucket_of(F.col("event_timestamp"), seconds) for seconds in (BURST_SECONDS, DAY_SECONDS)})
    one = F.count(F.lit(1))
    burst = _around(payments, BURST_SECONDS, [-1, 0, 1], near=one, paid=F.count_distinct("receiver_account_masked"))
    day = _around(payments, DAY_SECONDS, [0, 1], lately=one)
    # The mean number of payments near a payment follows from the counts alone.
    usual = payments.groupBy(SENDER, f"of_{BURST_SECONDS}").agg(one.alias("own"), F.sum("amount_thb").alias("spent"))
    usual = usual.join(burst, [SENDER, f"of_{BURST_SECONDS}"]).groupBy(SENDER).agg(
        F.sum("own").alias("payments"), F.sum("spent").alias("spent"), (F.sum(F.col("own") * F.col("near")) / F.sum("own")).alias("usually"))
    rows = (payments.join(burst, [SENDER, f"of_{BURST_SECONDS}"]).join(day, [SENDER, f"of_{DAY_SECONDS}"]).join(usual, SENDER))
    others = (F.col("spent") - F.col("amount_thb")) / (F.col("payments") - 1)
    ratio = F.log(F.greatest(F.col("amount_thb"), F.lit(0.01)) / F.greatest(others, F.lit(0.01)))
    ratio = F.when(F.col("payments") > 1, F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.nanvl(ratio, F.lit(0.0))))).otherwise(0.0)
    near = F.log1p("near")
    values = {"burst": near, "strong_burst": F.greatest(F.lit(0.0), near - 1.8), "receivers": F.log1p("paid"),
              "unusual_burst": near - F.log1p("usually"),
              "quiet_before": near - F.log1p(F.greatest(F.lit(0), F.col("lately") - F.col("near"))),
              "amount": ratio, "large_amount": F.greatest(F.lit(0.0), ratio - 2.3)}
    return rows.select(*RISK_COLUMNS, *(F.coalesce(value, F.lit(0.0)).alias(name) for name, value in values.items()))


def _fit_sample(rows: DataFrame) -> DataFrame | None:
    """The rows to learn from, thinned by the hash of their id; None unless both classes occur."""
    counts = {row["is_anomaly"]: row["count"] for row in rows.where("is_anomaly is not null").groupBy("is_anomaly").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("is_anomaly"), FIT_ROWS / counts[True]).otherwise(FIT_ROWS / counts[False])
    drawn = F.pmod(F.xxhash64("transaction_id"), F.lit(_HASH_RANGE)) < share * _HASH_RANGE
    return rows.where(F.col("is_anomaly").isNotNull() & drawn).withColumn("label", F.col("is_anomaly").cast("double"))


def risk_scores(features: DataFrame, split: Column) -> DataFrame:
    """(transaction_id, event_timestamp, risk_score, is_anomaly) of every payment from ``split`` on.

    Only labels of payments before ``split`` are learned from. Unless these hold
    both classes, every score is 0.5.
    """
    later = features.where(F.col("event_timestamp") >= split)
    sample = _fit_sample(features.where(F.col("event_timestamp") < split))
    score = F.lit(0.5)
    if sample is not None:
        model = LogisticRegression(maxIter=50, regParam=0.001).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample))
        weighted = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.coefficients)), F.lit(model.intercept))
        score = 1 / (1 + F.exp(-weighted))
    return later.select("transaction_id", "event_timestamp", score.alias("risk_score"), "is_anomaly")

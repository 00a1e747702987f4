"""Payment queries: ingestion steps, Silver, customers, tiers and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.timeparse import fixed_instant
from paylake.operators import customers, fraud, ingest, monitor, privacy, risk
from paylake.schemas import SILVER_PAYMENT_COLUMNS
from paylake.session import materialize, prepare
from paylake.sources.tables import read_table

# Run id and batch time stamped on rows by a one-off batch ingestion.
BATCH_RUN_ID = "run-0001"
BATCH_TIME = "2026-05-01T00:00:00Z"
# Payments before this time teach the risk scores, later ones are scored.
RISK_SPLIT = "2026-02-12T00:00:00Z"


def _feed(spark: SparkSession, data_dir: str, name: str = "payment_feed") -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def decode_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment message with its raw text and ten typed wire fields."""
    return ingest.decode_payments(_feed(spark, data_dir))


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failed validation rule of every payment message, or null."""
    return ingest.validate_payments(_feed(spark, data_dir))


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed id and masked accounts of every payment message."""
    return ingest.mask_pii(_feed(spark, data_dir))


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payment messages as typed, masked Bronze rows (every delivery)."""
    staged = ingest.stage_payments(_feed(spark, data_dir))
    accepted = staged.where(F.col("rejection_reason").isNull())
    return ingest.bronze_payment_rows(accepted, BATCH_RUN_ID, fixed_instant(BATCH_TIME))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages of both feeds, redacted, with reason, time, run and topic."""
    at = fixed_instant(BATCH_TIME)
    payments = ingest.quarantine_payments(ingest.stage_payments(_feed(spark, data_dir)), BATCH_RUN_ID, at)
    prices = ingest.quarantine_prices(ingest.stage_prices(_feed(spark, data_dir, "price_feed")), BATCH_RUN_ID, at)
    return payments.unionByName(prices)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic, reason and arrival day."""
    payments = ingest.stage_payments(_feed(spark, data_dir))
    prices = ingest.stage_prices(_feed(spark, data_dir, "price_feed"))
    cols = [F.col("topic").alias("source_topic"), "rejection_reason", "timestamp"]
    rejects = payments.where(F.col("rejection_reason").isNotNull()).select(*cols).unionByName(
        prices.where(F.col("rejection_reason").isNotNull()).select(*cols))
    return monitor.quarantine_summary(rejects)


def quarantine_pii_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per topic and reason, with counts still holding raw personal data."""
    return monitor.quarantine_pii_audit(quarantine_records(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how late accepted payment messages reached the topic."""
    staged = ingest.stage_payments(_feed(spark, data_dir))
    accepted = staged.where(F.col("rejection_reason").isNull()) \
        .select("timestamp", "event_ts")
    return monitor.late_arrival_report(accepted)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "bronze_payments")


#: What customer statistics and risk tiers read of a Silver payment.
CUSTOMER_COLUMNS = ["sender_national_id_hash", "event_timestamp", "amount_thb"]


def _silver(spark: SparkSession, data_dir: str, columns: list[str] = SILVER_PAYMENT_COLUMNS) -> DataFrame:
    return customers.silver_payments(_bronze(spark, data_dir), columns)


def _shared_silver(spark: SparkSession, data_dir: str, columns: list[str] = SILVER_PAYMENT_COLUMNS) -> DataFrame:
    """Silver payments written once for plans that read them several times."""
    return materialize(_silver(spark, data_dir, columns))


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored copy of each payment id, when that copy is masked."""
    return _silver(spark, data_dir)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount, count, first and last payment per sender."""
    return customers.customer_stats(_silver(spark, data_dir, CUSTOMER_COLUMNS))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk tier per sender, valid from the first payment on."""
    return customers.customer_risk_profile(_silver(spark, data_dir, CUSTOMER_COLUMNS))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments with their sender's present tier (point-in-time join)."""
    silver = _shared_silver(spark, data_dir)
    return customers.fact_transactions(silver, customers.customer_risk_profile(silver))


def customer_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's tier history: one interval per run of equal tiers."""
    return customers.customer_risk_history(_shared_silver(spark, data_dir, CUSTOMER_COLUMNS))


def fact_transactions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments with the tier their sender had at that moment."""
    silver = _shared_silver(spark, data_dir)
    return customers.fact_transactions_history(silver, customers.customer_risk_history(silver))


def risk_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a sender's tier, with the tiers before and after."""
    return customers.risk_tier_transitions(customers.customer_risk_history(_shared_silver(spark, data_dir, CUSTOMER_COLUMNS)))


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders and payments per risk tier."""
    silver = _shared_silver(spark, data_dir, CUSTOMER_COLUMNS)
    profile = customers.customer_risk_profile(silver)
    return customers.risk_tier_counts(profile, customers.fact_transactions(silver, profile))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of Bronze payment rows failing each quality check."""
    from paylake.operators import quality
    return quality.quality_checks(_bronze(spark, data_dir))


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail verdict with ordered critical and soft failure messages."""
    from paylake.operators import quality
    return quality.quality_verdict(quality.quality_checks(_bronze(spark, data_dir)))


def duplicate_payments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids stored more than once, with how the copies differ."""
    return monitor.duplicate_payments_report(_bronze(spark, data_dir))


def event_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows whose partition date is not the UTC date of the event."""
    return monitor.event_date_mismatches(_bronze(spark, data_dir))


def anomaly_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, labelled anomalies and each label per day."""
    return monitor.anomaly_label_summary(
        _silver(spark, data_dir, ["event_timestamp", "is_anomaly", "anomaly_type"]))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.fraud_features(_shared_silver(spark, data_dir, fraud.FRAUD_COLUMNS))


def fraud_velocity_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments ending a burst of 8+ payments in 90 s to 2+ receivers."""
    return fraud.velocity_bursts(_features(spark, data_dir))


def fraud_amount_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of at least 40 times the sender's mean over earlier payments."""
    return fraud.amount_spikes(_features(spark, data_dir))


def fraud_dormant_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in a 15-in-60 s spike after at most 2 in the previous day."""
    return fraud.dormant_spikes(_features(spark, data_dir))


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver payment with three detector flags beside the producer label."""
    return fraud.fraud_signals(_features(spark, data_dir))


def sender_burst_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: payments and the burstiness of its trailing 90 s windows."""
    return fraud.sender_burst_profile(_features(spark, data_dir))


def detector_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each detector against the producer labels."""
    return fraud.detector_label_agreement(fraud.fraud_signals(_features(spark, data_dir)))


def fraud_risk_scores(spark: SparkSession, data_dir: str, split: str = RISK_SPLIT) -> DataFrame:
    """A learned fraud risk for every Silver payment from ``split`` on."""
    features = risk.risk_features(_shared_silver(spark, data_dir, risk.RISK_COLUMNS))
    return risk.risk_scores(materialize(features), fixed_instant(split))


def erasure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every erasure request removes from Bronze and quarantine."""
    return privacy.erasure_report(read_table(spark, data_dir, "erasure_requests"), _bronze(spark, data_dir),
                                  read_table(spark, data_dir, "payment_quarantine"))

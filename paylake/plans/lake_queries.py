"""Queries that run lake jobs in a fresh folder and return what they wrote.

Each creates a new lake below the session's shared folder
(``spark.checkpoint.dir``), runs the job on the input tables and returns the
written rows read back, so a reader can check the job's effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.timeparse import fixed_instant
from paylake.operators import customers, monitor
from paylake.plans import jobs
from paylake.plans.monitoring import DEFAULT_AS_OF
from paylake.plans.payments import BATCH_RUN_ID, BATCH_TIME, CUSTOMER_COLUMNS
from paylake.schemas import PAYMENT_TOPIC
from paylake.session import materialize, new_run_folder, prepare
from paylake.sources.feeds import stream_message_log
from paylake.sources.lake import Lake
from paylake.sources.tables import read_table, table_path
from paylake.streaming.payments import PaymentStream, label_counts_stream


def fresh_lake(spark: SparkSession, label: str) -> Lake:
    prepare(spark)
    return Lake(spark, new_run_folder(spark, label))


def feed_glob(data_dir: str, name: str) -> str:
    """A glob naming one stored message log, usable as a file-stream source."""
    return table_path(data_dir, name) + "*"


def bronze_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the Bronze tables from the stored payments and bars, and report their declared schemas."""
    lake = fresh_lake(spark, "bronze-setup")
    return jobs.adopt_bronze_tables(lake, {
        jobs.PAYMENTS: read_table(spark, data_dir, "bronze_payments"), jobs.PRICES: read_table(spark, data_dir, "bronze_prices")})


def quarantine_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the unmasked Bronze payment rows under one reason."""
    lake = fresh_lake(spark, "quarantine-records")
    unmasked = read_table(spark, data_dir, "bronze_payments").where(~F.col("is_pii_masked"))
    return jobs.quarantine_records(lake, unmasked, "unmasked record", PAYMENT_TOPIC, BATCH_RUN_ID,
                                   fixed_instant(BATCH_TIME))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows the quality gate appends for Bronze payments (the job fails on any)."""
    lake = fresh_lake(spark, "quality-gate")
    try:
        return jobs.quality_gate(lake, read_table(spark, data_dir, "bronze_payments"))
    except jobs.QualityGateFailed:
        return lake.read(jobs.ALERTS)


def _refresh(spark: SparkSession, data_dir: str, gate_first: bool) -> DataFrame:
    lake = fresh_lake(spark, "refresh")
    bronze = read_table(spark, data_dir, "bronze_payments")
    try:
        return jobs.refresh_gold(lake, bronze, read_table(spark, data_dir, "bronze_prices"),
                                 read_table(spark, data_dir, "ticker_listing"), gate_first=gate_first)
    except jobs.QualityGateFailed:
        written = [n for n in ("silver_payments", "customer_stats", "silver_prices", "customer_risk_profile",
                               "ticker_dimension", "fact_transactions", "daily_returns") if lake.exists(n)]
        rows = [(n, lake.read(n).count()) for n in written]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven models, then gate on Bronze; returns model row counts."""
    return _refresh(spark, data_dir, gate_first=False)


def refresh_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate on Bronze first; build the models only when it passes."""
    return _refresh(spark, data_dir, gate_first=True)


def volume_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The daily volume monitor: the alert row it appends, if any."""
    lake = fresh_lake(spark, "volume-check")
    silver = materialize(customers.silver_payments(read_table(spark, data_dir, "bronze_payments"), CUSTOMER_COLUMNS))
    volume = monitor.daily_volume(customers.fact_transactions(silver, customers.customer_risk_profile(silver)))
    return jobs.volume_check(lake, volume, as_of)


def _available_now() -> dict:
    return {"availableNow": True}


def stream_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic into a fresh Bronze table; returns the rows appended."""
    lake = fresh_lake(spark, "stream-payments")
    source = stream_message_log(spark, feed_glob(data_dir, "payment_feed"))
    query = PaymentStream(lake).start(source, lake.location("_checkpoints/payments"), _available_now())
    query.awaitTermination()
    return jobs.read_payments(lake)


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final running totals of accepted payments and labelled anomalies per label."""
    lake = fresh_lake(spark, "label-counts")
    source = stream_message_log(spark, feed_glob(data_dir, "payment_feed"))
    label_counts_stream(lake, source, lake.location("_checkpoints/labels"), trigger=_available_now()) \
        .awaitTermination()
    return lake.read("label_counts")

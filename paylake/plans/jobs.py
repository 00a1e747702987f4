"""Jobs that write the lake: ingestion, price writes, refresh, gate, erasure, compaction.

Each job takes a :class:`~paylake.sources.lake.Lake` and input DataFrames, so
the same code runs against a production lake or a scratch folder in a test.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.masking import LAKE_SALT
from paylake.operators import customers, ingest, prices, privacy, quality
from paylake.operators import monitor
from paylake.schemas import (BRONZE_PAYMENTS, BRONZE_PRICES, BRONZE_TABLES, PAYMENT_COLUMNS, PRICE_COLUMNS,
                             QUARANTINE)
from paylake.sources.lake import Lake

log = logging.getLogger(__name__)

PAYMENTS, PRICES, QUARANTINE_TABLE = "payments", "prices", "quarantine"
# Streams run side by side and a folder takes one writer, so each has its own quarantine.
PAYMENT_QUARANTINE, PRICE_QUARANTINE = "quarantine_payments", "quarantine_prices"
QUARANTINE_TABLES = (QUARANTINE_TABLE, PAYMENT_QUARANTINE, PRICE_QUARANTINE)
ALERTS, VOLUME_ALERTS = "alerts", "volume_alerts"


class QualityGateFailed(RuntimeError):
    """Raised when the quality suite finds a critical failure."""

    def __init__(self, messages: list[str]):
        super().__init__("; ".join(messages))
        self.messages = messages


# ------------------------------------------------------------------ setup

def create_bronze_tables(lake: Lake) -> DataFrame:
    """Create the three Bronze tables when absent and report their declared schemas."""
    rows = []
    for table, (schema, part) in BRONZE_TABLES.items():
        lake.create(table, schema, part)
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString(), field.nullable,
                         field.name == part))
    return lake.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "nullable boolean, is_partition_column boolean")


def adopt_bronze_tables(lake: Lake, stored: dict[str, DataFrame]) -> DataFrame:
    """Create the Bronze tables and take over rows that were stored elsewhere before.

    ``stored`` maps table names to rows, whose columns and types must be the
    declared ones (ValueError otherwise). A table that exists already keeps what
    it has and takes nothing over, so running this again changes nothing.
    Returns the declared schemas.
    """
    for table, rows in stored.items():
        schema, part = BRONZE_TABLES[table]
        declared = {f.name: f.dataType.simpleString() for f in schema.fields}
        if dict(rows.dtypes) != declared:
            differ = sorted(set(rows.dtypes) ^ set(declared.items()))
            raise ValueError(f"the stored rows of {table} differ from its declared columns: {differ}")
        if lake.create(table, schema, part):
            lake.append(rows.select(*declared), table, part)
    return create_bronze_tables(lake)


def read_payments(lake: Lake) -> DataFrame:
    return lake.read(PAYMENTS, BRONZE_PAYMENTS).select(*PAYMENT_COLUMNS)


def read_prices(lake: Lake) -> DataFrame:
    return lake.read(PRICES, BRONZE_PRICES).select(*PRICE_COLUMNS)


def read_quarantine(lake: Lake, topic: str | None = None) -> DataFrame:
    """Quarantined rows of all writers, or of one topic."""
    rows = reduce(DataFrame.unionByName, [lake.read(t, QUARANTINE) for t in QUARANTINE_TABLES if lake.exists(t)])
    return rows if topic is None else rows.where(F.col("source_topic") == topic)


# -------------------------------------------------------------- ingestion

def ingest_payments(lake: Lake, feed: DataFrame, run_id: str, batch_time: Column,
                    redact: bool = True, salt: str = LAKE_SALT) -> dict:
    """Decode, validate, quarantine, mask and append one batch of payment messages.

    The staged batch is persisted once so the payload is parsed a single time
    for both sinks. Returns the number of rows written to each sink.
    """
    create_bronze_tables(lake)
    staged = ingest.stage_payments(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_accepted, n_rejected = ingest.outcome_counts(staged)
        if n_rejected:
            lake.append(ingest.quarantine_payments(staged, run_id, batch_time, salt, redact), QUARANTINE_TABLE)
        if n_accepted:
            accepted = staged.where(F.col("rejection_reason").isNull())
            lake.append(ingest.bronze_payment_rows(accepted, run_id, batch_time, salt), PAYMENTS, "event_date")
        return {"bronze": n_accepted, "quarantine": n_rejected}
    finally:
        staged.unpersist()


def quarantine_records(lake: Lake, records: DataFrame, reason: str, topic: str, run_id: str,
                       batch_time: Column) -> DataFrame:
    """Append arbitrary rows to the quarantine table under one reason.

    Does nothing for an empty input. Returns the rows appended.
    """
    create_bronze_tables(lake)
    # One instant for all rows, which also tells them from those of other calls.
    at = F.lit(lake.spark.range(1).select(batch_time.cast("timestamp")).first()[0])
    if not records.isEmpty():
        rows = ingest.quarantine_dataframe(records, reason, topic, run_id, at)
        lake.append(rows.select("*", F.lit(None).cast("int").alias("source_partition"),
                                F.lit(None).cast("long").alias("source_offset")), QUARANTINE_TABLE)
    mine = F.struct("rejection_reason", "rejected_at", "pipeline_run_id", "source_topic") == F.struct(
        F.lit(reason), at, F.lit(run_id), F.lit(topic))
    return lake.read(QUARANTINE_TABLE, QUARANTINE).where(mine & F.col("source_offset").isNull()).drop("source_partition", "source_offset")


# ------------------------------------------------------------ price writes

def write_normal_bars_by_date(lake: Lake, bars: DataFrame) -> None:
    """Replace every trade_date partition present in ``bars`` with exactly those bars.

    Days are replaced whole: a day
    split over two batches keeps only the second batch's tickers.
    """
    create_bronze_tables(lake)
    lake.overwrite_partitions(bars.select(*PRICE_COLUMNS), PRICES, "trade_date")


def merge_price_corrections(lake: Lake, source: DataFrame) -> None:
    """Upsert corrections (one row per key) into the price table.

    Only the trade_date partitions of the source keys are read and rewritten.
    """
    create_bronze_tables(lake)
    touched = source.select("trade_date").distinct()
    target = read_prices(lake).join(F.broadcast(touched), "trade_date").select(*PRICE_COLUMNS)
    merged = prices.merge_corrections(target, source)
    lake.rewrite_partitions(PRICES, BRONZE_PRICES, "trade_date", merged)


def upsert_bars(lake: Lake, winners: DataFrame) -> None:
    """Make each key of ``winners`` end with exactly its winner row (the price table must exist)."""
    touched = winners.select("trade_date").distinct()
    target = read_prices(lake).join(F.broadcast(touched), "trade_date").select(*PRICE_COLUMNS)
    lake.rewrite_partitions(PRICES, BRONZE_PRICES, "trade_date", prices.replace_keys(target, winners))


# ------------------------------------------------------------ quality gate

def quality_gate(lake: Lake, bronze: DataFrame, table_name: str = "bronze_payments",
                 raise_on_failure: bool = True) -> DataFrame:
    """Run the quality suite; append critical alerts and fail on any; log soft ones.

    Returns the alert rows appended by this run.
    """
    verdict_df = quality.quality_verdict(quality.quality_checks(bronze))
    verdict = verdict_df.collect()[0]
    for message in verdict["soft_failures"]:
        log.warning("quality (soft) %s: %s", table_name, message)
    alerts = lake.spark.createDataFrame(
        [(table_name, "critical", m) for m in verdict["critical_failures"]],
        "table_name string, severity string, message string")
    if verdict["critical_failures"]:
        lake.append(alerts, ALERTS)
        if raise_on_failure:
            raise QualityGateFailed(list(verdict["critical_failures"]))
    return alerts


# ----------------------------------------------------------------- refresh

class _ModelWriter:
    """Writes models, each replacing its previous content, and records row counts.

    Downstream models read the written upstream tables, so every step starts
    from a short lineage instead of recomputing Silver from Bronze.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.written: list[tuple[str, int]] = []

    def put(self, name: str, df: DataFrame) -> DataFrame:
        self.lake.replace(df, name, cluster=False)
        out = self.lake.read(name)
        self.written.append((name, out.count()))
        return out

    def report(self) -> DataFrame:
        return self.lake.spark.createDataFrame(self.written, "table_name string, row_count bigint")


def build_payment_models(lake: Lake, bronze_payments: DataFrame) -> DataFrame:
    """Silver payments, customer statistics, risk profile and payment facts."""
    w = _ModelWriter(lake)
    silver = w.put("silver_payments", customers.silver_payments(bronze_payments))
    w.put("customer_stats", customers.customer_stats(silver))
    profile = w.put("customer_risk_profile", customers.customer_risk_profile(silver))
    w.put("fact_transactions", customers.fact_transactions(silver, profile))
    return w.report()


def build_price_models(lake: Lake, bronze_prices: DataFrame, listing: DataFrame) -> DataFrame:
    """Silver prices, the ticker dimension and daily returns."""
    w = _ModelWriter(lake)
    silver_px = w.put("silver_prices", prices.silver_prices(bronze_prices))
    dim = w.put("ticker_dimension", prices.ticker_dimension(listing))
    w.put("daily_returns", prices.daily_returns(silver_px, dim))
    return w.report()


def build_models(lake: Lake, bronze_payments: DataFrame, bronze_prices: DataFrame,
                 listing: DataFrame) -> DataFrame:
    """Write the seven Silver and Gold models in dependency order.

    Returns (table_name, row_count) per model.
    """
    w = _ModelWriter(lake)
    silver = w.put("silver_payments", customers.silver_payments(bronze_payments))
    w.put("customer_stats", customers.customer_stats(silver))
    silver_px = w.put("silver_prices", prices.silver_prices(bronze_prices))
    profile = w.put("customer_risk_profile", customers.customer_risk_profile(silver))
    dim = w.put("ticker_dimension", prices.ticker_dimension(listing))
    w.put("fact_transactions", customers.fact_transactions(silver, profile))
    w.put("daily_returns", prices.daily_returns(silver_px, dim))
    return w.report()


def refresh_gold(lake: Lake, bronze_payments: DataFrame, bronze_prices: DataFrame, listing: DataFrame,
                 gate_first: bool = False) -> DataFrame:
    """Hourly refresh: models, then the quality gate on Bronze (or gate first).

    With ``gate_first`` a critical failure stops the job before any model is
    written. Either way the job fails (``QualityGateFailed``) on a critical
    failure, after appending the alert rows.
    """
    if gate_first:
        quality_gate(lake, bronze_payments)
        return build_models(lake, bronze_payments, bronze_prices, listing)
    report = build_models(lake, bronze_payments, bronze_prices, listing)
    quality_gate(lake, bronze_payments)
    return report


# ----------------------------------------------------------------- monitor

def volume_check(lake: Lake, volume: DataFrame, as_of) -> DataFrame:
    """Append the check day's alert row when its volume is anomalous.

    Insufficient history or zero variance never fails the job. Returns the
    appended rows (zero or one).
    """
    latest = monitor.volume_anomaly_latest(volume, as_of).where("is_anomalous")
    alerts = monitor.volume_alerts(volume).join(
        latest.select(F.col("current_date").alias("alert_date")), "alert_date", "left_semi")
    staged = lake.stage(alerts, "volume-alert")
    if not staged.isEmpty():
        lake.append(staged, VOLUME_ALERTS)
    return staged


# ----------------------------------------------------------------- erasure

def erase_subjects(lake: Lake, requests: DataFrame, salt: str = LAKE_SALT) -> DataFrame:
    """Remove every stored payment and quarantine row of the requesting people.

    Only event_date partitions holding an erased row are rewritten; quarantine
    (unpartitioned) is rewritten only when it holds a matching record. Returns
    the erasure key set's size and the rows removed per table.
    """
    keys = privacy.erasure_keys(requests, salt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        payments = read_payments(lake)
        hits = payments.join(keys, payments["sender_national_id_hash"] == keys["erase_key"], "left_semi")
        found = hits.groupBy("event_date").count().collect()  # one row for each date
        if found:
            dates = [row["event_date"] for row in found]
            remaining = privacy.erase_payments(payments.where(F.col("event_date").isin(dates)), keys)
            lake.rewrite_partitions(PAYMENTS, BRONZE_PAYMENTS, "event_date", remaining, touched=as_dates(lake, dates))
        removed_quarantine = 0
        for table in filter(lake.exists, QUARANTINE_TABLES):
            quarantine = lake.read(table, QUARANTINE)
            removed = privacy.erase_quarantine(quarantine, keys, keep="left_semi").count()
            if removed:
                lake.replace_staged(privacy.erase_quarantine(quarantine, keys), table)
            removed_quarantine += removed
        return lake.spark.createDataFrame([("payments", sum(row["count"] for row in found)), ("quarantine", removed_quarantine)],
                                          "table_name string, rows_removed bigint")
    finally:
        keys.unpersist()


def as_dates(lake: Lake, dates: list) -> DataFrame:
    return lake.spark.createDataFrame([(d,) for d in dates], "event_date date")


def compact_payments(lake: Lake, target_bytes: int | None = None) -> DataFrame:
    """Compact the payment table's small files per event_date partition."""
    kwargs = {"target_bytes": target_bytes} if target_bytes else {}
    return lake.compact(PAYMENTS, BRONZE_PAYMENTS, "event_date", **kwargs)

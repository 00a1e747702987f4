"""Reports for finance, data stewards and auditors over the stored payments and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeparse import utc_date, utc_midnight
from paylake.operators.monitor import score
from paylake.operators.prices import PRICE_KEY
from paylake.operators.quality import ALLOWED_CATEGORIES
from paylake.schemas import PAYMENT_COLUMNS

BUSINESS_ZONE = "Asia/Bangkok"
#: Prices are due at 18:00 in Bangkok, which is so many minutes after midnight UTC.
PRICES_DUE_MINUTES = 11 * 60
LATE_AFTER_MINUTES = 10
#: What a plain re-delivery of a payment changes.
DELIVERY_COLUMNS = ("transaction_id", "ingestion_timestamp", "pipeline_run_id", "source_partition", "source_offset")


def business_day_summary(silver: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Payments, payers and money moved per local calendar day, channel and merchant category."""
    category = F.when(F.col("merchant_category").isin(*ALLOWED_CATEGORIES), F.col("merchant_category")).otherwise("other")
    totals = silver.groupBy(F.from_utc_timestamp("event_timestamp", zone).cast("date").alias("business_date"),
                            "channel", category.alias("category")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("sender_national_id_hash").alias("payers"),
        F.sum("amount_thb").alias("total_thb"))
    day_total = F.sum("total_thb").over(Window.partitionBy("business_date"))
    return totals.withColumn("day_share", F.try_divide("total_thb", day_total))


def payment_revisions(bronze: DataFrame) -> DataFrame:
    """Every time a later ingestion changed what is stored as a payment's latest copy."""
    compared = [c for c in PAYMENT_COLUMNS if c not in DELIVERY_COLUMNS]
    newest = F.max(F.struct("source_offset", "source_partition", *compared)).alias("now")
    versions = bronze.where("transaction_id IS NOT NULL").groupBy("transaction_id", "ingestion_timestamp").agg(newest)
    order = Window.partitionBy("transaction_id").orderBy("ingestion_timestamp")
    pairs = versions.withColumn("was", F.lag("now").over(order)).where("was IS NOT NULL")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), F.lit(c)) for c in compared)))
    return pairs.select(
        "transaction_id", F.col("ingestion_timestamp").alias("revised_at"), changed.alias("changed_columns"),
        F.col("was.amount_thb").alias("old_amount_thb"), F.col("now.amount_thb").alias("new_amount_thb"),
        (F.col("was.is_pii_masked") & ~F.col("now.is_pii_masked")).alias("left_silver")).where(F.size("changed_columns") > 0)


def null_rates(decoded: DataFrame, feed: str, fields: list[str]) -> DataFrame:
    """Share of a feed's messages that lack each field, per UTC day of arrival, against the same weekdays before."""
    days = decoded.groupBy(utc_date(F.col("timestamp")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("messages"), *(F.count_if(F.col(f).isNull()).alias(f) for f in fields))
    rates = days.unpivot(["arrival_date", "messages"], fields, "field", "nulls").select(
        F.lit(feed).alias("feed"), "field", "arrival_date", "messages", "nulls",
        (F.col("nulls") / F.col("messages")).alias("null_rate"), F.dayofweek("arrival_date").alias("_weekday"))
    return score(rates, ["field", "_weekday"], "arrival_date", "null_rate", whole_numbers=False).select(
        "feed", "field", "arrival_date", "messages", "nulls", "null_rate", "baseline_n", "baseline_mean",
        "baseline_std", "z", "is_anomalous", "status")


def price_delivery(accepted: DataFrame, listing: DataFrame) -> DataFrame:
    """How late each trading day's prices came, and which share of the listed tickers never did.

    ``accepted`` holds typed bars with the broker ``timestamp``. Weekdays without
    any delivery appear too.
    """
    normal = accepted.where("NOT is_correction").join(listing.select("ticker"), "ticker", "left_semi")
    arrivals = normal.groupBy("trade_date", "ticker").agg(F.min("timestamp").alias("arrival"))
    days = arrivals.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("delivered"), F.min("arrival").alias("first"), F.max("arrival").alias("last"))
    calendar = days.agg(F.sequence(F.min("trade_date"), F.max("trade_date")).alias("dates")).select(
        F.explode("dates").alias("trade_date"))
    listed = listing.agg(F.count(F.lit(1))).scalar()
    due = F.unix_micros(utc_midnight(F.col("trade_date"))) + PRICES_DUE_MINUTES * 60_000_000
    report = (calendar.join(days, "trade_date", "left").where("delivered IS NOT NULL OR weekday(trade_date) < 5")
              .select("trade_date", F.coalesce("delivered", F.lit(0)).alias("delivered"), listed.alias("listed"),
                      ((F.unix_micros("first") - due) / 60_000_000).alias("first_delay_minutes"),
                      ((F.unix_micros("last") - due) / 60_000_000).alias("last_delay_minutes")))
    missing = F.col("listed") - F.col("delivered")
    return report.select(
        "trade_date", "delivered", missing.alias("missing"), F.try_divide(missing, F.col("listed")).alias("missing_share"),
        "first_delay_minutes", "last_delay_minutes",
        F.coalesce(F.col("last_delay_minutes") > LATE_AFTER_MINUTES, F.lit(True)).alias("is_late"))


def correction_lag(bars: DataFrame) -> DataFrame:
    """Per trade day, how long after the normal bar its correction came and how far the close moved."""
    newest = F.max(F.struct("ingested_at", "close"))
    corrections = bars.where("is_correction").groupBy(*PRICE_KEY).agg(newest.alias("correction"))
    originals = (bars.where("NOT is_correction").join(corrections, PRICE_KEY)
                 .where("ingested_at < correction.ingested_at").groupBy(*PRICE_KEY).agg(newest.alias("original")))
    hours = (F.unix_micros("correction.ingested_at") - F.unix_micros("original.ingested_at")) / 3_600_000_000
    before = F.col("original.close")
    found = corrections.join(originals, PRICE_KEY, "left").select(
        "trade_date", "original", hours.alias("lag"),
        F.try_divide(F.abs(F.col("correction.close") - before), F.abs(before)).alias("move"))
    return found.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("corrected"), F.count_if(F.col("original").isNull()).alias("without_original"),
        F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours"),
        F.avg("move").alias("mean_move"), F.max("move").alias("max_move"))

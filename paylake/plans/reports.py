"""Report queries over the payment and price tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.operators import ingest, reports
from paylake.plans.payments import _bronze, _feed, _silver
from paylake.plans.prices import accepted_prices
from paylake.schemas import PRICE_COLUMNS
from paylake.sources.tables import read_table


def business_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, payers and money per Bangkok business day, channel and category."""
    columns = ["event_timestamp", "channel", "merchant_category", "sender_national_id_hash", "amount_thb"]
    return reports.business_day_summary(_silver(spark, data_dir, columns))


def payment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that a later ingestion made to a stored payment."""
    return reports.payment_revisions(_bronze(spark, data_dir))


def null_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rate of each required field of both feeds per arrival day, with the weekday check."""
    payments = ingest.decode_payments(_feed(spark, data_dir), ingest.LINEAGE)
    prices = ingest.decode_prices(_feed(spark, data_dir, "price_feed"), ingest.LINEAGE)
    return reports.null_rates(payments, "payments", ingest.required_fields(ingest.payment_rules())).unionByName(
        reports.null_rates(prices, "prices", ingest.required_fields(ingest.price_rules())))


def price_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness and completeness of each trading day's price delivery."""
    return reports.price_delivery(ingest.feed_bars(accepted_prices(spark, data_dir)),
                                  read_table(spark, data_dir, "ticker_listing"))


def correction_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and size of price corrections per trade day, over fed and stored bars."""
    fed = ingest.bronze_price_rows(accepted_prices(spark, data_dir), lineage=False)
    return reports.correction_lag(fed.unionByName(read_table(spark, data_dir, "bronze_prices").select(*PRICE_COLUMNS)))

"""The Bronze payment quality suite: counts, verdict and alert rows.

All checks run in one aggregation, so Bronze is scanned once for the suite
instead of once per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Merchant categories a payment may carry (exact text).
ALLOWED_CATEGORIES = ("retail", "food", "transport", "utility", "healthcare", "education")
AMOUNT_MIN = 1.0
AMOUNT_MAX = 999999.0

# Failure messages, in the order they are reported.
CRITICAL_MESSAGES = (
    ("null_transaction_ids", "{n} records have null transaction_id"),
    ("duplicate_transaction_ids", "{n} records have duplicate transaction_id"),
    ("unmasked_rows", "{n} records have is_pii_masked = False"),
)
SOFT_MESSAGES = (
    ("amount_out_of_range", "{n} records have amount outside 1.0-999999.0"),
    ("invalid_categories", "{n} records have invalid merchant_category"),
)


def quality_checks(bronze: DataFrame) -> DataFrame:
    """One row of failure counts over all Bronze payment rows."""
    tid = F.col("transaction_id")
    amount = F.col("amount_thb")
    category = F.col("merchant_category")
    distinct_ids = F.count_distinct(tid) + F.max(F.when(tid.isNull(), 1).otherwise(0))
    return bronze.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(tid.isNull()).alias("null_transaction_ids"),
        (F.count(F.lit(1)) - F.coalesce(distinct_ids, F.lit(0))).alias("duplicate_transaction_ids"),
        F.count_if(~F.col("is_pii_masked")).alias("unmasked_rows"),
        F.count_if(F.isnan(amount) | (amount < AMOUNT_MIN) | (amount > AMOUNT_MAX)).alias("amount_out_of_range"),
        F.count_if(category.isNotNull() & ~category.isin(*ALLOWED_CATEGORIES)).alias("invalid_categories"),
    )


def _messages(spec) -> F.Column:
    parts = [F.when(F.col(name) > 0, F.format_string(text.replace("{n}", "%d"), F.col(name)))
             for name, text in spec]
    return F.array_compact(F.array(*parts))


def quality_verdict(checks: DataFrame) -> DataFrame:
    """Pass/fail with ordered critical and soft messages; soft ones never fail."""
    return checks.select(
        (F.size(_messages(CRITICAL_MESSAGES)) == 0).alias("passed"),
        _messages(CRITICAL_MESSAGES).alias("critical_failures"),
        _messages(SOFT_MESSAGES).alias("soft_failures"))


def critical_alert_rows(verdict: DataFrame, table_name: str = "bronze_payments") -> DataFrame:
    """One alert row per critical message, in the verdict's order."""
    return verdict.select(F.posexplode("critical_failures").alias("pos", "message")).select(
        F.lit(table_name).alias("table_name"), F.lit("critical").alias("severity"), "message", "pos")

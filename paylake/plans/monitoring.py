"""Volume and freshness monitors over the payment facts and Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.timeparse import fixed_instant
from paylake.operators import customers, monitor
from paylake.plans.payments import CUSTOMER_COLUMNS, _bronze, _shared_silver
from paylake.session import materialize

# Default check day of the daily volume monitor and instant of the freshness check.
DEFAULT_AS_OF = "2026-02-14"
DEFAULT_FRESHNESS_AS_OF = "2026-03-01T06:00:00Z"


def _volume(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _shared_silver(spark, data_dir, CUSTOMER_COLUMNS)
    facts = customers.fact_transactions(silver, customers.customer_risk_profile(silver))
    return monitor.daily_volume(facts)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact rows per UTC day."""
    return _volume(spark, data_dir)


def weekday_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily counts of the newest 14 dates sharing the check day's weekday."""
    return monitor.weekday_history(_volume(spark, data_dir), as_of)


def volume_anomaly_latest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The check day's volume scored against its weekday history."""
    return monitor.volume_anomaly_latest(_volume(spark, data_dir), as_of)


def volume_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday two-sigma check for every day."""
    return monitor.volume_anomaly_series(_volume(spark, data_dir))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records for every day breaking the weekday two-sigma rule."""
    return monitor.volume_alerts(_volume(spark, data_dir))


def volume_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records as in ``volume_alerts``, where days without any payment count as zero."""
    return monitor.volume_alerts(monitor.with_empty_days(materialize(_volume(spark, data_dir))))


def volume_anomaly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday check per payment channel."""
    silver = _shared_silver(spark, data_dir, [*CUSTOMER_COLUMNS, "channel"])
    facts = customers.fact_transactions(silver, customers.customer_risk_profile(silver))
    return monitor.volume_anomaly_segments(facts, "channel")


def freshness_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Minutes since the newest Bronze ingestion and whether it is stale."""
    return monitor.freshness(_bronze(spark, data_dir), fixed_instant(as_of))

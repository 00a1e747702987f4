"""Volume, freshness, lateness and lineage monitors over the payment tables.

The daily series have one row per day (and segment), so their windows are
tiny; the heavy part of each monitor is one aggregation over the fact or
Bronze rows, which Spark runs with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeparse import utc_date

BASELINE_DAYS = 13
SIGMAS = 2
LAST_VALUES = 7
ALERT_TABLE = "fct_transactions"
ALERT_METRIC = "row_count"
ALERT_ACTION = "Check the hourly refresh job - last run status"
FRESHNESS_LIMIT_MINUTES = 10
ANOMALY_LABELS = ("velocity_burst", "amount_spike", "dormant_spike")


def daily_volume(facts: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Rows per UTC calendar day; days without rows are absent."""
    return facts.groupBy(utc_date(F.col(ts)).alias("dt")).agg(F.count(F.lit(1)).alias("row_count"))


def with_empty_days(volume: DataFrame) -> DataFrame:
    """``daily_volume`` with a count of zero for each day without rows between its first and last.

    A day on which nothing arrived is then judged like any other, so an outage
    raises an alert. No rows give no days.
    """
    span = volume.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("dt"))
    return days.join(volume, "dt", "left").select("dt", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def weekday_history(volume: DataFrame, as_of, days: int = BASELINE_DAYS + 1) -> DataFrame:
    """The newest ``days`` dates on or before ``as_of`` sharing its weekday."""
    day = _as_date(as_of)
    return (volume.where((F.col("dt") <= day) & (F.dayofweek("dt") == F.dayofweek(day)))
            .orderBy(F.desc("dt")).limit(days))


def round_half_even_tenths(x: Column) -> Column:
    """Round a double to one decimal, ties to even, judged on its exact value.

    ``bround`` rounds the shortest decimal spelling (0.15 -> 0.2) although the
    double 0.15 lies below the tie. Here 10x is formed exactly as the unrounded
    sum 8x + 2x plus its error term (TwoSum), and the error breaks apparent ties.
    """
    a = x * F.lit(8.0)
    b = x * F.lit(2.0)
    s = a + b
    bb = s - a
    err = (a - (s - bb)) + (b - bb)
    f = F.floor(s).cast("double")
    d = s - f
    up = (d > 0.5) | ((d == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(f, F.lit(2.0)) != 0))))
    n = F.when(up, f + 1).otherwise(f)
    return F.when(x.isNotNull() & ~F.isnan(x), n / F.lit(10.0)).otherwise(x)


def score(series: DataFrame, partition: list[str], order: str = "dt", value: str = "row_count",
          baseline: int = BASELINE_DAYS, whole_numbers: bool = True) -> DataFrame:
    """Score each row against the up to ``baseline`` previous rows of its partition.

    The flag of whole numbers is decided exactly: with n baseline points of sum S and sum of
    squares Q, |x - mean| > 2 sd  <=>  (n x - S)^2 (n - 1) > 4 n (n Q - S^2).
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-baseline, -1)
    x = F.col(value)
    n = F.count(x).over(w)
    dec = "decimal(38,0)"
    s = F.sum(x.cast(dec)).over(w)
    q = F.sum((x.cast(dec) * x.cast(dec)).cast(dec)).over(w)
    lo = F.min(x).over(w)
    hi = F.max(x).over(w)
    scored = series.select(
        *series.columns,
        n.cast("int").alias("baseline_n"),
        F.avg(x.cast("double")).over(w).alias("baseline_mean"),
        F.when(n >= 2, F.stddev_samp(x.cast("double")).over(w)).alias("baseline_std"),
        s.alias("_s"), q.alias("_q"), lo.alias("_lo"), hi.alias("_hi"))
    bn = F.col("baseline_n").cast(dec)
    status = (F.when(F.col("baseline_n") < 2, F.lit("insufficient_history"))
              .when(F.col("_lo") == F.col("_hi"), F.lit("zero_variance"))
              .otherwise(F.lit("ok")))
    dev = bn * x.cast(dec) - F.col("_s")
    anomalous = (dev * dev * (bn - 1)) > (F.lit(SIGMAS * SIGMAS).cast(dec) * bn * (bn * F.col("_q") - F.col("_s") * F.col("_s")))
    if not whole_numbers:
        anomalous = F.abs(x - F.col("baseline_mean")) > SIGMAS * F.col("baseline_std")
    return scored.select(
        *series.columns, "baseline_n", "baseline_mean", "baseline_std",
        F.when(status == "ok", (x - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
        F.coalesce((status == "ok") & anomalous, F.lit(False)).alias("is_anomalous"),
        status.alias("status"))


def volume_anomaly_series(volume: DataFrame) -> DataFrame:
    """Every day scored against the up to 13 previous dates of its weekday."""
    scored = score(volume.withColumn("_dow", F.dayofweek("dt")), ["_dow"])
    return scored.select(F.col("dt").alias("current_date"), F.col("row_count").alias("current_value"),
                         "baseline_n", "baseline_mean", "baseline_std", "z", "is_anomalous", "status")


def volume_anomaly_latest(volume: DataFrame, as_of) -> DataFrame:
    """The check day's score: the newest weekday date on or before ``as_of``."""
    history = weekday_history(volume, as_of)
    scored = volume_anomaly_series(history)
    newest = Window.partitionBy(F.lit(1)).orderBy(F.desc("current_date"))
    return (scored.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
            .select(_as_date(as_of).alias("as_of"), "current_date", "current_value", "baseline_n",
                    "baseline_mean", "baseline_std", "z", "is_anomalous", "status"))


def volume_anomaly_segments(facts: DataFrame, segment: str = "channel") -> DataFrame:
    """The weekday check applied to each segment's own daily series."""
    volume = facts.groupBy(F.col(segment), utc_date(F.col("event_timestamp")).alias("dt")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    scored = score(volume.withColumn("_dow", F.dayofweek("dt")), [segment, "_dow"])
    return scored.select(segment, F.col("dt").alias("current_date"), F.col("row_count").alias("current_value"),
                         "baseline_n", "baseline_mean", "baseline_std", "z", "is_anomalous", "status")


def _whole(x: Column) -> Column:
    return F.bround(x, 0).cast("long").cast("string")


def volume_alerts(volume: DataFrame) -> DataFrame:
    """An alert record for every day whose volume breaks the two-sigma rule."""
    series = volume_anomaly_series(volume)
    recent = Window.partitionBy(F.dayofweek("dt")).orderBy("dt").rowsBetween(-(LAST_VALUES - 1), 0)
    last7 = volume.select(F.col("dt").alias("current_date"),
                          F.reverse(F.collect_list("row_count").over(recent)).alias("last_7"))
    flagged = series.where("is_anomalous").join(last7, "current_date")
    mean, std = F.col("baseline_mean"), F.col("baseline_std")
    return flagged.select(
        F.col("current_date").alias("alert_date"), F.lit(ALERT_TABLE).alias("table_name"),
        F.lit(ALERT_METRIC).alias("metric"), "current_value", "baseline_mean", "baseline_std",
        F.concat(_whole(mean - SIGMAS * std), F.lit("-"), _whole(mean + SIGMAS * std)).alias("expected_range"),
        round_half_even_tenths(F.col("z")).alias("deviation"),
        "last_7", F.lit(ALERT_ACTION).alias("action"))


def freshness(bronze: DataFrame, as_of, limit_minutes: float = FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Minutes since the newest ingestion and whether the table is stale."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of)
    newest = bronze.agg(F.max("ingestion_timestamp").alias("newest_ingestion"))
    minutes = (F.unix_micros(at) - F.unix_micros(F.col("newest_ingestion"))) / F.lit(60_000_000.0)
    out = newest.select(at.cast("timestamp").alias("as_of"), "newest_ingestion", minutes.alias("minutes_since"))
    stale = F.col("newest_ingestion").isNull() | (F.col("minutes_since") > limit_minutes)
    message = F.when(stale & F.col("newest_ingestion").isNotNull(),
                     F.concat(F.lit("ALERT: Bronze ingestion inactive for "),
                              _whole(F.col("minutes_since")), F.lit(" minutes")))
    return out.select("as_of", "newest_ingestion", "minutes_since", stale.alias("is_stale"), message.alias("message"))


def anomaly_label_summary(silver: DataFrame) -> DataFrame:
    """Per UTC day: payments, producer-labelled anomalies, share and each label."""
    label = F.col("anomaly_type")
    return silver.groupBy(utc_date(F.col("event_timestamp")).alias("dt")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        (F.count_if(F.col("is_anomaly")) / F.count(F.lit(1))).alias("anomaly_share"),
        *[F.count_if(label == name).alias(name) for name in ANOMALY_LABELS])


def late_arrival_report(accepted: DataFrame) -> DataFrame:
    """Per event day: how late accepted messages reached the topic.

    ``accepted`` holds the broker ``timestamp`` and the parsed ``event_ts``.
    """
    lateness = F.unix_micros("timestamp") - F.unix_micros("event_ts")
    return accepted.groupBy(utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lateness > F.lit(10 * 60 * 1_000_000)).alias("late_10_min"),
        F.count_if(lateness > F.lit(24 * 3600 * 1_000_000)).alias("late_1_day"),
        (F.max(lateness) / F.lit(1_000_000.0)).alias("max_lateness_seconds"))


def event_date_mismatches(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose partition date is not the UTC date of their event time."""
    utc = utc_date(F.col("event_timestamp"))
    return bronze.where(~F.col("event_date").eqNullSafe(utc)).select(
        "source_partition", "source_offset", "ingestion_timestamp", "transaction_id",
        "event_timestamp", "event_date", utc.alias("utc_date"))


def duplicate_payments_report(bronze: DataFrame) -> DataFrame:
    """Every non-null payment id stored more than once, with how copies differ."""
    latest = F.max(F.struct("ingestion_timestamp", "source_offset", "source_partition", "is_pii_masked"))
    grouped = bronze.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("source_partition", "source_offset")).alias("_positions"),
        F.count_distinct("amount_thb").alias("distinct_amounts"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
        latest.alias("_latest"))
    return grouped.where(F.col("copies") > 1).select(
        "transaction_id", "copies", (F.col("copies") - F.col("_positions")).alias("replayed_copies"),
        "distinct_amounts", "first_ingestion", "last_ingestion",
        F.col("_latest.is_pii_masked").alias("latest_is_masked"))


def quarantine_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages per topic, reason and UTC arrival day (broker time)."""
    return rejects.groupBy("source_topic", "rejection_reason",
                           utc_date(F.col("timestamp")).alias("arrival_date")) \
        .agg(F.count(F.lit(1)).alias("rejected"))


# A raw national id (13 digits) or raw account ('TH' and 10 digits) inside a stored record.
RAW_NATIONAL_ID = r"(^|[^0-9a-f])[0-9]{13}([^0-9a-f]|$)"
RAW_ACCOUNT = r"TH[0-9]{10}"


def quarantine_pii_audit(quarantine: DataFrame) -> DataFrame:
    """Per topic and reason: stored rejects, and how many still hold a raw id or account.

    Both counts of raw personal data should be zero when rejects are redacted.
    """
    record = F.coalesce(F.col("original_record"), F.lit(""))
    return quarantine.groupBy("source_topic", "rejection_reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_if(record.rlike(RAW_NATIONAL_ID)).alias("with_raw_national_id"),
        F.count_if(record.rlike(RAW_ACCOUNT)).alias("with_raw_account"))


def reconcile_topic(feed: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per topic partition, whether each message was stored exactly once, in Bronze or in quarantine.

    ``bronze`` and ``quarantine`` are the rows that the runs in question appended.
    ``absent_offsets`` counts offsets that the topic itself lacks between its first
    and last: messages lost before ingestion. Messages are matched by position
    alone; one shuffle of positions serves all counts.
    """
    sides = {"messages": feed.select("partition", "offset"),
             "in_bronze": bronze.select("source_partition", "source_offset"),
             "in_quarantine": quarantine.select("source_partition", "source_offset")}
    rows = None
    for side, positions in sides.items():
        marked = positions.toDF("partition", "offset").select(
            F.col("partition").cast("int"), "offset", *(F.lit(int(name == side)).cast("bigint").alias(name) for name in sides))
        rows = marked if rows is None else rows.unionByName(marked)
    positions = rows.groupBy("partition", "offset").agg(*(F.sum(name).alias(name) for name in sides)).where("messages > 0")
    stored = F.col("in_bronze") + F.col("in_quarantine")

    def messages(where: Column) -> Column:
        return F.sum(F.when(where, F.col("messages")).otherwise(0))
    return positions.groupBy("partition").agg(
        F.sum("messages").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("absent_offsets"),
        messages(F.col("in_bronze") > 0).alias("in_bronze"), messages(F.col("in_quarantine") > 0).alias("in_quarantine"),
        messages(stored == 0).alias("unstored"), messages(stored > 1).alias("stored_repeatedly"))

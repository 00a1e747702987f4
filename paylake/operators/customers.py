"""Silver payments, customer statistics, risk tiers and the payment facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.timeparse import utc_midnight
from paylake.operators.timeline import DEFAULT_BUCKET_SECONDS, bucket_of, running_totals
from paylake.schemas import SILVER_PAYMENT_COLUMNS
from paylake.session import materialize

# Risk tier thresholds: HIGH needs both, MEDIUM either.
HIGH_MIN_AVERAGE = 5000
HIGH_MIN_COUNT = 100
MEDIUM_MIN_AVERAGE = 2000
MEDIUM_MIN_COUNT = 50
TIERS = ("HIGH", "MEDIUM", "LOW")
OPEN_END_DATE = "9999-12-31"

# Order that decides which stored copy of a payment is the latest.
LATEST_COPY_ORDER = ("ingestion_timestamp", "source_offset", "source_partition")


def latest_copy(bronze: DataFrame, key: str = "transaction_id",
                order: tuple[str, ...] = LATEST_COPY_ORDER) -> DataFrame:
    """The latest stored row per key (null keys form one group).

    Expressed as ``max(struct(order..., rest...))`` so that Spark aggregates
    partially on the map side: a hot key (such as the group of null ids) is
    reduced inside each input partition before the shuffle instead of landing
    whole in one window task.
    """
    rest = [c for c in bronze.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    winners = bronze.groupBy(key).agg(F.max(packed).alias("_w"))
    return winners.select(key, *[F.col(f"_w.{c}").alias(c) for c in list(order) + rest]).select(bronze.columns)


def silver_payments(bronze: DataFrame, columns: list[str] = SILVER_PAYMENT_COLUMNS) -> DataFrame:
    """Latest copy of each payment id, kept only when that copy is masked.

    Name the ``columns`` a job needs: only these are read and shuffled.
    """
    needed = {"transaction_id", *LATEST_COPY_ORDER, "is_pii_masked", *columns}
    latest = latest_copy(bronze.select(*[c for c in bronze.columns if c in needed]))
    return latest.where(F.col("is_pii_masked")).select(*columns)


def cents(amount: Column) -> Column:
    """An amount rounded to cents as an exact decimal (null when not finite)."""
    return amount.try_cast("decimal(20,2)")


def customer_totals(silver: DataFrame) -> DataFrame:
    """Per sender: count, exact cent sum, mean, first and last payment time."""
    return silver.groupBy("sender_national_id_hash").agg(
        F.avg("amount_thb").alias("avg_amount_thb"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.sum(cents(F.col("amount_thb"))).alias("sum_cents"))


def customer_stats(silver: DataFrame) -> DataFrame:
    """Average amount, payment count, first and last payment time per sender."""
    return customer_totals(silver).drop("sum_cents")


def risk_tier(total_cents: Column, count: Column) -> Column:
    """Tier from an exact amount total and a count; the mean is never rounded.

    ``avg >= x`` is decided as ``total >= x * count`` on decimals.
    """
    def avg_at_least(x: int) -> Column:
        return total_cents >= count * F.lit(x)

    return (F.when(avg_at_least(HIGH_MIN_AVERAGE) & (count >= HIGH_MIN_COUNT), F.lit("HIGH"))
            .when(avg_at_least(MEDIUM_MIN_AVERAGE) | (count >= MEDIUM_MIN_COUNT), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def customer_risk_profile(silver: DataFrame) -> DataFrame:
    """One row per sender with its present tier, valid from its first payment on."""
    totals = customer_totals(silver)
    return totals.select(
        F.col("sender_national_id_hash").alias("customer_hash"),
        risk_tier(F.col("sum_cents"), F.col("transaction_count")).alias("risk_tier"),
        F.col("first_seen").alias("valid_from"),
        F.lit(OPEN_END_DATE).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"))


def fact_transactions(silver: DataFrame, profile: DataFrame) -> DataFrame:
    """Silver payments with the sender's tier through the inclusive validity join.

    Senders grow with the data, so the join is left to Spark: a sort-merge join
    on the sender hash, with adaptive execution splitting a hot sender's
    partition or switching to a broadcast when the profile is measured small.
    """
    dim = profile.select("customer_hash", "risk_tier", "valid_from", "valid_to")
    joined = silver.join(
        dim,
        (silver["sender_national_id_hash"] == dim["customer_hash"])
        & (silver["event_timestamp"] >= dim["valid_from"])
        & (silver["event_timestamp"] <= utc_midnight(dim["valid_to"])),
        "inner")
    return joined.select(*[silver[c] for c in silver.columns], dim["risk_tier"])


# ------------------------------------------------------------ tier history

def tier_points(silver: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The tier after every instant at which a sender paid.

    Payments are first reduced to one row per (sender, instant), then running
    totals come from bucketed prefix sums. Columns: customer_hash, t, n, s,
    risk_tier, prev_tier (the tier at the sender's previous instant, or null).
    """
    points = silver.groupBy(F.col("sender_national_id_hash").alias("customer_hash"),
                            F.col("event_timestamp").alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("amount_thb"))).alias("s"))
    points = points.withColumn("s", F.coalesce("s", F.lit(0).cast("decimal(30,2)")))
    totals = running_totals(points, "customer_hash", "t", ["n", "s"], bucket_seconds)
    tiers = totals.withColumn("risk_tier", risk_tier(F.col("cum_s"), F.col("cum_n")))
    # The previous instant's tier: inside a bucket by lag; for a bucket's first
    # instant, from the totals before the instant (cum - own), which are the
    # totals at the previous instant.
    in_bucket = Window.partitionBy("customer_hash", "_b").orderBy("t")
    before_n = F.col("cum_n") - F.col("n")
    before_s = F.col("cum_s") - F.col("s")
    tiers = tiers.withColumn("_b", bucket_of(F.col("t"), bucket_seconds))
    prev = F.coalesce(F.lag("risk_tier").over(in_bucket),
                      F.when(before_n > 0, risk_tier(before_s, before_n)))
    return tiers.withColumn("prev_tier", prev)


def customer_risk_history(silver: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Type 2 history: one half-open interval per run of equal tiers per sender."""
    # The tier points feed two branches below; continue from one written copy.
    points = materialize(tier_points(silver, bucket_seconds))
    starts = points.where(F.col("prev_tier").isNull() | (F.col("prev_tier") != F.col("risk_tier")))
    starts = starts.select("customer_hash", F.col("t").alias("valid_from"), "risk_tier", "_b")
    # The next run start: inside a bucket by lead; otherwise the first start of
    # the next bucket that has one (a window over one row per bucket).
    in_bucket = Window.partitionBy("customer_hash", "_b").orderBy("valid_from")
    firsts = starts.groupBy("customer_hash", "_b").agg(F.min("valid_from").alias("_first"))
    later = Window.partitionBy("customer_hash").orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("customer_hash", "_b",
                           F.first("_first", ignorenulls=True).over(later).alias("_next_bucket_start"))
    linked = starts.join(firsts, ["customer_hash", "_b"])
    next_start = F.coalesce(F.lead("valid_from").over(in_bucket), F.col("_next_bucket_start"))
    open_end = utc_midnight(F.lit(OPEN_END_DATE).cast("date"))
    return linked.select(
        "customer_hash", "risk_tier", "valid_from",
        F.coalesce(next_start, open_end).alias("valid_to"),
        next_start.isNull().alias("is_current"))


def risk_tier_transitions(history: DataFrame) -> DataFrame:
    """Every change of tier: the start of each history row after a sender's first."""
    w = Window.partitionBy("customer_hash").orderBy("valid_from")
    # History rows exist only where a tier changes, so per-sender groups are small.
    with_prev = history.select("customer_hash", F.col("valid_from").alias("changed_at"),
                               F.lag("risk_tier").over(w).alias("from_tier"),
                               F.col("risk_tier").alias("to_tier"))
    return with_prev.where(F.col("from_tier").isNotNull())


def fact_transactions_history(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Silver payments with the tier their sender had at the payment's instant."""
    dim = history.select("customer_hash", "risk_tier", "valid_from", "valid_to")
    joined = silver.join(
        dim,
        (silver["sender_national_id_hash"] == dim["customer_hash"])
        & (silver["event_timestamp"] >= dim["valid_from"])
        & (silver["event_timestamp"] < dim["valid_to"]),
        "inner")
    return joined.select(*[silver[c] for c in silver.columns], dim["risk_tier"])


def risk_tier_counts(profile: DataFrame, facts: DataFrame) -> DataFrame:
    """Senders and payments per tier; all three tiers present."""
    spark = profile.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "risk_tier string, _pos int")
    senders = profile.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("senders"))
    payments = facts.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("payments"))
    # Three rows at most on each side: broadcast joins.
    out = (tiers.join(F.broadcast(senders), "risk_tier", "left")
           .join(F.broadcast(payments), "risk_tier", "left")
           .select("risk_tier", "_pos",
                   F.coalesce("senders", F.lit(0)).alias("senders"),
                   F.coalesce("payments", F.lit(0)).alias("payments")))
    total = F.sum("senders").over(Window.partitionBy(F.lit(1)))
    return out.select("risk_tier", "senders", "payments",
                      F.try_divide(F.col("senders").cast("double"), total.cast("double")).alias("sender_share"),
                      "_pos").orderBy("_pos").drop("_pos")

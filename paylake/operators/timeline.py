"""Per-key time-series building blocks that survive very hot keys.

A window partitioned only by a key sends every row of that key to one task, so
one sender holding a third of all payments would make one task process a third
of the data. These helpers split each key's timeline into time buckets:

* running totals are computed inside (key, bucket) windows and shifted by the
  totals of earlier buckets, which come from a per-(key, bucket) aggregate that
  is small (one row per bucket that has data);
* trailing range windows are evaluated inside (key, bucket) partitions whose
  rows also carry a copy of the previous bucket's tail (a halo) as context.

Both reduce the largest task from "all rows of the hottest key" to "all rows of
the hottest key in one bucket".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
DEFAULT_BUCKET_SECONDS = 6 * 3600


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * MICROS_PER_SECOND)).cast("long")


def running_totals(points: DataFrame, key: str, ts: str, values: list[str],
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, inclusive: bool = True,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over the key's rows at or before ``ts``.

    ``points`` must hold one row per (key, ts). With ``inclusive=False`` the row's
    own instant is excluded (strictly before).
    """
    bucketed = points.withColumn("_bucket", bucket_of(F.col(ts), bucket_seconds))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(*[F.sum(v).alias(f"_b_{v}") for v in values])
    # Sum of all earlier buckets of the key. One row per (key, bucket): at most
    # span / bucket rows per key, so this window stays small even for hot keys.
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, "_bucket", *[F.coalesce(F.sum(f"_b_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values])
    within = Window.partitionBy(key, "_bucket").orderBy(ts)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = bucketed.join(offsets, [key, "_bucket"])
    return joined.select(
        *[c for c in bucketed.columns if c != "_bucket"], "_bucket",
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(frame), F.lit(0))).alias(f"{prefix}{v}")
          for v in values]).drop("_bucket")


def with_halo(rows: DataFrame, ts: str, reach_seconds: int, bucket_seconds: int) -> DataFrame:
    """Assign rows to time buckets and copy each bucket's tail into the next one.

    Adds ``_bucket`` and ``_home`` (false on the copies). A trailing window of
    length up to ``reach_seconds`` evaluated per (key, _bucket) then sees every
    row it needs, provided ``reach_seconds <= bucket_seconds``.
    """
    if reach_seconds > bucket_seconds:
        raise ValueError("the look-back must not exceed the bucket width")
    micros = F.unix_micros(F.col(ts))
    width = F.lit(bucket_seconds * MICROS_PER_SECOND)
    bucket = F.floor(micros / width).cast("long")
    bucket_end = (bucket + 1) * width
    home = rows.withColumn("_bucket", bucket).withColumn("_home", F.lit(True))
    tail = (rows.where(micros >= bucket_end - F.lit(reach_seconds * MICROS_PER_SECOND))
            .withColumn("_bucket", bucket + 1).withColumn("_home", F.lit(False)))
    return home.unionByName(tail)

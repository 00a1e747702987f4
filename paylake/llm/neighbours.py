"""The row that follows each row in the order of a key."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2000
MOST_RANGES = 1 << 17
#: Rows without a key come last.
LAST_KEY = (1 << 63) - 1


def _range_of(key: Column, edges: list[int]) -> Column:
    """How many of the sorted ``edges`` are at or below the key, by halving."""
    known, steps = F.lit(np.array(edges, np.int64)), [1 << i for i in reversed(range(len(edges).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        return F.when(F.get(known, found + width - 1) <= key, found + width).otherwise(found)
    return F.aggregate(F.lit(np.array(steps, np.int32)), F.lit(0), step) if edges else F.lit(0)


def with_next(rows: DataFrame, keys: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds next_<column> of the row that follows by ascending ``key``; the first row follows the last.

    ``keys`` holds the keys of the same rows and is read first, so that costly
    columns of ``rows`` are computed once only. Rows are dealt into ranges of the
    key. The first row of each range also goes, as a visitor, to the range before
    it, so every row finds its next in its own range. Rows of one key follow each
    other by the values of ``columns``; rows without a key come last.
    """
    own = F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_KEY))
    own_keys = keys.select(own.alias("key"))
    count, least = own_keys.agg(F.count(F.lit(1)), F.min("key")).first()
    ranges = min(MOST_RANGES, math.ceil(count / ROWS_PER_RANGE))
    edges = []
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        edges = sorted(set(own_keys.agg(F.percentile_approx("key", shares, max(10_000, 4 * ranges))).first()[0]) - {least})
    home = _range_of(F.col("_key"), edges)
    dealt = rows.withColumn("_key", own).withColumn("_home", home)
    is_edge = F.get(F.lit(np.array(edges, np.int64)), F.col("_home") - 1) == F.col("_key") if edges else F.lit(False)
    before = F.when(is_edge, F.col("_home") - 1).when(F.col("_key") == F.lit(least), F.lit(len(edges)))
    # With a single range the first row needs no visit: it is at hand for the last one.
    visits = F.when(before != F.col("_home"), before)
    dealt = dealt.withColumn("_range", F.explode(F.array_compact(F.array(F.col("_home"), visits))))
    wraps = (F.col("_range") != F.col("_home")) & (F.col("_key") == F.lit(least))
    order = Window.partitionBy("_range").orderBy(wraps.cast("int"), "_key", *columns)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = (F.coalesce(F.lead(F.struct(*columns)).over(order), F.first(F.struct(*columns)).over(whole)))
    found = dealt.withColumn("_next", following).where("_range = _home")
    return found.select(*rows.columns, *(F.col("_next")[c].alias(f"next_{c}") for c in columns))

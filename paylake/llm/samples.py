"""Bounded, repeatable samples for fitting models, and bounded batches for Python functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30
BATCH_BYTES = "2m"


def use_small_batches(spark: SparkSession) -> None:
    """Hand documents to Python functions in batches of a few megabytes; texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sample_per_label(rows: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each label at most, chosen by the hash of ``key``.

    Labels with fewer rows are kept whole; rows without a label are left out. The
    choice is a plain filter, so a label that holds most rows is no hot key.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chance = F.lit(None)
    for row in counts:
        chance = F.when(F.col(label) == row[label], F.lit(limit / row["count"])).otherwise(chance)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(HASH_RANGE)) < chance * HASH_RANGE)


def sample_rows(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by the hash of ``key``; fewer rows are kept whole."""
    chance = limit / max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(HASH_RANGE)) < chance * HASH_RANGE)

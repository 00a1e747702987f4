"""Silver prices, the ticker dimension, daily returns and price upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.schemas import PRICE_COLUMNS, SILVER_PRICE_COLUMNS

PRICE_KEY = ["ticker", "trade_date"]
# Order that decides which delivery of a bar wins among feed messages.
FEED_WINNER_ORDER = ("ingested_at", "timestamp", "partition", "offset")


def _latest_by(df: DataFrame, key: list[str], order: tuple[str, ...], keep: list[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (map-side partial aggregation)."""
    rest = [c for c in keep if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*key).agg(F.max(packed).alias("_w"))
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in order if c in keep],
                    *[F.col(f"_w.{c}").alias(c) for c in rest]))


def latest_bars(bronze_prices: DataFrame) -> DataFrame:
    """The latest stored row per (ticker, trade_date), all columns."""
    return _latest_by(bronze_prices, PRICE_KEY, ("ingested_at",), PRICE_COLUMNS).select(*PRICE_COLUMNS)


def silver_prices(bronze_prices: DataFrame, corrections: str = "apply") -> DataFrame:
    """Latest bar per ticker and day.

    ``corrections="apply"`` keeps a corrected bar with its corrected values;
    ``"drop"`` reproduces the model in which a key whose latest row is a
    correction disappears.
    """
    latest = latest_bars(bronze_prices)
    if corrections == "drop":
        latest = latest.where(~F.col("is_correction"))
    elif corrections != "apply":
        raise ValueError("corrections must be 'apply' or 'drop'")
    return latest.select(*SILVER_PRICE_COLUMNS)


def ticker_dimension(listing: DataFrame) -> DataFrame:
    """Ticker, company, sector and size tier of each listed ticker."""
    return listing.select("ticker", "company_name", "sector", "market_cap_tier")


def daily_returns(silver: DataFrame, dimension: DataFrame, short_bars: int = 7,
                  long_bars: int = 30) -> DataFrame:
    """7- and 30-bar simple returns per listed ticker and day.

    Lags count bars, not calendar days. A ticker's bars are one per trading day,
    so each window partition is bounded by the calendar, not by data volume.
    """
    dim = dimension.select("ticker", "sector", "market_cap_tier")
    joined = silver.select("ticker", "trade_date", "close").join(dim, "ticker")
    w = Window.partitionBy("ticker").orderBy("trade_date")

    def simple_return(n: int):
        prev = F.lag("close", n).over(w)
        return F.try_divide(F.col("close") - prev, F.when(prev != 0, prev))

    return joined.select("ticker", "trade_date", "close", "sector", "market_cap_tier",
                         simple_return(short_bars).alias("return_7d"),
                         simple_return(long_bars).alias("return_30d"))


# ---------------------------------------------------------------- upserts

def reduce_feed_bars(bars: DataFrame) -> DataFrame:
    """Feed bars (with broker timestamp, partition, offset) to one row per key:
    the greatest ingested_at, then broker timestamp, partition and offset."""
    keep = PRICE_COLUMNS + ["timestamp", "partition", "offset"]
    return _latest_by(bars, PRICE_KEY, FEED_WINNER_ORDER, keep)


def merge_corrections(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target`` on (ticker, trade_date).

    Every matched target row takes the source row's values, so multiplicity is
    kept; source keys absent from the target are inserted once.
    """
    src = source.select(*PRICE_COLUMNS)
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in PRICE_COLUMNS])
    matched = target.join(s, (target["ticker"] == s["_s_ticker"]) & (target["trade_date"] == s["_s_trade_date"]),
                          "left")
    updated = matched.select(*[F.when(F.col("_s_ticker").isNotNull(), F.col(f"_s_{c}")).otherwise(target[c]).alias(c)
                               for c in PRICE_COLUMNS])
    inserted = src.join(target.select(*PRICE_KEY).distinct(), PRICE_KEY, "left_anti")
    return updated.unionByName(inserted)


def replace_keys(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Every key of ``winners`` ends with exactly its winner row; others unchanged."""
    kept = target.join(winners.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(winners.select(*PRICE_COLUMNS))


def overwrite_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every trade_date present in ``batch`` holds exactly the batch rows of that date."""
    dates = batch.select("trade_date").distinct()
    kept = target.join(dates, "trade_date", "left_anti").select(*PRICE_COLUMNS)
    return kept.unionByName(batch.select(*PRICE_COLUMNS))


def correction_audit(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per merge-source key: the stored close before the merge and the new close."""
    before = _latest_by(target, PRICE_KEY, ("ingested_at", "close"), PRICE_COLUMNS) \
        .select(*PRICE_KEY, F.col("close").alias("old_close"), F.lit(True).alias("_stored"))
    src = source.select(*PRICE_KEY, F.col("close").alias("new_close"),
                        F.col("ingested_at").alias("correction_ingested_at"))
    joined = src.join(before, PRICE_KEY, "left")
    return joined.select(*PRICE_KEY, "old_close", "new_close",
                         (F.col("new_close") - F.col("old_close")).alias("close_change"),
                         "correction_ingested_at", F.col("_stored").isNull().alias("is_insert"))

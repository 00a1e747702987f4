"""Streaming ingestion of the price topic: quarantine rejects, upsert bars by key.

Every key (ticker, trade_date) mentioned by the feed must end with its single
winning message: greatest ``ingested_at``, then broker timestamp, partition and
offset. A micro-batch only sees part of the feed, so the stream notes the
position of every winner in a ledger, to which it only appends; a batch's winner
replaces the stored bar only when it beats the greatest entry of its key. The
result therefore does not depend on where micro-batches are cut. Bars are
rewritten only in the trade_date partitions of winning keys, and a replayed batch
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paylake.operators import ingest, prices
from paylake.plans import jobs
from paylake.schemas import PRICE_TOPIC
from paylake.sources.lake import Lake
from paylake.streaming.payments import drop_stored, utc_now

LEDGER = "price_ledger"
LEDGER_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
])


class PriceStream:
    """Bronze ingestion of one price stream with key upserts."""

    def __init__(self, lake: Lake, run_id: str | None = None, clock: Callable[[], dt.datetime] = utc_now,
                 on_step: Callable[[str, int], None] | None = None):
        self.lake = lake
        self.run_id = run_id or str(uuid.uuid4())
        self.clock = clock
        self.on_step = on_step or (lambda step, epoch: None)
        self._guard = True

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        staged = ingest.stage_prices(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n_accepted, n_rejected = ingest.outcome_counts(staged)
            if n_accepted + n_rejected == 0:
                return
            rejected = staged.where(F.col("rejection_reason").isNotNull())
            if self._guard and n_rejected:
                rejected = drop_stored(rejected, jobs.read_quarantine(self.lake, PRICE_TOPIC))
                n_rejected = rejected.count()
            if n_rejected:
                self.lake.append(ingest.quarantine_prices(rejected, self.run_id, F.lit(self.clock()).cast("timestamp")),
                                 jobs.PRICE_QUARANTINE)
            self.on_step("quarantine", epoch_id)
            if n_accepted:
                winners = prices.reduce_feed_bars(ingest.feed_bars(staged.where(F.col("rejection_reason").isNull())))
                self._upsert(winners.persist(StorageLevel.MEMORY_AND_DISK))
                winners.unpersist()
            self.on_step("bronze", epoch_id)
            self._guard = False
        finally:
            staged.unpersist()

    def _upsert(self, winners: DataFrame) -> None:
        dates = [row[0] for row in winners.select("trade_date").distinct().collect()]
        order = F.struct("ingested_at", "timestamp", "partition", "offset")
        known = (self.lake.read(LEDGER, LEDGER_SCHEMA).where(F.col("trade_date").isin(dates))
                 .groupBy("ticker", "trade_date").agg(F.max(order).alias("_known")))
        # ``fresh`` is only read before the ledger grows, so recomputing it after
        # a lost cache block gives the same rows.
        fresh = (winners.join(known, ["ticker", "trade_date"], "left").where(F.col("_known").isNull() | (order > F.col("_known")))
                 .select(*winners.columns).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            if not fresh.isEmpty():
                jobs.upsert_bars(self.lake, fresh)
                self.lake.append(fresh.select(*[f.name for f in LEDGER_SCHEMA.fields]), LEDGER, "trade_date")
        finally:
            fresh.unpersist()

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
        self._guard = True
        jobs.create_bronze_tables(self.lake)
        self.lake.create(LEDGER, LEDGER_SCHEMA, "trade_date")
        writer = (source.writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "30 seconds"})))
        if name:
            writer = writer.queryName(name)
        return writer.start()

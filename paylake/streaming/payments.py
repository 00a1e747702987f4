"""Streaming ingestion of the payment topic into Bronze and quarantine.

Each micro-batch is handled by ``foreachBatch``: the batch is decoded and
judged once (persisted), rejects are appended to quarantine and accepted rows
to the date-partitioned Bronze table. Spark's checkpoint makes the source
replay an unfinished micro-batch after a restart; since the two appends are
separate commits, the first micro-batch after every start drops messages whose
(partition, offset) a sink already holds, so no message is stored twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions.masking import LAKE_SALT
from paylake.functions.timeparse import parse_instant
from paylake.operators import ingest
from paylake.plans import jobs
from paylake.schemas import PAYMENT_TOPIC
from paylake.sources.lake import Lake

#: Name of the observed counts of judged messages in a payment stream's progress.
METRICS = "payments"
SEVERAL_STATEFUL_OPERATORS = "spark.sql.streaming.statefulOperator.allowMultiple"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def drop_stored(batch: DataFrame, stored: DataFrame, part: str = "partition", off: str = "offset",
                stored_part: str = "source_partition", stored_off: str = "source_offset") -> DataFrame:
    """Messages of ``batch`` whose (partition, offset) the sink does not hold yet.

    Only the stored rows inside the batch's offset range are read, which
    Parquet min/max statistics prune to a few row groups.
    """
    bounds = batch.agg(F.min(off).alias("lo"), F.max(off).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return batch
    near = stored.where(F.col(stored_off).between(bounds["lo"], bounds["hi"])) \
        .select(F.col(stored_part).alias("_p"), F.col(stored_off).alias("_o"))
    return batch.join(near, (batch[part] == near["_p"]) & (batch[off] == near["_o"]), "left_anti")


class PaymentStream:
    """Bronze ingestion of one payment stream.

    ``on_step(step, epoch_id)`` is called after each sink write ("quarantine",
    "bronze"). How many messages each micro-batch judged is observed while it is
    written, without a job of its own: the query's progress, and so any
    ``StreamingQueryListener``, has ``accepted`` and ``rejected`` under ``METRICS``.
    """

    def __init__(self, lake: Lake, run_id: str | None = None, clock: Callable[[], dt.datetime] = utc_now,
                 redact: bool = True, on_step: Callable[[str, int], None] | None = None,
                 salt: str = LAKE_SALT):
        self.lake = lake
        self.run_id = run_id or str(uuid.uuid4())
        self.clock = clock
        self.redact = redact
        self.salt = salt
        self.on_step = on_step or (lambda step, epoch: None)
        self._guard = True

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        """Store one batch of messages as they come from the topic."""
        self.store(ingest.stage_payments(batch), epoch_id)

    def store(self, judged: DataFrame, epoch_id: int) -> None:
        batch_time = F.lit(self.clock()).cast("timestamp")
        staged = judged.persist(StorageLevel.MEMORY_AND_DISK)  # read once, which also keeps the observed counts right
        try:
            if staged.isEmpty():
                return
            rejected = staged.where(F.col("rejection_reason").isNotNull())
            accepted = staged.where(F.col("rejection_reason").isNull())
            if self._guard:
                rejected = drop_stored(rejected, jobs.read_quarantine(self.lake, PAYMENT_TOPIC))
                accepted = drop_stored(accepted, jobs.read_payments(self.lake))
            if not rejected.isEmpty():
                self.lake.append(ingest.quarantine_payments(rejected, self.run_id, batch_time, self.salt, self.redact),
                                 jobs.PAYMENT_QUARANTINE)
            self.on_step("quarantine", epoch_id)
            # Partitioned writes of no rows leave no files, so this needs no look first.
            self.lake.append(ingest.bronze_payment_rows(accepted, self.run_id, batch_time, self.salt), jobs.PAYMENTS, "event_date")
            self.on_step("bronze", epoch_id)
            self._guard = False
        finally:
            staged.unpersist()

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
        """Start the stream; ``trigger`` as for ``DataStreamWriter.trigger``
        (default: every 30 seconds)."""
        self._guard = True
        jobs.create_bronze_tables(self.lake)
        reason = F.col("rejection_reason")
        judged = ingest.stage_payments(source).observe(
            METRICS, F.count_if(reason.isNull()).alias("accepted"), F.count_if(reason.isNotNull()).alias("rejected"))
        writer = (judged.writeStream.foreachBatch(self.store)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "30 seconds"})))
        if name:
            writer = writer.queryName(name)
        return writer.start()


class LatePaymentStream(PaymentStream):
    """Opt-in mode that drops late payments and duplicate ids within the watermark.

    Rejects are routed to quarantine by a stateless query first (null ids would
    otherwise collapse into one id); accepted rows pass a 10-minute event-time
    watermark and ``dropDuplicatesWithinWatermark`` on ``transaction_id``,
    whose state Spark bounds by that watermark. Two queries share the source.

    With one stateful operator in the query, a payment is judged by the watermark
    of its own micro-batch; Spark's default for several such operators is the
    watermark of the micro-batch before, which lets later payments through.
    """

    def __init__(self, lake: Lake, delay: str = "10 minutes", **kwargs):
        super().__init__(lake, **kwargs)
        self.delay = delay
        self._unchecked = {jobs.PAYMENTS, jobs.PAYMENT_QUARANTINE}

    def _append_new(self, batch: DataFrame, table: str, stored: Callable[[], DataFrame],
                    rows: Callable[[DataFrame, Column], DataFrame], partition_col: str | None = None) -> None:
        """Append one micro-batch; the first after a start may be a replay and skips what is stored."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # decoded and deduplicated once for all steps
        try:
            if batch.isEmpty():
                return
            new = drop_stored(batch, stored()) if table in self._unchecked else batch
            self.lake.append(rows(new, F.lit(self.clock()).cast("timestamp")), table, partition_col)
            self._unchecked.discard(table)
        finally:
            batch.unpersist()

    def _quarantine(self, batch: DataFrame, epoch_id: int) -> None:
        self._append_new(batch, jobs.PAYMENT_QUARANTINE, lambda: jobs.read_quarantine(self.lake, PAYMENT_TOPIC),
                         lambda new, at: ingest.quarantine_payments(new, self.run_id, at, self.salt, self.redact))

    def _bronze(self, batch: DataFrame, epoch_id: int) -> None:
        self._append_new(batch, jobs.PAYMENTS, lambda: jobs.read_payments(self.lake),
                         lambda new, at: ingest.bronze_payment_rows(new, self.run_id, at, self.salt), "event_date")

    def start_both(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
        self._unchecked = {jobs.PAYMENTS, jobs.PAYMENT_QUARANTINE}
        jobs.create_bronze_tables(self.lake)
        staged = ingest.stage_payments(source)
        trig = trigger or {"processingTime": "30 seconds"}
        rejects = (staged.where(F.col("rejection_reason").isNotNull()).writeStream
                   .foreachBatch(self._quarantine).option("checkpointLocation", checkpoint + "/quarantine")
                   .trigger(**trig).start())
        accepted = (staged.where(F.col("rejection_reason").isNull())
                    .withColumn("_event_ts", parse_instant(F.col("event_timestamp")))
                    .withWatermark("_event_ts", self.delay)
                    .dropDuplicatesWithinWatermark(["transaction_id"])
                    .drop("_event_ts"))
        conf = self.lake.spark.conf
        before = conf.get(SEVERAL_STATEFUL_OPERATORS)
        conf.set(SEVERAL_STATEFUL_OPERATORS, "false")  # a query keeps the settings it was started with
        try:
            bronze = (accepted.writeStream.foreachBatch(self._bronze)
                      .option("checkpointLocation", checkpoint + "/bronze").trigger(**trig).start())
        finally:
            conf.set(SEVERAL_STATEFUL_OPERATORS, before)
        return [rejects, bronze]


def label_counts_stream(lake: Lake, source: DataFrame, checkpoint: str, table: str = "label_counts",
                        trigger: dict | None = None) -> StreamingQuery:
    """Running totals of accepted messages and labelled anomalies per label.

    A streaming aggregation whose state is one row per label; each micro-batch
    replaces ``table`` with the complete current totals.
    """
    accepted = ingest.stage_payments(source).where(F.col("rejection_reason").isNull())
    totals = accepted.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("is_anomaly")).alias("anomalies"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select("anomaly_type", "events", "anomalies",
                           (F.col("anomalies") / F.col("events")).cast("double").alias("anomaly_share"))
        lake.replace(out, table)

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"}))
            .start())

"""Jobs that mend stored payments: replay of rejects, a new hashing salt, repair of Bronze rows.

Each can be stopped and run again: what is done already is recognised by the
rows themselves, and a further run changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paylake.functions.masking import LAKE_SALT, hash_national_id, mask_account
from paylake.functions.timeparse import utc_date
from paylake.functions.wire import decode_wire
from paylake.operators import ingest
from paylake.plans import jobs
from paylake.schemas import BRONZE_PAYMENTS, PAYMENT_COLUMNS, PAYMENT_WIRE, QUARANTINE
from paylake.session import hide_secrets
from paylake.sources.lake import Lake

#: Where a payment message stood in its topic; copies of one message share it.
POSITION = ["source_partition", "source_offset"]


# ---------------------------------------------------------- replay of rejects

def judge_rejects(rejects: DataFrame, lifted: tuple[str, ...]) -> DataFrame:
    """Quarantined payments decoded and judged anew, one row per topic position.

    Of several records of one position the last one counts. Rules whose reason
    is in ``lifted`` don't apply; the stored reason plays no part. Records without
    a position can't be landed once only and are left out.
    """
    last = (rejects.dropna(subset=POSITION).groupBy(*POSITION)
            .agg(F.max(F.struct("rejected_at", "original_record")).alias("last"))
            .select(F.col(POSITION[0]).alias("partition"), F.col(POSITION[1]).alias("offset"), F.col("last.original_record").alias("record")))
    return ingest.with_payment_reason(decode_wire(last, "record", PAYMENT_WIRE, ["partition", "offset"]), lifted)


def replay_quarantine(lake: Lake, rejects: DataFrame, lifted: tuple[str, ...], run_id: str, batch_time: Column,
                      masked: bool = True, salt: str = LAKE_SALT) -> int:
    """Append to Bronze the quarantined payments that pass without the ``lifted`` rules.

    A position that Bronze holds already has landed and is passed over, so a
    second replay appends nothing. ``masked`` says that the records hold hashed
    ids and masked accounts, as quarantine does by default. Returns the number of
    rows appended.
    """
    jobs.create_bronze_tables(lake)
    passed = judge_rejects(rejects, lifted).where(F.col("rejection_reason").isNull())
    rows = ingest.bronze_payment_rows(passed, run_id, batch_time, salt, masked=masked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Only the few positions that are asked for leave the scan of Bronze.
        landed = jobs.read_payments(lake).select(*POSITION).join(rows.select(*POSITION), POSITION, "left_semi")
        new = rows.join(landed, POSITION, "left_anti").select(*PAYMENT_COLUMNS)
        if new.isEmpty():
            return 0
        appended = Observation()
        lake.append(new.observe(appended, F.count(F.lit(1)).alias("rows")), jobs.PAYMENTS, "event_date")
        return appended.get["rows"]
    finally:
        rows.unpersist()


# ------------------------------------------------------------ a new salt

def rekeyed_people(feed: DataFrame, old_salt: str, new_salt: str) -> DataFrame:
    """(old_hash, new_hash) of everybody whose raw id stands in a payment message, accepted or not."""
    people = ingest.decode_payments(feed).select("sender_national_id").where("sender_national_id is not null").distinct()
    return people.select(hash_national_id(F.col("sender_national_id"), old_salt).alias("old_hash"),
                         hash_national_id(F.col("sender_national_id"), new_salt).alias("new_hash"))


def rotate_salt(lake: Lake, feed: DataFrame, old_salt: str, new_salt: str) -> DataFrame:
    """Replace the sender hashes of known people, made with a salt that leaked, by hashes under a new one.

    ``feed`` is the payment topic, which still has the raw ids. Hashes of people
    that it doesn't name can't be made anew and stay, as do unmasked rows.
    Records in quarantine follow the same rule. Only dates with a known person
    are rewritten. Returns all Bronze payments with ``is_rekeyed``.
    """
    hide_secrets(lake.spark, old_salt, new_salt)
    people = rekeyed_people(feed, old_salt, new_salt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        payments = jobs.read_payments(lake)
        known = payments.join(people, payments["sender_national_id_hash"] == people["old_hash"], "left_semi")
        dates = [row[0] for row in known.select("event_date").distinct().collect()]
        if dates:
            rows = payments.where(F.col("event_date").isin(dates))
            rows = rows.join(people, rows["sender_national_id_hash"] == people["old_hash"], "left")
            rows = rows.withColumn("sender_national_id_hash", F.coalesce("new_hash", "sender_national_id_hash"))
            lake.rewrite_partitions(jobs.PAYMENTS, BRONZE_PAYMENTS, "event_date", rows)
        for table in filter(lake.exists, jobs.QUARANTINE_TABLES):
            rejects = lake.read(table, QUARANTINE)
            sender = F.get_json_object("original_record", "$.sender_national_id")
            rejects = rejects.join(people, sender == people["old_hash"], "left")
            if not rejects.where("new_hash is not null").isEmpty():
                record = F.when(F.col("new_hash").isNull(), F.col("original_record")).otherwise(
                    F.replace("original_record", F.col("old_hash"), F.col("new_hash")))
                lake.replace_staged(rejects.withColumn("original_record", record).drop("old_hash", "new_hash"), table)
    finally:
        people.unpersist()
    payments, made = jobs.read_payments(lake), people.select("new_hash")
    return payments.join(made, payments["sender_national_id_hash"] == made["new_hash"], "left").select(
        *PAYMENT_COLUMNS, F.col("new_hash").isNotNull().alias("is_rekeyed"))


# --------------------------------------------------------- repair of Bronze

def repair_payments(lake: Lake, salt: str = LAKE_SALT) -> int:
    """Mask unmasked payments, move payments to their UTC date and drop messages stored again.

    Of the rows of one topic position, which a restart stores twice, the one
    ingested first stays; rows without a position are never taken for copies.
    Only dates that lose, gain or change a row are rewritten. Returns their number.
    """
    payments = jobs.read_payments(lake)
    right_date = F.coalesce(utc_date(F.col("event_timestamp")), F.col("event_date"))
    repeated = (payments.dropna(subset=POSITION).groupBy(*POSITION).count().where("count > 1").select(*POSITION)
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        wrong = payments.where(~F.col("is_pii_masked") | (F.col("event_date") != right_date))
        changed = wrong.unionByName(payments.join(repeated, POSITION, "left_semi"))
        dates = [row[0] for row in changed.select(F.explode(F.array("event_date", right_date)).alias("date")).distinct().collect()]
        if not dates:
            return 0
        rows = payments.where(F.col("event_date").isin(dates))
        ordered = ["ingestion_timestamp", *(c for c in PAYMENT_COLUMNS if c != "ingestion_timestamp")]
        first = rows.join(repeated, POSITION, "left_semi").groupBy(*(F.col(c).alias(f"_{c}") for c in POSITION)).agg(
            F.min(F.struct(*ordered)).alias("first")).select("first.*")
        kept = rows.join(repeated, POSITION, "left_anti").select(*PAYMENT_COLUMNS).unionByName(first)
        masked = {"sender_national_id_hash": hash_national_id(F.col("sender_national_id_hash"), salt),
                  **{c: mask_account(F.col(c)) for c in ("sender_account_masked", "receiver_account_masked")}}
        kept = kept.withColumns({c: F.when(F.col("is_pii_masked"), F.col(c)).otherwise(new) for c, new in masked.items()})
        kept = kept.withColumns({"is_pii_masked": F.lit(True), "event_date": right_date})
        lake.rewrite_partitions(jobs.PAYMENTS, BRONZE_PAYMENTS, "event_date", kept, touched=jobs.as_dates(lake, dates))
        return len(dates)
    finally:
        repeated.unpersist()

"""Erasure of data subjects from the payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.masking import LAKE_SALT, hash_national_id, normalise_national_id
from paylake.functions.wire import decode_wire
from paylake.schemas import PAYMENT_WIRE


def erasure_keys(requests: DataFrame, salt: str = LAKE_SALT) -> DataFrame:
    """The stored forms of every requested id: its salted hash and the id itself
    (rows stored unmasked hold the raw id in the hash column). One row per form."""
    ids = requests.select(normalise_national_id(F.col("national_id")).alias("nid")) \
        .where(F.col("nid").isNotNull()).distinct()
    hashed = ids.select(hash_national_id(F.col("nid"), salt).alias("erase_key"))
    raw = ids.select(F.col("nid").alias("erase_key"))
    return hashed.unionByName(raw).distinct()


def erase_payments(rows: DataFrame, keys: DataFrame, column: str = "sender_national_id_hash") -> DataFrame:
    """Rows whose sender column matches no erasure key.

    The key set grows with the number of requests, not with the payments, and a
    left anti join lets Spark broadcast it when its measured size is small.
    """
    return rows.join(keys, rows[column] == keys["erase_key"], "left_anti")


def erase_quarantine(rows: DataFrame, keys: DataFrame, keep: str = "left_anti") -> DataFrame:
    """Quarantine rows that mention no erasure key in their stored record; with ``left_semi``, those that do."""
    record = F.col("original_record")
    parsed = F.coalesce(F.get_json_object(record, "$.sender_national_id"),
                        F.get_json_object(record, "$.sender_national_id_hash"))
    tagged = rows.withColumn("_sender", parsed)
    kept = tagged.join(keys, tagged["_sender"] == keys["erase_key"], keep)
    return kept.drop("_sender")


def erasure_report(requests: DataFrame, payments: DataFrame, quarantine: DataFrame, salt: str = LAKE_SALT) -> DataFrame:
    """One row per erasure request: its status and the stored rows that it removes.

    Statuses are ``invalid_id`` (no 13-digit id, so nothing is erased),
    ``repeated`` (an earlier request names the same person and has the rows),
    ``not_found`` and ``erased``. Neither ids nor their hashes are returned.
    """
    asked = requests.select("request_id", "requested_at", normalise_national_id(F.col("national_id")).alias("person"))
    people = asked.where("person is not null").groupBy("person").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"))
    keys = people.select("person", F.explode(F.array(hash_national_id(F.col("person"), salt), "person")).alias("key"))

    def rows_of_people(senders: DataFrame, name: str) -> DataFrame:
        return senders.toDF("key").join(keys, "key").groupBy("person").agg(F.count(F.lit(1)).alias(name))
    decoded = decode_wire(quarantine.select("original_record"), "original_record", PAYMENT_WIRE, [])
    counted = (people.join(rows_of_people(payments.select("sender_national_id_hash"), "bronze_rows"), "person", "left")
               .join(rows_of_people(decoded.select("sender_national_id"), "quarantine_rows"), "person", "left"))
    is_first = F.struct("requested_at", "request_id") == F.col("first")
    rows = asked.join(counted, "person", "left").select(
        "request_id", "requested_at", F.col("person").isNull().alias("invalid"), is_first.alias("is_first"),
        *(F.when(is_first, F.col(c)).otherwise(0).alias(c) for c in ("bronze_rows", "quarantine_rows")))
    rows = rows.fillna(0, ["bronze_rows", "quarantine_rows"])
    status = (F.when(F.col("invalid"), "invalid_id").when(~F.col("is_first"), "repeated")
              .when(F.col("bronze_rows") + F.col("quarantine_rows") == 0, "not_found").otherwise("erased"))
    return rows.select("request_id", "requested_at", status.alias("status"), "bronze_rows", "quarantine_rows")

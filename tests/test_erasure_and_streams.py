"""Erasure from every place in the lake, and the runner of both streams."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from paylake.operators import privacy
from paylake.plans import jobs
from paylake.plans.lake_queries import fresh_lake
from paylake.schemas import PAYMENT_TOPIC
from paylake.sources.tables import read_table
from paylake.streaming.payments import PaymentStream
from paylake.streaming.prices import PriceStream


def now():
    return F.lit("2026-04-01 00:00:00").cast("timestamp")


def test_erased_people_are_nowhere_in_the_lake(spark, sf001):
    lake = fresh_lake(spark, "erase-test")
    feed = read_table(spark, sf001, "payment_feed").limit(400)
    jobs.ingest_payments(lake, feed, "run", now(), salt="another salt")
    person = "1234567890123"  # made up, quarantined with its raw id
    unmasked = spark.createDataFrame([(person,)], "sender_national_id_hash string")
    jobs.quarantine_records(lake, unmasked, "unmasked record", PAYMENT_TOPIC, "run", now())
    somebody = feed.where("key is not null").select(F.col("key").cast("string").alias("national_id")).first()[0]
    jobs.compact_payments(lake)
    requests = spark.createDataFrame([(f"1-2345-67890-12\u00a03",), (somebody,)], "national_id string")
    removed = {r.table_name: r.rows_removed for r in jobs.erase_subjects(lake, requests, salt="another salt").collect()}
    assert removed["payments"] >= 1 and removed["quarantine"] >= 1
    assert jobs.read_quarantine(lake).where(F.col("original_record").contains(person)).count() == 0
    # Whatever file is left below the lake, it holds neither an id nor its hash.
    folders = glob.glob(os.path.join(lake.root.removeprefix("file://"), "**", "*.parquet"), recursive=True)
    files = sorted({os.path.dirname(f) for f in folders})
    keys = [r[0] for r in privacy.erasure_keys(requests, "another salt").collect()]
    assert len(files) > 2 and len(keys) == 4
    for folder in files:
        text = F.to_json(F.struct("*"))
        assert not spark.read.parquet(folder).where(F.concat(text, F.lit("")).rlike("|".join(keys))).count(), folder


def test_rejects_at_equal_positions_of_two_topics_are_both_kept(spark):
    lake = fresh_lake(spark, "topics-test")
    jobs.create_bronze_tables(lake)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    for stream, topic in ((PriceStream(lake), "equity_prices"), (PaymentStream(lake), PAYMENT_TOPIC)):
        batch = spark.createDataFrame([(None, bytearray(b"junk"), topic, 0, 7, None, 0)], schema).withColumn("timestamp", now())
        for _ in range(2):  # the second run replays the batch after a restart
            stream._guard = True
            stream.handle(batch, 0)
    assert sorted(r.source_topic for r in jobs.read_quarantine(lake).collect()) == ["equity_prices", PAYMENT_TOPIC]

"""Spark session defaults and the shared working folder of the lake jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC so that dates of instants do not
# depend on the host, adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def redaction_conf(*secrets: str) -> dict:
    """Settings that keep secret literals (the hashing salt) out of plan strings
    and event logs, which would otherwise show them in ``sha2(concat(...))``."""
    return {"spark.sql.redaction.string.regex": "|".join(re.escape(s) for s in secrets)}


def build_session(master: str | None = None, app_name: str = "paylake",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the lake's defaults."""
    from paylake.functions.masking import LAKE_SALT

    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **redaction_conf(LAKE_SALT), **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Make instants and dates independent of the host's time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> None:
    """Per-query session settings: UTC, and the salt redacted from plans unless
    the session already names its own redaction pattern."""
    from paylake.functions.masking import LAKE_SALT

    pin_utc(spark)
    if not spark.conf.get("spark.sql.redaction.string.regex", None):
        for key, value in redaction_conf(LAKE_SALT).items():
            spark.conf.set(key, value)


def hide_secrets(spark: SparkSession, *secrets: str) -> None:
    """Redact further secrets from plans, beside those the session hides already."""
    name, patterns = next(iter(redaction_conf(*secrets).items()))
    before = spark.conf.get(name, None)
    spark.conf.set(name, "|".join(dict.fromkeys([*(before.split("|") if before else []), *patterns.split("|")])))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lake jobs that need scratch tables, stream checkpoints or lineage cuts write
    under this folder so that any executor can read what another wrote. On a
    cluster the setting must be present; only a local session (tests, a
    laptop) gets a fresh folder of its own when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="paylake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared folder and continue from the written copy.

    Used where one expensive intermediate (Silver payments, per-instant tier
    points) feeds several branches of a plan: the branches then scan the copy,
    with column pruning, instead of recomputing its shuffles, and a lost
    executor does not force a recomputation from the inputs. The copy lives
    under ``spark.checkpoint.dir``, like Spark's own checkpoints.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Path-based Parquet tables of the lake and the writes the jobs need.

Tables are folders of Parquet files, partitioned by a date column where one is
declared. Plain Parquet has no transactions, so rewrites follow one pattern:
the new content of exactly the touched partitions is first written to a staging
folder, then swapped in with a dynamic partition overwrite, which leaves every
other partition untouched. A job that is rerun after a failure recomputes the
same staging content, so the writes are idempotent. One writer per table is
assumed; concurrent readers may see a partition mid-swap.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target size of data files written by compaction (128 MiB).
TARGET_FILE_BYTES = 134_217_728
# Hashes and ids are hexadecimal text, which Zstandard halves and Snappy leaves as it is.
COMPRESSION = "zstd"


def clustered(df: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Rows grouped for writing: the ``rebalance`` hint lets adaptive execution
    gather each partition value into few tasks (so each date gets a few files,
    not one per input task) while splitting values too large for one task."""
    return df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")


class Lake:
    """A folder of named tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema("probe int").parquet(self.location(name))
            return True
        except AnalysisException:
            return False

    def create(self, name: str, schema: T.StructType, partition_col: str | None = None) -> bool:
        """Create an empty table when absent; True when it was created now."""
        if self.exists(name):
            return False
        writer = self.spark.createDataFrame([], schema).write.mode("errorifexists")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        try:
            writer.parquet(self.location(name))
        except AnalysisException:
            if self.exists(name):
                return False
            raise
        return True

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    def append(self, df: DataFrame, name: str, partition_col: str | None = None) -> None:
        writer = clustered(df, partition_col).write.mode("append").option("compression", COMPRESSION)
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(self.location(name))
        self.refresh(name)

    def refresh(self, name: str) -> None:
        """Forget cached listings of a table after it was written."""
        self.spark.catalog.refreshByPath(self.location(name))

    def replace(self, df: DataFrame, name: str, cluster: bool = True) -> None:
        """Replace a whole (unpartitioned) table; ``df`` must not read it.

        Without ``cluster`` the rows are written as they lie, which spares moving
        them once more when a join or an aggregate has just dealt them out.
        """
        (clustered(df) if cluster else df).write.mode("overwrite").option("compression", COMPRESSION).parquet(self.location(name))
        self.refresh(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_col: str) -> None:
        """Replace exactly the partitions present in ``df``; ``df`` must not read the table."""
        (clustered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.location(name)))
        self.refresh(name)

    def register(self, database: str, tables: dict[str, tuple[T.StructType, str | None]]) -> list[str]:
        """Expose tables in the session catalog as external tables of ``database``,
        so that they can be scanned by name (``spark.table("db.payments")``).

        Registering again is harmless; dropping such a table keeps its files.
        Returns the qualified names.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        names = []
        for name, (schema, partition_col) in tables.items():
            qualified = f"`{database}`.`{name}`"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            partitioned = f" PARTITIONED BY (`{partition_col}`)" if partition_col else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet{partitioned} "
                           f"LOCATION '{self.location(name)}'")
            if partition_col:
                self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(f"{database}.{name}")
            names.append(f"{database}.{name}")
        return names

    def staging_location(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, label: str, partition_col: str | None = None,
              cluster: bool = True, path: str | None = None) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return it read back.

        Cuts the lineage to the table being rewritten, so the result can be
        written over that table.
        """
        path = path or self.staging_location(label)
        writer = (clustered(df, partition_col) if cluster else df).write.mode("errorifexists")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, staged_path: str) -> None:
        """Delete a staged copy that the caller has just made and swapped in."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(staged_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def replace_staged(self, df: DataFrame, name: str) -> None:
        """Replace a whole table by rows that may be read from it."""
        path = self.staging_location(name)
        self.replace(self.stage(df, name, path=path), name)
        self.discard(path)

    def rewrite_partitions(self, name: str, schema: T.StructType, partition_col: str,
                           new_content: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace the touched partitions of a table by ``new_content``.

        ``new_content`` may read the table itself. ``touched`` lists the
        partition values to replace (default: those in ``new_content``); a
        touched partition left without rows is cleared, other partitions are
        never rewritten.
        """
        path = self.staging_location(name)
        staged = self.stage(new_content.select(*[f.name for f in schema.fields]), name, partition_col, path=path)
        if touched is not None:
            kept = staged.select(partition_col).distinct()
            emptied = [r[0] for r in touched.select(partition_col).distinct()
                       .join(kept, partition_col, "left_anti").collect()]
            if emptied:
                self.clear_partitions(name, schema, partition_col, emptied)
        # An empty staged frame names no partition, so the overwrite changes nothing.
        self.overwrite_partitions(staged, name, partition_col)
        self.discard(path)

    def clear_partitions(self, name: str, schema: T.StructType, partition_col: str, values: list) -> None:
        """Remove every row of the given partitions and nothing else.

        The folder is registered for the duration of the call as an external
        catalog table, so that a static-partition ``INSERT OVERWRITE`` of no
        rows can clear each partition; dropping an external table keeps its files.
        """
        alias = f"paylake_clear_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in schema.fields if f.name != partition_col)
        part_type = schema[partition_col].dataType.simpleString()
        self.spark.sql(f"CREATE TABLE {alias} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`) "
                       f"LOCATION '{self.location(name)}'")
        try:
            self.spark.sql(f"ALTER TABLE {alias} RECOVER PARTITIONS")
            for value in values:
                self.spark.sql(f"INSERT OVERWRITE {alias} PARTITION (`{partition_col}` = {part_type} '{value}') "
                               f"SELECT {no_rows} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {alias}")
            self.refresh(name)

    # ---------------------------------------------------------- compaction

    def file_stats(self, name: str, partition_col: str) -> DataFrame:
        """Per partition: data files and their bytes, from the listing of the folder alone."""
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .load(self.location(name)).select(partition_col, "length"))
        return files.groupBy(partition_col).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))

    def compact(self, name: str, schema: T.StructType, partition_col: str,
                target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Rewrite partitions whose files average below the target into about
        ``ceil(bytes / target)`` files each; rows and partitions are unchanged.

        Returns the per-partition plan (files before and after). Packed anew, rows
        shrink a little and Spark may split a file on reading, so a partition may
        still look fragmented afterwards. What each rewrite left is therefore
        noted, and a partition that is still as noted is passed over.
        """
        if self.read(name, schema).isEmpty():
            return self.spark.createDataFrame([], f"{partition_col} {schema[partition_col].dataType.simpleString()}, "
                                                  "files bigint, bytes bigint, target_files int, rewrite boolean")
        notes = f"_compactions/{name}"
        self.create(notes, T.StructType([schema[partition_col], T.StructField("files", T.LongType()), T.StructField("bytes", T.LongType())]))
        stats = self.file_stats(name, partition_col)
        ideal = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
        packed = self.read(notes).distinct().withColumn("packed", F.lit(True))
        plan = stats.join(packed, [partition_col, "files", "bytes"], "left").select(
            partition_col, "files", "bytes", ideal.alias("target_files"), "packed")
        plan = plan.withColumn("rewrite", (F.col("bytes") / F.col("files") < target_bytes)
                               & (F.col("files") > F.col("target_files")) & F.col("packed").isNull()).drop("packed")
        # One row per partition: collected before the rewrite changes the files it describes.
        plan = self.spark.createDataFrame(plan.collect(), plan.schema)
        chosen = plan.where("rewrite").select(partition_col, "target_files")
        if chosen.isEmpty():
            return plan
        rows = self.read(name, schema).join(F.broadcast(chosen), partition_col)
        # Spread each partition over its target number of files: one task per
        # (partition, slot), so no task writes more than about one target file.
        slot = F.pmod(F.xxhash64(*[F.col(f.name) for f in schema.fields if f.name != partition_col]),
                      F.col("target_files"))
        spread = rows.withColumn("_slot", slot).repartition(F.col(partition_col), F.col("_slot"))
        path = self.staging_location(name + "-compact")
        staged = self.stage(spread.select(*[f.name for f in schema.fields]), name, partition_col, cluster=False, path=path)
        # Each staged file is one target-sized slot; write them back one to one.
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.location(name)))
        self.refresh(name)
        self.discard(path)
        self.append(self.file_stats(name, partition_col).join(chosen, partition_col, "left_semi"), notes)
        return plan

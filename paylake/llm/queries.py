"""Queries that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import bpe, clusters, contamination, embeddings, langid, licenses, mixing, quality, repeats, simhash, warc
from paylake.llm.samples import use_small_batches
from paylake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: Weights that sources get in turn, in the order of their names.
SOURCE_WEIGHTS = [3, 1, 2]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def _fold(key: str, folds: int) -> Column:
    """A fixed fold of each document, for holding some out of learning."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or else in that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; those of fold 1 are never learned from."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1)
    machine = quality.fit_quality(docs, labels)
    return (docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), quality.quality_score(machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record states it, after writing and reading the archives."""
    records = warc.round_trip(read_table(spark, data_dir, "pages"), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; those of fold 2 are never learned from."""
    docs = documents(spark, data_dir)
    models = langid.fit_languages(docs.where(_fold("doc_id", 4) != 2))
    return docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"),
                       langid.predict_language("text", models).alias("found")).select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = documents(spark, data_dir).withColumn("sources", F.array("source"))
    return mixing.mix(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", F.col("pattern_size").alias("source_size"), "target", "taken")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.load_byte_bpe(tokenizer_path())
    tokens = documents(spark, data_dir).select("doc_id", bpe.encode_and_decode("text", vocabulary).alias("found"))
    return tokens.select(
        "doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding within its label."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contamination.find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cluster of every embedding, with the spread of its cluster."""
    found = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that smaller documents hold."""
    docs = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"), length=50)
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

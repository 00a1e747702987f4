"""From raw documents to token ids for model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes each result to the shared
folder and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import bpe, mixing, quality, repeats, simhash
from paylake.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from paylake.llm.samples import use_small_batches
from paylake.session import materialize
from paylake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the factorisation machine, fitted to all labels, finds more likely poor."""
    use_small_batches(spark)
    machine = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(machine) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of close SimHash fingerprints."""
    use_small_batches(spark)
    return simhash.keep_one_of_each(docs, shingle_words=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that a document with a smaller id holds too.

    A character that loses some of its bytes goes whole. Null texts stay null.
    """
    use_small_batches(spark)
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    cut = repeats.remove_repeats(docs.select("doc_id", "text", rest), length=50, characters=True)
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    cut = cut.select("document", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    use_small_batches(spark)
    return mixing.take_mix(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and its text as decoded from them; null texts have none and decode to empty."""
    use_small_batches(spark)
    vocabulary = bpe.load_byte_bpe(tokenizer_path())
    tokens = docs.withColumn("_found", bpe.encode_and_decode("text", vocabulary))
    return (tokens.withColumn("text", F.col("_found.decoded")).withColumn("ids", F.col("_found.ids"))
            .withColumn("n_tokens", F.size("ids").cast("bigint")).drop("_found"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("bpe encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

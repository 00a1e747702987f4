"""Benchmark passages in documents, found by winnowed fingerprints."""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.words import PLAIN, word_blocks
from paylake.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: Tasks get a bitmap of the benchmark's fingerprints with 2 ** FILTER_BITS bits (1 MB), however large it is.
FILTER_BITS = 23
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, from the words' hashes."""
    total = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        total = (total ^ words[i:i + len(total)]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def fingerprints(words: np.ndarray, size: int, window: int) -> np.ndarray:
    """The fingerprint of every ``size`` words in a row.

    A whole window is known by the least hash of ``GRAM_WORDS`` words in it, which
    most of its neighbours share; a shorter string by the hash of all its words.
    """
    if size < window or size < GRAM_WORDS:
        return gram_hashes(words, size)
    grams, turns = gram_hashes(words, GRAM_WORDS), size - GRAM_WORDS + 1
    starts = max(0, len(grams) - turns + 1)
    return np.minimum.reduce([grams[i:i + starts] for i in range(turns)])


def _scan(text: str | None, sizes: list[int], window: int, known_bits: np.ndarray | None) -> tuple:
    """Number of words, and start, end, fingerprint and digest of the strings of the given sizes.

    With ``known_bits``, only strings whose fingerprint has its bit set.
    """
    count, found = 0, []
    for first, known, words in word_blocks(text, PLAIN, max(sizes, default=1) - 1):
        count = first + len(words)
        hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        for size in sizes:
            new = max(0, known - size + 1)  # the block before has seen all strings that end in its words
            prints = fingerprints(hashes, size, window)[new:]
            bit = prints & np.uint64((1 << FILTER_BITS) - 1)
            at = np.arange(len(prints)) if known_bits is None else np.flatnonzero(
                known_bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            found += [(first + new + i, first + new + i + size, p, blake2b(b" ".join(words[new + i:new + i + size]), digest_size=16).digest())
                      for i, p in zip(at.tolist(), prints[at].view(np.int64).tolist())]
    return count, *([list(column) for column in zip(*found)] or [[], [], [], []])


SCANNED = "n_words bigint, starts array<bigint>, ends array<bigint>, prints array<bigint>, digests array<binary>"


def _strings(scanned: DataFrame, *columns: str) -> DataFrame:
    """One row for each string found by a scan."""
    zipped = F.arrays_zip("scan.starts", "scan.ends", "scan.prints", "scan.digests")
    return scanned.select(*columns, F.explode(zipped).alias("string")).select(
        *columns, *(F.col(f"string.{name}s").alias(name) for name in ("start", "end", "print", "digest")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text", key: str = "item_id") -> DataFrame:
    """(print, digest, size, items, holders) of every distinct window of the benchmark.

    ``items`` lists the ids of all items with the window in order, as strings, and
    ``holders`` is a hash of that list. An item of fewer words is one window.
    """
    @F.pandas_udf(SCANNED)
    def scan(texts: pd.Series) -> pd.DataFrame:
        counts = [sum(len(words) - known for _, known, words in word_blocks(t, PLAIN)) for t in texts]
        return pd.DataFrame([_scan(t, [min(n, window)] if n else [], window, None) for t, n in zip(texts, counts)],
                            columns=["n_words", "starts", "ends", "prints", "digests"])
    items = benchmark.select(F.col(key).cast("string").alias("item"), scan(F.col(text)).alias("scan"))
    return (_strings(items, "item").groupBy("print", "digest", (F.col("end") - F.col("start")).cast("int").alias("size"))
            .agg(F.sort_array(F.collect_set("item")).alias("items")).withColumn("holders", F.xxhash64("items")))


def _fingerprint_bits(windows: DataFrame) -> np.ndarray:
    """The bitmap of all fingerprints, put together by Spark in pieces of 4 KB."""
    bit = F.col("print").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    pieces = windows.groupBy(F.bitmap_bucket_number(bit).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in pieces.collect():
        at = (row["piece"] - 1) * len(row["bits"])
        bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
                       key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """(key, n_words, spans, items) for every row of ``docs``.

    A document holds an item if it has any ``window`` words in a row of it, or all
    words of an item with fewer. ``spans`` are the maximal runs of words inside
    such strings, as (start, end) counted in words from 0; ``items`` are the ids of
    these items in order, as strings. Words are compared without case.

    Each window is looked up by its fingerprint, in a bitmap of fixed size first;
    what passes is joined with the benchmark's windows by fingerprint and a
    128-bit digest of its words. Null and empty texts have no words, on either
    side. An item without an id marks words but isn't listed. Repeated rows and
    ids give a row each. Other columns are ignored, whatever their names. A very
    long text is read in blocks; only what it shares with the benchmark is held.
    """
    windows = materialize(benchmark_windows(benchmark, window, text, item_key))
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    bits = docs.sparkSession.sparkContext.broadcast(_fingerprint_bits(windows))

    @F.pandas_udf(SCANNED)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_scan(t, sizes, window, bits.value) for t in texts],
                            columns=["n_words", "starts", "ends", "prints", "digests"])
    scanned = materialize(docs.select(F.col(key).alias("id"), scan(F.col(text)).alias("scan"),
                                      F.monotonically_increasing_id().alias("row")))
    hits = _strings(scanned.where(F.size("scan.starts") > 0), "row").join(windows.drop("items", "size"), ["print", "digest"])
    lists = materialize(_merge_spans(hits))
    # Documents with the same windows' holders have the same items, so each such set is looked up once.
    sets = lists.select("holders").distinct().withColumn("holder", F.explode("holders"))
    held = windows.groupBy(F.col("holders").alias("holder")).agg(F.first("items").alias("items"))
    items = sets.join(held, "holder").groupBy("holders").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    found = lists.join(items, "holders").select("row", "spans", "items")
    nothing = F.array()
    return scanned.select("id", "row", "scan.n_words").join(found, "row", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("spans", nothing.cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("items", nothing.cast("array<string>")).alias("items"))


def _merge_spans(hits: DataFrame) -> DataFrame:
    """(row, spans, holders): overlapping and touching strings of a row as one span."""
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = hits.withColumn("opens", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    spans = (opens.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("holders").alias("holders")))
    return spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("holders")))).alias("holders"))

"""Document fingerprints by one-permutation MinHash, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WHITE_SPACE = " \t\n\x0b\f\r"
#: A power of two; the top bits of a shingle's hash name its bin.
BINS = 128
BIN_BITS = 7
#: So many low bits of each bin's least hash are kept: one hexadecimal digit.
KEPT_BITS = 4


def _bin_of(shingle_hash: Column) -> Column:
    return F.shiftrightunsigned(shingle_hash, 64 - BIN_BITS).cast("int")


def shingle_hashes(words: Column) -> Column:
    """A hash of every five words in a row; fewer words are one shingle."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.transform(F.slice(words, F.lit(1), last), lambda word, i: F.xxhash64(
        word, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))


def fill_bins(minima: Column, bins: Column) -> Column:
    """The value of each bin; an empty bin copies one that isn't.

    ``minima`` holds the least hash of each bin named in ``bins``. Every bin looks
    through all others in an order of its own, drawn from its hash, and takes the
    first with a value, so that two documents fill a bin alike if they can.
    """
    def value(bin_: Column) -> Column:
        start, step = F.xxhash64(bin_), F.xxhash64(F.lit("step"), bin_).bitwiseOR(F.lit(1))
        turns = F.transform(bins, lambda other, i: (
            (other - start.bitwiseAND(F.lit(BINS - 1))) * step.bitwiseAND(F.lit(BINS - 1))).bitwiseAND(F.lit(BINS - 1)) * BINS + i)
        own = F.array_position(bins, bin_)
        return F.when(own > 0, F.get(minima, (own - 1).cast("int"))).otherwise(
            F.get(minima, F.array_min(turns).bitwiseAND(F.lit(BINS - 1)).cast("int")))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of a text column as one hexadecimal digit for each bin.

    Shingles are hashed once; after sorting, the hashes of a bin stand together
    with the least in front. Words stand between white space, and their case
    counts. Null counts as empty, and an empty text is one shingle of no words:
    it equals other empty texts only.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), r"\s+")
    staged = docs.withColumn("_words", words)
    staged = staged.withColumn("_hashes", F.sort_array(shingle_hashes(F.col("_words")))).drop("_words")
    staged = staged.withColumn("_minima", F.filter("_hashes", lambda h, i: (i == 0) | (
        _bin_of(h) != _bin_of(F.get("_hashes", i - 1))))).drop("_hashes")
    staged = staged.withColumn("_bins", F.transform("_minima", _bin_of))
    digits = F.transform(fill_bins(F.col("_minima"), F.col("_bins")), lambda v: F.substring(
        F.lit("0123456789abcdef"), v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)).cast("int") + 1, F.lit(1)))
    # Exploding one element keeps the optimizer from copying all this into filters on the result.
    return staged.withColumn(name, F.explode(F.array(F.array_join(digits, "")))).drop("_minima", "_bins")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Digits of different shingles agree by chance once in sixteen times; the
    estimate is corrected for that.
    """
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))

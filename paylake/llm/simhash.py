"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.groups import connected_components, merge_links, tile_pairs
from paylake.session import materialize

HASH_SEED = 42
FINGERPRINT_BITS = 64
#: Shingles whose bits are counted at once, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 16
ROWS_PER_BUCKET = 4096
ROWS_PER_TILE = 4096
ROWS_PER_BLOCK = 512


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if most shingle hashes have it set."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[shingle_words - 1:].tolist() or [len(joined)]
    set_bits = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def simhash_column(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed bigint; null text counts as empty."""
    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return fingerprints(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, text: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """(id, fingerprint, component, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the least id reachable over links and ``component`` the
    least fingerprint, which names the group even where ids repeat. Equal fingerprints are
    merged before any comparison, so copies cost nothing. Null and empty texts
    have fingerprint zero and are linked like any other. A null id is ignored
    when the least id is taken, and null is returned only if no id is known.
    """
    prints = materialize(docs.select(F.col(id_column), simhash_column(text, shingle_words).alias("fingerprint")))
    return prints.join(_groups(prints, radius, id_column), "fingerprint").select(id_column, "fingerprint", "component", "component_id")


def _groups(prints: DataFrame, radius: int, id_column: str) -> DataFrame:
    """(fingerprint, component, component_id) of every distinct fingerprint."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least_id")))
    component = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    named = (distinct.join(component, distinct.fingerprint == component.node, "left")
             .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    named = materialize(named)
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4, text: str = "text",
                     id_column: str = "doc_id") -> DataFrame:
    """The documents that stand for their near-duplicate groups, with their columns.

    Of each group stays the document with the least id, the shortest one if
    several have it, and one row of it if rows repeat; a document without an id
    stays only if none in its group has one. Columns of any name are kept as they
    are. Fingerprints are written once, beside the documents.
    """
    marked = materialize(docs.select(
        F.struct(*docs.columns).alias("document"), F.col(id_column).alias("id"), F.length(text).alias("size"),
        simhash_column(text, shingle_words).alias("fingerprint"), F.monotonically_increasing_id().alias("row")))
    rows = marked.select("id", "size", "fingerprint", "row")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "size", "row")).alias("first")
    chosen = rows.join(_groups(rows, radius, "id"), "fingerprint").groupBy("component").agg(first).select("first.row")
    return marked.join(chosen, "row", "left_semi").select("document.*")


def _shared_bits(rows: int, radius: int) -> list[int]:
    """Masks of bits; any two fingerprints within ``radius`` agree on all bits of at least one.

    Of radius + n separate runs of bits, two such fingerprints share n whole ones.
    A larger n gives smaller buckets, but puts each row into more of them; taken is
    the one with the fewest comparisons, so that buckets keep their size as rows grow.
    """
    def compared(n: int) -> int:
        return math.comb(radius + n, n) * max(rows >> n * (FINGERPRINT_BITS // (radius + n)), ROWS_PER_BUCKET)
    n = min(range(1, 5), key=compared)
    width = FINGERPRINT_BITS // (radius + n)
    bits = min(width, max(0, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET) / n)))
    runs = [(1 << bits) - 1 << i * width for i in range(radius + n)]
    return [sum(chosen) for chosen in combinations(runs, n)] if bits else [0]


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Only rows that agree on some of these bits are compared (see ``_shared_bits``).
    How many bits that is follows from the number of rows; the links found don't
    depend on it. Inside a bucket the comparison is exact, tile by tile.
    """
    masks = _shared_bits(distinct.count(), radius)
    shared = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("bigint")) for mask in masks))
    bucketed = distinct.select("fingerprint", F.posexplode(shared).alias("run", "value"))
    tiles = tile_pairs(bucketed, ["run", "value"], "fingerprint", ROWS_PER_TILE)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _links_within(group["fingerprint"].to_numpy(), radius)
    return (tiles.select("run", "value", "tile_a", "tile_b", "fingerprint")
            .groupBy("run", "value", "tile_a", "tile_b").applyInPandas(compare, "a bigint, b bigint"))


def _links_within(fingerprints: np.ndarray, radius: int) -> pd.DataFrame:
    """A spanning set of the links among some fingerprints.

    Sorted by their number of set bits, two blocks need no comparison once these
    numbers differ by more than the radius.
    """
    values = fingerprints.astype(np.int64).view(np.uint64)
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    ones = np.bitwise_count(values).astype(int)
    labels = np.arange(len(values))
    for i in range(0, len(values), ROWS_PER_BLOCK):
        rows = values[i:i + ROWS_PER_BLOCK]
        for j in range(i, len(values), ROWS_PER_BLOCK):
            if ones[j] - ones[i + len(rows) - 1] > radius:
                break
            close = np.bitwise_count(rows[:, None] ^ values[None, j:j + ROWS_PER_BLOCK]) <= radius
            if i == j:
                np.fill_diagonal(close, False)
            merge_links(labels, i, j, close)
    signed = values.view(np.int64)
    linked = np.flatnonzero(labels != np.arange(len(values)))
    return pd.DataFrame({"a": signed[linked], "b": signed[labels[linked]]})

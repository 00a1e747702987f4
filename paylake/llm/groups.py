"""Linking rows into groups: tiles for exact comparison, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import materialize


def tile_pairs(rows: DataFrame, bucket: list[str], node: str, rows_per_tile: int) -> DataFrame:
    """Deal the rows of every bucket into tiles, and repeat them per pair of tiles.

    Any two rows of a bucket meet in the group (bucket, tile_a, tile_b) of their
    own tiles, and no group holds more than about two tiles, however large the
    bucket is. ``node`` is the column whose hash deals rows out; ``tile`` is the
    row's own tile. Rows of one tile meet in the group with tile_a = tile_b.
    """
    tiles = rows.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / rows_per_tile).cast("int").alias("tiles"))
    dealt = rows.join(tiles, bucket).withColumn("tile", F.pmod(F.xxhash64(node), F.col("tiles")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("tile_a", F.least("tile", "other"))
            .withColumn("tile_b", F.greatest("tile", "other"))
            .drop("other", "tiles"))


def merge_links(labels: np.ndarray, first_row: int, first_column: int, linked: np.ndarray) -> None:
    """Unite, in place, the labels of all rows that a block of comparisons links.

    ``labels[i]`` is the least row known to be in row i's group; ``linked[r, c]``
    says whether row ``first_row + r`` is linked to row ``first_column + c``.
    """
    for r in np.flatnonzero(linked.any(axis=1)):
        found = np.append(labels[first_column + np.flatnonzero(linked[r])], labels[first_row + r])
        least = found.min()
        if found.max() != least:
            labels[np.isin(labels, found)] = least


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the least node it can reach.

    Alternates large-star and small-star steps: each step hangs the neighbours of
    a node on the least of them, so that long chains shrink to stars in a number
    of steps that grows with the logarithm of the group size. Every step is
    written to the shared folder. Links with a null end, and from a node to
    itself, say nothing; no links give an empty result.
    """
    edges = materialize(links.where("a != b")
                        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while (now := _signature(edges)) != seen:
        seen = now
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low != least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", F.col("least").alias("low"))).distinct())
        edges = materialize(small)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

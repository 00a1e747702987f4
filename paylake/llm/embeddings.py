"""Near-duplicate embedding vectors within their labels."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.groups import connected_components, merge_links, tile_pairs
from paylake.llm.samples import sample_rows
from paylake.session import materialize

#: The cells are fitted to at most so many vectors; every vector is then assigned and compared.
FIT_ROWS = 20_000
VECTORS_PER_CELL = 2048
MAX_CELLS = 2048
FIT_ROUNDS = 8
ROWS_PER_TILE = 4096
ROWS_PER_BLOCK = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, seed: int = 7) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(FIT_ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-12, sums / np.maximum(lengths, 1e-12), centres)
    return np.unique(centres, axis=0)


def cells_of(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Each vector's own cell, then the lower-numbered cells that it visits.

    Two vectors of cosine ``threshold`` lie within a distance ``reach``. If they
    fall into different cells, the plane between the two centres separates them,
    so each is within ``reach`` of that plane. Visiting every lower cell whose
    plane is that near makes each such pair meet once, in the lower cell.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    cosines = vectors @ centres.T
    own = cosines.argmax(axis=1)
    near = cosines[np.arange(len(own)), own][:, None] - cosines <= reach * apart[own] + 1e-9
    near &= np.arange(len(centres))[None, :] < own[:, None]
    return [np.append(o, np.flatnonzero(row)).astype(np.int32) for o, row in zip(own, near)]


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id",
                    embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Vectors of one label are linked if their cosine reaches ``threshold``;
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    least id reachable, and ``kept`` marks the vector that stands for its group.
    A null label, and a vector that is null, empty, zero or holds a null or
    non-finite component, links with nothing and stands for itself; vectors of
    different lengths never link. Equal vectors are merged before any comparison.
    """
    rows = vectors.select(F.col(id_column), F.col(embedding).alias("embedding"), F.col(label).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    distinct = materialize(rows.where("embedding is not null").groupBy("label", "embedding")
                           .agg(F.count(F.lit(1)).alias("copies"), F.min(id_column).alias("least_id"))
                           .withColumn("node", F.monotonically_increasing_id()))
    found = materialize(_links(distinct, threshold))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = materialize(distinct.join(links, "node", "left").join(component, "node", "left")
                        .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = named.join(least, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    alone = F.col("component_id").isNull()
    return (rows.join(groups, ["label", "embedding"], "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.when(alone, F.col(id_column)).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """(node, links, root): links of a node found in one group of tiles, and a node it is connected to."""
    sized = distinct.withColumn("length", F.size("embedding"))
    common = sized.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    length, rows = (common["length"], common["count"]) if common else (0, 0)
    sample = sample_rows(sized.where(F.col("length") == length).select("embedding", "node"), "node", FIT_ROWS)
    cells = min(MAX_CELLS, math.ceil(rows / VECTORS_PER_CELL))
    centres = spherical_kmeans(unit(np.stack(sample.toPandas()["embedding"])), cells) if rows else np.zeros((0, 0))

    @F.pandas_udf("array<int>")
    def assign(embeddings: pd.Series) -> pd.Series:
        cells = [np.zeros(1, np.int32)] * len(embeddings)  # vectors of another length share one cell
        fit = [i for i, v in enumerate(embeddings) if len(v) == length]
        for at in range(0, len(fit), ROWS_PER_BLOCK):
            block = fit[at:at + ROWS_PER_BLOCK]
            for i, found in zip(block, cells_of(unit(np.stack(embeddings.iloc[block])), centres, threshold)):
                cells[i] = found
        return pd.Series(cells)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, threshold)
    celled = (sized.select("node", "label", "length", "copies", "embedding",
                           F.posexplode(assign("embedding")).alias("visit", "cell")))
    keys = ["label", "length", "cell"]
    return (tile_pairs(celled, keys, "node", ROWS_PER_TILE).groupBy(*keys, "tile_a", "tile_b")
            .applyInPandas(compare, "node bigint, links bigint, root bigint"))


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Blocked cosine products of one cell; pairs of two visitors are left to another cell."""
    group = group.sort_values("tile", kind="stable")
    vectors, copies = unit(np.stack(group["embedding"])), group["copies"].to_numpy()
    at_home, tile, node = group["visit"].to_numpy() == 0, group["tile"].to_numpy(), group["node"].to_numpy()
    across = group["tile_a"].iat[0] != group["tile_b"].iat[0]
    links, labels, order = np.zeros(len(group), np.int64), np.arange(len(group)), np.arange(len(group))
    for i in range(0, len(group), ROWS_PER_BLOCK):
        a = slice(i, i + ROWS_PER_BLOCK)
        for j in range(i, len(group), ROWS_PER_BLOCK):
            b = slice(j, j + ROWS_PER_BLOCK)
            linked = vectors[a] @ vectors[b].T >= threshold
            linked &= (at_home[a, None] | at_home[None, b]) & (order[a, None] < order[None, b])
            if across:
                linked &= tile[a, None] != tile[None, b]
            links[a] += linked @ copies[b]
            links[b] += copies[a] @ linked
            merge_links(labels, i, j, linked)
    found = links > 0
    return pd.DataFrame({"node": node[found], "links": links[found], "root": node[labels[found]]})

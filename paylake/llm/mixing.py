"""Mixing overlapping sources of documents to target weights by min-cost flow."""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import materialize

#: Documents of a pattern are ordered within so many ranges of their hash.
HASH_RANGES = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def share_out(sizes: dict[str | None, int], weights: dict[str | None, float], share: float, most: float) -> dict[str | None, float]:
    """Targets by weight that sum to ``share`` of all sizes, none above ``most`` times its source's size.

    What a source can't take goes to the others by weight, until none is above.
    """
    targets, rest, open_ = {}, share * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * unit > most * sizes[s]]
        for source in full or open_:
            targets[source] = most * sizes[source] if full else weights[source] * unit
            rest -= targets[source]
        open_ = [s for s in open_ if s not in targets]
    return targets


def min_cost_flow(arcs: list[tuple[object, object, int, int]], start: object, end: object) -> dict[tuple[object, object], int]:
    """Greatest flow from start to end of least cost; arcs are (from, to, capacity, cost).

    Sends flow along the cheapest path that is left until there is none. Returns
    the flow between each pair of nodes.
    """
    to, room, price, out = [], [], [], {start: [], end: []}
    for a, b, capacity, cost in arcs:
        for x, y, c, p in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(to))
            to.append(y)
            room.append(c)
            price.append(p)
    while True:
        cost, came, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for arc in out[node]:
                if room[arc] > 0 and cost[node] + price[arc] < cost.get(to[arc], float("inf")):
                    cost[to[arc]], came[to[arc]] = cost[node] + price[arc], arc
                    queue.append(to[arc])
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = to[came[node] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount
    flow: dict[tuple[object, object], int] = {}
    for i, (a, b, _, _) in enumerate(arcs):
        flow[a, b] = flow.get((a, b), 0) + room[2 * i + 1]
    return flow


def route(patterns: dict[str, int], quotas: dict[str | None, int], repeats: int) -> dict[str, int]:
    """Words to take from each membership pattern so that the sources' quotas are met.

    A pattern (a JSON list of sources) offers its words up to ``repeats`` times,
    each further time at a higher cost, to any source it belongs to.
    """
    arcs = [("start", ("pattern", p), size, turn) for p, size in patterns.items() for turn in range(repeats)]
    arcs += [(("pattern", p), ("source", s), repeats * size, 0) for p, size in patterns.items() for s in set(json.loads(p))]
    arcs += [(("source", s), "end", quota, 0) for s, quota in quotas.items()]
    flow = min_cost_flow(arcs, "start", "end")
    return {p: flow["start", ("pattern", p)] for p in patterns}


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 42,
        text: str = "text", key: str = "doc_id", sources: str = "sources") -> DataFrame:
    """(key, pattern, size, target, taken) for every document.

    ``sources`` is an array column: a document may belong to several sources.
    Sources in code-point order, null last, get the weights in turn, again from
    the first when they run out. ``target`` is the sum of the targets of the
    document's sources, and ``taken`` the words the mix takes from it: none, or
    its size once or more often. Sizes count words between ASCII white space;
    null texts have none. Which documents are taken depends on the hash of the
    key and the seed only, so reruns agree.

    Only totals per membership pattern reach the driver. A null or empty list of
    sources counts as the null source. Rows that repeat a document count, and are
    taken, each on its own. Other columns are ignored.
    """
    owners = F.when(F.size(sources) > 0, F.array_sort(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    sized = materialize(docs.select(
        F.col(key), F.to_json(owners).alias("pattern"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size")))
    patterns = {r["pattern"]: r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in json.loads(pattern):
            sizes[source] = sizes.get(source, 0) + size
    in_turn = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets = share_out(sizes, in_turn, share, repeats)
    routed = route(patterns, {s: round(t) for s, t in targets.items()}, repeats)
    plan = [(p, *(divmod(routed[p], size) if size else (0, 0)), float(sum(targets[s] for s in json.loads(p))), size)
            for p, size in patterns.items()]
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        plan, "pattern string, rounds bigint, rest bigint, target double, pattern_size bigint"))

    # Documents above a hundredth of their pattern come first: the many small ones fill what these leave.
    fits = F.col("size") <= F.col("rest")
    ordered = sized.join(plan, "pattern").withColumn("hash", F.xxhash64(F.lit(seed), key)).withColumns({
        "range": F.when(100 * F.col("size") > F.col("pattern_size"), -1).otherwise(F.pmod("hash", F.lit(HASH_RANGES))),
        "counted": F.when(fits, F.col("size")).otherwise(0)})
    ranges = ordered.groupBy("pattern", "range").agg(F.sum("counted").alias("range_size"))
    earlier = Window.partitionBy("pattern").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("pattern", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("pattern", "range").orderBy("hash", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ordered.withColumn("upto", F.sum("counted").over(within)).join(ranges, ["pattern", "range"])
              .withColumn("again", fits & (F.col("before") + F.col("upto") <= F.col("rest"))))
    placed = materialize(placed.select(key, "pattern", "hash", "size", "pattern_size", "target", "rounds", "rest", "again",
                                       F.monotonically_increasing_id().alias("row")))
    extra = _fill_gaps(placed, key)
    return extra.select(key, "pattern", "size", "pattern_size", "target",
                        (F.col("size") * (F.col("rounds") + F.col("extra").cast("int"))).alias("taken"))


def _fill_gaps(placed: DataFrame, key: str) -> DataFrame:
    """Adds ``extra``: whether a document is taken once more, beyond its pattern's whole rounds.

    Documents ``again`` are, in the order of their hashes, until one is too large
    for what is left. The gap is filled from the others, the largest first that
    fit; one more that is a little too large follows if that comes closer. Which
    sizes are wanted follows from how often each size occurs.
    """
    gaps = placed.groupBy("pattern").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("again"), F.col("size"))), F.lit(0))).alias("gap")).where("gap > 0")
    left = placed.where("NOT again AND size > 0")
    sizes = (left.groupBy("pattern", "size").agg(F.count(F.lit(1)).alias("documents")).groupBy("pattern")
             .agg(F.sort_array(F.collect_list(F.struct("size", "documents")), asc=False).alias("sizes")))

    def take(state: Column, of: Column) -> Column:
        """Fill the gap with documents of one size; remember the smallest size of which some are left."""
        wanted = F.least(of["documents"], F.floor(state["gap"] / of["size"]))
        picks = F.when(wanted > 0, F.concat(state["picks"], F.array(F.struct(of["size"].alias("size"), wanted.alias("wanted")))))
        return F.struct((state["gap"] - wanted * of["size"]).alias("gap"), F.coalesce(picks, state["picks"]).alias("picks"),
                        F.when(wanted < of["documents"], of["size"]).otherwise(state["spare"]).alias("spare"))
    nothing = F.struct(F.col("gap"), F.array().cast("array<struct<size:bigint,wanted:bigint>>").alias("picks"), F.lit(None).cast("bigint").alias("spare"))
    filled = gaps.join(sizes, "pattern").select("pattern", F.aggregate("sizes", nothing, take).alias("end"))
    closer = F.when(F.col("end.spare") < 2 * F.col("end.gap"), F.array(F.struct(F.col("end.spare").alias("size"), F.lit(1).cast("bigint").alias("wanted"))))
    picks = F.concat("end.picks", F.coalesce(closer, F.array().cast("array<struct<size:bigint,wanted:bigint>>")))
    wanted = filled.select("pattern", F.inline(picks)).groupBy("pattern", "size").agg(F.sum("wanted").alias("wanted"))

    # The first documents of each wanted size by hash; looked for in parts first, as one size may be very common.
    candidates = left.join(wanted, ["pattern", "size"]).withColumn("part", F.pmod(F.shiftright("hash", 12), F.lit(HASH_RANGES)))
    for parts in (["part"], []):
        order = Window.partitionBy("pattern", "size", *parts).orderBy("hash", "row")
        candidates = candidates.withColumn("nth", F.row_number().over(order)).where("nth <= wanted")
    chosen = candidates.select("row", F.lit(True).alias("chosen"))
    return placed.join(chosen, "row", "left").withColumn("extra", F.col("again") | F.coalesce("chosen", F.lit(False)))


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 42,
             text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of the mix with the columns of ``docs``: each document as often as ``mix`` takes it.

    Rows that repeat a document are counted, and taken, each on its own. Columns
    of any name are kept as they are.
    """
    row = F.struct(F.col(key).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("content"), F.col(source).alias("source"))
    keyed = docs.select(F.struct(*docs.columns).alias("document"), row.alias("row_key"))
    mixed = mix(docs.select(F.col(text).alias("text"), row.alias("row_key"), F.array(source).alias("sources")),
                weights, share, repeats, seed, "text", "row_key", "sources")
    turns = mixed.where("size > 0").groupBy("row_key").agg(
        F.sort_array(F.collect_list((F.col("taken") / F.col("size")).cast("int"))).alias("turns"))
    same = Window.partitionBy("row_key").orderBy(F.lit(0))
    turn = F.get("turns", F.row_number().over(same) - 1)
    return (keyed.join(turns, "row_key").withColumn("turn", turn).where("turn > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("turn")))).select("document.*"))

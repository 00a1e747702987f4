"""Removing passages that repeat across documents, by suffix arrays over shards of the text that can repeat."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.suffixes import common_prefixes, suffix_array, words_at
from paylake.session import materialize

#: Documents without an id come last, so they lose what they share with others.
LAST_ID = (1 << 63) - 1
#: A long passage is found by short strings in it of so many bytes.
ANCHOR = 16
SHARD_BYTES = 2_000_000
#: A suffix array covers so much of a shard at once; it takes about a hundred bytes for each.
ARRAY_BYTES = 1 << 20
ROWS_AT_ONCE = 200_000
SPANS = "doc bigint, tag bigint, start bigint, end bigint"


def _mix(*numbers: np.ndarray) -> np.ndarray:
    total = np.zeros(len(numbers[0]), np.uint64)
    for number in numbers:
        total = (total ^ number.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def find_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, hashes and surroundings' hashes of the anchors of a text.

    In every ``length`` bytes in a row, the string of ``ANCHOR`` bytes with the
    least hash is an anchor. Equal passages so have equal anchors. The
    surroundings reach as far as any such passage around the anchor.
    """
    if len(text) < length:
        return (np.array([], np.int64),) * 3
    reach, width = length - ANCHOR, length - ANCHOR + 1
    words = words_at(np.frombuffer(bytes(reach) + text + bytes(length), np.uint8))
    own = words[reach:]
    hashes = _mix(own[:len(text) - ANCHOR + 1], own[8:len(text) - ANCHOR + 9])
    least, edge = _slide(hashes, width, np.minimum), np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    around = [words[at + k] for k in (*range(0, reach + length - 8, 8), reach + length - 8)]
    cut = np.minimum(at, reach) * (2 * length) + np.minimum(len(text) - at, length)
    return at, hashes[at], _mix(*around, cut)


def _repeats_nearby(anchor: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of these anchors stand in the same surroundings in a smaller document among them."""
    kind = _mix(anchor, around)
    order = np.argsort(kind)
    begins = np.flatnonzero(np.append(True, kind[order][1:] != kind[order][:-1]))
    first = np.minimum.reduceat(doc[order], begins)
    repeats = np.empty(len(doc), bool)
    repeats[order] = doc[order] > np.repeat(first, np.diff(np.append(begins, len(doc))))
    return repeats


def repeated_spans(keyed: DataFrame, length: int = 50) -> DataFrame:
    """(_id, _tag, spans) of the bytes to remove from documents with _id, _tag and _text: those in any string of
    ``length`` bytes that also starts in a document with a smaller id.

    Anchors that only one document has need no further look. Where an anchor's
    surroundings equal those in a smaller document, all of them repeat. Of each
    further surroundings of a shared anchor one copy goes on, and suffix arrays
    find what these have in common.

    A very common anchor is settled where it is found for all documents but the
    first of a batch; these rows are ``spread`` over all tasks.
    """
    reach = length - ANCHOR

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns() -> Iterator[tuple]:
            for doc, tag, value in _rows(batches):
                at, hashes, around = find_anchors(value.as_py(), length)
                yield hashes.view(np.int64), around.view(np.int64), np.full(len(at), doc.as_py()), np.full(len(at), tag.as_py()), at
        for batch in _in_batches(["anchor", "around", "doc", "tag", "at"], columns()):
            if batch.num_rows:
                repeats = _repeats_nearby(*(batch.column(c).to_numpy() for c in ("anchor", "around", "doc")))
                yield batch.append_column("spread", pa.array(np.where(repeats, np.arange(1, len(repeats) + 1), 0)))
    found = keyed.select("_id", "_tag", F.coalesce("_text", F.lit("")).cast("binary").alias("_text")).mapInArrow(
        anchors, "anchor bigint, around bigint, doc bigint, tag bigint, at bigint, spread bigint")
    by_anchor = Window.partitionBy("anchor", "spread")
    judged = (found.repartition("anchor", "spread")
              .withColumn("first_alike", F.min("doc").over(Window.partitionBy("anchor", "spread", "around")))
              .withColumn("first", F.min("doc").over(by_anchor)).withColumn("last", F.max("doc").over(by_anchor))
              .withColumn("kinds", F.min("around").over(by_anchor) != F.max("around").over(by_anchor)))
    known = F.col("spread") > 0
    repeats = known | (F.col("doc") > F.col("first_alike"))
    judged = materialize(judged.where(known | (F.col("first") < F.col("last")) & (repeats | F.col("kinds"))).select(
        "anchor", "doc", "tag", "at", repeats.alias("repeats")))

    whole = judged.where("repeats").select("doc", "tag", (F.col("at") - reach).alias("start"), (F.col("at") + length).alias("end"))
    parts = _shared_parts(keyed, judged.where("not repeats"), length)
    spans = whole.union(parts).groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return spans.select(F.col("doc").alias("_id"), F.col("tag").alias("_tag"), "spans")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)


def _in_batches(names: list[str], parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``ROWS_AT_ONCE`` rows from tuples of columns, numbers as arrays and bytes as lists."""
    held, rows = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(chain(*c)), pa.binary()) if isinstance(c[0], list) else
                                           pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*held)], names)
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows > ROWS_AT_ONCE:
            yield batch()
            held, rows = [], 0
    if held:
        yield batch()


def _pieces_at(words: np.ndarray, at: np.ndarray, length: int, least: int, most: int) -> tuple[np.ndarray, ...]:
    """What strings that begin ``least`` to ``most`` bytes before an anchor can reach, where there are any.

    Start, bytes before the anchor, end, and a hash of the bytes that all these strings share.
    """
    size = len(words)
    at = at[(at >= least) & (size - at >= length - most)]
    start, end = np.maximum(at - most, 0), np.minimum(at - least + length, size)
    whole = end - start >= length
    at, start, end = at[whole], start[whole], end[whole]
    last = least + length - most - 8
    common = [words[at - least + k] for k in (*range(0, last, 8), last)]
    return start, at - start, end, _mix(*common, np.full(len(at), least)).view(np.int64)


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The documents as a struct without their text, with ``_id``, ``_text`` and ``_tag``, which tells texts of one id apart."""
    own_id = F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_ID))
    unique = docs.groupBy(own_id.alias("_id")).count().where("count > 1").isEmpty()
    tag = F.lit(0).cast("bigint") if unique else F.xxhash64(F.coalesce(text, F.lit("")))
    rest = F.struct(F.lit(None).cast("int").alias("_"), *(c for c in docs.columns if c != text))
    return docs.select(rest.alias("_rest"), own_id.alias("_id"), F.col(text).alias("_text"), tag.alias("_tag"))


def _shared_parts(keyed: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(doc, tag, start, end) of strings around different places that start in a smaller document too.

    Strings that begin far before their anchor share at least the half of it to the
    left, the others that to the right. Only places that agree that far are put into
    one shard, however common their anchor is, with the bytes such strings can reach.
    """
    reach = length - ANCHOR
    half = (reach + 1) // 2
    grouped = places.groupBy("doc", "tag").agg(F.collect_set("at").alias("places"))
    joined = keyed.select("_id", "_tag", F.col("_text").cast("binary").alias("_text")).join(
        grouped, (F.col("_id") == F.col("doc")) & (F.col("_tag") == F.col("tag")))
    sides = [side for side in ((half, reach), (0, half - 1)) if side[0] <= side[1]]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns() -> Iterator[tuple]:
            for doc, tag, value, places in _rows(batches):
                text, at = value.as_py(), places.values.to_numpy()
                words = words_at(np.frombuffer(text, np.uint8))
                for least, most in sides:
                    start, before, end, side = _pieces_at(words, at, length, least, most)
                    yield (np.full(len(start), doc.as_py()), np.full(len(start), tag.as_py()), start,
                           [text[a:b] for a, b in zip(start.tolist(), end.tolist())], before, side)
        return _in_batches(["doc", "tag", "start", "piece", "before", "side"], columns())
    sided = joined.select("doc", "tag", "_text", "places").mapInArrow(
        pieces, "doc bigint, tag bigint, start bigint, piece binary, before bigint, side bigint")
    by_side = Window.partitionBy("side")
    size = F.octet_length("piece")
    shared = (sided.withColumn("first", F.min("doc").over(by_side)).withColumn("last", F.max("doc").over(by_side))
              .withColumn("parts", F.ceil(F.sum(size).over(by_side) / SHARD_BYTES)).where("first < last").drop("first", "last")
              .withColumn("part", F.pmod(F.monotonically_increasing_id(), F.col("parts"))))
    shared = materialize(shared)
    total, parts = shared.agg(F.sum(size), F.max("parts")).first()
    shards = max(1, math.ceil((total or 0) / SHARD_BYTES))

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_repeats_in_shard(part, length)[0] for part in _split(shard, ARRAY_BYTES)])
    small = shared.where("parts = 1").select("doc", "tag", "start", "piece", "before", "side", F.pmod("side", F.lit(shards)).alias("shard"))
    found = small.groupBy("shard").applyInPandas(compare, SPANS)
    return found.union(_across_parts(shared.where("parts > 1"), length)) if (parts or 0) > 1 else found


def _split(shard: pd.DataFrame, limit: int) -> list[pd.DataFrame]:
    """The shard in parts of about ``limit`` bytes; pieces of one side stay together."""
    shard = shard.sort_values("side", kind="stable")
    side, total = shard["side"].to_numpy(), np.cumsum(shard["piece"].map(len).to_numpy())
    first = np.flatnonzero(np.append(True, side[1:] != side[:-1])).tolist()
    opens, filled = [0], 0
    for at, end in zip(first, [*first[1:], len(shard)]):
        if total[end - 1] - filled > limit and at:
            opens.append(at)
            filled = total[at - 1]
    return [shard.iloc[a:b] for a, b in zip(opens, [*opens[1:], len(shard)])]


def _across_parts(pieces: DataFrame, length: int) -> DataFrame:
    """The same for sides with too many pieces for one suffix array.

    Each part of a side finds its own repeats. What is the first of its kind
    there goes on with its string, and repeats if another part has it in a
    smaller document; a string so has few rows, however many documents hold it.
    """
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        repeats, firsts = _repeats_in_shard(part, length, firsts=True)
        return pd.concat([repeats.assign(string=None), firsts])
    found = materialize(pieces.groupBy("side", "part").applyInPandas(compare, f"{SPANS}, string binary"))
    firsts = found.where("string is not null").withColumn("first", F.min("doc").over(Window.partitionBy("string")))
    return found.where("string is null").drop("string").union(firsts.where("doc > first").drop("string", "first"))


def _repeats_in_shard(shard: pd.DataFrame, length: int, firsts: bool = False) -> tuple[pd.DataFrame, pd.DataFrame | None]:
    """Spans of strings that a smaller document in the shard has too, and on demand
    the strings around the pieces' anchors in the smallest document that has them."""
    alike = shard.groupby(["piece", "before"], sort=False)
    shard = shard.assign(kind=alike.ngroup(), first=alike["doc"].transform("min"))
    copies, holders = shard[shard["doc"] > shard["first"]], shard[shard["doc"] == shard["first"]]  # copies repeat whole
    shard = holders.drop_duplicates("kind")
    sizes = shard["piece"].map(len).to_numpy()
    text = np.frombuffer(b"".join(shard["piece"]), np.uint8)
    row = np.repeat(np.arange(len(shard)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = offset + length <= sizes[row]  # else it would run into the next piece
    order = suffix_array(text)
    order = order[whole[order]]
    group = np.flatnonzero(common_prefixes(text, order, length)[order] < length)  # where another string of this length begins
    doc = shard["doc"].to_numpy()
    docs = doc[row[order]]
    first = np.minimum.reduceat(docs, group)
    later = np.zeros(len(text), bool)
    later[order] = docs > np.repeat(first, np.diff(np.append(group, len(order))))
    begins = np.flatnonzero(later & ~np.append(False, later[:-1] & (row[1:] == row[:-1])))
    ends = np.flatnonzero(later & ~np.append(later[1:] & (row[1:] == row[:-1]), False))

    def spans(begins: np.ndarray, ends: np.ndarray, **more: list) -> pd.DataFrame:
        """These strings in every place that holds their piece."""
        kinds = shard["kind"].to_numpy()[row[begins]]
        found = holders[["doc", "tag", "start", "kind"]].merge(
            pd.DataFrame({"kind": kinds, "begin": offset[begins], "end": offset[ends] + length, **more}), on="kind")
        return found.assign(start=found["start"] + found["begin"], end=found["start"] + found["end"]).drop(columns=["kind", "begin"])
    whole_copies = copies[["doc", "tag", "start"]].assign(end=copies["start"] + copies["piece"].map(len))
    repeats = pd.concat([spans(begins, ends), whole_copies])
    if not firsts:
        return repeats, None
    before = shard["before"].to_numpy()[row]
    at = np.flatnonzero(whole & ~later & (offset <= before) & (before + ANCHOR <= offset + length))
    joined = text.tobytes()
    return repeats, spans(at, at, string=[joined[i:i + length] for i in at.tolist()])


def _to_characters(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to whole UTF-8 characters, which have three further bytes at most."""
    for _ in range(3):
        start -= start < len(text) and text[start] & 0xC0 == 0x80 and start > 0
        end += end < len(text) and text[end] & 0xC0 == 0x80
    return start, end


def cut(text: bytes, spans: list[tuple[int, int]] | None, characters: bool = False) -> tuple[bytes, int]:
    """The text without the bytes (or characters) in any span, and the number of separate runs removed."""
    kept, runs, at = [], 0, 0
    inside = [(max(0, s), min(e, len(text))) for s, e in spans or []]
    for start, end in sorted(_to_characters(text, *span) if characters else span for span in inside):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id",
                   characters: bool = False) -> DataFrame:
    """Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    Removed is each byte of UTF-8 text that lies in a string of ``length`` bytes
    which also starts in a document with a smaller id; overlaps count, and all is
    judged on the texts as given. The document with the smallest id so keeps a
    passage. Repeats within one document stay, and so do those between documents
    of one id. Null texts are empty; a null id comes after all others. With
    ``characters``, a character that loses some of its bytes goes whole. Columns
    that have one of the new names already are replaced. A very long text is held
    whole, with some eighty bytes for each of its bytes while anchors are sought.
    """
    @F.pandas_udf("kept binary, n_spans bigint")
    def apply(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [cut(t, None if s is None else [(x["start"], x["end"]) for x in s], characters) for t, s in zip(texts, spans)]
        return pd.DataFrame(found, columns=["kept", "n_spans"])
    keyed = _keyed(docs, text, key)
    joined = keyed.join(repeated_spans(keyed, length), ["_id", "_tag"], "left")
    found = joined.withColumn("_cut", apply(F.coalesce("_text", F.lit("")).cast("binary"), "spans"))
    n_bytes = F.coalesce(F.octet_length("_text"), F.lit(0)).cast("bigint")
    added = {"kept": F.col("_cut.kept"), "n_bytes": n_bytes, "n_removed": n_bytes - F.octet_length("_cut.kept"), "n_spans": F.col("_cut.n_spans")}
    return found.select(*((F.col("_text") if c == text else F.col("_rest")[c]).alias(c) for c in docs.columns if c not in added),
                        *(value.alias(name) for name, value in added.items()))

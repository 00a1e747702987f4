"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.samples import sample_per_label

#: Bytes of context that a byte is predicted from, at most.
ORDER = 3
#: A text starts as if spaces stood before it.
START = b" " * ORDER
#: Documents of a language that its context tree is fitted to, at most about.
FIT_DOCUMENTS = 3000
#: Contexts that were seen less often are left to the next shorter one.
LEAST_SEEN = 8
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"


def grams_of(part: bytes) -> np.ndarray:
    """Every byte after the first ``ORDER`` ones, with its context, as one number."""
    return np.ndarray(max(0, len(part) - ORDER), ">u4", part, strides=(1,)).astype(np.uint32)


def split_texts(texts: list[str]) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of (number of the text, part of it after its context) of bounded size."""
    held, size = [], 0
    for number, text in enumerate(texts):
        data = START + text.encode()
        for at in range(0, len(data) - ORDER, BYTES_AT_ONCE):
            held.append((number, data[at:at + BYTES_AT_ONCE + ORDER]))
            size += len(held[-1][1])
            if size >= BYTES_AT_ONCE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics of one language, by length of the context.

    ``grams[k]`` are the bytes seen after contexts of k bytes, sorted, and
    ``bits[k]`` their code lengths there; ``contexts[k]`` are these contexts and
    ``escapes[k]`` the bits that it takes to leave them for the next shorter one.
    """
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Exact bits for the last byte of each gram after the bytes before it."""
        bits, left = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(ORDER, -1, -1):
            gram = grams[left] & np.uint32((1 << 8 * (length + 1)) - 1)
            at, seen = _find(self.grams[length], gram)
            bits[left[seen]] += self.bits[length][at[seen]]
            left, gram = left[~seen], gram[~seen]
            at, known = _find(self.contexts[length], gram >> np.uint32(8))
            bits[left[known]] += self.escapes[length][at[known]]
        bits[left] += 8  # a byte never seen: one of 256
        return bits


@dataclass(frozen=True)
class LanguageModels:
    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each language (column) needs for each whole text (row)."""
        total = np.zeros((len(texts), len(self.trees)))
        for parts in split_texts(texts):
            grams = [grams_of(part) for _, part in parts]
            kinds, kind = np.unique(np.concatenate(grams), return_inverse=True)
            starts = np.cumsum([0, *map(len, grams[:-1])])
            numbers = [number for number, _ in parts]
            for i, tree in enumerate(self.trees):
                np.add.at(total[:, i], numbers, np.add.reduceat(tree.code_lengths(kinds)[kind], starts))
        return total


def build_tree(stats: pd.DataFrame) -> ContextTree:
    """The tree of one language from its rows of ``context_statistics``."""
    levels = [stats[stats["length"] == length].sort_values("gram") for length in range(ORDER + 1)]
    firsts = [level.drop_duplicates("context") for level in levels]
    return ContextTree([level["gram"].to_numpy(np.uint32) for level in levels], [level["bits"].to_numpy(np.float32) for level in levels],
                       [first["context"].to_numpy(np.uint32) for first in firsts], [first["escape"].to_numpy(np.float32) for first in firsts])


def context_statistics(counts: DataFrame) -> DataFrame:
    """(lang, length, context, gram, bits, escape) from how often (``seen``) each language has each gram.

    Of n bytes seen after a context, d of them different, a byte seen c times has
    chance c / (n + d) and an escape to the shorter context d / (n + d). Contexts
    seen less than ``LEAST_SEEN`` times are left out, so a language has few rows.
    """
    size = F.pow(F.lit(256), F.col("length") + 1).cast("bigint")
    by_length = (counts.select("lang", "gram", "seen", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("length"))
                 .groupBy("lang", "length", F.pmod("gram", size).alias("gram")).agg(F.sum("seen").alias("seen"))
                 .withColumn("context", F.shiftright("gram", 8)))
    after = Window.partitionBy("lang", "length", "context")
    counted = by_length.withColumn("n", F.sum("seen").over(after)).withColumn("d", F.count("*").over(after))
    every = F.col("n") + F.col("d")
    return counted.where((F.col("n") >= LEAST_SEEN) | (F.col("length") == 0)).select(
        "lang", "length", "context", "gram", F.log2(every / F.col("seen")).alias("bits"), F.log2(every / F.col("d")).alias("escape"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModels:
    """Fit a context tree to a bounded sample of each language's documents.

    Rows without text or language teach nothing. Spark counts the contexts and
    computes code lengths; the driver gets the contexts kept, which are some
    megabytes for a language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for parts in split_texts(texts.tolist()):
                    gram, seen = np.unique(np.concatenate([grams_of(part) for _, part in parts]), return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": gram.astype(np.int64), "seen": seen})
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    sample = sample_per_label(known.where("text is not null"), "lang", "key", FIT_DOCUMENTS)
    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, gram bigint, seen bigint")
              .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")))
    trees = {str(language): build_tree(stats) for language, stats in context_statistics(counts).toPandas().groupby("lang")}
    return LanguageModels(sorted(trees), [trees[language] for language in sorted(trees)])


def predict_language(text: str, models: LanguageModels) -> Column:
    """struct(lang_pred, score) for a text column.

    The language with the shortest code wins, the first in order on a tie; the
    score is its share of the chances of all languages. Texts that are null or
    have no letter, and any text if no language was learned, give ``und`` and 0.
    A very long text is scored in parts, so it takes little more than its own size.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        asked = texts.notna().to_numpy()
        if models.languages and asked.any():
            bits = models.code_lengths(texts[asked].tolist())
            least = bits.min(axis=1, keepdims=True)
            found.loc[asked, "lang_pred"] = np.array(models.languages, object)[bits.argmin(axis=1)]
            found.loc[asked, "score"] = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
        return found
    return predict(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))

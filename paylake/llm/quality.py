"""Document quality by a factorisation machine."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.samples import sample_rows

#: The model is fitted to at most so many labelled documents.
FIT_DOCUMENTS = 8000
WORD_BUCKETS = 1024
#: Each statistic switches on the feature of the range that its value falls into.
RANGES = 32
SHARES = ["upper", "lower", "digit", "space", "stop", "symbol", "beyond_ascii"]
STATISTICS = [*SHARES, "word_length", "distinct_words", "distinct_lines", "line_length", "marked_words"]
FACTORS = 8
ROUNDS = 40
BATCH_ROWS = 256
LEARNING_RATE = 0.02
DECAY = 1e-3
DOCUMENTS_AT_ONCE = 512


def _class_of_byte() -> np.ndarray:
    classes = np.full(256, SHARES.index("symbol"), np.uint8)
    classes[65:91], classes[97:123], classes[48:58] = 0, 1, 2
    classes[[9, 10, 11, 12, 13, 32]] = SHARES.index("space")
    classes[[ord(c) for c in ".,;:?'\""]] = SHARES.index("stop")
    classes[128:] = SHARES.index("beyond_ascii")
    return classes


CLASS_OF_BYTE = _class_of_byte()


def _range_of(value: float) -> int:
    """A range for a share or a size: even steps of the square root up to 1, doublings beyond."""
    return min(RANGES - 1, int(12 * value ** 0.5) if value < 1 else 12 + int(np.log2(value)))


def features(texts: list[str], metadata: np.ndarray) -> np.ndarray:
    """A row for each text: hashed words, then ranges of its statistics and of its metadata.

    ``metadata`` has a column for each numeric field; what is missing there
    switches no feature on.
    """
    out = np.zeros((len(texts), WORD_BUCKETS + RANGES * (len(STATISTICS) + metadata.shape[1])), np.float32)
    for row, text, extra in zip(out, texts, metadata):
        raw = text.encode()
        words, lines = raw.split(), raw.splitlines()
        distinct = set(words)
        counts = np.bincount(CLASS_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=len(SHARES))
        row[:WORD_BUCKETS] = np.bincount([zlib.crc32(w) % WORD_BUCKETS for w in distinct] or [0], minlength=WORD_BUCKETS)
        row[:WORD_BUCKETS] /= max(1.0, float(np.linalg.norm(row[:WORD_BUCKETS])))
        many = max(1, len(words))
        values = [*(counts / max(1, len(raw))), len(raw) / many, len(distinct) / many,
                  len(set(lines)) / max(1, len(lines)), many / max(1, len(lines)),
                  sum(not w[-1:].isalnum() and w[-1] < 128 for w in distinct) / max(1, len(distinct)),
                  *extra]
        for i, value in enumerate(values):
            if value is not None and value >= 0:
                row[WORD_BUCKETS + i * RANGES + _range_of(float(value))] = 1
    return out


@dataclass
class FactorisationMachine:
    """score = bias + w.x + the sum over all pairs i < j of (v_i . v_j) x_i x_j."""
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The pairwise part takes linear time: half of (sum of v x) squared less the sum of (v x) squared."""
        pairs = (x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit(x: np.ndarray, labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Minimise the log loss by Adam over small batches."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), rng.normal(0, 0.02, (x.shape[1], FACTORS))]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for _ in range(ROUNDS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH_ROWS):
            rows = x[order[at:at + BATCH_ROWS]].astype(np.float64)
            machine = FactorisationMachine(parts[0][0], parts[1], parts[2])
            off = (machine.chances(rows) - labels[order[at:at + BATCH_ROWS]]) / len(rows)
            sums = rows @ parts[2]
            slopes = [np.array([off.sum()]), rows.T @ off + DECAY * parts[1],
                      rows.T @ (off[:, None] * sums) - ((rows ** 2).T @ off)[:, None] * parts[2] + DECAY * parts[2]]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                parts[k] = parts[k] - LEARNING_RATE * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(float(parts[0][0]), parts[1], parts[2])


def _metadata_table(columns: list[pd.Series], rows: int) -> np.ndarray:
    if not columns:
        return np.zeros((rows, 0))
    return np.column_stack([pd.to_numeric(c).to_numpy(np.float64, na_value=np.nan) for c in columns])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
                metadata: tuple[str, ...] = ("n_chars",)) -> FactorisationMachine:
    """Fit to the documents of a bounded sample of ``labels(key, label)``.

    Rows without key or label are left out; null text counts as empty. Features
    are made by Spark, and only their rows reach the driver. With no labelled
    document at all the machine gives every text 0.5.
    """
    @F.pandas_udf("binary")
    def packed(texts: pd.Series, *extra: pd.Series) -> pd.Series:
        x = features(list(texts), _metadata_table(list(extra), len(texts)))
        return pd.Series([row.astype(np.float16).tobytes() for row in x])
    known = labels.select(F.col(key), F.col(label).cast("double").alias("_label")).dropna()
    sample = F.broadcast(sample_rows(known, key, FIT_DOCUMENTS))
    rows = (docs.select(key, text, *metadata).join(sample, key)
            .select(packed(F.coalesce(text, F.lit("")), *metadata).alias("x"), "_label", key)
            .toPandas().sort_values([key, "x"], kind="stable"))
    width = WORD_BUCKETS + RANGES * (len(STATISTICS) + len(metadata))
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, width).astype(np.float32)
    return fit(x, rows["_label"].to_numpy(np.float64))


def quality_score(machine: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """The chance, from 0 to 1, that a document is of good quality; null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series, *extra: pd.Series) -> pd.Series:
        table, out = _metadata_table(list(extra), len(texts)), np.zeros(len(texts))
        for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
            part = slice(at, at + DOCUMENTS_AT_ONCE)
            out[part] = machine.chances(features(list(texts.iloc[part]), table[part]))
        return pd.Series(out)
    return score(F.coalesce(text, F.lit("")), *metadata)

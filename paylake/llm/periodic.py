"""Periodic runs: stretches of a text that say the same words over and over."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.llm.words import SPACED, word_blocks

#: Words compared at first when a match is extended; each further step compares twice as many.
FIRST_STEP = 32


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words are equal."""
    at, step, length = 0, FIRST_STEP, min(len(a), len(b))
    while at < length:
        differ = np.flatnonzero(a[at:min(at + step, length)] != b[at:min(at + step, length)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return length


def find_runs(words: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all maximal runs among numbered words, by start and period.

    A run of period p overlaps itself, moved by p, in at least ``seed`` words.
    Strings of that size are indexed, for a few periods at a time: as a seed is
    about twice as long as these periods, its next occurrence in a run lies
    exactly one period on. So only neighbouring occurrences need a look, and the
    period found is the smallest. For each lag it is known how far matches reach
    already, so no run is extended twice. ``min_exponent`` must be 3 or more.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be 3 or more")
    n, runs, covered = len(words), [], {}
    names, width, repeated = words.astype(np.int64), 1, np.arange(n)  # names of all strings of ``width`` words
    period = 1
    while max(min_length, min_exponent * period) <= n and len(repeated):
        periods = range(period, max(period, min_length // min_exponent + 1) + 1)
        seed = min(max(min_length, min_exponent * p) - p for p in periods)
        while 2 * width <= seed:
            repeated = repeated[repeated <= n - 2 * width]
            _, name, count = np.unique(names[repeated] * (2 * n) + names[repeated + width], return_inverse=True, return_counts=True)
            names = n + np.arange(n - 2 * width + 1)  # strings that occur once need no common name
            names[repeated] = name
            repeated, width = repeated[count[name] > 1], 2 * width
        at = repeated[repeated <= n - seed]
        key = names[at] * (2 * n) + names[at + seed - width]
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = key[1:] == key[:-1]
        if not same.any():
            break  # longer strings don't repeat either
        first, lag = at[:-1][same], np.diff(at)[same]
        longest = seed // 2 + 1
        fits = (lag >= period) & (lag <= longest)
        pairs = np.unique(lag[fits] * n + first[fits])
        pairs = pairs[np.diff(pairs, prepend=-2) > 1]  # the pair before leads to the same run
        for p, i in zip((pairs // n).tolist(), (pairs % n).tolist()):
            if i < covered.get(p, 0):
                continue
            start = i - _agreement(words[:i][::-1], words[p:i + p][::-1])
            end = i + _agreement(words[i:], words[i + p:])
            covered[p] = end
            if end + p - start >= max(min_length, min_exponent * p):
                runs.append((start, end + p - start, p))
        period = longest + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None, min_length: int, min_exponent: int) -> tuple[int, list[dict], str]:
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    blocks = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for _, _, words in word_blocks(text, SPACED)]
    words = np.concatenate(blocks) if blocks else np.array([], np.int32)
    runs = find_runs(words, min_length, min_exponent)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    spelled = list(numbers)
    collapsed = b" ".join([spelled[i] for i in words[kept].tolist()]).decode()
    return len(words), [dict(zip(("start", "length", "period"), run)) for run in runs], collapsed


def periodic_runs(text: str | Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed`` for a text column.

    A run is a stretch of at least ``min_length`` words that repeats its first
    ``period`` words at least ``min_exponent`` times (the last time perhaps in
    part), with the smallest such period, and that can't be made longer. Runs may
    overlap. ``collapsed`` is the text without the words that a run repeats, its
    words joined by one blank. Words stand between ASCII white space and are
    compared exactly. Null, empty and blank texts have no words and no runs. Each
    text is judged alone, so repeated rows get equal results; a very long one takes
    some ten bytes of memory for each of its bytes.
    """
    @F.pandas_udf("n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_collapse(t, min_length, min_exponent) for t in texts], columns=["n_words", "runs", "collapsed"])
    return find(text)


def strongest_run(runs: str | Column) -> Column:
    """The run with the greatest length for its period, the first of equal ones; null if there is none."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))

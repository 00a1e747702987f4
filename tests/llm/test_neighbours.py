"""Next rows and fingerprints against a plain sort."""

import random

import pytest

from paylake.llm import neighbours
from paylake.llm.minhash import add_fingerprint
from paylake.llm.neighbours import with_next


@pytest.mark.parametrize("per_range", [3, 7, 2000])
def test_every_row_finds_its_next(spark, monkeypatch, per_range):
    monkeypatch.setattr(neighbours, "ROWS_PER_RANGE", per_range)
    rng = random.Random(per_range)
    # Made-up keys: clustered, some repeated, two missing.
    keys = [rng.choice([rng.randrange(50), 10 ** 15 + rng.randrange(9)]) for _ in range(60)] + [None, None]
    rows = [(k, f"{i:03}") for i, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "id bigint, text string").repartition(4)
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    expected = {text: after[1] for (_, text), after in zip(ordered, ordered[1:] + ordered[:1])}
    found = with_next(table, table, "id", ["text"])
    assert found.columns == ["id", "text", "next_text"] and found.count() == len(rows)
    assert {r.text: r.next_text for r in found.collect()} == expected


def test_next_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(5, "a")], "id bigint, text string")
    assert with_next(table, table, "id", ["text"]).first().next_text == "a"
    assert with_next(table.limit(0), table.limit(0), "id", ["text"]).count() == 0


def test_white_space_at_the_ends_leaves_fingerprints_alone(spark):
    texts = ["a b c d e f", "\n a b\tc d e f\r\n", "\x0ba b c  d e f\x0c"]
    rows = add_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len({r.fingerprint for r in rows}) == 1
    assert add_fingerprint(spark.createDataFrame([], "text string")).count() == 0

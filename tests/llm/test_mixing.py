import math
from collections import Counter

import pytest

from chargegrid.llm.mixing import find_exponent, mix_sources


def entropy(weights):
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights)


def test_exponent_meets_the_target(spark):
    sizes = [1_000_000, 50_000, 20_000, 300]
    totals = spark.createDataFrame([(n,) for n in sizes], "tokens long")
    found = find_exponent(totals, entropy=0.8)
    assert entropy([n**found for n in sizes]) / math.log(4) == pytest.approx(0.8, abs=1e-4)
    found = find_exponent(totals, max_repeats=5)
    assert (sizes[0] / sizes[-1]) ** (1 - found) == pytest.approx(5, rel=1e-4)
    assert find_exponent(totals, max_repeats=1e9) == pytest.approx(0, abs=1e-5)
    assert find_exponent(totals.limit(1), entropy=1.0) == 1.0


def corpus(spark):
    rows = [(i, "a b c d e", "big") for i in range(20_000)] + [(50_000 + i, "a b c d e", "small") for i in range(2_000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_every_document_comes_and_small_sources_repeat(spark):
    rows = mix_sources(corpus(spark), max_repeats=2.5).collect()
    times = Counter(r.doc_id for r in rows)
    small = [n for i, n in times.items() if i >= 50_000]
    assert len(times) == 22_000 and set(small) == {2, 3} and set(times.values()) == {1, 2, 3}
    assert sum(small) == pytest.approx(5_000, rel=0.02)
    # Any stretch of the mixture holds the sources in the same proportion.
    half = [r.source for r in rows if r.position < 0.5]
    assert half.count("small") / len(half) == pytest.approx(5 / 25, abs=0.03)


def test_budget_thins_out(spark):
    rows = mix_sources(corpus(spark), entropy=1.0, budget=20_000).collect()
    counts = Counter(r.source for r in rows)
    assert counts["big"] == pytest.approx(2_000, rel=0.1) and counts["small"] == pytest.approx(2_000, rel=0.02)


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (None, "one two", None, "x"), (3, "w " * 9, "a", "x"), (3, "w " * 9, "a", "x")]
    docs = spark.createDataFrame([(*r, 7, "y") for r in rows], "doc_id long, text string, source string, epoch string, passes int, `row` string")
    mixed = mix_sources(docs, max_repeats=2.0)
    assert mixed.columns == ["doc_id", "text", "source", "passes", "row", "epoch", "position"]
    assert {(r.passes, r.row) for r in mixed.collect()} == {(7, "y")}
    assert {r.doc_id for r in mixed.collect()} == {1, 2, 3, None}
    assert mix_sources(docs.limit(0), max_repeats=2.0).count() == 0

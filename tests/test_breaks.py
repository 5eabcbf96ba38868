"""Lasting changes of listing counts against a search over all cuts (all series and rows are made up)."""

import random
from fractions import Fraction
from datetime import datetime
from math import log

import numpy as np
import pytest

from chargegrid.plans.breaks import listing_count_break_rows, listing_count_breaks, steady_runs
from test_history import staged


def cost(own):
    return sum(x * x for x in own) - Fraction(sum(own) ** 2, len(own))


def least_cost(series):
    """The least total over every cut, and a function that gives the total of one."""
    n = len(series)
    v = Fraction(sum((a - b) ** 2 for a, b in zip(series, series[1:])), 2 * (n - 1)) if n > 1 else 0
    penalty = 4 * float(v) * log(n)
    best = [(-penalty, 0)]
    for end in range(1, n + 1):
        best.append(min((best[s][0] + float(cost(series[s:end])) + penalty, best[s][1] + 1) for s in range(end)))
    return best[n], lambda runs: sum(float(cost(series[a:b])) for a, b in runs) + penalty * (len(runs) - 1)


@pytest.mark.parametrize("seed", range(40))
def test_cut_has_the_least_cost(seed):
    rng = random.Random(seed)
    levels = [rng.randrange(0, 400) for _ in range(rng.randrange(1, 5))]
    series = [max(0, level + rng.randrange(-9, 10)) for level in levels for _ in range(rng.randrange(1, 30))]
    runs = steady_runs(np.array(series))
    (total, n_runs), cost_of = least_cost(series)
    assert runs[0][0] == 0 and runs[-1][1] == len(series) and all(a[1] == b[0] for a, b in zip(runs, runs[1:]))
    assert cost_of(runs) == pytest.approx(total, abs=1e-6) and len(runs) == n_runs


def test_steady_series_stay_whole():
    for series in ([5], [5, 5, 5, 5], [0] * 50, [10, 11] * 30):
        assert steady_runs(np.array(series)) == [(0, len(series))]


def test_breaks_are_found_in_the_right_file(spark):
    day, rows = datetime(2026, 1, 1), []
    for f in range(40):
        rows += [(f"f{f:02}", i, day, "Acme" if i % 2 else " ÁCME", "m") for i in range(20 + f % 2 if f < 25 else 5 + f % 2)]
        rows += [(f"f{f:02}", 100 + i, day, "Bolt", "m") for i in range(3 if f < 10 else 0)]
    rows += rows[:30] + [("f03", 900, day, None, "m")]
    got = {tuple(r) for r in listing_count_break_rows(staged(spark, rows)).collect()}
    assert got == {
        ("acme", "f00", "f24", 25, 20.48), ("acme", "f25", "f39", 15, 5 + 8 / 15),
        ("bolt", "f00", "f09", 10, 3.0), ("bolt", "f10", "f39", 30, 0.0),
    }
    assert listing_count_break_rows(staged(spark, rows[-1:])).count() == 0


def test_given_listings(spark, sf001):
    rows = listing_count_breaks(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/listing_rows.parquet").select("source_file").distinct().count()
    files = {}
    for r in rows:
        files[r.company_key] = files.get(r.company_key, 0) + r.files
    assert files and set(files.values()) == {n}

"""Column dependencies against a plain count of every pair and triple of columns (all rows are made up)."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from chargegrid.plans import dependencies
from chargegrid.plans.dependencies import column_dependencies, dependency_rows
from chargegrid.schemas import LISTING_COLUMNS


def brute(rows, columns, most_error):
    rows, found = set(rows), {}
    for size in (1, 2):
        for determinant in combinations(range(len(columns)), size):
            for y in set(range(len(columns))) - set(determinant):
                if any((d,) in found.get(y, {}) for d in determinant):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    if r[y] is not None and all(r[d] is not None for d in determinant):
                        groups[tuple(r[d] for d in determinant)][r[y]] += 1
                shared = [c for c in groups.values() if c.total() > 1]
                n, wrong = sum(c.total() for c in shared), sum(c.total() - max(c.values()) for c in shared)
                if n and wrong / n <= most_error:
                    found.setdefault(y, {})[determinant] = (n, wrong)
    return {
        (columns[d[0]], columns[d[1]] if len(d) > 1 else None, columns[y], *counts)
        for y, own in found.items()
        for d, counts in own.items()
    }


def collected(df):
    rows = df.collect()
    assert all(r.error_share == r.exceptions / r.rows for r in rows)
    return {tuple(r)[:5] for r in rows}


def test_planted_dependencies_are_found(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        model, year = rng.randrange(40), rng.randrange(5)
        brand = f"brand {model % 7}" if rng.random() > 0.02 else "typo"
        rows.append((f"m{model}", brand, year, model * 10 + year, rng.choice([None, rng.randrange(9)]), i if i % 3 else None))
    columns = ["model", "brand", "year", "price", "noise", "key"]
    rows = [tuple(None if v is None else str(v) for v in r) for r in rows + rows[:50]]
    got = collected(dependency_rows(spark.createDataFrame(rows, columns), columns))
    assert got == brute(rows, columns, 0.05)
    assert {("model", None, "brand"), ("price", None, "year"), ("model", "year", "price")} <= {r[:3] for r in got}
    assert not any(r[0] == "noise" and r[1] is None for r in got)


def test_tables_without_repeats_or_rows_have_none(spark):
    rows = spark.createDataFrame([("a", "b"), ("c", None)], "x string, y string")
    assert dependency_rows(rows, ["x", "y"]).count() == 0
    assert dependency_rows(rows.limit(0), ["x", "y"]).count() == 0


def test_given_listings(spark, odd):
    from chargegrid.functions.text import clean_py, fold_py

    listings = spark.read.parquet(f"{odd}/bronze_listings.parquet").select(*LISTING_COLUMNS).collect()
    rows = [tuple(fold_py(clean_py(v)) for v in r) for r in listings]
    assert collected(column_dependencies(spark, odd)) == brute(rows, LISTING_COLUMNS, 0.05)


def test_rows_move_once_for_each_column_and_frequent_values_stay_exact(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(str(rng.randrange(3)), str(i % 2), str(rng.randrange(90)), str(i // 3), None if i % 7 else "x") for i in range(900)]
    columns = ["class", "seat", "range", "model", "note"]
    made, dealt = [], dependencies._dealt
    monkeypatch.setattr(dependencies, "_dealt", lambda *a: made.append(dealt(*a)) or made[-1])
    expected = brute(rows, columns, 0.6)
    for most_alike in (1_000_000, 100, 5):
        # With the lower limits, values as frequent as these are too many for one task.
        monkeypatch.setattr(dependencies, "MOST_ALIKE", most_alike)
        assert collected(dependency_rows(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), columns, 0.6)) == expected
        assert made[-1].count() <= len(set(rows)) * len(columns)
    assert len(made) == 3 and len(expected) > 5

"""Which listing columns determine which others, alone or together.

How far columns determine another follows from how often each combination of their values occurs.  Rows are
dealt out once for each column, so that a task holds every row with the same value there and counts all
combinations with that column by itself.  Only sums leave a task, never the combinations.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import clean_cell, fold
from chargegrid.schemas import LISTING_COLUMNS
from chargegrid.session import ship_package, stored
from chargegrid.sources.tables import read_bronze

# Rows that a task counts at a time, and the most that may share one value of the column they are dealt by.
TASK_ROWS = 250_000
MOST_ALIKE = 1_000_000
COUNTS = "determinant array<int>, dependent int, key long, rows long, most long, exceptions long"


def _dealt(cells: DataFrame, by: list[int], rows: int) -> DataFrame:
    """Every row once for each column in ``by`` where it has a value, together with all that share the value."""
    columns = cells.columns
    value = F.get(F.array(*columns), F.col("dealt_by"))
    dealt = cells.select(F.explode(F.array(*map(F.lit, by))).alias("dealt_by"), *columns).where(value.isNotNull())
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, -(-rows * len(by) // TASK_ROWS))
    return dealt.repartition(tasks, "dealt_by", value)


def _counted(batches, wanted: dict[int, dict[tuple[int, ...], list[int]]]):
    """Rows and exceptions of the dependencies ``wanted`` for the column by which rows were dealt.

    A determinant without that column has rows in other tasks too.  Its values are returned one by one, as
    ``key``, with their rows and those of the most frequent dependent value.
    """
    import numpy as np
    import pyarrow as pa

    def starts(ordered):
        return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))

    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    dealt_by = table.column("dealt_by").to_numpy()
    found = defaultdict(list)
    for by in np.unique(dealt_by).tolist():
        own = table.filter(pa.array(dealt_by == by)).drop_columns("dealt_by")
        known = [~c.is_null().to_numpy() for c in own.columns]
        hashes = [c.fill_null(0).to_numpy() for c in own.columns]
        codes = [np.unique(h, return_inverse=True)[1] for h in hashes]
        sizes = [int(c.max()) + 1 for c in codes]
        for determinant, dependents in wanted[by].items():
            rows = np.flatnonzero(np.logical_and.reduce([known[d] for d in determinant]))
            value, key = np.zeros(rows.size, "int64"), np.zeros(rows.size, "int64")
            for d in determinant:
                value = np.unique(value * sizes[d] + codes[d][rows], return_inverse=True)[1]
                key = key * np.int64(-7046029254386353131) + hashes[d][rows]
            whole = by in determinant
            if whole:
                shared = np.bincount(value)[value] > 1
                rows, value = rows[shared], value[shared]
            for y in dependents:
                counted = known[y][rows]
                if not counted.any():
                    continue
                pairs = np.sort(value[counted] * sizes[y] + codes[y][rows[counted]])
                at = starts(pairs)
                n, owner = np.diff(at, append=pairs.size), pairs[at] // sizes[y]
                first = starts(owner)
                total, most = np.add.reduceat(n, first), np.maximum.reduceat(n, first)
                if whole:
                    several = total > 1
                    sums = [(None, int(total[several].sum()), None, int((total - most)[several].sum()))]
                else:
                    keys = np.zeros(value.max() + 1, "int64")
                    keys[value] = key
                    sums = zip(keys[owner[first]].tolist(), total.tolist(), most.tolist(), [None] * first.size)
                for k, r, m, e in sums:
                    for name, v in zip(("determinant", "dependent", "key", "rows", "most", "exceptions"), (determinant, y, k, r, m, e)):
                        found[name].append(v)
    if found:
        longs = [(name, pa.int64()) for name in ("key", "rows", "most", "exceptions")]
        yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("determinant", pa.list_(pa.int32())), ("dependent", pa.int32()), *longs]))


def _frequent(cells: DataFrame, wanted: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """``key`` values as :func:`_counted` returns them, for columns that all have very frequent values.

    Such columns have few combinations, so these are counted before rows are moved.
    """
    used = sorted({c for determinant, y in wanted for c in (*determinant, y)})
    names = [cells.columns[c] for c in used]
    counts = cells.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    tried = F.array(*[
        F.struct(
            F.array(*map(F.lit, determinant)).alias("determinant"),
            F.lit(y).alias("dependent"),
            F.array(*[cells.columns[d] for d in determinant]).alias("values"),
            F.col(cells.columns[y]).alias("value"),
        )
        for determinant, y in wanted
    ])
    each = counts.select("n", F.inline(tried)).where(F.col("value").isNotNull() & F.forall("values", lambda v: v.isNotNull()))
    pairs = each.groupBy("determinant", "dependent", F.xxhash64("values").alias("key"), "value").agg(F.sum("n").alias("n"))
    groups = pairs.groupBy("determinant", "dependent", "key").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))
    return groups.select("*", F.lit(None).cast("long").alias("exceptions"))


def _errors(cells: DataFrame, most_columns: int) -> DataFrame:
    """``(determinant, dependent, rows, exceptions)`` for every set of up to ``most_columns`` columns and every other column.

    Only rows without a null in these columns count, and of them those that share their determinant's value
    with another.
    """
    every = range(len(cells.columns))
    values = cells.select(F.posexplode(F.array(*cells.columns)).alias("column", "value")).where("value IS NOT NULL")
    alike = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).groupBy("column").agg(F.max("n").alias("n"))
    most = dict.fromkeys(every, 0) | {r["column"]: r["n"] for r in alike.collect()}

    wanted, frequent = defaultdict(lambda: defaultdict(list)), []
    for determinant in (d for size in range(1, most_columns + 1) for d in combinations(every, size)):
        for y in set(every) - set(determinant):
            by = min(determinant, key=most.get)
            if most[by] > MOST_ALIKE:
                by = y
            if most[by] > MOST_ALIKE:
                frequent.append((determinant, y))
            else:
                wanted[by][determinant].append(y)
    wanted = {by: dict(own) for by, own in wanted.items()}
    found = []
    if wanted:
        ship_package(cells.sparkSession)
        found.append(_dealt(cells, list(wanted), cells.count()).mapInArrow(lambda batches: _counted(batches, wanted), COUNTS))
    if frequent:
        found.append(_frequent(cells, frequent))
    counts = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    of_key = counts.groupBy("determinant", "dependent", "key").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum("exceptions"), F.sum("rows") - F.max("most")).alias("exceptions")
    )
    return of_key.where("rows > 1").groupBy("determinant", "dependent").agg(F.sum("rows").alias("rows"), F.sum("exceptions").alias("exceptions"))


def dependency_rows(rows: DataFrame, columns: list[str], most_error: float = 0.05, most_columns: int = 2) -> DataFrame:
    """Every smallest set of up to ``most_columns`` columns that determines another column.

    ``exceptions`` is the fewest rows to leave out so that equal determinants have equal dependents; up to the
    share ``most_error`` of ``rows`` they are accepted.  Rows equal in all columns count once.  Values are
    compared by 64-bit hashes.  The result has at most one row for each set of columns, whatever the table's size.
    """
    hashed = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"cell_{i}") for i, c in enumerate(columns)]
    cells = stored(rows.select(*hashed).distinct(), "cells")
    holding: dict[int, list[set[int]]] = defaultdict(list)
    found = []
    holds = _errors(cells, most_columns).where(F.col("exceptions") <= F.col("rows") * most_error)
    for r in sorted(holds.collect(), key=lambda r: len(r.determinant)):
        if any(d < set(r.determinant) for d in holding[r.dependent]):
            continue
        holding[r.dependent].append(set(r.determinant))
        names = [columns[c] for c in r.determinant] + [None] * (most_columns - len(r.determinant))
        found.append((*names, columns[r.dependent], r.rows, r.exceptions, r.exceptions / r.rows))
    names = ", ".join(f"column_{i + 1} string" for i in range(most_columns))
    return rows.sparkSession.createDataFrame(found, f"{names}, dependent string, rows long, exceptions long, error_share double")


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze columns that determine another, alone or in pairs: which names can safely link listings."""
    cells = [fold(clean_cell(c)).alias(c) for c in LISTING_COLUMNS]
    return dependency_rows(read_bronze(spark, data_dir).select(*cells), LISTING_COLUMNS)

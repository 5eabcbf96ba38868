"""Equi-joins whose output is much larger than their input (many-to-many on a key).

Adaptive execution sizes join partitions by the bytes read, so a join that
turns a small input into many pairs (every vehicle of a model with every
listing of that model) would put most of its output in a few tasks, and a
popular key would put its whole square in one.  Here the number of pairs is
counted first from per-key counts (one small aggregation):

* the join gets enough partitions for ``target_rows`` pairs each;
* a key whose own pairs exceed ``target_rows`` is cut into a grid: its left
  rows are dealt to the grid's rows and copied along them, its right rows to
  the columns, so each cell is one slice of about ``target_rows`` pairs and
  neither side is copied more often than the grid is wide.

Every pair is still produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.session import stored

DEFAULT_TARGET_ROWS = 2_000_000


def pair_join(
    left: DataFrame, right: DataFrame, key: str, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Inner join on ``key`` (NULL keys never match), balanced by output size."""
    left = left.where(F.col(key).isNotNull())
    right = right.where(F.col(key).isNotNull())
    per_key = stored(
        left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl")).join(
            right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")), key
        ),
        "pair-counts",
    )
    pairs = F.col("_nl") * F.col("_nr")
    stats = per_key.agg(F.sum(pairs).alias("total"), F.count_if(pairs > target_rows).alias("hot")).first()
    total = int(stats["total"] or 0)
    spark = left.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // target_rows))
    if stats["hot"] == 0:
        # No key is large enough to need slicing: a plain join sized by output.
        l = left.repartition(partitions, key)
        r = right.repartition(partitions, key)
        return l.join(r, key)
    # A cell is square where both sides are long, else as long as the short side allows.
    height = F.least(F.col("_nl"), F.greatest(F.lit(target_rows**0.5), F.lit(target_rows) / F.col("_nr")))
    grid = per_key.where(pairs > target_rows).select(
        key,
        F.ceil(F.col("_nl") / height).alias("_rows"),
        F.ceil(F.col("_nr") * height / target_rows).alias("_columns"),
    )
    l = _dealt(join_dimension(left, grid, key, "left"), left.columns, "_rows", "_row", "_columns", "_column")
    r = _dealt(join_dimension(right, grid, key, "left"), right.columns, "_columns", "_column", "_rows", "_row")
    cell = [key, "_row", "_column"]
    return l.repartition(partitions, *cell).join(r.repartition(partitions, *cell), cell).drop("_row", "_column")


def _dealt(rows: DataFrame, columns: list[str], slices: str, dealt: str, copies: str, copied: str) -> DataFrame:
    """Each row in one of ``slices`` by its content, and once in every one of ``copies``."""
    one = F.lit(1).cast("long")
    own: Column = F.pmod(F.xxhash64(*columns), F.coalesce(slices, one))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(copies, one) - 1))
    return rows.withColumn(dealt, own).withColumn(copied, every).select(*columns, dealt, copied)

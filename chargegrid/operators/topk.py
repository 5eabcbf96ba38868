"""Top-k selection: per-partition top-k, then a small merge.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own k best rows and one task merges k rows per partition, so no full sort
or shuffle of the input happens.  Ties are broken by the remaining output
columns so a ranking is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c: str, descending: bool) -> Column:
    return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()


def top_k(df: DataFrame, by: str, k: int, descending: bool, columns: list[str]) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``by``, projected to ``columns``."""
    ties = [F.col(c).asc_nulls_last() for c in columns if c != by]
    return df.select(*columns).orderBy(_order(by, descending), *ties).limit(k)


def top_k_per_group(
    df: DataFrame, group: list[str], by: str, k: int, descending: bool, rank_col: str, columns: list[str]
) -> DataFrame:
    """The ``k`` best rows of every group, numbered from 1.

    The rows are first cut to candidates with a rank below ``k`` inside each
    (group, salt) slice, where the salt spreads a hot group over many tasks;
    the final numbering then sees at most ``k`` rows per slice.
    """
    salts = 64
    ties = [F.col(c).asc_nulls_last() for c in columns if c != by and c not in group]
    order = [_order(by, descending), *ties]
    salted = df.select(*set([*group, *columns])).withColumn("_salt", F.abs(F.xxhash64(*columns)) % salts)
    pre = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    candidates = pre.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k).select(*group, F.col(rank_col).cast("int").alias(rank_col), *[c for c in columns if c not in group])

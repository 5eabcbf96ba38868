"""Lasting changes in how many listings each manufacturer has, file by file."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import clean_cell, fold
from chargegrid.operators.joins import join_dimension
from chargegrid.operators.keys import with_dense_id
from chargegrid.session import ship_package, stored
from chargegrid.sources.tables import read_listing_rows

RUNS = "company_key string, first_no long, last_no long, mean_listings double"


def steady_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series where its level changes for good: ``(start, end)`` of each run, the end excluded.

    The cut has the least total of squared distances from the runs' means plus a penalty for every run after the
    first; of equal totals, the one with the fewest runs.  The penalty is ``4 v ln n`` with ``v`` half the mean
    squared step between neighbours, which measures the noise but hardly notices a few lasting changes.
    """
    n = len(counts)
    steps = np.diff(counts.astype(float))
    if not steps.any():
        return [(0, n)]
    penalty = 4 * np.mean(steps**2) / 2 * np.log(n)
    near_zero = counts - np.round(counts.mean())
    sums = np.concatenate([[0], np.cumsum(near_zero)])
    squares = np.concatenate([[0], np.cumsum(near_zero**2)])
    tolerance = 1e-9 * (squares[-1] + penalty)
    best, runs, came = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -penalty
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + spread + penalty
        equal = starts[totals <= totals.min() + tolerance]
        came[end] = equal[runs[equal].argmin()]
        best[end], runs[end] = totals.min(), runs[came[end]] + 1
        # A start that is worse by more than a penalty now stays worse than a cut here for every later end.
        starts = np.append(starts[totals - penalty <= best[end] + tolerance], end)
    found, end = [], n
    while end:
        found.append((int(came[end]), end))
        end = came[end]
    return found[::-1]


def listing_count_break_rows(rows: DataFrame) -> DataFrame:
    """Runs of consecutive files with a steady count of listings, for every manufacturer.

    A file without listings of a manufacturer counts as zero.  Only files that have some travel to the task
    that cuts the series, one number each; a repeated row changes nothing.
    """
    ship_package(rows.sparkSession)
    files = stored(with_dense_id(rows.select("source_file").distinct(), "file_no", ["source_file"]), "files")
    n_files = files.count()
    keyed = rows.select(fold(clean_cell("company")).alias("company_key"), "source_file", "line_no").dropna(subset=["company_key"])
    counts = keyed.distinct().groupBy("company_key", "source_file").agg(F.count("line_no").alias("listings"))
    series = join_dimension(counts, files, "source_file").select("company_key", "file_no", "listings")

    def cut(own: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(n_files, np.int64)
        counts[own["file_no"] - 1] = own["listings"]
        found = [(own["company_key"].iloc[0], a + 1, b, counts[a:b].mean()) for a, b in steady_runs(counts)]
        return pd.DataFrame(found, columns=["company_key", "first_no", "last_no", "mean_listings"])

    runs = series.groupBy("company_key").applyInPandas(cut, RUNS)
    first = files.select(F.col("file_no").alias("first_no"), F.col("source_file").alias("first_file"))
    last = files.select(F.col("file_no").alias("last_no"), F.col("source_file").alias("last_file"))
    named = runs.join(first, "first_no").join(last, "last_no")
    length = (F.col("last_no") - F.col("first_no") + 1).alias("files")
    return named.select("company_key", "first_file", "last_file", length, "mean_listings")


def listing_count_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which staged file on a manufacturer has more or fewer listings: a changed site, or broken extraction."""
    return listing_count_break_rows(read_listing_rows(spark, data_dir))

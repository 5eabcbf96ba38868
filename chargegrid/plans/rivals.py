"""Nearest rivals: for every model, the most similar models of other manufacturers in its segment.

The search is exact and does not compare all models of a segment.  Each segment is cut into
cells at quantiles of the compared measures.  Every model first meets its own cell, which
gives it a bound; then it meets only those other cells that lie nearer than the bound.
Cells are looked up through blocks of neighbouring ones, so most are never looked at.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.plans.history import KEY, model_catalogue_rows
from chargegrid.session import stored
from chargegrid.sources.tables import read_listing_rows

COMPARED = ["price_gbp", "range_miles", "efficiency_whpm", "weight_kg", "zero_to_sixty_sec"]
RIVALS = 5
CELL_ROWS = 64
# At most so many slices of each measure: 7 ** 5 cells a segment, whatever the number of models.
MOST_SLICES = 7
# Cells that agree in the slices of all but the last two measures form a block.
BLOCK_CELLS = (MOST_SLICES + 1) ** 2


def difference(a: Column, b: Column) -> Column:
    """How far apart two positive values are, as a share of the greater."""
    return F.abs(a - b) / F.greatest(a, b)


def _distance(a: str, b: str) -> Column:
    return reduce(add, [difference(F.col(f"{a}{m}"), F.col(f"{b}{m}")) for m in COMPARED])


def _least_distance() -> Column:
    """From a model to the nearest corner or side of a cell, less a trifle for rounding."""
    sides = [f"greatest(0D, 1 - {m} / low_{m}, 1 - high_{m} / {m})" for m in COMPARED]
    return F.expr(" + ".join(sides)) - 1e-9


def _borders(lows: list[str], highs: list[str]) -> list[Column]:
    """The least and greatest value of every compared measure, taken from the named columns."""
    return [F.min(c).alias(f"low_{m}") for m, c in zip(COMPARED, lows)] + [F.max(c).alias(f"high_{m}") for m, c in zip(COMPARED, highs)]


def _cell_borders(models: DataFrame) -> DataFrame:
    """Every cell with models in it: its block, and the range of each measure."""
    block = F.floor(F.col("rival_cell") / BLOCK_CELLS).alias("block")
    return models.groupBy("class", F.col("cell").alias("rival_cell")).agg(*_borders(COMPARED, COMPARED)).select("*", block)


def _block_borders(cells: DataFrame) -> DataFrame:
    return cells.groupBy("class", "block").agg(*_borders([f"low_{m}" for m in COMPARED], [f"high_{m}" for m in COMPARED]))


def _in_cells(models: DataFrame) -> DataFrame:
    """Give every model the number of its cell; cells hold about ``CELL_ROWS`` models where there are enough."""
    borders = [F.percentile_approx(m, [i / 420 for i in range(421)], 10_000).alias(f"at_{m}") for m in COMPARED]
    sizes = models.groupBy("class").agg(F.count(F.lit(1)).alias("n"), *borders)
    slices = F.least(F.lit(MOST_SLICES), F.greatest(F.lit(1), F.floor(F.pow(F.col("n") / CELL_ROWS, F.lit(1 / len(COMPARED)))))).cast("int")
    cuts = sizes.select("class", slices.alias("slices"), *[f"at_{m}" for m in COMPARED])

    def slice_of(measure: str) -> Column:
        # 420 parts are divided evenly into one to seven slices.
        borders = F.transform(F.sequence(F.lit(1), F.col("slices")), lambda i: F.col(f"at_{measure}")[(i * 420 / F.col("slices")).cast("int")])
        return F.size(F.filter(borders, lambda border: border < F.col(measure)))

    cell = reduce(lambda code, m: code * (MOST_SLICES + 1) + slice_of(m), COMPARED, F.lit(0))
    return join_dimension(models, cuts, "class").select(*models.columns, cell.alias("cell"))


def _best(pairs: DataFrame) -> DataFrame:
    order = Window.partitionBy(*KEY).orderBy("distance", "rival_company_key", "rival_model_key")
    return pairs.withColumn("rival_rank", F.row_number().over(order)).where(F.col("rival_rank") <= RIVALS)


def rival_rows(catalogue: DataFrame) -> DataFrame:
    """The five nearest models of other manufacturers for every model with a segment and all five measures above zero.

    The distance sums up the measures' differences, each as a share of the greater value.  A model with
    fewer than five rivals gets them all, one without any has no row; equal distances are ordered by key.
    Models that lack a measure neither have nor are rivals.
    """
    wanted = [F.col("class").isNotNull(), *[F.col(m) > 0 for m in COMPARED]]
    whole = catalogue.where(reduce(lambda x, y: x & y, wanted))
    models = stored(_in_cells(whole.select(*KEY, "class", *[F.col(m).cast("double").alias(m) for m in COMPARED])), "models-in-cells")
    rivals = models.select("class", F.col("cell").alias("rival_cell"), *[F.col(c).alias(f"rival_{c}") for c in (*KEY, *COMPARED)])
    columns = [*KEY, "rival_company_key", "rival_model_key", "distance"]

    def met(searches: DataFrame) -> DataFrame:
        """Models with the rivals of one cell that lie within their bound."""
        pairs = searches.join(rivals, ["class", "rival_cell"]).where("company_key <> rival_company_key")
        return pairs.withColumn("distance", _distance("", "rival_")).where("distance <= bound").select(*columns)

    farthest = F.lit(float(len(COMPARED)))
    near = stored(_best(met(models.withColumn("rival_cell", F.col("cell")).withColumn("bound", farthest))), "near-rivals")
    found = near.groupBy(*KEY).agg(F.count(F.lit(1)).alias("found"), F.max("distance").alias("fifth"))
    bound = F.when(F.col("found") == RIVALS, F.col("fifth")).otherwise(farthest)
    bounded = models.join(found, KEY, "left").select(*models.columns, bound.alias("bound"))

    cells = stored(_cell_borders(models), "cells")
    searched = [*models.columns, "bound"]
    near_blocks = join_dimension(bounded, _block_borders(cells), "class").where(_least_distance() <= F.col("bound")).select(*searched, "block")
    others = join_dimension(near_blocks, cells, ["class", "block"]).where(F.col("cell") != F.col("rival_cell")).where(_least_distance() <= F.col("bound"))
    searches = others.select(*searched, "rival_cell")
    return _best(near.select(*columns).unionByName(met(searches))).select(*KEY, "rival_rank", "rival_company_key", "rival_model_key", "distance")


def rival_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to show beside a model on a comparison page: its closest competitors from other manufacturers."""
    return rival_rows(model_catalogue_rows(read_listing_rows(spark, data_dir)))

"""Vehicles compared with all others of their market segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.plans.silver import vehicle_spec_pairs
from chargegrid.session import ship_package
from chargegrid.sources.tables import read_bronze

COMPARED = ["price_gbp", "one_stop_range_miles", "efficiency_whpm", "zero_to_sixty_sec"]
COSTS = ["cost_price", "cost_range", "cost_consumption", "cost_time"]
BLOCK = 256


def _beaten(points, by):
    """Which ``points`` some row of ``by`` beats: no cost greater, and one smaller."""
    no_worse = (by[None, :, :] <= points[:, None, :]).all(axis=2)
    return (no_worse & (by[None, :, :] < points[:, None, :]).any(axis=2)).any(axis=1)


def _drop_beaten(batches):
    """Rows that no earlier row of their segment beats; in order of cost, only earlier rows can.

    Only the rows kept so far of one segment are held in memory.
    """
    import numpy as np

    segment, kept = None, np.empty((0, len(COSTS)), dtype="int64")
    for batch in batches:
        for name, rows in batch.groupby("segment", sort=False):
            if name != segment:
                segment, kept = name, kept[:0]
            costs = rows[COSTS].to_numpy(dtype="int64")
            for at in range(0, len(costs), BLOCK):
                block = costs[at : at + BLOCK]
                good = ~_beaten(block, np.concatenate([kept, block]))
                kept = np.concatenate([kept, block[good]])
                yield rows.iloc[at : at + BLOCK][good]


def unbeaten_vehicle_rows(bronze: DataFrame) -> DataFrame:
    """Vehicles that no other of their segment beats on price, one-stop range, consumption and acceleration.

    Each task first drops what its own rows beat, so few candidates are left when a segment is brought
    together, in two steps.  Vehicles without a positive value for all four do not compete; equal ones all stay.
    """
    ship_package(bronze.sparkSession)
    vehicle = vehicle_spec_pairs(bronze, link="row")
    for name in COMPARED:
        vehicle = vehicle.where(F.col(name) > 0)
    signed = [F.col("price_gbp"), -F.col("one_stop_range_miles"), F.col("efficiency_whpm"), F.col("zero_to_sixty_sec") * 100]
    # A segment's name gets a mark, so that vehicles without a segment form their own.
    segment = F.coalesce(F.concat(F.lit("="), "class"), F.lit("")).alias("segment")
    placed = vehicle.select("*", segment, *[cost.cast("long").alias(name) for cost, name in zip(signed, COSTS)])
    best = placed.select("segment", *COSTS).distinct()
    for slices in (None, 16, 1):
        if slices:
            best = best.repartition("segment", F.pmod(F.xxhash64(*COSTS), F.lit(slices)))
        best = best.sortWithinPartitions("segment", *COSTS).mapInPandas(_drop_beaten, best.schema)
    return join_dimension(placed, best, ["segment", *COSTS], "left_semi").select(
        F.col("bronze_id").alias("vehicle_bronze_id"), "class", "manufacturer_name", "model_name", *COMPARED
    )


def unbeaten_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicles worth showing first in each segment: no other beats them on all four measures together."""
    return unbeaten_vehicle_rows(read_bronze(spark, data_dir))

"""Warehouse tables: one catalog database per layer, Parquet folders under one storage root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargegrid.session import scratch_path

LAYERS = ("bronze", "silver", "gold")


class Layers:
    """Tables of one warehouse: ``<prefix>_<layer>.<table>`` stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "ev", buckets: int | None = None, bucketed: bool = False
    ):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.bucketed = bucketed
        self.counts: dict[tuple[str, str], int] = {}

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def create_layers(self) -> None:
        """Create any missing layer database (safe to repeat)."""
        for layer in LAYERS:
            location = os.path.join(self.root, layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{location}'")

    def replace(self, df: DataFrame, layer: str, table: str, bucket_by: str | None = None) -> int:
        """Replace a table with ``df``; returns its row count, also kept as the table property ``row_count``."""
        obs = Observation(f"{layer}_{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        path = os.path.join(self.root, layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        writer = observed.write.mode("overwrite").format("parquet").option("path", path)
        # Version 2 stores running ids as differences, which are most of a paired table's bytes otherwise.
        writer = writer.option("compression", "zstd").option("parquet.writer.version", "v2")
        if bucket_by and self.bucketed:
            writer = writer.bucketBy(self.buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(self.name(layer, table))
        rows = int(obs.get["rows"])
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET TBLPROPERTIES ('row_count' = '{rows}')")
        self.counts[(layer, table)] = rows
        return rows

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))


def built_table(df: DataFrame, layer: str, table: str) -> DataFrame:
    """``df`` stored as ``build_<layer>.<table>``, replacing that table, and read back."""
    layers = Layers(df.sparkSession, scratch_path(df.sparkSession, "build"), prefix="build")
    layers.create_layers()
    layers.replace(df, layer, table)
    return layers.table(layer, table)

"""Warehouse refreshes kept as versions.

Every refresh builds its tables in a folder of its own.  Only when all of them are complete
is one entry added to a log, and the log's last entry names the version that readers see.
So a refresh that fails changes nothing, and an earlier version is restored by one more
entry, without copying a table.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import fold
from chargegrid.operators.conform import require_columns, require_rows
from chargegrid.plans.gold import BRAND_COLUMNS
from chargegrid.plans.warehouse import Warehouse
from chargegrid.schemas import LISTING_COLUMNS
from chargegrid.session import scratch_path
from chargegrid.sources.layers import LAYERS
from chargegrid.sources.tables import read_listing_rows

ENTRY = "entry int, version int, label string, folder string"


class WarehouseVersions:
    """The versions of a warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "versioned"):
        self.spark, self.root, self.prefix = spark, root, prefix

    def log(self) -> list:
        """All switches in order: ``entry``, ``version``, its ``label`` and ``folder``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "log"))
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return []
        return self.spark.read.schema(ENTRY).parquet(path.toString()).orderBy("entry").collect()

    def _switch(self, version: int, label: str, folder: str) -> None:
        entry = self.spark.createDataFrame([(len(self.log()), version, label, folder)], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "log"))

    def refresh(self, rows: DataFrame, label: str = "") -> int:
        """Build all tables from staged rows and make them the current version; returns its number."""
        require_rows(require_columns(rows, LISTING_COLUMNS), "staged listing rows")
        version = max((e.version for e in self.log()), default=0) + 1
        folder = os.path.join(self.root, f"version-{version}-{uuid.uuid4().hex}")
        warehouse = Warehouse(self.spark, folder, prefix=f"{self.prefix}_{uuid.uuid4().hex}")
        warehouse.create_layers()
        try:
            warehouse.load_bronze(rows)
            warehouse.build_silver()
            warehouse.build_gold()
            warehouse.replace(warehouse.audit(), "gold", "refresh_audit")
        except BaseException:
            # Nobody has seen this build yet; its databases hold nothing else.
            for layer in LAYERS:
                self.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database(layer)} CASCADE")
            raise
        self._switch(version, label, folder)
        return version

    def restore(self, version: int) -> None:
        """Make an earlier version current again."""
        entry = self._entry(version)
        self._switch(entry.version, entry.label, entry.folder)

    def _entry(self, version: int | None):
        found = [e for e in self.log() if version is None or e.version == version]
        if not found:
            raise ValueError(f"there is no version {version}" if version else "there is no version yet")
        return found[-1]

    def current(self) -> int:
        return self._entry(None).version

    def table(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """A table of the current version, or of the one asked for."""
        return self.spark.read.parquet(os.path.join(self._entry(version).folder, layer, table))

    def row_counts(self, version: int | None = None) -> DataFrame:
        return self.table("gold", "refresh_audit", version)


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's listings would have looked as a warehouse of their own: one version a month, read back at the end."""
    rows = read_listing_rows(spark, data_dir)
    versions = WarehouseVersions(spark, scratch_path(spark, "versions"))
    month = F.trunc("scraped_at", "month")
    for (start,) in rows.select(month.alias("month")).distinct().orderBy("month").collect():
        versions.refresh(rows.where(month == F.lit(start)), str(start))
    brands = [
        versions.table("gold", "gold_brand_summary", e.version).select(
            F.lit(e.version).alias("version"),
            F.lit(e.label).cast("date").alias("month"),
            fold("manufacturer_name").alias("company_key"),
            *[c for c in BRAND_COLUMNS if c not in ("brand_id", "manufacturer_name")],
        )
        for e in versions.log()
    ]
    return reduce(DataFrame.unionByName, brands)

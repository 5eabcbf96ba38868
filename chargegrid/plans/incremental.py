"""Incremental warehouse refresh: fold new bronze batches into silver and gold.

Bronze arrives in batches of ascending ``id``.  For each batch only the new
work is done:

* new manufacturers are appended to the dimension (an existing name never
  changes, since its lowest id came earlier);
* the batch's vehicles and parsed source rows are appended;
* new specification pairs are the new vehicles with every source row of
  their model, plus the earlier vehicles with the batch's new source rows;
* their gold rows are appended, and the brand summary is kept as additive
  per-batch partial aggregates (counts, exact sums, minima, maxima).

Every batch writes into its own folders and then a completion marker that
holds its highest id.  A later run starts after that id, so rows added since
are found, and a batch that was stopped half-way is written again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.pairs import pair_join
from chargegrid.plans.gold import BRAND_COLUMNS, gold_from_pairs, rounded_mean
from chargegrid.plans.silver import SPEC_COLUMNS, manufacturers, model_key, parsed_sources, vehicles
from chargegrid.session import scratch_path
from chargegrid.sources.tables import read_bronze

_WIDE = "decimal(12,2)"
_AVERAGED = ["price_gbp", "range_miles", "battery_kwh", "efficiency_whpm", "zero_to_sixty_sec"]


class IncrementalWarehouse:
    """Silver and gold tables under ``root``, each with one folder per finished batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str, batch: int) -> str:
        return os.path.join(self.root, name, f"batch={batch}")

    def _write(self, rows: DataFrame, name: str, batch: int) -> DataFrame:
        path = self._path(name, batch)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def table(self, name: str, batches: int | None = None) -> DataFrame:
        """A table (``manufacturers``, ``sources``, ``vehicles``, ``specs``, ``gold``) after the finished batches."""
        batches = self.progress()[0] if batches is None else batches
        return self.spark.read.parquet(*[self._path(name, b) for b in range(batches)])

    def progress(self) -> tuple[int, int | None, int]:
        """Finished batches, the highest bronze id among them and the highest specification key."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "finished"))
        if not hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
            return 0, None, 0
        finished = self.spark.read.parquet(hadoop.toString())
        batch, last_id, last_spec = finished.agg(F.max("batch"), F.max("last_id"), F.max("last_spec_id")).first()
        return (0, None, 0) if batch is None else (batch + 1, last_id, last_spec)

    def apply_batch(self, batch: int, rows: DataFrame, last_spec_id: int) -> None:
        """Fold one batch of bronze rows into silver and gold."""
        found = manufacturers(rows)
        if batch:
            found = found.join(self.table("manufacturers", batch).select("company_key"), "company_key", "left_anti")
        self._write(found.select("manufacturer_id", "manufacturer_name", "company_key"), "manufacturers", batch)
        known = self.table("manufacturers", batch + 1)

        sources = self._write(parsed_sources(rows), "sources", batch)
        new = self._write(vehicles(rows, known).withColumn("model_key", model_key("model_name")), "vehicles", batch)
        ids = new.select("vehicle_id", "model_key")
        pairs = pair_join(ids, self.table("sources", batch + 1), "model_key")
        if batch:
            earlier = self.table("vehicles", batch).select("vehicle_id", "model_key")
            pairs = pairs.unionByName(pair_join(earlier, sources, "model_key"))
        # Keys are unique within one write and start after those of all earlier batches.
        spec_id = (F.monotonically_increasing_id() + last_spec_id + 1).alias("spec_id")
        specs = pairs.withColumnRenamed("vehicle_id", "vehicle_bronze_id").select(spec_id, *SPEC_COLUMNS[1:])
        specs = self._write(specs, "specs", batch)

        described = self.table("vehicles", batch + 1).drop("model_key")
        gold = specs.join(described, specs.vehicle_bronze_id == described.vehicle_id).drop("vehicle_bronze_id")
        gold = self._write(gold_from_pairs(gold), "gold", batch)

        priced = gold.where(F.col("price_gbp").isNotNull())
        aggs = [F.count(F.lit(1)).alias("n"), F.min("price_gbp").alias("min_price_gbp"), F.max("price_gbp").alias("max_price_gbp")]
        for c in _AVERAGED:
            aggs += [F.sum(F.col(c).cast(_WIDE)).alias(f"sum_{c}"), F.count(c).alias(f"cnt_{c}")]
        self._write(priced.groupBy("manufacturer_id", "manufacturer_name").agg(*aggs), "brand_parts", batch)
        last = rows.agg(F.max("id")).first()[0], specs.agg(F.max("spec_id")).first()[0] or last_spec_id
        self._write(self.spark.createDataFrame([last], "last_id long, last_spec_id long"), "finished", batch)

    def brand_summary(self) -> DataFrame:
        parts = self.table("brand_parts")
        aggs = [
            F.sum("n").cast("int").alias("model_count"),
            F.min("min_price_gbp").alias("min_price_gbp"),
            F.max("max_price_gbp").alias("max_price_gbp"),
        ]
        for c in _AVERAGED:
            aggs.append(rounded_mean(F.sum(f"sum_{c}"), F.sum(f"cnt_{c}")).alias(f"avg_{c}"))
        merged = parts.groupBy("manufacturer_id", "manufacturer_name").agg(*aggs)
        return merged.select(F.col("manufacturer_id").alias("brand_id"), *BRAND_COLUMNS[1:])

    def run(self, bronze: DataFrame, batches: int = 1) -> DataFrame:
        """Fold in the bronze rows above the highest id so far, in about ``batches`` steps."""
        done, low, last_spec_id = self.progress()
        fresh = bronze if low is None else bronze.where(F.col("id") > low)
        for high in id_bounds(fresh, batches) or ([] if done else [None]):
            rows = fresh if low is None else fresh.where(F.col("id") > low)
            self.apply_batch(done, rows if high is None else rows.where(F.col("id") <= high), last_spec_id)
            done, low, last_spec_id = self.progress()
        return self.brand_summary()


def id_bounds(bronze: DataFrame, batches: int) -> list[int]:
    """The highest ``id`` of each batch, at approximate quantiles; empty without rows."""
    shares = [i / batches for i in range(1, batches)]
    cuts = F.percentile_approx("id", shares, 10_000) if shares else F.array().cast("array<long>")
    row = bronze.agg(cuts.alias("cuts"), F.max("id").alias("last")).first()
    return [] if row["last"] is None else sorted({*row["cuts"], row["last"]})


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Fold ``bronze_listings`` in id-ordered batches; the brand summary after the last batch."""
    warehouse = IncrementalWarehouse(spark, scratch_path(spark, "incremental"))
    return warehouse.run(read_bronze(spark, data_dir), batches).select(*BRAND_COLUMNS[1:])


# The incremental result must equal the full rebuild's brand summary without its key.
from chargegrid.plans.views import BRAND_AVERAGES_SQL

INCREMENTAL_WAREHOUSE_REFRESH_SQL = BRAND_AVERAGES_SQL

"""The warehouse refresh: staged rows to bronze, silver, gold and published views.

Each layer is a catalog database whose tables are Parquet folders under one
storage root.  A refresh validates its input before the first write, then
replaces one table at a time, each read back from storage by the next step
(never overwriting a path the same plan reads).  Row counts are observed
while writing, so no table is scanned twice to audit it.

With ``bucketed=True`` the specification and vehicle tables are written
bucketed on the vehicle key, so every later join of the two (the gold build
and any downstream query) reads them without a shuffle; the write then pays
one sort.  A refresh that joins them once is cheaper without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import fold
from chargegrid.operators.conform import require_columns, require_rows
from chargegrid.plans.bronze import bronze_from_listing_rows
from chargegrid.plans.gold import GOLD_ATTRIBUTES, brand_summary
from chargegrid.plans.pages import scrape_to_staging_file
from chargegrid.plans.silver import SPEC_COLUMNS, manufacturers, vehicles
from chargegrid.plans.views import RANKINGS, RANGE_VS_PRICE_COLUMNS, RANKING_SIZE
from chargegrid.functions.metrics import with_metrics
from chargegrid.operators.pairs import pair_join
from chargegrid.plans.silver import measure_columns, model_key, parsed_sources
from chargegrid.schemas import LISTING_COLUMNS
from chargegrid.session import scratch_path
from chargegrid.sources.layers import Layers
from chargegrid.sources.staging import read_staging_csv
from chargegrid.sources.tables import read_bronze, read_listing_rows, read_pages

AUDIT_TABLES = [
    ("bronze", "bronze_table"),
    ("silver", "silver_manufacturer"),
    ("silver", "silver_vehicle"),
    ("silver", "silver_specs"),
    ("gold", "gold_ev_summary"),
    ("gold", "gold_brand_summary"),
]


class Warehouse(Layers):
    """The steps of a refresh, each replacing its tables."""

    # -- steps ---------------------------------------------------------------

    def load_bronze(self, rows: DataFrame) -> None:
        """Clean staged rows into the bronze table; ``id`` is unique, given while the table is written."""
        staged = bronze_from_listing_rows(rows, with_ids=False)
        self.replace(staged.select(F.monotonically_increasing_id().alias("id"), "*"), "bronze", "bronze_table")

    def use_bronze(self, bronze: DataFrame) -> None:
        require_rows(bronze, "bronze rows")
        self.replace(bronze, "bronze", "bronze_table")

    def build_silver(self, link: str = "model", price_parser: str = "default") -> None:
        bronze = self.table("bronze", "bronze_table")
        self.replace(manufacturers(bronze).select("manufacturer_id", "manufacturer_name"), "silver", "silver_manufacturer")
        dim = self.table("silver", "silver_manufacturer").withColumn("company_key", fold("manufacturer_name"))
        self.replace(vehicles(bronze, dim), "silver", "silver_vehicle", bucket_by="vehicle_id")
        vehicle = self.table("silver", "silver_vehicle")
        if link == "row":
            sources = bronze.select(F.col("id").alias("source_bronze_id"), *measure_columns(price_parser))
            pairs = vehicle.join(sources, F.col("bronze_id") == F.col("source_bronze_id"))
        else:
            keyed = vehicle.where(F.col("model_name").isNotNull()).withColumn("model_key", model_key("model_name"))
            pairs = pair_join(keyed, parsed_sources(bronze, price_parser), "model_key")
        specs = pairs.select(F.col("vehicle_id").alias("vehicle_bronze_id"), "source_bronze_id", *[c for c in SPEC_COLUMNS[3:]])
        keyed = specs.withColumn("spec_id", F.monotonically_increasing_id())
        self.replace(keyed.select(*SPEC_COLUMNS), "silver", "silver_specs", bucket_by="vehicle_bronze_id")

    def build_gold(self) -> None:
        specs = self.table("silver", "silver_specs")
        vehicle = self.table("silver", "silver_vehicle")
        joined = specs.join(vehicle, specs["vehicle_bronze_id"] == vehicle["vehicle_id"]).withColumnRenamed("spec_id", "ev_id")
        gold = with_metrics(joined, ["ev_id", "vehicle_bronze_id", "source_bronze_id", *GOLD_ATTRIBUTES, "manufacturer_id"])
        self.replace(gold, "gold", "gold_ev_summary")
        self.replace(brand_summary(self.table("gold", "gold_ev_summary")), "gold", "gold_brand_summary")

    def publish_views(self, k: int = RANKING_SIZE) -> list[str]:
        """Create or replace the eleven views in the gold database, where every session of the catalog finds them.

        Returns the view names without their database.
        """
        gold = self.name("gold", "gold_ev_summary")
        brand = self.name("gold", "gold_brand_summary")
        names = []
        for view, sql in view_definitions(gold, brand, k).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('gold', view)} AS {sql}")
            names.append(view)
        return names

    def audit(self) -> DataFrame:
        rows = [(layer, table, self.counts.get((layer, table))) for layer, table in AUDIT_TABLES]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def view_definitions(gold: str, brand: str, k: int = RANKING_SIZE) -> dict[str, str]:
    """Spark SQL text of every view over the named gold tables."""
    out = {}
    for name, (metric, descending, extra, cols) in RANKINGS.items():
        columns = ["manufacturer_name", "model_name", *cols]
        where = f"{metric} IS NOT NULL" + (f" AND {metric} > 0" if extra == "positive" else "")
        ties = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != metric)
        direction = "DESC" if descending else "ASC"
        out[f"vw_{name}"] = (
            f"SELECT {', '.join(columns)} FROM {gold} WHERE {where} "
            f"ORDER BY {metric} {direction} NULLS LAST, {ties} LIMIT {k}"
        )
    out["vw_range_vs_price"] = (
        f"SELECT {', '.join(RANGE_VS_PRICE_COLUMNS)} FROM {gold} WHERE range_miles IS NOT NULL AND price_gbp IS NOT NULL"
    )
    out["vw_brand_averages"] = (
        "SELECT manufacturer_name, model_count, avg_price_gbp, avg_range_miles, avg_battery_kwh, "
        f"avg_efficiency_whpm, avg_zero_to_sixty_sec, min_price_gbp, max_price_gbp FROM {brand}"
    )
    from chargegrid.plans.gold import ANALYTICS_COLUMNS

    out["vw_ev_analytics"] = f"SELECT {', '.join(ANALYTICS_COLUMNS)} FROM {gold}"
    order = [
        "vw_top_value_evs", "vw_best_price_per_kwh", "vw_top_performance", "vw_best_efficiency",
        "vw_range_vs_price", "vw_top_charging_vehicles", "vw_cheapest_evs", "vw_premium_evs",
        "vw_brand_averages", "vw_best_price_per_weight", "vw_ev_analytics",
    ]
    return {v: out[v] for v in order}


def refresh(spark: SparkSession, rows: DataFrame, root: str, prefix: str = "ev") -> DataFrame:
    """Full refresh from staged rows; stops at the first failing step.

    Column and row checks run before the first write.  A rerun rebuilds every
    table from its inputs, so a refresh stopped half-way is repaired by
    running it again.
    """
    require_rows(require_columns(rows, LISTING_COLUMNS), "staged listing rows")
    wh = Warehouse(spark, root, prefix)
    wh.create_layers()
    wh.load_bronze(rows)
    wh.build_silver()
    wh.build_gold()
    wh.publish_views()
    audit = wh.audit()
    wh.replace(audit, "gold", "refresh_audit")
    return wh.table("gold", "refresh_audit")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole refresh from the staged ``listing_rows`` into a fresh warehouse; the audit rows."""
    root = scratch_path(spark, "warehouse")
    return refresh(spark, read_listing_rows(spark, data_dir), root)


def pages_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from stored pages to published views: staging file, bronze, silver, gold, views.

    Returns the published brand averages with each manufacturer's folded name as ``company_key``.
    Failing cards are kept in ``pages_bronze.failed_cards``; the job stops before its first write when no
    page yields a card, and at the first step that fails.
    """
    folder = scratch_path(spark, "staging")
    failed = scrape_to_staging_file(read_pages(spark, data_dir), folder)
    root = scratch_path(spark, "warehouse")
    refresh(spark, read_staging_csv(spark, folder), root, prefix="pages")
    wh = Warehouse(spark, root, prefix="pages")
    wh.replace(failed, "bronze", "failed_cards")
    return wh.table("gold", "vw_brand_averages").select(fold("manufacturer_name").alias("company_key"), "*")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from ``bronze_listings``, publish the eleven views, and count each view's rows."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), prefix="pub")
    wh.create_layers()
    wh.use_bronze(read_bronze(spark, data_dir))
    wh.build_silver()
    wh.build_gold()
    counts = [f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {wh.name('gold', v)}" for v in wh.publish_views()]
    return spark.sql(" UNION ALL ".join(counts))


# -- the same rules in DuckDB SQL, for the test-suite --------------------------

from chargegrid.plans.bronze import LOAD_BRONZE_SQL
from chargegrid.plans.quality import LAYER_ROW_COUNTS_SQL
from chargegrid.plans import views as _views

REFRESH_WAREHOUSE_SQL = LAYER_ROW_COUNTS_SQL.replace("bronze_listings", f"({LOAD_BRONZE_SQL})")

PUBLISH_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT 'vw_{name}' AS view_name, count(*) AS row_count FROM ({getattr(_views, name.upper() + '_SQL')})"
    for name in [
        "top_value_evs", "best_price_per_kwh", "top_performance", "best_efficiency", "range_vs_price",
        "top_charging_vehicles", "cheapest_evs", "premium_evs", "brand_averages", "best_price_per_weight",
        "ev_analytics",
    ]
)

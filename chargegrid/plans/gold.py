"""Gold layer: per-vehicle metrics and the per-brand summary.

The vehicle summary is one row per specification row, carrying its
vehicle's manufacturer, model, drivetrain, class and seat, its parsed
measures and seven ratios (price per kWh and per mile, value, performance,
efficiency and charging scores, price per kg).  Built straight from bronze,
vehicles and their source rows meet in a single join; no second join by
surrogate key is needed.

The brand summary aggregates priced rows per manufacturer with partial
(map-side) aggregation, so a dominant brand adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.metrics import with_metrics
from chargegrid.operators.keys import with_dense_id
from chargegrid.plans.silver import MEASURES, model_key, parsed_sources, vehicle_spec_pairs, vehicles
from chargegrid.sources.layers import built_table
from chargegrid.sources.tables import read_bronze
from chargegrid.plans import sqltext as _q
from chargegrid.plans.silver import vehicle_spec_pairs_sql

GOLD_ATTRIBUTES = [
    "manufacturer_name", "model_name", "drivetrain", "class", "seat",
    "range_miles", "battery_kwh", "efficiency_whpm", "zero_to_sixty_sec", "weight_kg",
    "rapidcharge_kw", "towing_kg", "boot_space_liters", "price_gbp",
]
GOLD_METRIC_NAMES = [
    "price_per_kwh", "price_per_mile", "value_score", "performance_score",
    "efficiency_score", "charging_score", "price_per_weight",
]
GOLD_COLUMNS = ["ev_id", "vehicle_bronze_id", "source_bronze_id", *GOLD_ATTRIBUTES, *GOLD_METRIC_NAMES]
ANALYTICS_COLUMNS = [*GOLD_ATTRIBUTES, *GOLD_METRIC_NAMES]

BRAND_COLUMNS = [
    "brand_id", "manufacturer_name", "model_count", "avg_price_gbp", "avg_range_miles",
    "avg_battery_kwh", "avg_efficiency_whpm", "avg_zero_to_sixty_sec", "min_price_gbp", "max_price_gbp",
]


def gold_from_pairs(pairs: DataFrame) -> DataFrame:
    """Vehicle/spec pairs to gold rows without ``ev_id`` (keeps ``manufacturer_id``)."""
    renamed = pairs.withColumnRenamed("bronze_id", "vehicle_bronze_id")
    return with_metrics(renamed, ["vehicle_bronze_id", "source_bronze_id", "manufacturer_id", *GOLD_ATTRIBUTES])


def gold_rows(bronze: DataFrame, link: str = "model", price_parser: str = "default") -> DataFrame:
    """Gold rows without surrogate keys: what every view and report reads."""
    return gold_from_pairs(vehicle_spec_pairs(bronze, link, price_parser))


def gold_counts(bronze: DataFrame, vehicle_columns: list[str], source_columns: list[str]) -> DataFrame:
    """Distinct combinations of gold columns, with the number of gold rows that hold each as ``pairs``.

    A gold row pairs a vehicle with a source row of its model.  Reports only need how often
    values meet, so each side is first reduced to distinct values per model with a count,
    and a popular model contributes the product of two counts instead of all its pairs.
    """
    vehicle = vehicles(bronze).where(F.col("model_name").isNotNull()).withColumn("model_key", model_key("model_name"))
    vehicle = vehicle.groupBy("model_key", *vehicle_columns).agg(F.count(F.lit(1)).alias("vehicles"))
    source = gold_sources(bronze).groupBy("model_key", *source_columns).agg(F.count(F.lit(1)).alias("sources"))
    return _met(vehicle, source).select(*vehicle_columns, *source_columns, "pairs")


def gold_sources(bronze: DataFrame) -> DataFrame:
    """Every bronze row's measures and metrics under its model key; metrics need nothing else."""
    return with_metrics(parsed_sources(bronze), ["model_key", *[m[0] for m in MEASURES]])


def _met(vehicle: DataFrame, source: DataFrame) -> DataFrame:
    return vehicle.join(source, "model_key").withColumn("pairs", F.col("vehicles") * F.col("sources"))


def best_gold_rows(
    bronze: DataFrame, metric: str, k: int, descending: bool, columns: list[str], above: int | None = None
) -> DataFrame:
    """Gold rows that can be among the ``k`` best by ``metric``: at least those ``k``, and all that tie with them.

    The ``k`` best source rows that have a vehicle set the bound, so only their models are paired.
    ``columns`` are the measures and metrics to return beside manufacturer and model name; with
    ``above``, only greater values of the metric take part.
    """
    names = ["manufacturer_name", "model_name"]
    vehicle = vehicles(bronze).where(F.col("model_name").isNotNull()).withColumn("model_key", model_key("model_name"))
    vehicle = vehicle.groupBy("model_key", *names).agg(F.count(F.lit(1)).alias("vehicles"))
    wanted = F.col(metric).isNotNull() if above is None else F.col(metric) > above
    source = gold_sources(bronze).where(wanted).join(vehicle.select("model_key"), "model_key", "left_semi")
    order = F.desc(metric) if descending else F.asc(metric)
    bound = source.select(metric).orderBy(order).limit(k).agg((F.min if descending else F.max)(metric)).first()[0]
    if bound is not None:
        source = source.where(F.col(metric) >= F.lit(bound) if descending else F.col(metric) <= F.lit(bound))
    source = source.groupBy("model_key", *columns).agg(F.count(F.lit(1)).alias("sources"))
    copies = F.explode(F.sequence(F.lit(1), F.least("pairs", F.lit(k)).cast("int")))
    return _met(vehicle, source).withColumn("copy", copies).select(*names, *columns)


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` with two decimals, rounded once half up: whole hundredths are divided, so nothing is cut before."""
    hundredths = F.abs(total * 100).cast("decimal(34,0)")
    doubled = count.cast("decimal(18,0)")
    whole = F.call_function("div", hundredths * 2 + doubled, F.nullif(doubled * 2, F.lit(0)))
    return (F.signum(total).cast("int") * whole.cast("decimal(20,0)") / 100).try_cast("decimal(10,2)")


def pairs_mean(name: str) -> Column:
    """Exact mean of a measure over all pairs, rounded once half up; an aggregate over counted rows."""
    held = F.when(F.col(name).isNotNull(), F.col("pairs"))
    return rounded_mean(F.sum(F.col(name).cast("decimal(12,2)") * held.cast("decimal(16,0)")), F.sum(held))


def with_ev_ids(gold: DataFrame) -> DataFrame:
    """Add ``ev_id`` in (vehicle, source) order; equal to the spec key of the same pair."""
    return with_dense_id(gold, "ev_id", ["vehicle_bronze_id", "source_bronze_id"])


def brand_summary(gold: DataFrame) -> DataFrame:
    """Per-manufacturer summary over priced rows (a zero price counts).

    ``model_count`` counts rows, repeats included.  ``brand_id`` is the
    manufacturer's key, which is already unique per brand.  ``gold`` may be the gold
    rows themselves or counted combinations with ``pairs``.
    """
    priced = gold.where(F.col("price_gbp").isNotNull())
    if "pairs" not in gold.columns:
        priced = priced.withColumn("pairs", F.lit(1))
    return priced.groupBy("manufacturer_id", "manufacturer_name").agg(
        F.sum("pairs").cast("int").alias("model_count"),
        pairs_mean("price_gbp").alias("avg_price_gbp"),
        pairs_mean("range_miles").alias("avg_range_miles"),
        pairs_mean("battery_kwh").alias("avg_battery_kwh"),
        pairs_mean("efficiency_whpm").alias("avg_efficiency_whpm"),
        pairs_mean("zero_to_sixty_sec").alias("avg_zero_to_sixty_sec"),
        F.min("price_gbp").alias("min_price_gbp"),
        F.max("price_gbp").alias("max_price_gbp"),
    ).select(F.col("manufacturer_id").alias("brand_id"), *BRAND_COLUMNS[1:])


def brand_counts(bronze: DataFrame) -> DataFrame:
    """What :func:`brand_summary` needs, counted without pairing rows."""
    measures = ["price_gbp", "range_miles", "battery_kwh", "efficiency_whpm", "zero_to_sixty_sec"]
    return gold_counts(bronze, ["manufacturer_id", "manufacturer_name"], measures)


# -- jobs over a data folder -------------------------------------------------


def gold_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-less gold rows built from ``bronze_listings`` with the standard model link."""
    return gold_rows(read_bronze(spark, data_dir))


def build_gold_ev_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold vehicle summary, with ``ev_id``, built from ``bronze_listings``."""
    return built_table(with_ev_ids(gold_for(spark, data_dir)).select(*GOLD_COLUMNS), "gold", "gold_ev_summary")


def build_gold_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-brand summary built from ``bronze_listings``."""
    return built_table(brand_summary(brand_counts(read_bronze(spark, data_dir))), "gold", "gold_brand_summary")


# -- the same rules in DuckDB SQL, for the test-suite --------------------------


_DECIMAL_SCALES = {"battery_kwh": 2, "zero_to_sixty_sec": 2}


def _metric_sql() -> str:
    from chargegrid.functions.metrics import GOLD_METRICS

    parts = []
    for name, num, den, scale in GOLD_METRICS:
        num_sql = "1" if num == 1 else num
        parts.append(f"{_q.ratio(num_sql, _DECIMAL_SCALES.get(num_sql, 0), den, _DECIMAL_SCALES.get(den, 0), scale)} AS {name}")
    return ",\n       ".join(parts)


GOLD_ROWS_SQL = f"""
SELECT bronze_id AS vehicle_bronze_id, source_bronze_id, manufacturer_id,
       {', '.join(GOLD_ATTRIBUTES)},
       {_metric_sql()}
FROM ({vehicle_spec_pairs_sql('model')})
"""

GOLD_EV_SUMMARY_SQL = f"""
SELECT row_number() OVER (ORDER BY vehicle_bronze_id, source_bronze_id) AS ev_id,
       vehicle_bronze_id, source_bronze_id, {', '.join(ANALYTICS_COLUMNS)}
FROM ({GOLD_ROWS_SQL})
"""

GOLD_BRAND_SUMMARY_SQL = f"""
SELECT manufacturer_id AS brand_id, manufacturer_name, CAST(count(*) AS INTEGER) AS model_count,
       {_q.mean('price_gbp', 0)} AS avg_price_gbp,
       {_q.mean('range_miles', 0)} AS avg_range_miles,
       {_q.mean('battery_kwh', 2)} AS avg_battery_kwh,
       {_q.mean('efficiency_whpm', 0)} AS avg_efficiency_whpm,
       {_q.mean('zero_to_sixty_sec', 2)} AS avg_zero_to_sixty_sec,
       min(price_gbp) AS min_price_gbp, max(price_gbp) AS max_price_gbp
FROM ({GOLD_ROWS_SQL}) WHERE price_gbp IS NOT NULL
GROUP BY manufacturer_id, manufacturer_name
"""

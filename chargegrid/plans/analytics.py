"""Reports over the gold vehicle summary: segment, brand and drivetrain breakdowns.

Every report is a grouped aggregation with map-side partial aggregation, so a
dominant brand or segment never concentrates rows in one task; per-group
shares and ranks are computed afterwards on the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.operators.pairs import pair_join
from chargegrid.plans.gold import brand_counts, brand_summary, gold_counts, pairs_mean
from chargegrid.plans.silver import model_key, parsed_sources, vehicles
from chargegrid.session import stored
from chargegrid.sources.tables import read_bronze


def _priced():
    return F.coalesce(F.sum(F.when(F.col("price_gbp").isNotNull(), F.col("pairs"))), F.lit(0))


def brand_class_summary_rows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("manufacturer_name", "class").agg(
        F.sum("pairs").alias("rows"),
        _priced().alias("priced"),
        pairs_mean("price_gbp").alias("avg_price_gbp"),
        pairs_mean("range_miles").alias("avg_range_miles"),
    )


def drivetrain_mix_rows(counts: DataFrame) -> DataFrame:
    shown = counts.groupBy("manufacturer_name", "drivetrain").agg(F.sum("pairs").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("manufacturer_name"))
    return shown.withColumn("share", F.col("rows") / total)


def top_value_per_class_rows(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best value rows per class.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so each task ships at most ``k`` rows per class.
    """
    cols = ["manufacturer_name", "model_name", "price_gbp", "range_miles", "value_score"]
    order = [F.col("value_score").desc()] + [F.col(c).asc_nulls_last() for c in cols if c != "value_score"]
    w = Window.partitionBy("class").orderBy(*order)
    ranked = gold.where(F.col("value_score").isNotNull()).withColumn("rank_in_class", F.row_number().over(w))
    return ranked.where(F.col("rank_in_class") <= k).select(
        "class", F.col("rank_in_class").cast("int").alias("rank_in_class"), *cols
    )


def brand_rankings_rows(brand: DataFrame) -> DataFrame:
    """Competition ranks (1, 1, 3) of brands by average price and range; NULLs rank last.

    The window runs over the brand summary, one row per manufacturer.
    """
    by_price = Window.orderBy(F.col("avg_price_gbp").desc_nulls_last())
    by_range = Window.orderBy(F.col("avg_range_miles").desc_nulls_last())
    return brand.select(
        "manufacturer_name",
        "avg_price_gbp",
        F.rank().over(by_price).cast("int").alias("price_rank"),
        "avg_range_miles",
        F.rank().over(by_range).cast("int").alias("range_rank"),
    )


def price_band_histogram_rows(counts: DataFrame, band: int = 10_000) -> DataFrame:
    priced = counts.where(F.col("price_gbp").isNotNull()).select(
        (F.floor(F.col("price_gbp") / band) * band).cast("int").alias("band_start"), "manufacturer_name", "pairs"
    )
    per_brand = priced.groupBy("band_start", "manufacturer_name").agg(F.sum("pairs").alias("n"))
    bands = per_brand.groupBy("band_start").agg(F.sum("n").alias("rows"), F.count("manufacturer_name").alias("brands"))
    # One row per band (at most 2^31 / band of them), so the total is a cheap window.
    total = F.sum("rows").over(Window.partitionBy())
    return bands.select("band_start", "rows", (F.col("rows") / total).alias("share"), "brands")


def class_price_median_rows(counts: DataFrame) -> DataFrame:
    """Exact median per class; the aggregate keeps one counter per distinct price, not per row."""
    priced = counts.where(F.col("price_gbp").isNotNull())
    return priced.groupBy("class").agg(
        F.sum("pairs").alias("rows"),
        F.percentile("price_gbp", F.lit(0.5), F.col("pairs")).alias("median_price"),
        F.min("price_gbp").alias("min_price"),
        F.max("price_gbp").alias("max_price"),
    )


def price_outlier_rows(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Gold rows whose price is more than ``threshold`` population deviations from the class mean.

    Mean and deviation come from counted prices.  Only source rows priced outside the narrowest
    bounds of any class are then paired with their vehicles.
    """
    priced = gold_counts(bronze, ["class"], ["price_gbp"]).where(F.col("price_gbp").isNotNull())
    prices = priced.groupBy("class", "price_gbp").agg(F.sum("pairs").alias("n"))
    group, price, n = Window.partitionBy("class"), F.col("price_gbp").cast("double"), F.col("n")
    prices = prices.withColumn("mean", F.sum(price * n).over(group) / F.sum(n).over(group))
    deviation = F.sqrt(F.sum(n * (price - F.col("mean")) ** 2) / F.sum(n)).alias("sd")
    stats = prices.groupBy(F.col("class").alias("stats_class"), "mean").agg(deviation).where(F.col("sd") > 0)
    stats = stored(stats, "class-prices")
    reach = threshold * F.col("sd")
    low, high = stats.agg(F.max(F.col("mean") - reach), F.min(F.col("mean") + reach)).first()

    sources = parsed_sources(bronze).select("source_bronze_id", "model_key", "price_gbp")
    sources = sources.where((F.col("price_gbp") <= F.lit(low)) | (F.col("price_gbp") >= F.lit(high)))
    vehicle = vehicles(bronze).withColumn("model_key", model_key("model_name"))
    vehicle = join_dimension(vehicle, stats, vehicle["class"].eqNullSafe(stats["stats_class"]))
    z = (F.col("price_gbp") - F.col("mean")) / F.col("sd")
    return pair_join(vehicle, sources, "model_key").select(
        F.col("bronze_id").alias("vehicle_bronze_id"), "source_bronze_id", "class", "manufacturer_name", "model_name",
        "price_gbp", z.alias("z_score"),
    ).where(F.abs("z_score") > threshold)


def cheapest_per_brand_rows(gold: DataFrame) -> DataFrame:
    positive = gold.where(F.col("price_gbp") > 0)
    # Ties on price go to the least model name, then range, NULLs last.
    order = F.struct(
        "price_gbp", F.col("model_name").isNull(), "model_name", F.col("range_miles").isNull(), "range_miles"
    )
    pick = F.min_by(F.struct("model_name", "price_gbp", "range_miles"), order)
    return positive.groupBy("manufacturer_name").agg(pick.alias("c")).select(
        "manufacturer_name", "c.model_name", "c.price_gbp", "c.range_miles"
    )


def drivetrain_performance_rows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("drivetrain").agg(
        F.sum("pairs").alias("rows"),
        pairs_mean("range_miles").alias("avg_range_miles"),
        pairs_mean("efficiency_whpm").alias("avg_efficiency_whpm"),
        pairs_mean("zero_to_sixty_sec").alias("avg_zero_to_sixty_sec"),
    )


def segment_rollup_rows(counts: DataFrame) -> DataFrame:
    """Counts with subtotals per (manufacturer, class, drivetrain), (manufacturer, class), manufacturer, all."""
    rolled = counts.rollup("manufacturer_name", "class", "drivetrain").agg(
        F.grouping_id().alias("gid"), F.sum("pairs").alias("rows"), _priced().alias("priced")
    )
    level = F.lit(3) - (F.col("gid").bitwiseAND(1) + F.shiftright(F.col("gid"), 1).bitwiseAND(1) + F.shiftright(F.col("gid"), 2).bitwiseAND(1))
    return rolled.select(level.cast("int").alias("level"), "manufacturer_name", "class", "drivetrain", "rows", "priced")


# -- jobs over a data folder -------------------------------------------------


def brand_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manufacturer and segment: rows, priced rows, average price and range."""
    return brand_class_summary_rows(gold_counts(read_bronze(spark, data_dir), ["manufacturer_name", "class"], ["price_gbp", "range_miles"]))


def drivetrain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each drivetrain among every manufacturer's rows."""
    return drivetrain_mix_rows(gold_counts(read_bronze(spark, data_dir), ["manufacturer_name", "drivetrain"], []))


def top_value_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best value rows within every segment."""
    counts = gold_counts(
        read_bronze(spark, data_dir), ["class", "manufacturer_name", "model_name"], ["price_gbp", "range_miles", "value_score"]
    )
    # Of equal rows at most five can be shown.
    copies = F.explode(F.sequence(F.lit(1), F.least("pairs", F.lit(5)).cast("int")))
    return top_value_per_class_rows(counts.where(F.col("value_score").isNotNull()).withColumn("copy", copies), k=5)


def brand_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers ranked by average price and by average range."""
    return brand_rankings_rows(brand_summary(brand_counts(read_bronze(spark, data_dir))))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices in bands of ten thousand pounds: rows, share and brands per band."""
    return price_band_histogram_rows(gold_counts(read_bronze(spark, data_dir), ["manufacturer_name"], ["price_gbp"]))


def class_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, minimum and maximum price per segment."""
    return class_price_median_rows(gold_counts(read_bronze(spark, data_dir), ["class"], ["price_gbp"]))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows priced more than three standard deviations from their segment's mean."""
    return price_outlier_rows(read_bronze(spark, data_dir))


def cheapest_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manufacturer's cheapest row with a price above zero."""
    return cheapest_per_brand_rows(gold_counts(read_bronze(spark, data_dir), ["manufacturer_name", "model_name"], ["price_gbp", "range_miles"]))


def drivetrain_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average range, efficiency and acceleration per drivetrain."""
    return drivetrain_performance_rows(gold_counts(read_bronze(spark, data_dir), ["drivetrain"], ["range_miles", "efficiency_whpm", "zero_to_sixty_sec"]))


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by manufacturer, segment and drivetrain with every subtotal."""
    return segment_rollup_rows(gold_counts(read_bronze(spark, data_dir), ["manufacturer_name", "class", "drivetrain"], ["price_gbp"]))


# -- the same rules in DuckDB SQL, for the test-suite --------------------------

from chargegrid.plans import sqltext as _q
from chargegrid.plans.gold import GOLD_BRAND_SUMMARY_SQL, GOLD_ROWS_SQL

_G = f"({GOLD_ROWS_SQL})"

BRAND_CLASS_SUMMARY_SQL = f"""
SELECT manufacturer_name, class, count(*) AS rows, count(price_gbp) AS priced,
       {_q.mean('price_gbp', 0)} AS avg_price_gbp, {_q.mean('range_miles', 0)} AS avg_range_miles
FROM {_G} GROUP BY manufacturer_name, class
"""

DRIVETRAIN_MIX_SQL = f"""
SELECT manufacturer_name, drivetrain, rows, rows / sum(rows) OVER (PARTITION BY manufacturer_name) AS share
FROM (SELECT manufacturer_name, drivetrain, count(*) AS rows FROM {_G} GROUP BY manufacturer_name, drivetrain)
"""

TOP_VALUE_PER_CLASS_SQL = f"""
SELECT class, rank_in_class, manufacturer_name, model_name, price_gbp, range_miles, value_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY class ORDER BY value_score DESC, manufacturer_name ASC NULLS LAST,
         model_name ASC NULLS LAST, price_gbp ASC NULLS LAST, range_miles ASC NULLS LAST) AS INTEGER) AS rank_in_class
  FROM {_G} WHERE value_score IS NOT NULL)
WHERE rank_in_class <= 5
"""

BRAND_RANKINGS_SQL = f"""
SELECT manufacturer_name, avg_price_gbp,
       CAST(rank() OVER (ORDER BY avg_price_gbp DESC NULLS LAST) AS INTEGER) AS price_rank,
       avg_range_miles,
       CAST(rank() OVER (ORDER BY avg_range_miles DESC NULLS LAST) AS INTEGER) AS range_rank
FROM ({GOLD_BRAND_SUMMARY_SQL})
"""

PRICE_BAND_HISTOGRAM_SQL = f"""
SELECT band_start, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT manufacturer_name) AS brands
FROM (SELECT CAST(floor(price_gbp / 10000) * 10000 AS INTEGER) AS band_start, manufacturer_name
      FROM {_G} WHERE price_gbp IS NOT NULL)
GROUP BY band_start
"""

CLASS_PRICE_MEDIAN_SQL = f"""
SELECT class, count(*) AS rows, CAST(quantile_cont(price_gbp, 0.5) AS DOUBLE) AS median_price,
       min(price_gbp) AS min_price, max(price_gbp) AS max_price
FROM {_G} WHERE price_gbp IS NOT NULL GROUP BY class
"""

CHEAPEST_PER_BRAND_SQL = f"""
SELECT manufacturer_name, pick.m AS model_name, pick.p AS price_gbp, pick.r AS range_miles FROM (
  SELECT manufacturer_name,
         arg_min({{'m': model_name, 'p': price_gbp, 'r': range_miles}},
                 (price_gbp, model_name IS NULL, model_name, range_miles IS NULL, range_miles)) AS pick
  FROM {_G} WHERE price_gbp > 0 GROUP BY manufacturer_name)
"""

DRIVETRAIN_PERFORMANCE_SQL = f"""
SELECT drivetrain, count(*) AS rows, {_q.mean('range_miles', 0)} AS avg_range_miles,
       {_q.mean('efficiency_whpm', 0)} AS avg_efficiency_whpm, {_q.mean('zero_to_sixty_sec', 2)} AS avg_zero_to_sixty_sec
FROM {_G} GROUP BY drivetrain
"""

SEGMENT_ROLLUP_SQL = f"""
SELECT CAST(3 - (grouping(manufacturer_name) + grouping(class) + grouping(drivetrain)) AS INTEGER) AS level,
       manufacturer_name, class, drivetrain, count(*) AS rows, count(price_gbp) AS priced
FROM {_G} GROUP BY ROLLUP (manufacturer_name, class, drivetrain)
"""

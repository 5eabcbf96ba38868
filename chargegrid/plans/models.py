"""Learned models over the vehicles and their own measures (Spark MLlib, trained on the cluster).

Every vehicle takes part once, with the measures of its own listing: the gold summary's further rows
repeat these values for each listing of the same model name, which would weigh popular models by their square.

* ``vehicle_spec_clusters``: k-means on standardised range, battery,
  efficiency, weight, acceleration and price.
* ``price_from_specs_model``: a regression of buy price on range, battery,
  efficiency, weight and segment; every vehicle is scored, missing inputs
  filled with medians.
* ``segment_classifier``: a random forest that predicts the market segment
  from the specifications and labels the rows whose segment is missing.
* ``missing_spec_imputation``: fills missing range, battery and efficiency
  from vehicles of the same segment and drivetrain (then segment, then all).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.plans.gold import gold_rows
from chargegrid.plans.silver import model_key
from chargegrid.schemas import SEGMENT_NAMES
from chargegrid.sources.tables import read_bronze

ID = ["vehicle_bronze_id", "source_bronze_id", "manufacturer_name", "model_name"]
CLUSTER_FEATURES = ["range_miles", "battery_kwh", "efficiency_whpm", "weight_kg", "zero_to_sixty_sec", "price_gbp"]
PRICE_FEATURES = ["range_miles", "battery_kwh", "efficiency_whpm", "weight_kg"]
SEGMENT_FEATURES = ["range_miles", "battery_kwh", "efficiency_whpm", "weight_kg", "zero_to_sixty_sec", "price_gbp", "seat"]


def _as_double(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in cols], *[F.col(c).cast("double").alias(c) for c in cols])


def spec_cluster_rows(gold: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    complete = _as_double(gold, CLUSTER_FEATURES).dropna(subset=CLUSTER_FEATURES)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(complete)
    return model.transform(complete).select(*ID, F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)


def price_model_rows(gold: DataFrame) -> DataFrame:
    """A predicted price for every row, from a model trained on the rows not ``held_out``.

    A fifth of all model names is held out whole, so no listing of a model that the training saw can
    flatter the error measured on them.
    """
    data = _as_double(gold, PRICE_FEATURES).withColumn("label", F.col("price_gbp").cast("double"))
    data = data.withColumn("segment", F.coalesce(F.col("class"), F.lit("unknown")))
    data = data.withColumn("held_out", F.pmod(F.xxhash64(model_key("model_name")), F.lit(5)) == 0)
    filled = [f"{c}_f" for c in PRICE_FEATURES]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=PRICE_FEATURES, outputCols=filled, strategy="median"),
            StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["segment_ix"], outputCols=["segment_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*filled, "segment_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", predictionCol="predicted_price", regParam=0.1),
        ]
    )
    model = pipeline.fit(data.where((F.col("label") > 0) & ~F.col("held_out")))
    return model.transform(data).select(*ID, "class", "price_gbp", F.round("predicted_price", 2).alias("predicted_price"), "held_out")


def segment_classifier_rows(gold: DataFrame, seed: int = 5) -> DataFrame:
    """Predicted segment for rows whose class is missing, trained on rows with a known segment."""
    data = _as_double(gold, SEGMENT_FEATURES)
    filled = [f"{c}_f" for c in SEGMENT_FEATURES]
    known = data.where(F.col("class").isin(*SEGMENT_NAMES.values()))
    indexer = StringIndexer(inputCol="class", outputCol="label").fit(known)
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=SEGMENT_FEATURES, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(indexer.transform(known))
    missing = data.where(F.col("class").isNull())
    return model.transform(missing).select(*ID, "predicted_class")


def imputation_rows(gold: DataFrame) -> DataFrame:
    """Missing range, battery and efficiency filled from similar vehicles.

    Medians come from approximate-percentile sketches per (class,
    drivetrain), then per class, then over all rows; each level is a small
    aggregated table joined back by a size-checked broadcast.
    """
    targets = ["range_miles", "battery_kwh", "efficiency_whpm"]
    rows = gold.select(*ID, "class", "drivetrain", *targets)

    def medians(keys, suffix):
        aggs = [F.percentile_approx(F.col(t).cast("double"), 0.5).alias(t + suffix) for t in targets]
        return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)

    fine = medians(["class", "drivetrain"], "_cd").withColumnRenamed("class", "_c").withColumnRenamed("drivetrain", "_d")
    coarse = medians(["class"], "_c").withColumnRenamed("class", "_c2")
    overall = medians([], "_all").withColumn("_k", F.lit(1))
    joined = join_dimension(
        rows, fine, rows["class"].eqNullSafe(F.col("_c")) & rows["drivetrain"].eqNullSafe(F.col("_d")), "left"
    )
    joined = join_dimension(joined, coarse, joined["class"].eqNullSafe(F.col("_c2")), "left")
    joined = join_dimension(joined.withColumn("_k", F.lit(1)), overall, "_k", "left")
    out = [*ID, "class", "drivetrain"]
    for t in targets:
        out.append(F.coalesce(F.col(t).cast("double"), F.col(t + "_cd"), F.col(t + "_c"), F.col(t + "_all")).alias(t))
        out.append(F.col(t).isNull().alias(t + "_imputed"))
    return joined.select(*out)


# -- jobs over a data folder -------------------------------------------------


def _vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_rows(read_bronze(spark, data_dir), link="row")


def vehicle_spec_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles grouped into clusters of similar specifications and price."""
    return spec_cluster_rows(_vehicles(spark, data_dir))


def price_from_specs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle scored by a price model trained on specifications."""
    return price_model_rows(_vehicles(spark, data_dir))


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted market segment for the vehicles whose segment is missing."""
    return segment_classifier_rows(_vehicles(spark, data_dir))


def missing_spec_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with missing range, battery and efficiency filled from similar vehicles."""
    return imputation_rows(_vehicles(spark, data_dir))

"""Learned models: held-out accuracy against a trivial baseline, and coverage."""

from decimal import Decimal

from pyspark.sql import functions as F

from chargegrid.plans.gold import gold_rows
from chargegrid.plans.models import (
    imputation_rows,
    missing_spec_imputation,
    price_from_specs_model,
    price_model_rows,
    segment_classifier_rows,
    spec_cluster_rows,
)
from chargegrid.plans.silver import vehicles
from chargegrid.sources.tables import read_bronze


def _made_up_gold(spark, n=3000):
    """Vehicles whose price follows a known rule of range, battery and segment (made up for the test)."""
    import random

    rng = random.Random(3)
    rows = []
    for i in range(n):
        rng_miles = rng.randint(100, 400)
        battery = Decimal(rng.randint(300, 1000)) / 10
        segment = rng.choice(["mini", "compact", "large", None])
        bump = {"mini": 0, "compact": 4000, "large": 12000, None: 6000}[segment]
        price = int(60 * rng_miles + 250 * float(battery) + bump + rng.gauss(0, 1500))
        efficiency = rng.choice([None, rng.randint(200, 400)])
        rows.append((i, i, "Maker", f"M{i}", segment, price, rng_miles, battery, efficiency, rng.randint(1200, 2500)))
    schema = (
        "vehicle_bronze_id long, source_bronze_id long, manufacturer_name string, model_name string, class string, "
        "price_gbp int, range_miles int, battery_kwh decimal(5,2), efficiency_whpm int, weight_kg int"
    )
    return spark.createDataFrame(rows, schema)


def test_price_model_beats_the_mean_on_held_out_rows(spark):
    gold = _made_up_gold(spark)
    scored = price_model_rows(gold)
    error = F.sqrt(F.avg((F.col("predicted_price") - F.col("price_gbp")) ** 2))
    rmse = scored.where("held_out").agg(error).first()[0]
    sd = gold.agg(F.stddev_pop("price_gbp")).first()[0]
    assert rmse < 0.3 * sd
    assert scored.count() == gold.count()
    assert scored.where(F.col("predicted_price").isNull()).count() == 0


def test_price_model_scores_every_table_row(spark, sf001):
    gold = gold_rows(read_bronze(spark, sf001))
    scored = price_model_rows(gold)
    assert scored.count() == gold.count()
    assert scored.where(F.col("predicted_price").isNull()).count() == 0


def test_jobs_take_every_vehicle_once(spark, sf001):
    ids = vehicles(read_bronze(spark, sf001)).select("bronze_id")
    for job in (price_from_specs_model, missing_spec_imputation):
        got = job(spark, sf001)
        assert got.count() == ids.count() == got.select("vehicle_bronze_id").distinct().count()


def test_held_out_models_share_no_name_with_the_rest(spark, sf001):
    scored = price_from_specs_model(spark, sf001)
    per_name = scored.groupBy(F.lower(F.trim("model_name"))).agg(F.count_distinct("held_out").alias("sides"))
    assert per_name.where("sides > 1").isEmpty()


def test_clusters_cover_complete_rows(spark, sf001):
    gold = gold_rows(read_bronze(spark, sf001))
    clusters = spec_cluster_rows(gold, k=4)
    complete = gold.dropna(subset=["range_miles", "battery_kwh", "efficiency_whpm", "weight_kg", "zero_to_sixty_sec", "price_gbp"])
    assert clusters.count() == complete.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))


def test_segment_labels_only_missing_rows(spark, sf001):
    gold = gold_rows(read_bronze(spark, sf001))
    labelled = segment_classifier_rows(gold)
    assert labelled.count() == gold.where(F.col("class").isNull()).count()
    assert labelled.where(F.col("predicted_class").isNull()).count() == 0


def test_imputation_fills_every_gap(spark, sf001):
    gold = gold_rows(read_bronze(spark, sf001))
    filled = imputation_rows(gold)
    assert filled.count() == gold.count()
    assert filled.where(F.col("range_miles").isNull() | F.col("battery_kwh").isNull()).count() == 0
    kept = filled.where(~F.col("range_miles_imputed")).join(
        gold.select("vehicle_bronze_id", "source_bronze_id", F.col("range_miles").alias("orig")),
        ["vehicle_bronze_id", "source_bronze_id"],
    )
    assert kept.where(F.col("range_miles") != F.col("orig")).count() == 0

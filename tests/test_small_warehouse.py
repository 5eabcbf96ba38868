"""An eight-row warehouse with hand-computed results (names and prices are made up)."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from chargegrid.plans.gold import brand_summary, gold_rows
from chargegrid.plans.silver import manufacturers, silver_specs, vehicles
from chargegrid.schemas import BRONZE_SCHEMA, LISTING_COLUMNS

ROWS = [
    (1, "Acme", "One", "£39,990", "250 mi", "230 Wh/mi", "1,836 kg", "6.4 sec", "57.5 kWh", "110 kW"),
    (2, "ACME", "Two", "£25,000*", "160 mi", "160 Wh/mi", "1,500 kg", "8.0 sec", "40.0 kWh", "-"),
    (3, "Škyra", "GT", "£50,000", "300 mi", "280 Wh/mi", "2,000 kg", "5.0 sec", "80.0 kWh", "150 kW"),
    (4, "Bolt", "GT", "£90,000", "200 mi", "350 Wh/mi", "1,800 kg", "3.2 sec", "70.0 kWh", "200 kW"),
    (5, "Skyra", "Zero", "£0", "0 mi", "0 Wh/mi", "0 kg", "0.0 sec", "0.0 kWh", "0 kW"),
    (6, None, "One", "£10,000", "100 mi", "200 Wh/mi", "1,000 kg", "10.0 sec", "20.0 kWh", "50 kW"),
    (7, "Bolt", None, "£30,000", "180 mi", "250 Wh/mi", "1,600 kg", "9.0 sec", "45.0 kWh", "60 kW"),
    (8, "Dart", "Van", None, "150 mi", "400 Wh/mi", "2,400 kg", "12.5 sec", "60.0 kWh", "75 kW"),
]
GIVEN = ["id", "company", "model", "price_raw", "range_raw", "efficiency", "weight", "zero_to_sixty", "battery", "rapidcharge"]


@pytest.fixture(scope="module")
def bronze(spark):
    full = []
    for r in ROWS:
        row = dict(zip(GIVEN, r))
        full.append(tuple(row.get(c) for c in ["id", *LISTING_COLUMNS]))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_manufacturers(bronze):
    names = sorted(r.manufacturer_name for r in manufacturers(bronze).collect())
    assert names == ["Acme", "Bolt", "Dart", "Škyra"]


def test_vehicles(bronze):
    assert sorted(r.vehicle_id for r in vehicles(bronze).collect()) == [1, 2, 3, 4, 5, 7, 8]


def test_link_modes(bronze):
    pairs = sorted((r.vehicle_bronze_id, r.source_bronze_id) for r in silver_specs(bronze, "model").collect())
    assert pairs == [(1, 1), (1, 6), (2, 2), (3, 3), (3, 4), (4, 3), (4, 4), (5, 5), (8, 8)]
    rows = silver_specs(bronze, "row").collect()
    assert sorted((r.vehicle_bronze_id, r.source_bronze_id) for r in rows) == [(i, i) for i in (1, 2, 3, 4, 5, 7, 8)]
    assert sorted(r.spec_id for r in rows) == list(range(1, 8))


METRICS = {
    1: ("695.48", "159.96", "0.0063", "0.1563", "0.0043", "1.9130", "21.7810"),
    2: ("625.00", "156.25", "0.0064", "0.1250", "0.0063", None, "16.6667"),
    3: ("625.00", "166.67", "0.0060", "0.2000", "0.0036", "1.8750", "25.0000"),
    4: ("1285.71", "450.00", "0.0022", "0.3125", "0.0029", "2.8571", "50.0000"),
    5: (None,) * 7,
    6: ("500.00", "100.00", "0.0100", "0.1000", "0.0050", "2.5000", "10.0000"),
    8: (None, None, None, "0.0800", "0.0025", "1.2500", None),
}


def test_metrics(bronze):
    names = ["price_per_kwh", "price_per_mile", "value_score", "performance_score", "efficiency_score", "charging_score", "price_per_weight"]
    for r in gold_rows(bronze).collect():
        expected = tuple(None if v is None else D(v) for v in METRICS[r.source_bronze_id])
        assert tuple(r[n] for n in names) == expected


def test_brand_summary(bronze):
    got = {r.manufacturer_name: r for r in brand_summary(gold_rows(bronze)).collect()}
    assert set(got) == {"Acme", "Bolt", "Škyra"}
    acme, bolt, skyra = got["Acme"], got["Bolt"], got["Škyra"]
    assert (acme.model_count, acme.avg_price_gbp, acme.avg_range_miles, acme.avg_battery_kwh) == (3, D("24996.67"), D("170.00"), D("39.17"))
    assert (acme.avg_efficiency_whpm, acme.avg_zero_to_sixty_sec, acme.min_price_gbp, acme.max_price_gbp) == (D("196.67"), D("8.13"), 10000, 39990)
    assert (bolt.model_count, bolt.avg_price_gbp, bolt.avg_zero_to_sixty_sec, bolt.min_price_gbp) == (2, D("70000.00"), D("4.10"), 50000)
    assert (skyra.model_count, skyra.avg_price_gbp, skyra.avg_zero_to_sixty_sec, skyra.min_price_gbp) == (3, D("46666.67"), D("2.73"), 0)
    assert sum(r.model_count for r in got.values()) == gold_rows(bronze).where(F.col("price_gbp").isNotNull()).count()


def test_results_do_not_depend_on_partitioning(bronze):
    a = sorted(map(tuple, gold_rows(bronze).collect()), key=str)
    b = sorted(map(tuple, gold_rows(bronze.repartition(5)).collect()), key=str)
    assert a == b


def test_reports_count_a_popular_model_without_pairing_its_rows(spark):
    from chargegrid.plans.analytics import class_price_median_rows
    from chargegrid.plans.gold import best_gold_rows, brand_counts, gold_counts

    # Made-up listings: one model with 4,000 rows, which would make 16 million gold rows.
    names = [f.name for f in BRONZE_SCHEMA.fields]
    rows = [
        {"id": i, "company": "Acme", "model": "One", "class": "C", "price_raw": f"£{10_000 + i % 3 * 1_000}", "battery": "50 kWh"}
        for i in range(4_000)
    ]
    bronze = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BRONZE_SCHEMA)
    (brand,) = brand_summary(brand_counts(bronze)).collect()
    assert (brand.model_count, float(brand.avg_price_gbp), brand.max_price_gbp) == (16_000_000, 10_999.75, 12_000)
    (segment,) = class_price_median_rows(gold_counts(bronze, ["class"], ["price_gbp"])).collect()
    assert (segment.rows, segment.median_price) == (16_000_000, 11_000)
    best = best_gold_rows(bronze, "price_gbp", 5, True, ["price_gbp"]).collect()
    assert [r.price_gbp for r in best] == [12_000] * 5


def test_running_ids_take_little_space(spark, tmp_path):
    from chargegrid.sources.layers import Layers

    layers = Layers(spark, str(tmp_path), prefix="space")
    layers.create_layers()
    rows = 400_000
    assert layers.replace(spark.range(rows), "silver", "ids") == rows
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < rows / 2
    assert layers.table("silver", "ids").selectExpr("sum(id)").first()[0] == rows * (rows - 1) // 2

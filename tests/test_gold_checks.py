"""Checks and comparisons over the gold rows, against results worked out by hand or over all pairs."""

import pytest
from pyspark.sql import functions as F

from chargegrid.functions.text import clean_cell
from chargegrid.plans.comparisons import COMPARED, unbeaten_vehicle_rows
from chargegrid.plans.gold import ANALYTICS_COLUMNS, GOLD_ATTRIBUTES, GOLD_METRIC_NAMES, brand_summary, gold_rows
from chargegrid.plans.quality import gold_validation_rows, recovered_manufacturer_rows
from chargegrid.plans.silver import vehicle_spec_pairs
from chargegrid.schemas import BRONZE_SCHEMA, LISTING_COLUMNS, MEASURES
from chargegrid.sources.tables import read_bronze


def _bronze(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in ["id", *LISTING_COLUMNS]) for r in rows], BRONZE_SCHEMA)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validation_equals_counts_over_all_gold_rows(spark, folder, request):
    bronze = read_bronze(spark, request.getfixturevalue(folder))
    gold = gold_rows(bronze).join(bronze.select(F.col("id").alias("source_bronze_id"), *[m[1] for m in MEASURES]), "source_bronze_id")
    gold = gold.persist()
    total = gold.count()
    expected = {("duplicates", "*", total, total - gold.select(*ANALYTICS_COLUMNS).distinct().count())}
    for name, text, _ in MEASURES:
        if name in GOLD_ATTRIBUTES:
            held = gold.where(clean_cell(text).isNotNull())
            expected.add(("numeric", name, held.count(), held.where(F.col(name).isNull()).count()))
    for name in GOLD_METRIC_NAMES:
        expected.add(("populated", name, total, gold.where(F.col(name).isNull()).count()))
    assert {tuple(r) for r in gold_validation_rows(bronze).collect()} == expected


def test_validation_of_an_empty_table_reports_zeros(spark):
    got = gold_validation_rows(_bronze(spark, [])).collect()
    assert len(got) == 17 and all((r.rows_checked, r.failures) == (0, 0) for r in got)


def test_manufacturers_are_recovered_only_when_certain(spark):
    rows = [
        {"id": 1, "company": "Acmé", "model": "One"},
        {"id": 2, "company": " ACME ", "model": "one"},
        {"id": 3, "company": "N/A", "model": " ONE"},
        {"id": 4, "company": "Acme", "model": "GT"},
        {"id": 5, "company": "Bolt", "model": "GT"},
        {"id": 6, "company": None, "model": "GT"},
        {"id": 7, "company": "", "model": "Unknown"},
        {"id": 8, "company": None, "model": None},
        {"id": 9, "company": "Bolt", "model": None},
    ]
    got = sorted(tuple(r) for r in recovered_manufacturer_rows(_bronze(spark, rows)).collect())
    assert got == [(3, "one", 1, "acme"), (6, "gt", 2, None), (7, "unknown", 0, None), (8, None, 0, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unbeaten_vehicles_against_every_pair(spark, folder, request):
    bronze = read_bronze(spark, request.getfixturevalue(folder))
    points = {}
    for r in vehicle_spec_pairs(bronze, link="row").collect():
        if all(r[c] is not None and r[c] > 0 for c in COMPARED):
            cost = (r.price_gbp, -r.one_stop_range_miles, r.efficiency_whpm, r.zero_to_sixty_sec)
            points.setdefault(r["class"], {}).setdefault(cost, []).append(r.bronze_id)
    expected = [
        i
        for costs in points.values()
        for cost, ids in costs.items()
        if not any(o != cost and all(a <= b for a, b in zip(o, cost)) for o in costs)
        for i in ids
    ]
    assert sorted(r.vehicle_bronze_id for r in unbeaten_vehicle_rows(bronze).collect()) == sorted(expected)
    assert expected


def test_equal_vehicles_stay_and_no_segment_is_its_own(spark):
    same = {"company": "Acme", "model": "One", "price_raw": "£10", "one_stop_range": "100", "efficiency": "200", "zero_to_sixty": "5.0"}
    rows = [
        {**same, "id": 1, "class": "A"},
        {**same, "id": 2, "class": "A"},
        {**same, "id": 3, "class": "A", "price_raw": "£11"},
        {**same, "id": 4, "price_raw": "£99"},
        {**same, "id": 5, "class": "A", "price_raw": "£0"},
    ]
    assert sorted(r.vehicle_bronze_id for r in unbeaten_vehicle_rows(_bronze(spark, rows)).collect()) == [1, 2, 4]
    assert unbeaten_vehicle_rows(_bronze(spark, [])).isEmpty()


def test_averages_are_rounded_once(spark):
    # 50 of 10,001 rows cost 101, so the mean is 100.00499...; a second rounding would make it 100.01.
    gold = spark.range(10_001).selectExpr(
        "1L AS manufacturer_id", "'a' AS manufacturer_name", "IF(id < 50, 101, 100) AS price_gbp", "CAST(NULL AS INT) AS range_miles",
        "CAST(IF(id = 0, 57.5, NULL) AS DECIMAL(5,2)) AS battery_kwh", "IF(id < 2, CAST(id AS INT), NULL) AS efficiency_whpm",
        "CAST(IF(id < 2, 0.01 * (id + 1), NULL) AS DECIMAL(4,2)) AS zero_to_sixty_sec",
    )
    (row,) = brand_summary(gold).collect()
    means = [row[f"avg_{c}"] for c in ("price_gbp", "range_miles", "battery_kwh", "efficiency_whpm", "zero_to_sixty_sec")]
    assert [None if m is None else str(m) for m in means] == ["100.00", None, "57.50", "0.50", "0.02"]

"""Approximate summaries stay within their stated error bounds."""

import math

from pyspark.sql import functions as F
from chargegrid.plans.gold import gold_rows
from chargegrid.sources.tables import read_bronze


def test_price_outliers_are_those_of_all_gold_rows(spark, sf001):
    from statistics import fmean, pstdev

    from chargegrid.plans.analytics import price_outliers

    gold = gold_rows(read_bronze(spark, sf001)).where(F.col("price_gbp").isNotNull())
    classes = {}
    for r in gold.select("class", "price_gbp", "vehicle_bronze_id", "source_bronze_id").collect():
        classes.setdefault(r["class"], []).append(r)
    expected = {}
    for rows in classes.values():
        prices = [r.price_gbp for r in rows]
        mean, deviation = fmean(prices), pstdev(prices)
        for r in rows:
            if deviation and abs(r.price_gbp - mean) > 3 * deviation:
                expected[r.vehicle_bronze_id, r.source_bronze_id] = (r.price_gbp - mean) / deviation
    got = {(r.vehicle_bronze_id, r.source_bronze_id): r.z_score for r in price_outliers(spark, sf001).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in got)

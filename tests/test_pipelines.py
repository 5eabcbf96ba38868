"""Warehouse refresh, view publishing and incremental refresh behaviour."""

import tempfile

import pytest
from pyspark.sql import functions as F
from chargegrid.plans.gold import BRAND_COLUMNS, brand_summary, gold_rows
from chargegrid.plans.incremental import IncrementalWarehouse, id_bounds
from chargegrid.plans.silver import silver_specs, vehicles
from chargegrid.plans.warehouse import refresh
from chargegrid.sources.tables import read_bronze, read_listing_rows


def test_refresh_twice_gives_same_audit(spark, sf001):
    rows = read_listing_rows(spark, sf001)
    root = tempfile.mkdtemp(prefix="wh-")
    first = sorted(map(tuple, refresh(spark, rows, root, prefix="twice").collect()))
    second = sorted(map(tuple, refresh(spark, rows, root, prefix="twice").collect()))
    assert first == second
    other = spark.newSession()
    views = [r.viewName for r in other.sql("SHOW VIEWS IN twice_gold").collect() if not r.isTemporary]
    assert len(views) == 11
    assert all(other.table(f"twice_gold.{view}").limit(1).count() == 1 for view in views)


def test_incremental_takes_in_rows_added_later(spark, sf001):
    bronze = read_bronze(spark, sf001)
    root = tempfile.mkdtemp(prefix="inc-")
    middle = id_bounds(bronze, 2)[0]
    IncrementalWarehouse(spark, root).run(bronze.where(F.col("id") <= middle), batches=2)
    warehouse = IncrementalWarehouse(spark, root)
    got = warehouse.run(bronze)
    assert warehouse.progress()[0] == 3

    def same(a, b):
        assert a.count() == b.count()
        assert a.exceptAll(b).isEmpty()

    full = gold_rows(bronze)
    same(got.select(*BRAND_COLUMNS[1:]), brand_summary(full).select(*BRAND_COLUMNS[1:]))
    same(warehouse.table("gold").select(*full.columns), full)
    specs = silver_specs(bronze, with_ids=False)
    same(warehouse.table("specs").select(*specs.columns), specs)
    assert warehouse.table("specs").select("spec_id").distinct().count() == specs.count()
    same(warehouse.table("vehicles").select(*vehicles(bronze).columns), vehicles(bronze))

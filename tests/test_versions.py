"""Versions of the warehouse: complete or absent, unchanged by later ones, and restorable."""

from datetime import datetime

import pytest

from chargegrid.plans.versions import WarehouseVersions, gold_version_history
from chargegrid.plans.warehouse import Warehouse
from chargegrid.schemas import LISTING_COLUMNS

SCHEMA = "source_file string, line_no long, scraped_at timestamp, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)


def listing(line, day, company, price):
    cells = {"company": company, "model": "GT", "price_raw": price}
    return ("f", line, day, *[cells.get(c) for c in LISTING_COLUMNS])


def prices(versions, version=None):
    return {r.manufacturer_name: r.max_price_gbp for r in versions.table("gold", "gold_brand_summary", version).collect()}


def test_failed_refreshes_change_nothing_and_versions_come_back(spark, tmp_path, monkeypatch):
    day = datetime(2024, 1, 1)
    versions = WarehouseVersions(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no version"):
        versions.current()
    assert versions.refresh(spark.createDataFrame([listing(1, day, "Acme", "£10,000")], SCHEMA)) == 1
    later = spark.createDataFrame([listing(1, day, "Acme", "£20,000"), listing(2, day, "Bolt", "POA")], SCHEMA)

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "build_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            versions.refresh(later)
    assert (versions.current(), prices(versions)) == (1, {"Acme": 10_000})
    assert versions.refresh(later) == 2
    assert prices(versions) == {"Acme": 20_000, "Bolt": 20_000} and prices(versions, 1) == {"Acme": 10_000}
    assert {r.table_name: r.row_count for r in versions.row_counts().collect()}["silver_vehicle"] == 2
    versions.restore(1)
    assert (versions.current(), prices(versions)) == (1, {"Acme": 10_000})
    assert versions.table("bronze", "bronze_table").count() == 1
    assert versions.refresh(later) == 3 and prices(versions, 2) == prices(versions, 3)


def test_one_version_a_month(spark, tmp_path):
    rows = [
        listing(1, datetime(2024, 1, 31, 23, 59), "Škyra", "£10,000"),
        listing(1, datetime(2024, 1, 31, 23, 59), "Škyra", "£10,000"),
        listing(2, datetime(2024, 2, 1), "Acme", "POA"),
        listing(3, datetime(2024, 4, 5), "Acme", "£30,000"),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "listing_rows.parquet"))
    got = [(r.version, str(r.month), r.company_key, r.model_count, r.max_price_gbp) for r in gold_version_history(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(1, "2024-01-01", "skyra", 4, 10_000), (3, "2024-04-01", "acme", 1, 30_000)]

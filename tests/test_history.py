"""History jobs on a few staged rows with results worked out by hand (names and prices are made up)."""

from datetime import date, datetime

import pytest

from chargegrid.plans.history import brand_price_index_rows, model_catalogue_rows, price_history_rows
from chargegrid.schemas import LISTING_COLUMNS

GIVEN = ["source_file", "line_no", "scraped_at", "company", "model", "price_raw", "range_raw", "seat", "class"]


def staged(spark, rows):
    schema = "source_file string, line_no long, scraped_at timestamp_ntz, " + ", ".join(f"`{c}` string" for c in LISTING_COLUMNS)
    named = [dict(zip(GIVEN, r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in [*GIVEN[:3], *LISTING_COLUMNS]) for r in named], schema)


@pytest.fixture(scope="module")
def rows(spark):
    return staged(
        spark,
        [
            ("f1", 1, datetime(2024, 1, 30), "Acmé", "One", "£100", "200 mi", "5", "Market Segment: C"),
            ("f1", 1, datetime(2024, 1, 30), "Acmé", "One", "£100", "200 mi", "5", "Market Segment: C"),
            ("f1", 2, datetime(2024, 1, 30, 0, 5), "Acme", "ONE", "£100", None, None, None),
            ("f2", 1, datetime(2024, 1, 31), "Acme", "One", "£100", "-", None, None),
            ("f2", 2, datetime(2024, 1, 31, 0, 1), "Acme", "One", "£300", "210 mi", None, None),
            ("f2", 3, datetime(2024, 1, 31, 0, 2), "Acme", "One", "£100", None, None, None),
            ("f3", 1, datetime(2024, 2, 2), "ACME", "One", "£400", None, "N/A", None),
            ("f3", 2, datetime(2024, 2, 4), None, "One", "£1", None, None, None),
            ("f3", 3, datetime(2024, 2, 4), "Bolt", "GT", "POA", None, None, None),
        ],
    )


def test_price_runs_cross_hours_and_files(rows):
    got = sorted((r.valid_from, r.valid_to, r.price_gbp, r.observations) for r in price_history_rows(rows).collect() if r.valid_to)
    assert got == [
        (datetime(2024, 1, 30), datetime(2024, 1, 31, 0, 1), 100, 3),
        (datetime(2024, 1, 31, 0, 1), datetime(2024, 1, 31, 0, 2), 300, 1),
        (datetime(2024, 1, 31, 0, 2), datetime(2024, 2, 2), 100, 1),
    ]
    (last,) = [r for r in price_history_rows(rows).collect() if r.valid_to is None]
    assert (last.company_key, last.valid_from, last.price_gbp, last.observations) == ("acme", datetime(2024, 2, 2), 400, 1)


def test_price_index_weighs_prices_by_their_days(rows):
    january, february = sorted(brand_price_index_rows(rows).collect(), key=lambda r: r.month)
    minutes = 2 * 24 * 60
    mean = (100 * (minutes - 1) + 300) / minutes
    assert (january.company_key, january.month, january.valid_days, january.price_index) == ("acme", date(2024, 1, 1), 2.0, 100.0)
    assert january.avg_price_gbp == pytest.approx(mean)
    # One day at 100, then two at 400 up to the latest scrape of any row.
    assert (february.month, february.valid_days, february.avg_price_gbp) == (date(2024, 2, 1), 3.0, 300.0)
    assert february.price_index == pytest.approx(30000 / mean)


def test_catalogue_keeps_the_latest_known_specifications(rows):
    acme, bolt = sorted(model_catalogue_rows(rows).collect(), key=lambda r: r.company_key)
    assert (acme.manufacturer_name, acme.model_name, acme.files) == ("ACME", "One", 3)
    assert (acme.first_seen, acme.last_seen) == (datetime(2024, 1, 30), datetime(2024, 2, 2))
    assert (acme.range_miles, acme.seat, acme.price_gbp) == (210, 5, 400)
    assert (bolt.manufacturer_name, bolt.files, bolt.price_gbp, bolt.range_miles) == ("Bolt", 1, None, None)


def test_empty_table(rows):
    none = rows.where("false")
    for job in (price_history_rows, brand_price_index_rows, model_catalogue_rows):
        assert job(none).isEmpty()

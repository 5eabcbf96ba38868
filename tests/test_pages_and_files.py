"""Jobs that take listings through stored pages and CSV files (all pages and cells are made up)."""

from datetime import datetime

import pytest
from chargegrid.plans.gold import brand_summary
from chargegrid.plans.pages import page_extraction_by_url
from chargegrid.plans.warehouse import pages_to_gold
from chargegrid.schemas import PAGES_SCHEMA

AWKWARD = ['a,b "c"', "back\\slash", "two\nlines", "carriage\rreturn", "windows\r\nend", '"', "\\", '\\"', "007", "#5", "é　x", "- "]


def _card(company, model="One", price="£10,000"):
    return (
        f'<div class="list-item"><a class="title"><span>{company}</span><span class="model">{model}</span></a>'
        f'<div class="price_buy">{price}</div></div>'
    )


def _pages(spark, folder, rows):
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
    return str(folder)


def test_only_the_newest_successful_fetch_is_extracted(spark, tmp_path):
    day = [datetime(2024, 1, d) for d in range(1, 6)]
    folder = _pages(
        spark,
        tmp_path,
        [
            (1, "a", day[0], 200, _card("Old")),
            (2, "a", day[1], 200, _card("Acme") + _card("Acme")),
            (3, "a", day[2], 500, _card("Failed")),
            (4, "b", day[0], 200, _card("Gone")),
            (5, "b", day[1], 200, "<p>no cards</p>"),
            (6, "c", day[0], 200, _card("Bolt")),
            (7, "c", day[0], 200, _card("Dart")),
            (8, "c", day[3], 200, None),
        ],
    )
    got = sorted((r.url, r.page_id, r.item_pos, r.company) for r in page_extraction_by_url(spark, folder).collect())
    assert got == [("a", 2, 1, "Acme"), ("a", 2, 2, "Acme"), ("c", 7, 1, "Dart")]


def test_pages_reach_the_published_views(spark, tmp_path):
    day = datetime(2024, 1, 1)
    folder = _pages(
        spark,
        tmp_path,
        [(1, "a", day, 200, _card("Škyra", "GT", "£30,000") + _card("Bolt", "gt")), (2, "b", day, 200, _card("Dart", "Van", "POA"))],
    )
    for _ in range(2):
        got = {r.company_key: (r.model_count, r.avg_price_gbp, r.min_price_gbp) for r in pages_to_gold(spark, folder).collect()}
        assert got == {"skyra": (2, 20000, 10000), "bolt": (2, 20000, 10000)}
    assert spark.newSession().table("pages_gold.vw_ev_analytics").count() == 5

"""Surrogate keys, input gates and the staging CSV round trip."""

import os
import tempfile

import pytest
from chargegrid.plans.pages import scrape_pages_to_staging
from chargegrid.schemas import LISTING_COLUMNS
from chargegrid.sources.staging import read_staging_csv, write_staging_csv


def test_staging_csv_round_trip(spark, sf001):
    cards = scrape_pages_to_staging(spark, sf001)
    folder = os.path.join(tempfile.mkdtemp(prefix="staging-"), "run")
    write_staging_csv(cards, folder)
    back = read_staging_csv(spark, folder, with_lineage=False)
    assert back.columns == LISTING_COLUMNS

    def norm(rows):
        return sorted(tuple("" if v is None else v for v in r) for r in rows)

    assert norm(back.collect()) == norm(cards.select(*LISTING_COLUMNS).collect())


def test_staging_csv_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="staging-order-")
    reordered = list(reversed(LISTING_COLUMNS))
    # A made-up staged file whose header lists the columns in reverse order.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(reordered) + "\n")
        fh.write(",".join(f"v_{c}" for c in reordered) + "\n")
    # Another in the usual order, with a column of its own in front.
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("extra," + ",".join(LISTING_COLUMNS) + "\n")
        fh.write("x," + ",".join(f"v_{c}" for c in LISTING_COLUMNS) + "\n")
    rows = read_staging_csv(spark, folder).collect()
    assert sorted((r.source_file, r.line_no) for r in rows) == [("a.csv", 1), ("b.csv", 1)]
    assert all(r[c] == f"v_{c}" for r in rows for c in LISTING_COLUMNS)


def test_html_files_as_pages(spark):
    from chargegrid.operators.extract import listing_cards
    from chargegrid.sources.tables import read_html_files

    folder = tempfile.mkdtemp(prefix="pages-")
    # Two made-up stored pages with one card each.
    for i, maker in enumerate(["Acme", "Bolt"]):
        with open(os.path.join(folder, f"p{i}.html"), "w", encoding="utf-8") as fh:
            fh.write(f'<div class="list-item"><a class="title"><span>{maker}</span><span class="model">M{i}</span></a></div>')
    pages = read_html_files(spark, folder)
    assert sorted(r.page_id for r in pages.collect()) == [1, 2]
    cards = listing_cards(pages).collect()
    assert sorted((r.company, r.model) for r in cards) == [("Acme", "M0"), ("Bolt", "M1")]


def test_build_jobs_replace_their_table_and_record_its_rows(spark, sf001):
    from chargegrid.plans.silver import build_silver_manufacturer

    built = build_silver_manufacturer(spark, sf001)
    assert sorted(spark.table("build_silver.silver_manufacturer").collect()) == sorted(built.collect())
    properties = spark.sql("SHOW TBLPROPERTIES build_silver.silver_manufacturer").collect()
    assert ("row_count", str(built.count())) in [tuple(r) for r in properties]


def test_a_wide_staging_file_is_read_whole(spark, tmp_path):
    extra = [f"extra_{i}" for i in range(90)]
    rows = spark.createDataFrame([tuple(map(str, range(106)))], ", ".join(f"{c} string" for c in [*extra, *LISTING_COLUMNS]))
    rows.write.option("header", True).csv(str(tmp_path / "wide"))
    (row,) = read_staging_csv(spark, str(tmp_path / "wide"), with_lineage=False).collect()
    assert list(row) == [str(90 + i) for i in range(16)]

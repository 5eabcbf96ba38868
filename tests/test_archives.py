"""Web archives: what was written comes back, however the files are split (all pages are made up)."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from chargegrid.plans import pages as jobs
from chargegrid.schemas import PAGES_SCHEMA
from chargegrid.sources.archives import read_page_archives, write_page_archives
from test_pages_and_files import _card, _pages

DAY = datetime(2026, 3, 29, 1, 30, 0, 123456)
BODIES = [None, "", "a\r\n\r\nb\n", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc", "é😀\x1f\u008b\x08", "x" * 300_000]


@pytest.mark.parametrize("split_bytes", [50, 1000, 1 << 26])
def test_round_trip_whatever_the_split(spark, tmp_path, split_bytes):
    rows = [(i, f"https://x.example/{i}?a=b:c", DAY, 200 + i, body) for i, body in enumerate(BODIES * 5)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).repartition(3)
    write_page_archives(pages, f"{tmp_path}/archive")
    got = read_page_archives(spark, f"{tmp_path}/archive", split_bytes)
    assert got.count() == len(rows)
    assert got.exceptAll(pages.withColumn("html", F.coalesce("html", F.lit("")))).isEmpty()


def test_archives_of_other_crawlers(spark, tmp_path):
    def record(kind, name, body):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <{name}>\r\nWARC-Target-URI: u\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
        return f"{head}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()

    page = "HTTP/1.1 200 OK\r\nServer: s\r\n\r\n<p>"
    (tmp_path / "deep").mkdir()
    # One member holds several records, and requests stand among the responses.
    content = gzip.compress(record("warcinfo", "i", "x: y")) + gzip.compress(record("request", "q", "GET /") + record("response", "r", page))
    (tmp_path / "deep" / "a.warc.gz").write_bytes(content + gzip.compress(record("response", "s", page)))
    (tmp_path / "notes.txt").write_text("not an archive")
    got = read_page_archives(spark, str(tmp_path)).collect()
    assert [(r.url, r.fetched_at, r.http_status, r.html) for r in got] == [("u", datetime(2026, 1, 1), 200, "<p>")] * 2
    assert len({r.page_id for r in got}) == 2


def test_an_empty_folder_has_no_pages(spark, tmp_path):
    assert read_page_archives(spark, str(tmp_path)).count() == 0


def test_archived_pages_give_the_same_listings(spark, odd):
    columns = [c for c in jobs.scrape_pages_to_staging(spark, odd).columns]
    direct, archived = jobs.scrape_pages_to_staging(spark, odd), jobs.page_archives_to_staging(spark, odd)
    assert direct.count() == archived.count() > 0
    assert archived.select(columns).exceptAll(direct).isEmpty()


def test_bronze_table_is_replaced_and_failing_cards_are_stored(spark, tmp_path, monkeypatch):
    folder = _pages(spark, tmp_path, [(4, "a", DAY, 200, _card(" Acme ", "N/A") + _card("Bolt"))])
    for _ in range(2):
        jobs.load_bronze_from_pages(spark, folder)
        stored = spark.table("build_bronze.bronze_table").collect()
        assert [(r.page_id, r.item_pos, r.company, r.model) for r in stored] == [(4, 1, "Acme", None), (4, 2, "Bolt", "One")]
    assert spark.table("build_bronze.failed_cards").count() == 0

    failed = spark.createDataFrame([(4, 2, "broken card")], "page_id long, item_pos int, error string")
    cards, _ = jobs.split_cards(spark.read.parquet(f"{folder}/listing_pages.parquet"))
    monkeypatch.setattr(jobs, "split_cards", lambda pages: (cards, failed))
    for job in (jobs.load_bronze_from_pages, jobs.scrape_pages_to_staging):
        job(spark, folder)
        assert [tuple(r) for r in spark.table("build_bronze.failed_cards").collect()] == [(4, 2, "broken card")]


def test_pages_leave_an_archive_in_batches_of_bounded_size():
    from chargegrid.sources.archives import BATCH_BYTES, page_batches

    text = "x" * (BATCH_BYTES // 4)
    pages = [(i, "u", None, 200, text) for i in range(9)]
    batches = list(page_batches(pages))
    assert [b.num_rows for b in batches] == [4, 4, 1]
    assert [i for b in batches for i in b.column("page_id").to_pylist()] == list(range(9))
    assert not list(page_batches([]))

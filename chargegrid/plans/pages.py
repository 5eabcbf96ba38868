"""Jobs over stored listing pages: extraction to staging or bronze, and page audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.conform import clean_cells, require_rows
from chargegrid.operators.extract import card_errors, extract_cards, label_column, page_card_counts
from chargegrid.operators.joins import join_dimension
from chargegrid.schemas import LISTING_COLUMNS
from chargegrid.session import scratch_path, stored
from chargegrid.sources.archives import read_page_archives, write_page_archives
from chargegrid.sources.layers import built_table
from chargegrid.sources.staging import write_staging_csv
from chargegrid.sources.tables import read_pages, spread

CARD_KEY = ["page_id", "item_pos"]


def split_cards(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listing cards of the pages, extracted once and stored, and the cards among them that failed."""
    cards = stored(extract_cards(pages, with_pairs=False), "cards")
    kept = cards.where(F.col("has_anchor") & F.col("error").isNull()).select(*CARD_KEY, *LISTING_COLUMNS)
    return kept, cards.where(F.col("error").isNotNull()).select(*CARD_KEY, "error")


def scrape_to_staging_file(pages: DataFrame, path: str) -> DataFrame:
    """Extract every card and write the staging CSV at ``path``; returns the failing cards.

    The run stops before writing when no card is found.
    """
    cards, failed = split_cards(pages)
    write_staging_csv(require_rows(cards, "stored listing pages"), path)
    return failed


def scrape_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing card of the stored pages as a staging row (page_id, item_pos, 16 columns).

    The rows are also written as the staging CSV in the shared checkpoint folder, and cards that failed
    to ``build_bronze.failed_cards``.  When no page yields a card the job fails and writes neither.
    """
    cards, failed = split_cards(read_pages(spark, data_dir))
    write_staging_csv(require_rows(cards, "stored listing pages"), scratch_path(spark, "staging"))
    built_table(failed, "bronze", "failed_cards")
    return cards


def load_bronze_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards straight to bronze, skipping the CSV hop, with the same cell cleaning.

    Replaces ``build_bronze.bronze_table``, and ``build_bronze.failed_cards`` with the cards that failed.
    When no page yields a card the job fails and both tables stay as they were.
    """
    cards, failed = split_cards(read_pages(spark, data_dir))
    cleaned = clean_cells(require_rows(cards, "stored listing pages"), LISTING_COLUMNS)
    built_table(failed, "bronze", "failed_cards")
    keyed = cleaned.select(F.monotonically_increasing_id().alias("id"), *CARD_KEY, *LISTING_COLUMNS)
    return built_table(keyed, "bronze", "bronze_table")


def staging_from_archives(spark: SparkSession, archives: str, staging: str) -> DataFrame:
    """Listing cards of the pages kept in web archives, each with its page's address and fetch time.

    Writes the staging CSV at ``staging``, and cards that failed to ``build_bronze.failed_cards``; when no
    page yields a card the job fails and writes neither.  Records are told apart by a number of their own,
    so archives may hold the same page twice.
    """
    numbered = read_page_archives(spark, archives).withColumn("record", F.monotonically_increasing_id())
    records = stored(numbered, "archived-pages")
    cards, failed = split_cards(records.select(F.col("record").alias("page_id"), "html"))
    origin = records.select("record", F.col("page_id").alias("page"), "url", "fetched_at")

    def placed(rows: DataFrame) -> DataFrame:
        known = rows.join(origin, rows["page_id"] == origin["record"]).drop("page_id", "record")
        return known.withColumnRenamed("page", "page_id")

    write_staging_csv(require_rows(cards, "archived pages"), staging)
    built_table(placed(failed).select(*CARD_KEY, "error"), "bronze", "failed_cards")
    return placed(cards).select("page_id", "item_pos", "url", "fetched_at", *LISTING_COLUMNS)


def page_archives_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages put into compressed web archives, and the listings extracted from those files alone."""
    archives = scratch_path(spark, "archives")
    write_page_archives(spread(read_pages(spark, data_dir), "page_id"), archives)
    return staging_from_archives(spark, archives, scratch_path(spark, "staging"))


def item_extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose extraction failed, with page and position; other cards still extract."""
    return card_errors(read_pages(spark, data_dir))


def spec_pairs_of(pages: DataFrame, *columns: str) -> DataFrame:
    """One row per labelled child of each kept card's specification block, with ``columns`` of the card."""
    cards = extract_cards(pages).where(F.col("has_anchor") & F.col("error").isNull())
    exploded = cards.select(*CARD_KEY, *columns, F.posexplode("specs").alias("pos", "pair"))
    return exploded.select(
        *CARD_KEY,
        *columns,
        (F.col("pos") + 1).cast("int").alias("spec_pos"),
        F.col("pair.label").alias("label"),
        F.col("pair.value").alias("value"),
        label_column(F.col("pair.label")).alias("column_name"),
    )


def extract_spec_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (label, value) pair of every kept card, mapped to its staging column or NULL."""
    return spec_pairs_of(read_pages(spark, data_dir))


def unmapped_spec_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels the label map ignores: occurrences, distinct cards and distinct pages."""
    pairs = spec_pairs_of(read_pages(spark, data_dir)).where(F.col("column_name").isNull())
    # Pre-aggregate per card so the distinct counts see one row per (label, card).
    per_card = pairs.groupBy("label", *CARD_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_page = per_card.groupBy("label", "page_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("cards"))
    return per_page.groupBy("label").agg(
        F.sum("n").alias("occurrences"), F.sum("cards").alias("cards"), F.count(F.lit(1)).alias("pages")
    )


def page_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page address: fetches, failed fetches, cards extracted, first and last fetch."""
    pages = read_pages(spark, data_dir)
    counts = page_card_counts(pages)
    meta = pages.select("page_id", "url", "fetched_at", "http_status", F.col("html").isNull().alias("no_body"))
    joined = meta.join(counts, "page_id", "left")
    return joined.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if((F.col("http_status") != 200) | F.col("no_body")).alias("failed"),
        F.coalesce(F.sum("cards"), F.lit(0)).cast("long").alias("cards"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def newest_fetches(pages: DataFrame) -> DataFrame:
    """Per address, the successful fetch with the latest time (ties to the greater page_id)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    newest = F.max(F.struct("fetched_at", "page_id")).alias("newest")
    return ok.groupBy("url").agg(newest).select("url", "newest.page_id", "newest.fetched_at")


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest successful fetch of every page address."""
    return newest_fetches(read_pages(spark, data_dir))


def newest_cards(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cards of each address's newest successful fetch, and the cards among them that failed.

    The newest fetches are picked before any page is parsed, so stale bodies are never read into Python.
    """
    newest = newest_fetches(pages)
    bodies = join_dimension(pages.select("page_id", "html"), newest.select("page_id"), "page_id", "left_semi")
    cards, failed = split_cards(bodies)
    placed = join_dimension(cards, newest, "page_id")
    return placed.select("url", "page_id", "fetched_at", "item_pos", *LISTING_COLUMNS), failed


def page_extraction_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rebuilt from only the newest successful fetch of every page address.

    The cards replace the staged listings (``build_bronze.staged_listings``) and failing cards are kept
    in ``build_bronze.failed_cards``.  When no page yields a card the job fails and writes neither.
    """
    cards, failed = newest_cards(read_pages(spark, data_dir))
    require_rows(cards, "the newest fetches")
    built_table(failed, "bronze", "failed_cards")
    return built_table(cards, "bronze", "staged_listings")


LATEST_PAGE_PER_URL_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at
FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY url
"""

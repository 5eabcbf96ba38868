"""Readers for the warehouse's input tables.

Each input is a Parquet table named after its role under a data folder:
``listing_pages`` (stored fetches of listing pages), ``listing_rows`` (staged
listing rows, the all-string CSV hop) and ``bronze_listings`` (the loaded
bronze layer).  Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_PAGES = "listing_pages"
LISTING_ROWS = "listing_rows"
BRONZE_LISTINGS = "bronze_listings"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than there are cores.

    A table stored as one small file (one row group) scans as a single task,
    and every narrow step after it (cell cleaning, parsing, key folding)
    would then use one core.  Hash-partitioning on the table's key spreads
    the rows deterministically; a large table already scans in many splits
    and is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page fetches: ``(page_id, url, fetched_at, http_status, html)``."""
    return read_table(spark, data_dir, LISTING_PAGES)


def read_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listing rows: ``source_file, line_no, scraped_at`` and sixteen strings."""
    return spread(read_table(spark, data_dir, LISTING_ROWS), "source_file", "line_no")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze layer: ``id`` and the sixteen listing strings."""
    return spread(read_table(spark, data_dir, BRONZE_LISTINGS), "id")


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored HTML files as pages: one row per file, ``page_id`` from the sorted path.

    For page archives kept as files rather than as a table.  ``wholetext``
    reads a file as one value; ids follow the file paths' order.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("url"), F.col("value").alias("html")
    )
    # Number the paths alone: the list is already held by the driver's file
    # index, so the window over it is bounded by the number of files and the
    # page bodies never meet in one task.
    ids = raw.select("url").withColumn("page_id", F.row_number().over(Window.orderBy("url")).cast("long"))
    return raw.join(F.broadcast(ids), "url").select("page_id", "url", "html")

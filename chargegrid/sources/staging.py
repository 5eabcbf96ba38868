"""The staging listing file: sixteen string columns as UTF-8 CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.conform import MissingColumnsError, conform_columns
from chargegrid.operators.joins import join_dimension
from chargegrid.schemas import LISTING_COLUMNS


def write_staging_csv(cards: DataFrame, path: str) -> None:
    """Write the sixteen columns in fixed order, replacing the previous file set.

    Values are written as they are (no trimming), quoted when needed.
    """
    out = conform_columns(cards, LISTING_COLUMNS)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_staging_csv(spark: SparkSession, path: str, with_lineage: bool = True) -> DataFrame:
    """Read staged CSV files by header name, every column as a string.

    Each file's own header binds its columns, so files that order them differently
    line up; a file without one of the sixteen columns stops the read, naming what
    is missing.  ``source_file`` and
    ``line_no`` (1-based data line within its file) are added for lineage when
    ``with_lineage`` is set.
    """
    # No file has more columns than the line with the most commas, headers included.
    widest = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0]
    cells = [f"cell_{i}" for i in range(widest or 1)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in cells))
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    lines = raw.select(
        F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("pos")
    )
    # With multiLine a file is never split, and a task reads its files one
    # after another, so a file's header is its lowest position and a row's
    # line number its distance from there.  Headers are one row per file.
    headers = lines.groupBy("path").agg(F.min("pos").alias("start"), F.min_by("cells", "pos").alias("header"))
    wanted = F.array(*[F.lit(c) for c in LISTING_COLUMNS])
    missing = headers.select(F.explode(F.array_except(wanted, "header")).alias("name")).distinct().collect()
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(sorted(r["name"] for r in missing)))
    rows = join_dimension(lines, headers, "path").where(F.col("pos") > F.col("start"))
    named = [F.get("cells", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in LISTING_COLUMNS]
    if not with_lineage:
        return rows.select(*named)
    file_name = F.element_at(F.split("path", "/"), -1).alias("source_file")
    return rows.select(file_name, (F.col("pos") - F.col("start")).alias("line_no"), *named)

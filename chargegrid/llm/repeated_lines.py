"""Removal of repeated line runs, by a suffix array over line numbers.

A document is a sequence of line hashes.  Suffixes are sorted by prefix doubling: the
rank of a suffix by its first 2n lines follows from the ranks, by n lines, of itself and
of the suffix n lines on.  Suffixes with equal ranks are an interval of the array whose
longest common prefix reaches the sorted length; one interval lists every place where
one run of lines stands.  All places but the first are later copies and go.

Sorting stops at ``min_lines`` lines: longer runs are put together from neighbouring places
whose first copies are neighbours too.  Lines that stand in one place only cannot be part of a repeated run, so they
drop out before the first round, and suffixes without an equal drop out after each.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.session import stored
from chargegrid.sources.tables import read_table

LAST_ID = 2**63 - 1
PLACE = ["id", "text_hash", "pos"]


def _shared(suffixes: DataFrame, *by: str) -> DataFrame:
    """The distinct ``by`` values that stand in more than one place."""
    return suffixes.groupBy(*by).agg(F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")


def _doubled(suffixes: DataFrame, step: int) -> DataFrame:
    """Rank suffixes by ``step`` more lines; those without an equal are left out.

    Numbers given to range-partitioned, sorted pairs rise with the pairs, so they are
    ranks.  They are written down before use: a repeated task might number differently.
    """
    ahead = Window.partitionBy("id", "text_hash").orderBy("pos").rangeBetween(step, step)
    pairs = suffixes.withColumn("next_rank", F.first("rank").over(ahead)).where(F.col("next_rank").isNotNull())
    names = _shared(pairs, "rank", "next_rank")
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = names.repartitionByRange(parts, "rank", "next_rank").sortWithinPartitions("rank", "next_rank")
    ranked = stored(ordered.withColumn("new_rank", F.monotonically_increasing_id()), "suffix-ranks")
    return pairs.join(ranked, ["rank", "next_rank"]).select(*PLACE, F.col("new_rank").alias("rank"))


def suffix_array(lines: DataFrame, length: int) -> DataFrame:
    """Suffixes that share their first ``length`` lines with another, ranked by those lines.

    ``lines`` has a row for each repeated line: its place (``id``, ``text_hash``, ``pos``) and its
    ``rank``, any number that equal lines share.  Equal ranks in the result are equal runs.
    """
    done = 1
    while done < length:
        step = min(done, length - done)
        lines, done = _doubled(lines, step), done + step
    return lines


def repeated_runs(suffixes: DataFrame, length: int) -> DataFrame:
    """Maximal runs that stood before: ``(id, text_hash, start, end)`` and the place of the first copy, ``back`` lines off.

    Each interval of equal ranks names the first place of ``length`` lines.  Where neighbouring places
    of a text go back to neighbouring first places, they are one longer run.
    """
    place = F.struct("id", "text_hash", "pos")
    first = suffixes.groupBy("rank").agg(F.min(place).alias("first"))
    later = suffixes.join(first, "rank").where(place > F.col("first"))
    source = [F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash"), (F.col("pos") - F.col("first.pos")).alias("back")]
    keys = ["id", "text_hash", "first_id", "first_hash", "back"]
    island = F.col("pos") - F.row_number().over(Window.partitionBy(*keys).orderBy("pos"))
    runs = later.select(*PLACE, *source).withColumn("island", island).groupBy(*keys, "island")
    return runs.agg(F.min("pos").alias("start"), (F.max("pos") + length).alias("end")).drop("island")


def _later_copies(suffixes: DataFrame, length: int) -> DataFrame:
    """The lines of later copies; where a run overlaps its own first copy, the first copy stays whole."""
    overlaps = (F.col("id") == F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    start = F.when(overlaps, F.greatest("start", F.col("end") - F.col("back"))).otherwise(F.col("start"))
    return repeated_runs(suffixes, length).select("id", "text_hash", F.explode(F.sequence(start, F.col("end") - 1)).alias("pos"))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = 3, long_line: int = 40
) -> DataFrame:
    """``docs`` with later copies of line runs cut from the text, and two more columns.

    A run is ``min_lines`` or more consecutive lines, or one line of ``long_line`` or more
    characters.  The first place, by id and position, keeps it whole, even where a copy overlaps it.  ``n_lines`` counts a text's
    lines and ``n_removed`` those cut; input columns of these names are replaced, all other
    columns stay.  A text that is cut whole becomes empty.

    Null texts have no lines and stay null; an empty text is one short line.  Rows without an id
    count as last.  Rows with equal id and text are one document delivered twice: both keep
    what is first there.
    """
    key = [F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text_col).alias("text_hash")]
    line = docs.select(*key, F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    lines = line.select(*PLACE, F.xxhash64("line").alias("rank"), (F.length("line") >= long_line).alias("long"))
    repeated = stored(lines.join(_shared(lines, "rank"), "rank"), "repeated-lines")

    runs = _later_copies(suffix_array(repeated.select(*PLACE, "rank").distinct(), min_lines), min_lines)
    gone = runs.unionByName(_later_copies(repeated.where("long"), 1)).distinct()

    # What stays lies between one removed line and the next; position -1 opens the text.
    opened = gone.unionByName(gone.select("id", "text_hash").distinct().withColumn("pos", F.lit(-1)))
    following = F.lead("pos", 1, 2**31 - 1).over(Window.partitionBy("id", "text_hash").orderBy("pos"))
    kept = opened.withColumn("size", following - F.col("pos") - 1)
    cuts = kept.groupBy("id", "text_hash").agg(
        (F.count(F.lit(1)) - 1).alias("removed"),
        F.sort_array(F.collect_list(F.when(F.col("size") > 0, F.struct((F.col("pos") + 2).alias("start"), "size")))).alias("ranges"),
    )

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *key, F.col(text_col).alias("own_text"))
    split = F.split("own_text", "\n")
    left = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(split, r["start"], r["size"]))), "\n")
    joined = whole.join(cuts, ["id", "text_hash"], "left").select(
        "row",
        F.when(F.col("removed").isNull(), F.col("own_text")).otherwise(left).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce("removed", F.lit(0)).cast("int").alias("n_removed"),
    )
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in others]
    return joined.select(*columns, "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that stood somewhere before."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")

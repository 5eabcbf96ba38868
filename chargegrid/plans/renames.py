"""Models that staging lists and bronze lacks: renamed and misspelt ones told from new ones.

Names are compared by the three-letter pieces that they share.  Two names can only be
similar enough if they share one of their rarest pieces, so models meet through those alone
and a common word brings no one together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.joins import join_dimension
from chargegrid.operators.keys import with_dense_id
from chargegrid.plans.history import KEY, keyed_rows
from chargegrid.session import stored
from chargegrid.sources.tables import read_bronze, read_listing_rows

SIMILAR = 0.6
# Numbers of 64 bits that sum up a name's pieces.
WORDS = 4


def name_pieces(name: str) -> Column:
    """The distinct runs of three characters of a name between single spaces."""
    text = F.concat(F.lit(" "), F.regexp_replace(name, r"(?U)\s+", " "), F.lit(" "))
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: text.substr(i, F.lit(3))))


def _ranked(models: DataFrame, ranks: DataFrame) -> DataFrame:
    """``models`` with their pieces as ``ranks``, rarest first, and as a bit map of four numbers, ``bits``."""
    pieces = join_dimension(models.select("id", "company_key", F.explode("pieces").alias("piece")), ranks, "piece")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("rank", F.lit(64)))
    word = F.pmod(F.floor(F.col("rank") / 64), F.lit(WORDS))
    bits = [F.bit_or(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"bits{i}") for i in range(WORDS)]
    return pieces.groupBy("id", "company_key").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), *bits)


def _first_pieces(names: DataFrame, least: float) -> DataFrame:
    """``names`` once for each of the rarest pieces by which a similar name can be met, at ``place`` in their order.

    Similar names share at least ``least`` of the longer one's pieces and 2 * ``least`` / (1 + ``least``) of the
    shorter one's.  So their first common piece is among the ``near`` ones of the shorter name, which are
    fewer, and among those returned here of the longer.
    """
    size = F.size("ranks")
    # A tiny allowance keeps a product like 0.6 * 5 from being rounded up to 4.
    first, nearest = (size - F.ceil(size * share - 1e-9) + 1 for share in (least, 2 * least / (1 + least)))
    placed = names.select("*", F.posexplode(F.slice("ranks", F.lit(1), first.cast("int"))).alias("before", "rank"))
    return placed.select("*", size.alias("size"), (F.col("before") + 1).alias("place"), (F.col("before") < nearest).alias("near"))


def matched_model_rows(listed: DataFrame, bronze: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Every listed model that bronze lacks, with the manufacturer's most similarly named bronze model.

    Similarity is the share of common pieces among all pieces of both names.  Without a bronze model that
    reaches ``least``, the match and its similarity are null: the model is new.  Of equally similar names,
    the last in order counts.  Rows without a manufacturer or model are left out.
    """

    def models(rows: DataFrame) -> DataFrame:
        named = keyed_rows(rows).where(F.col("company_key").isNotNull() & F.col("model_key").isNotNull())
        return named.select(*KEY).distinct()

    def described(keys: DataFrame, name: str) -> DataFrame:
        return stored(keys.select(F.xxhash64(*KEY).alias("id"), *KEY, name_pieces("model_key").alias("pieces")), name)

    known = described(models(bronze), "known-models")
    unknown = described(models(listed).join(known, KEY, "left_anti"), "unknown-models")
    in_bronze = known.select(F.explode("pieces").alias("piece"), F.lit(1).alias("n"))
    held = in_bronze.unionByName(unknown.select(F.explode("pieces").alias("piece"), F.lit(0).alias("n")))
    counts = held.groupBy("piece").agg(F.sum("n").alias("models"))
    ranks = with_dense_id(counts, "rank", ["models", "piece"]).select("piece", F.col("rank").cast("int").alias("rank"))

    # Two names never need to meet by a piece that is near in neither, so known ones stand in one of two
    # groups, and an unknown one looks into the second by its near pieces alone.
    left = _first_pieces(_ranked(unknown, ranks), least)
    groups = F.when(F.col("near"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    left = left.withColumn("group", F.explode(groups)).drop("near").alias("u")
    right = _first_pieces(_ranked(known, ranks).join(known.select("id", "model_key"), "id"), least)
    right = right.withColumnRenamed("near", "group").alias("k")
    same = [F.col(f"u.{c}") == F.col(f"k.{c}") for c in ("company_key", "rank", "group")]

    # Most pairs are told apart by whole numbers, before their pieces are compared one by one.
    both = F.col("u.size") + F.col("k.size")
    needed = both * (least / (1 + least)) - 1e-9
    left_over = F.least(F.col("u.size") - F.col("u.place"), F.col("k.size") - F.col("k.place")) + 1
    differing = sum((F.bit_count(F.col(f"u.bits{i}").bitwiseXOR(F.col(f"k.bits{i}"))) for i in range(WORDS)), F.lit(0))
    common = F.size(F.array_intersect("u.ranks", "k.ranks"))
    # The pieces stand in the condition once and last: a term used twice would be worked out for every pair first.
    met = left.join(right, reduce(and_, [*same, left_over >= needed, both - differing >= 2 * needed, common >= needed]))
    pairs = met.select("u.id", F.col("k.model_key").alias("matched_model_key"), (common / (both - common)).alias("similarity"))
    best = F.max(F.struct("similarity", "matched_model_key")).alias("best")
    found = pairs.groupBy("id").agg(best)
    return unknown.join(found, "id", "left").select(*KEY, "best.matched_model_key", "best.similarity")


def match_unknown_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which staged models are probably known ones under another name, to be checked before they are loaded."""
    return matched_model_rows(read_listing_rows(spark, data_dir), read_bronze(spark, data_dir))

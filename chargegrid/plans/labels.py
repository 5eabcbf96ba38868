"""Specification labels that no staging column is known for, matched by what stands under them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import clean_cell, fold
from chargegrid.plans.pages import spec_pairs_of
from chargegrid.session import stored
from chargegrid.sources.tables import read_pages

VEHICLE = ["company_key", "model_key"]


def proposed_columns(pairs: DataFrame, least_share: float = 0.8) -> DataFrame:
    """The staging column whose numbers a label repeats, for every label without one.

    ``pairs`` has the ``company`` and ``model`` of a card, and a ``label`` with its ``value`` and ``column_name``.
    A label renamed by the site shows the same numbers for the same vehicles as the column did on other cards.
    ``vehicles`` have numbers under both, ``agreeing`` of them an equal one.  The best column is proposed if it
    reaches ``least_share`` alone; otherwise the label stays open, with nulls.
    """
    numbers = F.regexp_replace("value", "[^0-9.]", "").alias("number")
    keys = [fold(clean_cell(c)).alias(k) for c, k in zip(["company", "model"], VEHICLE)]
    seen = stored(pairs.select(*keys, "label", "column_name", numbers).distinct(), "labelled-numbers")
    labels = seen.where("column_name IS NULL").select("label").distinct()
    usable = seen.where("number <> ''").dropna(subset=VEHICLE)
    unknown = usable.where("column_name IS NULL").select(*VEHICLE, "label", "number")
    known = usable.where("column_name IS NOT NULL").select(*VEHICLE, "column_name", "number").distinct()

    columns = known.groupBy(*VEHICLE).agg(F.collect_set("column_name").alias("columns"))
    both = unknown.select(*VEHICLE, "label").distinct().join(columns, VEHICLE).select("label", F.explode("columns").alias("column_name"))
    equal = unknown.join(known, [*VEHICLE, "number"]).select(*VEHICLE, "label", "column_name").distinct()
    names = ["label", "column_name"]
    shares = (
        both.groupBy(*names).agg(F.count(F.lit(1)).alias("vehicles"))
        .join(equal.groupBy(*names).agg(F.count(F.lit(1)).alias("agreeing")), names)
        .withColumn("share", F.col("agreeing") / F.col("vehicles"))
        .where(F.col("share") >= least_share)
    )
    per_share = shares.groupBy("label", "share").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("column_name", "vehicles", "agreeing")).alias("column"))
    best = per_share.groupBy("label").agg(F.max_by(F.struct("n", "column"), "share").alias("best")).where("best.n = 1")
    return labels.join(best, "label", "left").select("label", "best.column.*")


def propose_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A staging column for every label that extraction ignores, so that renamed labels are not lost."""
    return proposed_columns(spec_pairs_of(read_pages(spark, data_dir), "company", "model"))

"""From raw documents to training tokens, in five stages.

Each stage reads what the one before it wrote, so a lost executor or a stopped run
repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.mixing import mix_sources
from chargegrid.llm.near_duplicates import near_duplicates
from chargegrid.llm.quality import only_good, quality_model
from chargegrid.llm.repeated_lines import remove_repeated_lines
from chargegrid.llm.segmentations import MODEL, sampled_segmentations
from chargegrid.session import stored
from chargegrid.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return only_good(docs, quality_model(spark, docs, data_dir))


def first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those with nothing left are gone."""
    left = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.col("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: that of the least id, and one of them if ids repeat or are missing."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice, in the order of the mixture."""
    mixed = mix_sources(docs, max_repeats=2.0)
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One sampled segmentation of every row, so that a document which comes twice is cut in two ways."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return sampled_segmentations(docs, model, k=1, key=F.monotonically_increasing_id())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", first_lines),
    ("near-duplicates", one_of_each_group),
    ("source mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

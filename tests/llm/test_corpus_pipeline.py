import os

from pyspark.sql import functions as F

import corpus_pipeline
from chargegrid.llm.segmentations import decoded_segmentations


def test_one_row_of_each_group_stays(spark):
    # Made-up texts; "near" shares more than 80 percent of its shingles with "text".
    words = [f"w{i}" for i in range(100)]
    text, near, other, third = " ".join(words), " ".join([*words, "more"]), "one two three four five six", "a b c d e f g"
    rows = [(7, text), (3, near), (3, near), (3, text), (None, text), (None, near), (None, other), (None, other), (3, third), (9, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 3
    assert {(i, t in (text, near), t == other) for i, t in kept} == {(3, True, False), (None, False, True), (3, False, False)}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_null_empty_and_repeated_rows_apart(spark):
    # Made-up texts; the second repeats three lines of the first.
    shared = "first line here\nsecond line here\nthird line here"
    texts = [(1, shared), (2, f"own words\n{shared}"), (3, shared), (4, None), (5, ""), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.first_lines(spark, docs, "").collect()}
    assert left == {1: (shared, len(shared)), 2: ("own words", 9), 4: (None, None), 5: ("", 0), None: ("no id", 5)}


def test_a_repeated_document_is_mixed_and_cut_anew(spark):
    text = "several reasonably unusual words, unbelievably internationalised " * 20
    docs = spark.createDataFrame([(i, text, "en", "small" if i < 40 else "large", 9) for i in range(400)], SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns and len(times) == 400 and all(times[i] == 2 for i in range(40))
    cut = corpus_pipeline.tokens(spark, mixed, "").where("doc_id < 40")
    ways = cut.groupBy("doc_id").agg(F.count_distinct("ids").alias("ways")).collect()
    assert len(ways) == 40 and all(r.ways == 2 for r in ways)
    model = os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.MODEL)
    assert {r.text for r in decoded_segmentations(cut, model).collect()} == {text}


def test_the_whole_pipeline_gives_tokens(spark, sf001):
    found = corpus_pipeline.run(spark, sf001)
    assert found.columns == ["doc_id", "sample", "ids", "log_prob", "inclusion"] and not found.isEmpty()

import os

import numpy as np
import pyarrow as pa

from chargegrid.llm import quality


def test_model_learns_steps_and_an_interaction():
    rng = np.random.default_rng(4)
    values = rng.random((6000, len(quality.MEASURES)))
    labels = (((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)) | (values[:, 2] > 0.9)).astype(float)
    model = quality.fit(values[:4000], labels[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(values[4000:]) >= 0.5) == labels[4000:]).mean() > 0.93


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = quality.scored_documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.join(labels, "doc_id").where("held_out").select("quality", "score", "predicted").collect()
    truth, guess = np.array([r.quality for r in rows]), np.array([r.predicted for r in rows])
    assert len(rows) > 1000
    assert (guess[truth == 1] == 1).mean() > 0.98
    assert (guess[truth == 0] == 0).mean() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, ""), (1, None), (None, "a b"), (2, "x " * 50000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "id long, label int")
    rows = quality.score(docs, quality.train(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels.limit(0))).count() == 0


def test_measures_of_empty_text_are_zero():
    assert not quality.measures(pa.array(["", None])).any()

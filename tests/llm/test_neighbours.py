import os

import numpy as np
from pyspark.sql import functions as F

from chargegrid.llm import neighbours


def brute(rows, k):
    """Each twentieth row's nearest, by comparing it with every other row."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall_on_the_stored_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
    expected, got = brute(rows, 20), found(neighbours.nearest_embeddings(spark, folder))
    assert got.keys() == expected.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(hits) / 20 >= 0.9
    scores = {(q, i): s for q in expected for i, s in expected[q]}
    assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in got for i, s in got[q])


def test_copies_lengths_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(size=6) * rng.uniform(0.1, 5)).tolist()) for i in range(300)]
    good += [(300 + i, good[40][1]) for i in range(200)]
    bad = [(600, None), (620, [0.0] * 6), (640, [1.0, None] * 3), (660, [float("nan")] * 6), (680, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + bad + good[:3]], "vec_id long, embedding array<double>, leaf int")
    got = found(neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, recall=1.0))
    assert got == brute(good, 5)
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_of_a_leaf_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    answers = neighbours._answers

    def bounded(queries, vectors, ids, k):
        assert len(queries["query_id"]) < 100
        return answers(queries, vectors, ids, k)

    monkeypatch.setattr(neighbours, "_answers", bounded)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(neighbours.nearest_neighbours(table, F.col("vec_id") >= 0, k=5, recall=1.0, calibration_queries=20))
    expected = brute(rows, 5)
    assert len(got) == 600 and {q: got[q] for q in expected} == expected

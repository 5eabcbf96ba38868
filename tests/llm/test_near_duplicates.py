import random
import re

import numpy as np
import pyarrow as pa

from chargegrid.llm import near_duplicates as nd


def brute(rows, words, percent):
    """Components by comparing every pair of shingle sets."""
    sets = []
    for doc_id, text in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * union:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root[i]] = min(least.get(root[i], doc_id), doc_id)
    return {d: (len(sets[i]), least[root[i]]) for i, (d, _) in enumerate(rows)}


def corpus():
    """Made-up texts: near copies of a few bases at many distances, copies, and odd rows."""
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)]
    rows = []
    for base in range(6):
        words = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(0, 14)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += ["", None, "  \n\t", "one", "ONE", "one two", "one two", rows[0].upper(), rows[0].replace(" ", "\n")]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_match_comparing_every_pair(spark, monkeypatch):
    rows = corpus()
    expected = brute(rows, 3, 85)
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, id string, task int")
    for limit in (1024, 7):
        monkeypatch.setattr(nd, "SLICE", limit)
        got = nd.near_duplicates(docs, words=3, percent=85).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (None, "x y z"), (4, None), (4, None)], docs.schema)
    got = sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in nd.near_duplicates(docs).collect())
    assert got == [(-1, -1, True), (-1, 3, False), (3, 3, True), (4, 4, True), (4, 4, True)]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 2**64, 600, dtype=np.uint64)) for _ in range(2))
    union = np.union1d(a, b)
    assert (nd.registers(union) == np.maximum(nd.registers(a), nd.registers(b))).all()
    both = np.union1d(a[:500], b[:60])
    more, less = (nd.registers(a) > nd.registers(both)).sum(), (nd.registers(a) < nd.registers(both)).sum()
    true = 500 / (600 + 60)
    for overlap, expected in ((true - 0.12, True), (true + 0.12, False)):
        assert nd.likely(len(a), len(both), more, less, nd.REGISTERS - more - less, overlap) == expected


def test_short_texts_are_one_shingle():
    sizes = [len(s) for s in nd.shingle_sets(pa.array(["a b", "a b c", "a b c d", "", None]), 3)]
    assert sizes == [1, 1, 2, 0, 0]

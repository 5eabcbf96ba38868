import random
import re

import pytest

from chargegrid.llm import repeated_passages as rp


def brute(rows, window):
    """Words left in each text, by looking every window up in a dictionary of first ids."""
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, d), d)
    out = {}
    for d, words in split:
        gone = {
            j
            for i in range(len(words) - window + 1)
            if first[tuple(words[i : i + window])] < d
            for j in range(i, i + window)
        }
        out[d] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


@pytest.mark.parametrize("window", [5, 13, 30])
def test_removed_words_match_a_dictionary_of_windows(spark, monkeypatch, window):
    monkeypatch.setattr(rp, "GROUP_BYTES", 3000)
    monkeypatch.setattr(rp, "RANGE_BYTES", 9000)
    rng = random.Random(window)
    # Made-up texts: random words with shared passages, copies, odd spacing and odd rows.
    passages = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.randrange(4, 60))) for _ in range(8)]
    rows = []
    for doc_id in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            parts.append(rng.choice(passages) if rng.random() < 0.4 else " ".join(str(rng.randrange(500)) for _ in range(20)))
        rows.append((doc_id, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(60, None), (61, ""), (62, " \n"), (63, rows[3][1]), (64, "é ü " * 40), (65, "é ü " * 45)]
    docs = spark.createDataFrame([(d, t, 0, "k") for d, t in rows], "doc_id long, text string, grp int, kept string")
    got = rp.remove_repeated_passages(docs, window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == brute(rows, window)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)


def test_empty_table_and_missing_ids(spark):
    text = " ".join(str(i) for i in range(20))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rp.remove_repeated_passages(empty).count() == 0
    docs = spark.createDataFrame([(None, text), (7, text), (7, text)], empty.schema)
    got = sorted((r.doc_id or 99, r.n_removed) for r in rp.remove_repeated_passages(docs).collect())
    assert got == [(7, 0), (7, 0), (99, 20)]


def test_levels_double():
    assert rp.levels(13) == [7, 13]
    assert rp.levels(50) == [7, 13, 25, 50]
    assert rp.levels(5) == [5]

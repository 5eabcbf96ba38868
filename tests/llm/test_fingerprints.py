import hashlib
import random

import numpy as np

from chargegrid.llm import fingerprints as fp


def printed(text):
    exact, like = fp.fingerprints([text])
    return fp.printed(exact[0], like[0])


def test_order_does_not_matter_and_repeats_count():
    assert printed("one two three four\nfive\nsix") == printed("six\none two three four\nfive")
    assert printed("a\na") != printed("a")
    assert len({printed(t) for t in ["", "\n", "\n\n", "a", "a\n", "a b", "ab"]}) == 7


def test_inserting_and_deleting_paragraphs_equals_hashing_the_result():
    before = printed("first line here\nsecond\nthird one is here")
    after = fp.changed(before, inserted="new paragraph with words\nsecond", deleted="third one is here")
    assert after == printed("second\nfirst line here\nnew paragraph with words\nsecond")
    assert fp.changed(after, deleted="second\nfirst line here\nnew paragraph with words\nsecond") == printed("")


def test_likeness_follows_the_shared_part():
    rng = random.Random(3)
    lines = [" ".join(str(rng.randrange(10**6)) for _ in range(12)) for _ in range(60)]
    texts = ["\n".join(lines[:40]), "\n".join(lines[20:]), "\n".join(lines[40:]), "\n".join(lines[:40])]
    exact, like = fp.fingerprints(texts)
    near = fp.likeness(exact[[0, 0, 0]], like[[0, 0, 0]], exact[1:], like[1:])
    assert abs(near[0] - 0.5) < 0.2 and near[1] < 0.25 and near[2] == 1


def test_edits_match_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_BYTES", 2000)
    rng = random.Random(8)
    rows = [(i * 3, " ".join(rng.choice(["é", "ab", "x\ny", "😀"]) for _ in range(rng.randrange(0, 80)))) for i in range(150)]
    rows[10] = (30, None)
    docs = spark.createDataFrame([(d, t, True, 5) for d, t in rows], "doc_id long, text string, guest boolean, id long")
    got = {r.doc_id: r for r in fp.compare_with_edits(docs.repartition(5)).collect()}
    assert len(got) == len(rows)
    order = sorted(((d, t or "") for d, t in rows), reverse=True)
    for (d, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[d].n_chars == len(text)
        assert got[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[d].fingerprint == printed(text) and got[d].edited_fingerprint == printed(edited)
        assert 0 <= got[d].near_edited <= 1 and 0 <= got[d].near_next <= 1


def test_small_and_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fp.compare_with_edits(empty).count() == 0
    (row,) = fp.compare_with_edits(spark.createDataFrame([(1, "abcd")], empty.schema)).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
    rows = fp.compare_with_edits(spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], empty.schema)).collect()
    assert sorted((r.doc_id or 0, r.near_next) for r in rows) == [(0, 0.0), (1, 0.0), (1, 1.0)]
    assert np.isfinite([r.near_edited for r in rows]).all()

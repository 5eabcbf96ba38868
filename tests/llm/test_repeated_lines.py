import random

import pytest

from chargegrid.llm.repeated_lines import remove_repeated_lines


def brute(rows, min_lines, long_line):
    """Texts after removing every run that a dictionary knows from an earlier place."""
    first, split = {}, [(d, t.split("\n")) for d, t in rows]
    for d, lines in sorted(split):
        for i in range(len(lines)):
            for n in (1, min_lines):
                if i + n <= len(lines):
                    first.setdefault((n, *lines[i : i + n]), (d, i))
    out = {}
    for d, lines in split:
        gone = set()
        for i in range(len(lines)):
            if len(lines[i]) >= long_line and first[(1, lines[i])] != (d, i):
                gone.add(i)
        # Follow every run of lines from place to place for as long as its first copy goes on as well.
        i = 0
        while i + min_lines <= len(lines):
            source, at = first[(min_lines, *lines[i : i + min_lines])]
            if (source, at) == (d, i):
                i += 1
                continue
            n = 1
            while i + n + min_lines <= len(lines) and first[(min_lines, *lines[i + n : i + n + min_lines])] == (source, at + n):
                n += 1
            copied = set(range(at, at + n - 1 + min_lines)) if source == d else set()
            gone |= set(range(i, i + n - 1 + min_lines)) - copied
            i += n
        out[d] = (len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("min_lines", [2, 3, 6])
def test_matches_a_dictionary_of_runs(spark, min_lines):
    rng = random.Random(min_lines)
    # Made-up texts over few short lines and some long ones, so that runs of all lengths repeat.
    pool = [f"line {i}" for i in range(12)] + ["a long line " + "x" * 40 + str(i) for i in range(30)] + [""]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 25)))) for i in range(60)]
    rows += [(60, rows[5][1]), (61, "alone"), (62, "")]
    docs = spark.createDataFrame([(d, t, "kept", 9) for d, t in rows], "doc_id long, text string, id string, n_lines int")
    result = remove_repeated_lines(docs, min_lines=min_lines)
    assert result.columns == ["doc_id", "text", "id", "n_lines", "n_removed"]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in result.collect()}
    assert got == brute(rows, min_lines, 40)


def test_first_copies_stay_whole(spark):
    texts = {"a b a b a b end": "a b a b end", "p q r s p q r s p": "p q r s p", "u u u u u u u u v": "u u u v"}
    docs = spark.createDataFrame([(i, t.replace(" ", "\n")) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.replace("\n", " ") for r in remove_repeated_lines(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_odd_rows(spark):
    text = "a\nb\nc\nd"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (3, "x" * 50 + "\ny")], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.text, r.n_removed) for r in remove_repeated_lines(docs).where("text is not null").collect())
    assert got == [(1, text, 0), (1, text, 0), (3, "x" * 50 + "\ny", 0), (9, "", 4)]
    assert remove_repeated_lines(docs).count() == 5
    assert remove_repeated_lines(docs.limit(0)).count() == 0

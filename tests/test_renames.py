"""Name matching against a comparison of all pairs."""

import random
import re

import pytest

from chargegrid.plans.renames import _first_pieces, match_unknown_models, matched_model_rows


def pieces(name):
    text = f" {re.sub(r'\s+', ' ', name)} "
    return {text[i : i + 3] for i in range(len(text) - 2)}


def check(found, unknown, known):
    """The best similarity over all pairs, and a partner that reaches it."""
    assert sorted((r.company_key, r.model_key) for r in found) == sorted(unknown)
    names = {}
    for company, model in known:
        names.setdefault(company, []).append((model, pieces(model)))
    for r in found:
        own = pieces(r.model_key)
        shares = {m: len(own & p) / len(own | p) for m, p in names.get(r.company_key, [])}
        best = max(shares.values(), default=0)
        if best >= 0.6:
            assert r.similarity == pytest.approx(best) and shares[r.matched_model_key] == pytest.approx(best)
        else:
            assert r.matched_model_key is None and r.similarity is None


def test_best_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    # Made-up names: few words, so that common pieces are everywhere, with letters dropped or doubled.
    words = ["long", "range", "sport", "edition", "solace", "cairn", "e1", "e12", "x9", "😀é", "a"]

    def name():
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 5)))
        i = rng.randrange(len(text))
        return rng.choice([text, text[:i] + text[i:] * 2, text[:i] + text[i + 1 :]]).strip() or "a"

    listed, bronze = ([(rng.choice(["Acme", "ACME ", "Bolt"]), name()) for _ in range(n)] for n in (300, 250))
    extra = [("Cord", "only here"), ("Acme", None), (None, "x"), ("Acme", "LONG\t RANGE"), ("acme", "Long Range")]
    frames = [spark.createDataFrame(rows, "company string, model string") for rows in (listed + extra, bronze)]
    def fold(company, model):
        return company.strip().lower(), model.lower().replace("é", "e")

    keys = [{fold(c, m) for c, m in rows if c and m} for rows in (listed + extra, bronze)]
    check(matched_model_rows(*frames).collect(), keys[0] - keys[1], keys[1])
    assert matched_model_rows(frames[0].limit(0), frames[1]).count() == 0
    assert matched_model_rows(frames[0], frames[1].limit(0)).where("similarity IS NOT NULL").count() == 0


def test_names_of_one_length_meet_by_few_pieces(spark):
    """Of 20 pieces, similar names share 15 if they are equally long, and 12 if one is longer."""
    rows = _first_pieces(spark.createDataFrame([(list(range(20)),)], "ranks array<int>"), 0.6).collect()
    assert [(r["rank"], r["place"], r["near"]) for r in rows] == [(i, i + 1, i < 6) for i in range(9)]


def test_given_tables(spark, odd):
    rows = match_unknown_models(spark, odd).collect()
    assert len(rows) == len({(r.company_key, r.model_key) for r in rows})

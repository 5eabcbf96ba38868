"""Columns proposed for unknown specification labels (all cards are made up)."""

from collections import defaultdict

from chargegrid.functions.text import clean_py, fold_py
from chargegrid.plans.labels import propose_label_columns, proposed_columns
from chargegrid.plans.pages import spec_pairs_of

PAIRS = "company string, model string, label string, value string, column_name string"


def brute(rows):
    known, unknown = defaultdict(set), defaultdict(set)
    labels = {r.label for r in rows if r.column_name is None}
    for r in rows:
        vehicle = fold_py(clean_py(r.company)), fold_py(clean_py(r.model))
        number = "".join(c for c in r.value or "" if c in "0123456789.")
        if number and None not in vehicle:
            (unknown[r.label, vehicle] if r.column_name is None else known[r.column_name, vehicle]).add(number)
    out = {}
    for label in labels:
        shares = []
        for column in {c for c, _ in known}:
            both = [(own, known[column, v]) for (name, v), own in list(unknown.items()) if name == label and (column, v) in known]
            if both:
                agreeing = sum(bool(a & b) for a, b in both)
                shares.append((agreeing / len(both), column, len(both), agreeing))
        best = [s for s in shares if s[0] == max(shares)[0] and s[0] >= 0.8]
        out[label] = best[0][1:] if len(best) == 1 else (None, None, None)
    return out


def found(df):
    rows = df.collect()
    assert len(rows) == len({r.label for r in rows})
    return {r.label: (r.column_name, r.vehicles, r.agreeing) for r in rows}


def test_renamed_labels_find_their_column(spark):
    rows = []
    for i in range(20):
        rows += [("Acme", f"m{i}", "Range", f"{200 + i} mi", "range_raw"), ("Acme", f"m{i}", "Weight", f"{1500 + i} kg", "weight")]
        # The site now says "Reach"; two vehicles changed since.
        rows.append(("ACME ", f"M{i}", "Reach", f"{200 + i + (i < 2)} miles", None))
        rows.append(("Acme", f"m{i}", "Colour", "red", None))
        rows.append(("Acme", f"m{i}", "Doors", "5", None))
        # Two columns with the same numbers leave the label open.
        rows += [("Bolt", f"m{i}", c, f"{i}.5", c) for c in ("towing", "battery")] + [("Bolt", f"m{i}", "Either", f"{i}.5", None)]
    rows += [(None, "m1", "Orphan", "201", None), ("Acme", "m1", "Empty", None, None)]
    df = spark.createDataFrame(rows + rows[:40], PAIRS)
    got = found(proposed_columns(df))
    none = (None, None, None)
    assert got == {"Reach": ("range_raw", 20, 18), "Colour": none, "Doors": none, "Either": none, "Orphan": none, "Empty": none}
    assert got == brute(df.collect())
    assert proposed_columns(df.limit(0)).count() == 0


def test_given_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/listing_pages.parquet")
    assert found(propose_label_columns(spark, odd)) == brute(spec_pairs_of(pages, "company", "model").collect())

"""Graph and similarity jobs against brute force on small made-up rows and on the tables."""

import itertools
import re

from chargegrid.functions.text import clean_py, fold_py
from chargegrid.operators.graph import connected_components, star_edges
from chargegrid.plans.entities import (
    manufacturer_component_rows,
    name_resolution_rows,
    near_duplicate_page_rows,
    page_key_sets,
)
from chargegrid.schemas import BRONZE_SCHEMA, LISTING_ROWS_SCHEMA
from chargegrid.sources.tables import read_listing_rows, read_pages


def _union_find(items, linked):
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(items, 2):
        if linked(a, b):
            parent[find(a)] = find(b)
    groups = {}
    for x in items:
        groups.setdefault(find(x), []).append(x)
    return list(groups.values())


def test_long_chain_of_components_needs_few_rounds(spark, monkeypatch):
    from chargegrid.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, name, keep=graph.stored: rounds.append(name) or keep(df, name))
    order = [(i * 7919) % 300 for i in range(300)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    assert {r.root for r in graph.component_roots(edges).collect()} == {0}
    assert len(rounds) < 15


def test_connected_components_chain(spark):
    verts = spark.createDataFrame([(v, v) for v in "abcdefg"], "vertex string, label string")
    edges = spark.createDataFrame([("g", "f"), ("f", "e"), ("e", "d"), ("b", "c")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(verts, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "d", "e": "d", "f": "d", "g": "d"}


def test_star_edges_keep_connectivity(spark):
    members = spark.createDataFrame([("m1", "x"), ("m1", "y"), ("m1", "z"), ("m2", "z"), ("m2", "w")], "g string, v string")
    edges = star_edges(members, "g", "v")
    assert edges.count() == 3
    verts = spark.createDataFrame([(v, v) for v in "wxyz"], "vertex string, label string")
    assert {r.component for r in connected_components(verts, edges).collect()} == {"w"}


def _bronze(spark, rows):
    full = [(i, c, m) + (None,) * 14 for i, c, m in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_manufacturer_components_small(spark):
    # Made-up brands: Acme and Bolt share "GT", Bolt and Dart share "Van"; Echo shares nothing.
    rows = [(1, "Acme", "GT"), (2, "Bolt", "gt "), (3, "Bolt", "Van"), (4, "Dart", "VAN"), (5, "Echo", "Solo"), (6, "Acme", None)]
    got = {r.manufacturer_name: (r.component, r.size) for r in manufacturer_component_rows(_bronze(spark, rows)).collect()}
    assert got == {"Acme": ("Acme", 3), "Bolt": ("Acme", 3), "Dart": ("Acme", 3), "Echo": ("Echo", 1)}


def _lev1(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected_resolution(companies):
    from collections import Counter

    counts = Counter(clean_py(c) for c in companies)
    counts.pop(None, None)

    def form(s):
        return re.sub(r"\s+", " ", fold_py(s))

    out = set()
    for group in _union_find(list(counts), lambda a, b: _lev1(form(a), form(b))):
        canon = sorted(group, key=lambda s: (-counts[s], s.encode()))[0]
        out |= {(s, canon, counts[s]) for s in group}
    return out


def test_name_resolution_small(spark):
    # Made-up spellings: a chain of one-edit variants, a transposition (two edits) and blanks.
    companies = ["Skyra", "Škyra", "SKYRA", "Skyrax", "Skyrb", "ab", "ba", "Volt  Co", "volt co", " N/A ", "N/A", None, "Ab"]
    rows = [("f.csv", i, None, c) + (None,) * 15 for i, c in enumerate(companies)]
    df = spark.createDataFrame(rows, LISTING_ROWS_SCHEMA)
    got = {tuple(r) for r in name_resolution_rows(df).collect()}
    assert got == _expected_resolution(companies)


def test_name_resolution_on_tables(spark, sf001):
    rows = read_listing_rows(spark, sf001)
    got = {tuple(r) for r in name_resolution_rows(rows).collect()}
    assert got == _expected_resolution([r.company for r in rows.select("company").collect()])


def test_near_duplicates_against_all_pairs(spark, sf001):
    pages = read_pages(spark, sf001)
    sets = {}
    for r in page_key_sets(pages).collect():
        sets.setdefault(r.page_id, set()).add(r.element)
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.page_id_a, r.page_id_b): r.similarity for r in near_duplicate_page_rows(pages).collect()}
    assert {p for p, j in exact.items() if j >= 0.9} <= set(got)
    assert all(exact[p] >= 0.7 and abs(exact[p] - j) < 1e-12 for p, j in got.items())

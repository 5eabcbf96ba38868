"""Rival search against a comparison of all pairs."""

import random

import pytest

from chargegrid.plans import rivals
from chargegrid.plans.history import model_catalogue_rows
from chargegrid.sources.tables import read_listing_rows

SCHEMA = "company_key string, model_key string, class string, " + ", ".join(f"{m} int" for m in rivals.COMPARED)


def plain(rows):
    """Sorted distances of every model's five nearest rivals, over all pairs."""
    whole = [r for r in rows if r[2] is not None and all(v is not None and v > 0 for v in r[3:])]
    out = {}
    for a in whole:
        near = sorted(
            sum(abs(float(x) - float(y)) / float(max(x, y)) for x, y in zip(a[3:], b[3:])) for b in whole if b[2] == a[2] and b[0] != a[0]
        )
        if near:
            out[a[:2]] = [round(d, 9) for d in near[: rivals.RIVALS]]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: r.rival_rank):
        assert r.company_key != r.rival_company_key
        out.setdefault((r.company_key, r.model_key), []).append(round(r.distance, 9))
    return out


def test_rivals_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(rivals, "CELL_ROWS", 3)
    rng = random.Random(6)
    rows = []
    for i in range(900):
        # One manufacturer has half of a segment, mostly with equal values; some models lack a measure.
        own = rng.random() < 0.4
        values = [30_000, 250, 230, 1800, 7] if own else [rng.randrange(1, 60_000), *[rng.randrange(1, 400) for _ in range(4)]]
        if rng.random() < 0.05:
            values[rng.randrange(5)] = rng.choice([None, 0])
        rows.append(("big" if own else f"c{rng.randrange(30)}", f"m{i}", rng.choice(["A", "A", "B", None]), *values))
    rows += [("x", "m", "C", 1, 1, 1, 1, 1), ("y", "m", "D", 1, 1, 1, 1, 1), ("z", "m", "D", 2, 2, 2, 2, 2)]
    assert found(rivals.rival_rows(spark.createDataFrame(rows, SCHEMA))) == plain(rows)


@pytest.mark.parametrize("folder", ["odd"])
def test_rivals_of_the_catalogue(spark, folder, request):
    catalogue = model_catalogue_rows(read_listing_rows(spark, request.getfixturevalue(folder)))
    rows = [tuple(r) for r in catalogue.select("company_key", "model_key", "class", *rivals.COMPARED).collect()]
    expected = plain(rows)
    assert expected and found(rivals.rival_rows(catalogue)) == expected


def test_no_models_no_rivals(spark):
    assert rivals.rival_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_are_found_through_far_fewer_blocks(spark, monkeypatch):
    monkeypatch.setattr(rivals, "CELL_ROWS", 3)
    rng = random.Random(3)
    rows = [("c", f"m{i}", "A", *[rng.randrange(1, 400) for _ in range(5)]) for i in range(3200)]
    models = rivals._in_cells(spark.createDataFrame(rows, SCHEMA))
    cells = rivals._cell_borders(models)
    blocks = rivals._block_borders(cells).collect()
    assert len(blocks) == 4**3 and cells.count() > 10 * len(blocks)
    of_block = {b.block: b for b in blocks}
    for cell in cells.collect():
        block = of_block[cell.block]
        assert all(block[f"low_{m}"] <= cell[f"low_{m}"] and cell[f"high_{m}"] <= block[f"high_{m}"] for m in rivals.COMPARED)

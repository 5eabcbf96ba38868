"""Vehicle resolution on listings whose true vehicle is known."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from chargegrid.plans.linkage import same_vehicle_resolution, same_vehicle_rows
from chargegrid.schemas import LISTING_COLUMNS

SCHEMA = "source_file string, line_no long, scraped_at timestamp, " + ", ".join(f"{c} string" for c in LISTING_COLUMNS)
BRANDS = ["Lumera", "Voltaro", "Bolvik", "Xandrel", "Gavrion", "Tervolt"]
LINES = ["Solace", "Cairn", "Ember", "Drift", "Rune", "Pulse", "Aero", "Nimbus"]


def pair_quality(truth, found):
    """Precision and recall over pairs of rows."""

    def pairs(groups):
        return sum(n * (n - 1) // 2 for n in Counter(groups).values())

    both = pairs(zip(truth, found))
    return both / max(1, pairs(found)), both / max(1, pairs(truth))


def misspelt(rng, text):
    i = rng.randrange(1, len(text))
    return rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("aeiou") + text[i:], text[: i - 1] + text[i] + text[i - 1] + text[i + 1 :]])


def test_planted_misspellings_gaps_and_short_names_are_resolved(spark):
    # Made-up vehicles; a third of the listings is damaged in some way.
    rng = random.Random(12)
    rows, truth = [], {}
    for v in range(500):
        brand, model = rng.choice(BRANDS), f"{rng.choice(LINES)} {rng.choice('EVX')}{rng.randrange(60, 1200)}"
        model += rng.choice(["", "", " Sport", " Long Range"])
        specs = {
            "range_raw": f"{rng.randrange(70, 400)} mi", "efficiency": f"{rng.randrange(150, 330)} Wh/mi", "weight": f"{rng.randrange(1200, 2900)} kg",
            "zero_to_sixty": f"{rng.randrange(25, 130) / 10} sec", "battery": f"{rng.randrange(200, 1100) / 10} kWh",
            "boot_space": f"{rng.randrange(150, 900)} L", "class": rng.choice("ABCDEF"),
        }
        for _ in range(rng.randrange(1, 9)):
            cells = specs | {"company": brand, "model": model, "price_raw": f"£{rng.randrange(20_000, 60_000)}"}
            damage = rng.random()
            if damage < 0.08:
                cells["company"] = None
            elif damage < 0.16:
                cells["company"] = misspelt(rng, brand)
            elif damage < 0.24:
                cells["model"] = misspelt(rng, model)
            elif damage < 0.30:
                cells["model"] = model.split()[0]
            elif damage < 0.34:
                cells["model"] = None
            for gap in rng.sample(sorted(specs), rng.choice([0, 0, 0, 1, 2])):
                cells[gap] = None
            rows.append(("f", len(rows), datetime(2024, 1, 1), *[cells.get(c) for c in LISTING_COLUMNS]))
            truth[len(rows) - 1] = v
    rows.append(("f", len(rows), datetime(2024, 1, 1), *[None] * 16))
    found = {r.line_no: r for r in same_vehicle_rows(spark.createDataFrame([*rows, rows[0]], SCHEMA)).collect()}
    assert len(found) == len(rows) and found[len(rows) - 1].vehicle_id is None
    precision, recall = pair_quality([truth[i] for i in truth], [found[i].vehicle_id for i in truth])
    assert precision >= 0.99 and recall >= 0.97, (precision, recall)


def test_listings_with_intact_names_agree(spark, sf001):
    rows = same_vehicle_resolution(spark, sf001).collect()
    named = [r for r in rows if r.company_key and r.model_key]
    precision, recall = pair_quality([(r.company_key, r.model_key) for r in named], [r.vehicle_id for r in named])
    assert precision >= 0.98 and recall >= 0.95, (precision, recall)
    owners = defaultdict(set)
    for r in named:
        owners[r.model_key].add(r.company_key)
    lost = [r for r in rows if r.company_key is None and len(owners.get(r.model_key, ())) == 1]
    right = sum(r.vehicle_company_key in owners[r.model_key] for r in lost if r.vehicle_company_key)
    assert right >= 0.95 * len(lost) > 0, (right, len(lost))


@pytest.mark.parametrize("rows", [[], [("f", 1, None, *[None] * 16)], [("f", 1, None, "a", "b", *[None] * 14)]])
def test_small_tables(spark, rows):
    found = same_vehicle_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all((r.vehicle_id is None) == (r.model_key is None) for r in found)

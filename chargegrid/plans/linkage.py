"""Which staged rows describe the same vehicle, when names are missing, shortened or misspelt.

Rows are first reduced to distinct profiles.  Profiles that share several values become
candidate pairs, and every field of a pair agrees, nearly agrees, differs or is unknown.
How much each outcome says is learnt from the table itself, without labels: chance
agreement from pairs of arbitrary profiles, agreement of true pairs by expectation
maximisation.  Pairs that are almost certainly one vehicle are linked, and linked profiles
form a vehicle, which takes its most frequent names.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.functions.normalize import normalize_class
from chargegrid.functions.parse import parse_measure
from chargegrid.functions.text import clean_cell
from chargegrid.operators.graph import component_roots
from chargegrid.plans.history import DELIVERY, KEY, distinct_deliveries, keyed_rows
from chargegrid.schemas import MEASURES
from chargegrid.session import stored
from chargegrid.sources.tables import read_listing_rows

MEASURED = ["range_miles", "efficiency_whpm", "weight_kg", "zero_to_sixty_sec", "battery_kwh", "boot_space_liters"]
FIELDS = [*KEY, *MEASURED, "class"]
UNKNOWN, EQUAL, CLOSE, DIFFERENT = range(4)
# Profiles meet if they agree in all columns of one of these keys.
BLOCKS = [
    KEY,
    ["model_key", "weight_kg"],
    ["range_miles", "efficiency_whpm", "weight_kg"],
    ["zero_to_sixty_sec", "battery_kwh", "weight_kg"],
    ["range_miles", "battery_kwh", "boot_space_liters"],
    ["efficiency_whpm", "zero_to_sixty_sec", "boot_space_liters"],
]
NEIGHBOURS = 12
CERTAIN = 0.95


def _close_names(a: Column, b: Column) -> Column:
    """One name begins the other, or few letters differ: one, or a sixth of the longer name."""
    letters = F.greatest(F.length(a), F.length(b))
    begins = (F.least(F.length(a), F.length(b)) >= 3) & (F.startswith(a, b) | F.startswith(b, a))
    return begins | (F.levenshtein(a, b) <= F.greatest(F.lit(1), F.floor(letters / 6)))


def _outcomes(a: str, b: str) -> Column:
    """How all fields of two profiles compare, as one number with two bits a field."""

    def outcome(field: str) -> Column:
        x, y = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
        close = F.when(_close_names(x, y), CLOSE) if field in KEY else F.when(F.lit(False), CLOSE)
        return F.when(x.isNull() | y.isNull(), UNKNOWN).when(x == y, EQUAL).otherwise(F.coalesce(close, F.lit(DIFFERENT)))

    return reduce(lambda code, f: code * 4 + outcome(f), FIELDS, F.lit(0)).cast("int")


def profiles(rows: DataFrame) -> DataFrame:
    """Staged rows with the fields to compare and the number of their profile.

    A profile without a model name needs three measures to say which vehicle it is; otherwise it has no number.
    """
    kinds = {name: (source, kind) for name, source, kind in MEASURES}
    measures = [parse_measure(clean_cell(kinds[m][0]), kinds[m][1]).alias(m) for m in MEASURED]
    typed = keyed_rows(distinct_deliveries(rows)).select(*DELIVERY, *KEY, *measures, normalize_class(clean_cell("class")).alias("class"))
    known = reduce(lambda n, m: n + F.col(m).isNotNull().cast("int"), MEASURED, F.lit(0))
    told = F.col("model_key").isNotNull() | (known >= 3)
    # Field numbers keep apart profiles that hold the same values in different fields.
    named = [F.when(F.col(f).isNotNull(), F.concat(F.lit(f"{i}="), F.col(f).cast("string"))) for i, f in enumerate(FIELDS)]
    return typed.withColumn("profile", F.when(told, F.xxhash64(*named)))


def candidate_pairs(distinct: DataFrame) -> DataFrame:
    """``(a, b, outcomes)`` of profiles that share a key; in a long list of them, of near neighbours by name.

    The order puts equal and similar names side by side, so that work grows with the list, not its square.
    """
    keys = F.array(*[F.when(reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in k]), F.xxhash64(F.lit(i), *k)) for i, k in enumerate(BLOCKS)])
    placed = distinct.select(F.explode(F.array_compact(keys)).alias("key"), F.struct("profile", *FIELDS).alias("own"))
    ahead = Window.partitionBy("key").orderBy("own.model_key", "own.company_key", "own.profile").rowsBetween(1, NEIGHBOURS)
    met = placed.select("own", F.collect_list("own").over(ahead).alias("others")).select("own", F.explode("others").alias("other"))
    ends = [F.least("own.profile", "other.profile").alias("a"), F.greatest("own.profile", "other.profile").alias("b")]
    return met.select(*ends, _outcomes("own", "other").alias("outcomes")).dropDuplicates(["a", "b"])


def chance_pairs(distinct: DataFrame) -> DataFrame:
    """Outcomes of arbitrary pairs: every profile and the next one in the order of their hashes."""
    order = Window.partitionBy(F.shiftrightunsigned("profile", 52)).orderBy("profile")
    own = F.struct("profile", *FIELDS)
    pairs = distinct.select(own.alias("own"), F.lead(own).over(order).alias("other")).where("other IS NOT NULL")
    return pairs.select(_outcomes("own", "other").alias("outcomes"))


def _counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct outcomes, one column a field, and their numbers of pairs.

    Two names with four outcomes and seven other fields with three allow 34,992 different rows.
    """
    rows = pairs.groupBy("outcomes").count().toArrow()
    codes = rows["outcomes"].to_numpy()
    return codes[:, None] >> np.arange(2 * len(FIELDS) - 2, -1, -2) & 3, rows["count"].to_numpy().astype(float)


def _shares(outcomes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each field is equal, close or different where it is known; every count starts at one half."""
    counts = np.stack([np.bincount(column, weights, 4) for column in outcomes.T]) + 0.5
    counts[:, UNKNOWN] = 0
    shares = counts / counts.sum(1, keepdims=True)
    shares[:, UNKNOWN] = 1
    return shares


def learn_weights(candidates: tuple, chance: tuple, profile_count: int, rounds: int = 30) -> tuple[np.ndarray, float]:
    """What each outcome of each field adds to the log-odds that a pair is one vehicle, and where they start.

    Chance agreement is known, so only true pairs' agreement and their share of all possible pairs are
    estimated, from the candidates' own likelihoods in turn.
    """
    outcomes, counts = candidates
    by_chance = _shares(*chance)
    field = np.arange(len(FIELDS))
    possible = max(1.0, profile_count * (profile_count - 1) / 2)
    agreeing = np.full((len(FIELDS), 4), 0.05)
    agreeing[:, EQUAL], agreeing[:, UNKNOWN] = 0.9, 1
    start = np.log(profile_count / possible) if profile_count > 1 else 0.0
    for _ in range(rounds):
        weights = np.log(agreeing / by_chance)
        likely = 1 / (1 + np.exp(-(start + weights[field, outcomes].sum(1)))) * counts
        agreeing = _shares(outcomes, likely)
        start = np.log(max(likely.sum(), 0.5) / possible)
    return np.log(agreeing / by_chance), start


def same_vehicle_rows(rows: DataFrame) -> DataFrame:
    """Every staged row with the vehicle that it describes and that vehicle's most frequent names.

    Returns ``(source_file, line_no, company_key, model_key, vehicle_id, vehicle_company_key, vehicle_model_key)``.
    Repeated deliveries count once.  A row with neither a model name nor three measures has no vehicle.
    """
    listed = stored(profiles(rows), "listing-profiles")
    distinct = stored(listed.where("profile IS NOT NULL").select("profile", *FIELDS).distinct(), "profiles")
    pairs = stored(candidate_pairs(distinct), "profile-pairs")
    weights, start = learn_weights(_counted(pairs), _counted(chance_pairs(distinct)), distinct.count())

    def weight(i: int) -> Column:
        own = F.array(*[F.lit(float(w)) for w in weights[i]])
        return own[F.shiftright("outcomes", 2 * (len(FIELDS) - 1 - i)).bitwiseAND(3)]

    odds = reduce(lambda x, i: x + weight(i), range(len(FIELDS)), F.lit(float(start)))
    links = pairs.where(odds >= float(np.log(CERTAIN / (1 - CERTAIN)))).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    roots = component_roots(links).select(F.col("vertex").alias("profile"), "root")
    found = listed.join(roots, "profile", "left").select(*DELIVERY, *KEY, F.coalesce("root", "profile").alias("vehicle_id"))

    def most_frequent(name: str) -> DataFrame:
        counts = found.where(F.col(name).isNotNull() & F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", name).count()
        return counts.groupBy("vehicle_id").agg(F.max_by(name, F.struct("count", name)).alias(f"vehicle_{name}"))

    return reduce(lambda df, name: df.join(most_frequent(name), "vehicle_id", "left"), KEY, found).select(
        *DELIVERY, *KEY, "vehicle_id", *[f"vehicle_{name}" for name in KEY]
    )


def same_vehicle_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vehicle for all of its listings, so that gaps and misspellings don't split a price history."""
    return same_vehicle_rows(read_listing_rows(spark, data_dir))

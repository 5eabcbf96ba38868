"""Near-duplicate documents: SetSketch registers, bands, joint estimates, exact checks.

A document is the set of its word shingles.  A SetSketch keeps, for each of 320
hash functions, the truncated logarithm of the smallest exponential value over
the set.  Sketches of two sets merge by the greater register, and registers
agree about as often as the sets overlap.

1. Documents with equal sets are one vertex from the start, however many copies.
2. Registers are cut into bands.  Vertices that share a band are linked to the
   least one there; the connected groups hold every pair that can be similar.
3. Each group's sets meet once.  Register comparisons give the likelihood of an
   overlap at the threshold; likely pairs that are not connected yet are checked
   on the full sets.  A group of more than ``SLICE`` sets is dealt out as pairs of
   slices, so no task grows with it.
4. The links that hold make the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.words import keyed_runs, mix, window_hashes, word_hashes
from chargegrid.operators.graph import component_roots
from chargegrid.session import ship_package, stored
from chargegrid.sources.tables import read_table

REGISTERS = 320
BASE = 1.001
SLICE = 1024
# A true pair at the threshold shares no band, or is estimated this far below it, about once in 100,000.
MISSED = 1e-5
MARGIN = 0.1
LAST_ID = 2**63 - 1

_rng = np.random.default_rng(7919)
_FLIP = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def band_rows(percent: int) -> int:
    """The widest band that still finds practically every pair at ``percent`` similarity."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text shorter than a shingle is one as a whole."""
    hashes, at = word_hashes(texts, lower=True)
    windows = window_hashes(hashes, words)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= words:
            yield np.unique(windows[a : b - words + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, ((short[i : i + 1024, None] ^ _FLIP) * _TIMES).min(0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))]))[0].astype(np.int64))


def _band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    bands = len(values) // rows
    grid = values[: bands * rows].reshape(bands, rows).astype(np.uint64)
    key = np.arange(bands, dtype=np.uint64)
    for j in range(rows):
        key = mix(key * np.uint64(31) + grid[:, j] + np.uint64(1))
    return key.astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, bands = [], [], []
        for shingles in shingle_sets(batch.column("text"), words):
            sizes.append(len(shingles))
            names.append(set_id(shingles) if len(shingles) else None)
            bands.append(_band_keys(registers(shingles), rows) if len(shingles) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_id", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each chosen text; other texts under the same id are left out."""
    for batch in batches:
        found = [(i, s) for i, s in enumerate(shingle_sets(batch.column("text"), words))]
        wanted = batch.column("set_id").to_pylist()
        held = [(i, s) for i, s in found if len(s) and set_id(s) == wanted[i]]
        rows = batch.take(pa.array([i for i, _ in held], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("task"), rows.column("set_id"), pa.array([s.tobytes() for _, s in held], pa.binary())],
            ["task", "set_id", "shingles"],
        )


def likely(size_a, size_b, more, less, same, overlap: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of two sketched sets is at least ``overlap``.

    ``more``, ``less`` and ``same`` count the registers of the first sketch that
    exceed, trail and equal the second's.  The log-likelihood is concave, so its
    slope at ``overlap`` tells on which side the maximum lies.
    """
    a = size_a / (size_a + size_b)
    b = 1 - a
    shrink = (BASE - 1) / BASE

    def chance(x):
        return -np.log1p(-x * shrink) / np.log(BASE), shrink / (1 - x * shrink) / np.log(BASE)

    only_a, slope_a = chance(np.maximum(a - b * overlap, 1e-9))
    only_b, slope_b = chance(np.maximum(b - a * overlap, 1e-9))
    both = np.maximum(1 - only_a - only_b, 1e-9)
    return (
        -more * b * slope_a / only_a - less * a * slope_b / only_b + same * (b * slope_a + a * slope_b) / both
    ) >= 0


def link_sets(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets whose similarity chains reach ``percent``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], float)
    sketch = np.stack([registers(s) for s in sets])
    root = np.arange(n)
    links = []
    # Clearly similar pairs first: they connect most of a group, and connected pairs need no check.
    for overlap in (min(1.0, percent / 100 + 0.03), max(0.0, percent / 100 - MARGIN)):
        for i in range(n - 1):
            rest = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
            fits = np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])
            rest = rest[fits]
            if not len(rest):
                continue
            others = sketch[rest]
            same, more = (others == sketch[i]).sum(1), (others < sketch[i]).sum(1)
            for j in rest[likely(sizes[i], sizes[rest], more, REGISTERS - same - more, same, overlap)].tolist():
                if root[i] == root[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    links.append((names[i], names[j]))
                    root[root == root[j]] = root[i]
    return links


def _link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for _, group in keyed_runs(batches, "task"):
        sets = dict(zip(group["set_id"].to_pylist(), group["shingles"].to_pylist()))
        links = link_sets(list(sets), [np.frombuffer(s, np.uint64) for s in sets.values()], percent) if len(sets) > 1 else []
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"]
        )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id, kept)``.

    Documents are linked when ``100 * common shingles >= percent * all shingles``;
    ``component_id`` is the least id reachable over links, and ``kept`` marks the
    document with that id.  Letters A-Z count as a-z.

    Null, empty and blank texts have no shingles, are linked with nothing and are
    kept.  Rows without an id come last: they join components, and keep a NULL
    ``component_id`` when no member has an id.  Repeated rows are copies of each
    other.  Other columns are not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            partial(_sketch, words=words, rows=band_rows(percent)), "id long, n_shingles long, set_id long, bands array<long>"
        ),
        "sketches",
    )
    bands = sketches.select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub != last")
    groups = component_roots(bands.join(shared, "band").select(F.col("set_id").alias("src"), F.col("hub").alias("dst")))
    groups = groups.unionByName(groups.select(F.col("root").alias("vertex"), "root").distinct())

    firsts = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"))
    members = groups.join(firsts, groups.vertex == firsts.set_id).select("set_id", "root", F.col("first_id").alias("id"))
    slices = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    own = F.pmod("set_id", "slices").cast("int")
    dealt = members.join(slices, "root").select(
        "id", "set_id", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    )
    dealt = dealt.select("id", "set_id", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    sets = texts.join(dealt, "id").select("task", "set_id", "text").mapInArrow(
        partial(_sets, words=words), "task long, set_id long, shingles binary"
    )
    links = sets.repartition("task").sortWithinPartitions("task").mapInArrow(partial(_link, percent=percent), "src long, dst long")

    roots = component_roots(links)
    placed = firsts.join(roots, firsts.set_id == roots.vertex, "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("first_id").alias("least_id"))
    component = placed.join(least, "root").select("set_id", "least_id")
    component_id = F.coalesce("least_id", "id")
    return sketches.join(component, "set_id", "left").select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component_id, F.lit(LAST_ID)).alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)

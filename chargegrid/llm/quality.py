"""A quality classifier: a generalised additive model with pairwise interactions.

Every text is measured by simple shares (capitals, symbols, repeated words and
lines, ...).  Cyclic boosting visits the measures in turn and fits a shallow tree to
what the others leave unexplained; a measure's trees add up to one lookup table over
its bins.  Pairs of measures that explain more together get a table of their own.
A score is a sum of table entries, so scoring is an addition per bin for whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.words import mix, text_bytes, window_hashes, word_hashes
from chargegrid.session import ship_package
from chargegrid.sources.tables import read_table

BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 120, 60, 0.15
LEAST_ROWS = 8

_LETTERS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;:?",
    "shouts": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+<=>@[\\]^_`{}~/",
    "beyond_ascii": range(128, 256),
    "line_ends": b"\n",
}
_CLASS = np.zeros((len(_LETTERS), 256), bool)
for _row, _members in enumerate(_LETTERS.values()):
    _CLASS[_row, list(_members)] = True
MEASURES = [*_LETTERS, "log_words", "word_bytes", "distinct_words", "commonest_word", "word_repeats", "distinct_runs"]


def measures(texts: pa.Array) -> np.ndarray:
    """One row of :data:`MEASURES` for each text; all zero for an empty one."""
    data, starts = text_bytes(texts)
    words, at = word_hashes(texts)
    out = np.zeros((len(texts), len(MEASURES)))
    runs = window_hashes(words, 3)
    for i in range(len(texts)):
        own, n = data[starts[i] : starts[i + 1]], at[i + 1] - at[i]
        if not len(own):
            continue
        counts = np.bincount(own, minlength=256)
        out[i, : len(_LETTERS)] = _CLASS @ counts / len(own)
        if n:
            found = words[at[i] : at[i + 1]]
            times = np.unique(found, return_counts=True)[1]
            row = [np.log1p(n), len(own) / n, len(times) / n**0.8, times.max() / n, (found[1:] == found[:-1]).mean() if n > 1 else 0]
            own_runs = runs[at[i] : max(at[i], at[i + 1] - 2)]
            row.append(len(np.unique(own_runs)) / len(own_runs) if len(own_runs) else 1)
            out[i, len(_LETTERS) :] = row
    return out


@dataclass
class Model:
    """Bin edges of every measure, one table per measure and one per chosen pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    start: float = 0.0

    def score(self, values: np.ndarray) -> np.ndarray:
        """The chance of the label 1 for each row of measures."""
        total = np.full(len(values), self.start)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, values[:, j], "right")]
        for (a, b), table in self.pairs.items():
            total += table[_bins(values[:, a], self.pair_edges[a]), _bins(values[:, b], self.pair_edges[b])]
        return 1 / (1 + np.exp(-total))


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, "right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(slope, weight):
    return slope**2 / (weight + 1.0)


def _split(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, axis: int = 0):
    """The best cut of a histogram along ``axis``, as (gain, position)."""
    if slope.ndim == 2:
        slope, weight, count = (x.sum(1 - axis) for x in (slope, weight, count))
    s, w, c = np.cumsum(slope), np.cumsum(weight), np.cumsum(count)
    gain = _gain(s, w) + _gain(s[-1] - s, w[-1] - w) - _gain(s[-1], w[-1])
    gain[(c < LEAST_ROWS) | (c[-1] - c < LEAST_ROWS)] = 0
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _tree(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over a histogram of one or two measures, written out as a table."""
    cuts = [(*_split(slope, weight, count, axis), axis) for axis in range(slope.ndim)]
    gain, at, axis = max(cuts)
    if not depth or gain <= 1e-9:
        return np.full(slope.shape, slope.sum() / (weight.sum() + 1.0))
    halves = [tuple(np.split(x, [at], axis)[side] for x in (slope, weight, count)) for side in (0, 1)]
    return np.concatenate([_tree(*half, depth - 1) for half in halves], axis)


def fit(values: np.ndarray, labels: np.ndarray) -> Model:
    """Boost the tables of a model on measured texts and their 0/1 labels."""
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    start = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        none = [np.zeros(0)] * len(MEASURES)
        return Model(none, [np.zeros(1)] * len(MEASURES), none, start=start)
    columns = range(values.shape[1])
    edges = [_edges(values[:, j], BINS) for j in columns]
    coarse = [_edges(values[:, j], PAIR_BINS) for j in columns]
    model = Model(edges, [np.zeros(len(e) + 1) for e in edges], coarse, start=start)
    total = np.full(len(labels), start)

    def step(place: np.ndarray, table: np.ndarray) -> None:
        chance = 1 / (1 + np.exp(-total))
        sums = [np.bincount(place, x, table.size).reshape(table.shape) for x in (labels - chance, chance * (1 - chance), np.ones(len(labels)))]
        change = RATE * _tree(*sums)
        table += change
        total[:] += change.ravel()[place]

    single = [_bins(values[:, j], edges[j]) for j in columns]
    for _ in range(ROUNDS):
        for j in columns:
            step(single[j], model.tables[j])

    small = [_bins(values[:, j], coarse[j]) for j in columns]
    chance = 1 / (1 + np.exp(-total))
    found = []
    for a, b in combinations(columns, 2):
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        place = small[a] * shape[1] + small[b]
        slope, weight = (np.bincount(place, x, shape[0] * shape[1]) for x in (labels - chance, chance * (1 - chance)))
        found.append((float(_gain(slope, weight).sum()), (a, b), place, shape))
    chosen = sorted(found, key=lambda x: -x[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shape) for _, pair, _, shape in chosen}
    for _ in range(PAIR_ROUNDS):
        for _, pair, place, _ in chosen:
            step(place, model.pairs[pair])
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = measures(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "row"])


def train(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = 20_000) -> Model:
    """Fit a model on labelled texts.

    ``labelled`` has ``id`` and ``label`` (0 or 1).  At most ``most_rows`` of its rows, the
    first in the order of a hash of the id, are learnt from: a bound on the driver's
    work, not on what is scored.  Rows without an id or a label teach nothing.
    """
    ship_package(docs.sparkSession)
    known = labelled.select(F.col("id").cast("long").alias("id"), F.col("label").cast("int").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("id"), "label").limit(most_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("label", "text").mapInArrow(_measured, "label int, row array<double>")
    found = rows.toArrow()
    values = np.array(found["row"].to_pylist(), float).reshape(-1, len(MEASURES))
    return fit(values, found["label"].to_numpy().astype(float))


def scored_by(model: Model, text: Column) -> Column:
    """The score of a text column as a column."""

    @F.arrow_udf("double")
    def score_of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(measures(texts)), pa.float64())

    return score_of(text)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every document; higher means that label 1 is likelier.

    Null and empty texts are scored like any other, by measures that are all zero.  Rows are
    scored one by one: repeated rows get equal scores, and other columns are not read.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), scored_by(model, F.col(text_col)).alias("score"))


def only_good(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(scored_by(model, F.col(text_col)) >= least)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept for testing: by a checksum of its id, a third of all."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(True))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """A model of the labelled quality, from the documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return train(docs, labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = score(docs, quality_model(spark, docs, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

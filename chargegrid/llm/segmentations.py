"""Sampled SentencePiece segmentations, distinct within a text, and their decoding.

All ways to cut a text into the model's pieces form a lattice, and a piece's rank in
the vocabulary gives its probability.  Sampling without replacement perturbs every
segmentation's log-probability with Gumbel noise and takes the ``k`` largest.  An A-star
search does so without listing them: a region of the lattice has one perturbed maximum;
taking it leaves the regions that part from the found segmentation at each of its pieces,
whose maxima are drawn below the one just taken and wait in a priority queue.

No piece joins a space to the character before it, so the lattice falls apart into
words.  A word's lattice is summed up once per batch, and all words of all texts are
sampled together with numpy.  Noise depends on the seed and the row's key alone.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.words import mix
from chargegrid.session import ship_package
from chargegrid.sources.tables import read_table

WORDS = re.compile(r" *[^ \n]+|\n| +")
MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1_500_000
SLOTS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
SEGMENTED = "doc_id long, sample int, ids array<int>, log_prob double, inclusion double"


@dataclass
class Vocabulary:
    """The pieces of a model: their text, the weight of each, and where byte pieces start."""

    pieces: list[str]
    first_byte: int
    first_piece: int

    def __post_init__(self):
        texts = self.pieces[self.first_piece :]
        self.longest = max(map(len, texts))
        self.weights = 1.0 / (np.arange(len(texts)) + 10.0)
        self.weights /= self.weights.sum()
        self.least = float(self.weights.min())
        # Every beginning of a piece is known by name, so a search stops where no piece goes on.
        begins = {t[:n]: -1 for t in texts for n in range(1, len(t) + 1)}
        begins.update({t: i for i, t in enumerate(texts)})
        self.ends_piece = np.array([*begins.values(), -1], np.int32)
        self.names = np.array([*map(_name, begins), 0], np.uint64)
        # Names that share a slot of the table are spread over as many layers.
        slots = _slot(self.names[:-1])
        order, self.layers = np.argsort(slots, kind="stable"), []
        while len(order):
            own = slots[order]
            first = np.ones(len(order), bool)
            first[1:] = own[1:] != own[:-1]
            layer = np.full(SLOTS, -1, np.int32)
            layer[own[first]] = order[first]
            self.layers.append(layer)
            order = order[~first]

    def find(self, names: np.ndarray) -> np.ndarray:
        """The number of the known beginning with each name, or -1."""
        slot = _slot(names)
        found = self.layers[0][slot]
        wrong = np.flatnonzero((found >= 0) & (self.names[found] != names))
        found[wrong] = -1
        for layer in self.layers[1:]:
            guess = layer[slot[wrong]]
            right = self.names[guess] == names[wrong]
            found[wrong[right]] = guess[right]
        return found


def _slot(names: np.ndarray) -> np.ndarray:
    return ((names * _STEP) >> np.uint64(44)).astype(np.int64)


def _name(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c)) % 2**64
    return value


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; its mark for a space becomes a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size())]
    first_byte = pieces.index("<0x00>")
    return Vocabulary(pieces, first_byte, first_byte + 256)


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of a segmentation: exactly the text that was cut."""
    out = []
    for i in ids:
        byte = i - vocabulary.first_byte
        out.append(bytes([byte]) if byte < 256 else vocabulary.pieces[i].encode())
    return b"".join(out).decode()[1:]


class Lattice:
    """The chances of every piece at every place of a list of words, given longest first.

    ``upto[p, n]`` is the chance that the piece starting at place ``p`` has at most
    ``n + 1`` characters, over all ways to finish the word.  ``piece[p, n]`` is that piece;
    a character that no piece covers is noted as ``-1 - code point`` and spelled in bytes.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        text = "\0".join(words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(sizes + 1) - sizes - 1
        self.end = self.start + sizes
        n, width = len(codes), vocabulary.longest
        padded = np.append(codes, np.zeros(width, np.uint64))
        place, arcs = np.flatnonzero(codes), []
        name = np.zeros(len(place), np.uint64)
        for i in range(width):
            name = name * _BASE + padded[place + i]
            found = vocabulary.find(name)
            going = np.flatnonzero(found >= 0)
            place, name = place[going], name[going]
            piece = vocabulary.ends_piece[found[going]]
            whole = np.flatnonzero(piece >= 0)
            arcs.append((place[whole], piece[whole]))
            if not len(place):
                break
        width = len(arcs)
        self.piece, weight = np.full((n, width), -1, np.int32), np.zeros((n, width))
        for i, (start, piece) in enumerate(arcs):
            self.piece[start, i] = piece + vocabulary.first_piece
            weight[start, i] = vocabulary.weights[piece]
        bare = (self.piece[:, 0] < 0) & (codes > 0)
        length = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        weight[bare, 0] = vocabulary.least ** length[bare]
        self.piece[bare, 0] = np.where(length == 1, vocabulary.first_byte + codes.astype(np.int64), -1 - codes.astype(np.int64))[bare]

        total = np.zeros(n + width + 1)
        total[self.end] = 1.0
        left = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
        ahead = np.arange(1, width + 1)
        for distance, count in enumerate(left.tolist(), 1):
            place = self.end[:count] - distance
            upto = np.cumsum(weight.take(place, 0) * total.take(place[:, None] + ahead), 1)
            total[place] = upto[:, -1]
            weight[place] = upto / upto[:, -1:]
            if distance % 16 == 0 and distance >= width:
                total[place[:, None] + np.arange(width)] /= total[place][:, None]
        self.upto = weight


def _uniform(key: np.ndarray, number) -> np.ndarray:
    """Numbers between 0 and 1 that depend on a key and a count."""
    drawn = mix(key + np.asarray(number, np.uint64) * _STEP)
    return ((drawn >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


@dataclass
class Path:
    """A segmentation: for each piece its place in the lattice, its size, its word's number and its log-chance."""

    place: np.ndarray
    size: np.ndarray
    word: np.ndarray
    chance: np.ndarray

    def part(self, own: slice) -> Path:
        return Path(self.place[own], self.size[own], self.word[own], self.chance[own])

    def __add__(self, other: Path) -> Path:
        return Path(*(np.concatenate(x) for x in zip(vars(self).values(), vars(other).values())))


def _walk(lattice: Lattice, words: np.ndarray, keys: np.ndarray) -> tuple[Path, np.ndarray]:
    """One free sample of every word occurrence; the second result is where each one's pieces start."""
    active, place = np.arange(len(words)), lattice.start[words]
    end, steps, counts = lattice.end[words], [], np.zeros(len(words), np.int64)
    while len(active):
        drawn = _uniform(keys[active], len(steps))
        upto = lattice.upto.take(place, 0)
        size = np.minimum((upto < drawn[:, None]).sum(1), upto.shape[1] - 1)
        row = np.arange(len(size))
        chance = upto[row, size] - np.where(size > 0, upto[row, size - 1], 0.0)
        steps.append((active, place, size, np.log(chance)))
        counts[active] += 1
        place = place + size + 1
        going = place < end[active]
        active, place = active[going], place[going]
    at = np.concatenate([[0], np.cumsum(counts)])
    path = Path(*(np.zeros(at[-1], kind) for kind in (int, int, int, float)))
    for number, (who, where, size, chance) in enumerate(steps):
        target = at[who] + number
        path.place[target], path.size[target], path.word[target], path.chance[target] = where, size, who, chance
    return path, at


def _turn(lattice: Lattice, path: Path, step: int, taken: set[int], end: int, key: np.ndarray) -> Path:
    """Part from ``path`` at ``step`` with a piece that is not ``taken``, and finish that word freely."""
    place, places, sizes, logs = int(path.place[step]), [], [], []
    while place < end:
        upto = lattice.upto[place]
        chances = upto.copy()
        chances[1:] -= upto[:-1]
        if not places:
            upto = np.cumsum([0.0 if n in taken else c for n, c in enumerate(chances.tolist())])
        size = int(np.searchsorted(upto, _uniform(key, 7919 + len(places))[0] * upto[-1]))
        places.append(place)
        sizes.append(size)
        logs.append(np.log(chances[size]))
        place += size + 1
    return Path(np.array(places), np.array(sizes), np.full(len(places), path.word[step]), np.array(logs))


def _distinct(lattice: Lattice, samples: list[tuple[Path, np.ndarray]], ends: np.ndarray, first: int, key: int, k: int) -> list[tuple]:
    """The ``k`` segmentations of one text with the largest perturbed log-probabilities.

    ``samples`` are free samples of all its words, which are numbered from ``first``.  Gives (path, log-probability, inclusion
    chance) in falling order of the perturbed value; fewer than ``k`` if there are no more.
    """
    key = np.array([key], np.uint64)
    found, queue, path = [], [], samples[0][0]
    best, begin, taken = float(-np.log(-np.log(_uniform(key, 1)[0]))), 0, set()
    while True:
        found.append((path, float(path.chance.sum())))
        # What is left of this region: part from the path at some piece after its own turn.  Once the
        # path itself has a chance below e**-50, the places after it hold nothing that noise could lift.
        reached = float(path.chance[:begin].sum())
        before = reached + np.concatenate([[0.0], np.cumsum(path.chance[begin:][:256])])
        while before[-1] > reached - 50 and begin + len(before) - 1 < len(path.chance):
            step = begin + len(before) - 1
            before = np.concatenate([before, before[-1] + np.cumsum(path.chance[step : step + len(before)])])
        before = before[:-1][before[:-1] > reached - 50]
        rest = -np.expm1(np.minimum(path.chance[begin : begin + len(before)], 0.0))
        if len(rest) and taken:
            upto = lattice.upto[path.place[begin]]
            rest[0] -= sum(float(upto[n] - (upto[n - 1] if n else 0.0)) for n in taken)
        open_ = np.flatnonzero(rest > 1e-12)
        if len(open_):
            mass = before[open_] + np.log(rest[open_])
            noise = -np.log(-np.log(_uniform(mix(key + np.uint64(len(found))), open_ + 11)))
            value = -np.logaddexp(-best, -(mass + noise))
            for i in np.argsort(-value)[:k]:
                step = begin + int(open_[i])
                own = (taken if open_[i] == 0 else set()) | {int(path.size[step])}
                heapq.heappush(queue, (-float(value[i]), len(found), step, path, own))
        if len(found) == k or not queue:
            break
        value, _, begin, origin, taken = heapq.heappop(queue)
        best, word = -value, int(origin.word[begin]) - first
        turn = _turn(lattice, origin, begin, taken, int(ends[word]), mix(key + np.uint64(len(found) * 104729)))
        free, at = samples[len(found)]
        path = origin.part(slice(begin)) + turn + free.part(slice(at[word + 1], None))
    bound = -queue[0][0] if queue else -np.inf
    return [(p, lp, float(-np.expm1(-np.exp(min(lp - bound, 50.0))))) for p, lp in found]


def _ids(lattice: Lattice, path: Path, vocabulary: Vocabulary) -> np.ndarray:
    pieces = lattice.piece[path.place, path.size]
    if (pieces >= 0).all():
        return pieces
    spelled = [[p] if p >= 0 else [vocabulary.first_byte + b for b in chr(-1 - p).encode()] for p in pieces.tolist()]
    return np.array([i for part in spelled for i in part], np.int32)


def segment(texts: list[str], keys: list[int], vocabulary: Vocabulary, k: int) -> list[list[tuple]]:
    """Up to ``k`` distinct segmentations of each text, as (ids, log-probability, inclusion chance)."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    words, at = [], [0]
    for text in texts:
        words += map(known.__getitem__, WORDS.findall(" " + text))
        at.append(len(words))
    order = sorted(known, key=len, reverse=True)
    rank = np.empty(len(order), np.int64)
    rank[[known[w] for w in order]] = np.arange(len(order))
    lattice, words, at = Lattice(order, vocabulary), rank[words], np.array(at)
    seeds = mix(np.array(keys, np.int64).astype(np.uint64))
    number = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
    keys = np.repeat(seeds, np.diff(at)) + number.astype(np.uint64) * _BASE
    samples = [_walk(lattice, words, mix(keys + np.uint64(s))) for s in range(k)]
    out = []
    for i, seed in enumerate(seeds.tolist()):
        a, b = at[i], at[i + 1]
        free = []
        for path, starts in samples:
            free.append((path.part(slice(starts[a], starts[b])), starts[a : b + 1] - starts[a]))
        found = _distinct(lattice, free, lattice.end[words[a:b]], a, seed, k)
        out.append([(_ids(lattice, path, vocabulary), log_prob, score) for path, log_prob, score in found])
    return out


def sampled_segmentations(
    docs: DataFrame,
    model_path: str,
    k: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    key: Column | None = None,
) -> DataFrame:
    """``(doc_id, sample, ids, log_prob, inclusion)``: up to ``k`` distinct segmentations of each text.

    ``sample`` counts from 1 in the order of the perturbed log-probabilities, ``log_prob`` is the
    segmentation's own, and ``inclusion`` the chance that it is among the ``k``: dividing by it
    makes sums over samples unbiased.  ``decode`` gives the exact text back.

    Null and empty texts give the segmentation of an empty text, the single leading space.
    Rows without an id share one key.  Repeated rows get equal samples, unless a ``key`` is given
    that tells them apart.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(load_vocabulary(model_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes, start = np.cumsum([len(t) for t in texts]), 0
            while start < len(texts):
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, "right")))
                part = batch.slice(start, end - start)
                found = segment(texts[start:end], part.column("key").to_pylist(), shared.value, k)
                rows = [(i, n, *x) for i, own in zip(part.column("doc_id").to_pylist(), found) for n, x in enumerate(own, 1)]
                offsets = np.cumsum([0] + [len(r[2]) for r in rows]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int64()),
                        pa.array([r[1] for r in rows], pa.int32()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([r[2] for r in rows]).astype(np.int32))),
                        pa.array([r[3] for r in rows], pa.float64()),
                        pa.array([r[4] for r in rows], pa.float64()),
                    ],
                    ["doc_id", "sample", "ids", "log_prob", "inclusion"],
                )
                start = end

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(id_col) if key is None else key, F.lit(seed)).alias("key"), F.col(text_col).alias("text")
    )
    return rows.mapInArrow(cut, SEGMENTED)


def decoded_segmentations(segmented: DataFrame, model_path: str) -> DataFrame:
    """``segmented`` with one more column, ``text``: exactly the text that each row's ``ids`` were cut from.

    Rows without ids have no text.  An input column named ``text`` is replaced.
    """
    ship_package(segmented.sparkSession)
    shared = segmented.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda own: None if own is None else decode(shared.value, own.tolist()))

    return segmented.withColumn("text", text("ids"))


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, with the model that ``TOKENIZER_DIR`` holds."""
    return sampled_segmentations(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))

"""Removal of passages that repeat across documents, by windows of doubling length.

A window of words can only repeat if its parts do.  So short windows are looked
up first, and only those found in several documents are extended to twice the
length, until the asked length is reached or no candidate is left.

Texts stay where they are: documents are dealt into groups of a few megabytes
once, and that one shuffle serves every length.  A group asks about each of its
distinct window hashes once, packed by hash range; the answer names the windows
that repeat and the first document that has them.  A passage that stands in a
third of all documents costs one entry per group, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.words import window_hashes, word_hashes
from chargegrid.session import ship_package
from chargegrid.sources.tables import read_table

GROUP_BYTES = 4 << 20
RANGE_BYTES = 32 << 20
SHORTEST = 6
LAST_ID = 2**63 - 1

ASKED = "hash_range long, grp long, hashes binary, first_ids binary, shared binary"
ANSWERED = "grp long, hashes binary, first_ids binary"
PASSAGES = "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, kept string"


def levels(window: int) -> list[int]:
    """Window lengths from the shortest looked up to ``window``, each at most twice the one before."""
    found = [window]
    while -(-found[0] // 2) >= SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    least, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    return least


class _Words:
    """The words of a group of documents, and which windows lie inside one document."""

    def __init__(self, table: pa.Table):
        self.hashes, self.at = word_hashes(table["text"])
        ids = table["id"].to_numpy()
        counts = np.diff(self.at)
        self.ids = np.repeat(ids, counts)
        self.left = np.repeat(self.at[1:], counts) - np.arange(len(self.hashes))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of ``length`` words."""
        found = window_hashes(self.hashes, length)
        starts = np.flatnonzero(self.left[: len(found)] >= length)
        return starts, found[starts]

    def chosen(self, length: int, longer: int) -> tuple[np.ndarray, np.ndarray]:
        """For each window of ``longer`` words its part of ``length`` words with the least hash.

        Equal windows choose equal parts, so asking about the chosen parts
        alone (about a quarter of all) misses no repeated window.
        """
        found = window_hashes(self.hashes, length)
        if len(self.hashes) < longer:
            return np.zeros(0, np.int64), found[:0]
        least = _least_within(found, longer - length + 1)
        starts = np.flatnonzero(self.left[: len(least)] >= longer)
        return starts, least[starts]


def _questions(group: int, ids: np.ndarray, hashes: np.ndarray, ranges: int) -> pa.Table:
    """Each distinct hash with the first document that has it here, packed by hash range."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hashes)) - 1 if len(first) else first
    unique, first_ids, shared = hashes[first], ids[first], ids[last] != ids[first]
    # The high bits choose the range, so each range is one slice of the sorted hashes.
    share = ((unique >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(share, np.arange(ranges + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[r], cuts[r + 1]) for r in used]
    return pa.table(
        {
            "hash_range": pa.array(used, pa.int64()),
            "grp": pa.array([group] * len(parts), pa.int64()),
            "hashes": pa.array([unique[p].tobytes() for p in parts], pa.binary()),
            "first_ids": pa.array([first_ids[p].tobytes() for p in parts], pa.binary()),
            "shared": pa.array([np.packbits(shared[p]).tobytes() for p in parts], pa.binary()),
        }
    )


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _ask_first(table: pa.Table, lengths: list[int], ranges: int) -> pa.Table:
    """Questions about the shortest windows of a group."""
    words = _Words(table)
    starts, hashes = words.chosen(lengths[0], lengths[1]) if len(lengths) > 1 else words.windows(lengths[0])
    return _questions(table["grp"][0].as_py(), words.ids[starts], hashes, ranges)


def _ask_longer(table: pa.Table, answers: pa.Table, lengths: list[int], level: int, ranges: int) -> pa.Table:
    """Questions about the windows whose parts repeat."""
    if not len(table) or not len(answers):
        return _questions(0, np.zeros(0, np.int64), np.zeros(0, np.uint64), ranges)
    words, repeated = _Words(table), np.sort(_joined(answers["hashes"], np.uint64))
    starts, hashes = words.windows(lengths[level])
    if level == 1:
        lasting = _within(words.chosen(lengths[0], lengths[1])[1], repeated)
    else:
        parts = np.zeros(len(words.hashes), bool)
        at, found = words.windows(lengths[level - 1])
        parts[at] = _within(found, repeated)
        lasting = parts[starts] & parts[starts + lengths[level] - lengths[level - 1]]
    return _questions(table["grp"][0].as_py(), words.ids[starts[lasting]], hashes[lasting], ranges)


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _answer(table: pa.Table) -> pa.Table:
    """For one hash range: the hashes found in several documents, for each group that has them."""
    hashes, first_ids = _joined(table["hashes"], np.uint64), _joined(table["first_ids"], np.int64)
    counts = np.array([len(x) // 8 for x in table["hashes"].to_pylist()])
    shared = np.concatenate(
        [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(table["shared"].to_pylist(), counts)]
    ).astype(bool)
    asker = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(hashes, kind="stable")
    begins = np.ones(len(order), bool)
    begins[1:] = hashes[order][1:] != hashes[order][:-1]
    at = np.flatnonzero(begins)
    lengths = np.diff(np.append(at, len(order)))
    least = np.minimum.reduceat(first_ids[order], at)
    most = np.maximum.reduceat(first_ids[order], at)
    repeated = (least != most) | np.logical_or.reduceat(shared[order], at)
    told = np.repeat(repeated, lengths)
    rows, first = order[told], np.repeat(least, lengths)[told]
    by_asker = np.argsort(asker[rows], kind="stable")
    rows, first = rows[by_asker], first[by_asker]
    cuts = np.searchsorted(asker[rows], np.arange(len(counts) + 1))
    used = np.flatnonzero(np.diff(cuts))
    groups = table["grp"].to_pylist()
    return pa.table(
        {
            "grp": pa.array([groups[i] for i in used], pa.int64()),
            "hashes": pa.array([hashes[rows[cuts[i] : cuts[i + 1]]].tobytes() for i in used], pa.binary()),
            "first_ids": pa.array([first[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary()),
        }
    )


def _cut(table: pa.Table, answers: pa.Table, window: int) -> pa.Table:
    """Drop the words of a group that stand in windows known from an earlier document."""
    words = _Words(table) if len(table) else None
    removed = np.zeros(len(words.hashes) + 1 if words else 1, np.int32)
    if words and len(answers):
        known, first = _joined(answers["hashes"], np.uint64), _joined(answers["first_ids"], np.int64)
        order = np.argsort(known)
        known, first = known[order], first[order]
        starts, hashes = words.windows(window)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        later = starts[(known[place] == hashes) & (first[place] < words.ids[starts])]
        removed[later] += 1
        removed[later + window] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    counts, spans, kept = [], [], []
    for i, text in enumerate(table["text"]):
        mask = gone[words.at[i] : words.at[i + 1]]
        parts = (text.as_py() or "").encode().split()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]))).reshape(-1, 2)
        spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
        at = 0
        left = []
        for a, b in edges.tolist():
            left += parts[at:a]
            at = b
        kept.append(b" ".join(left + parts[at:]).decode())
        counts.append(int(mask.sum()))
    ids = table["id"].to_pylist()
    return pa.table(
        {
            "doc_id": pa.array([None if x == LAST_ID else x for x in ids], pa.int64()),
            "n_words": pa.array(np.diff(words.at) if words else [], pa.int64()),
            "n_removed": pa.array(counts, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            "kept": pa.array(kept, pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13
) -> DataFrame:
    """One row per document: ``(doc_id, n_words, n_removed, spans, kept)``.

    A word goes if any ``window`` consecutive words around it also start in a
    document with a smaller id, judged on the input.  ``spans`` are the removed
    word ranges (end excluded), ``kept`` the other words joined by one space.

    Words are separated by ASCII white space and compared unchanged.  Null and
    empty texts have no words.  Rows without an id count as later than all others;
    rows that share an id are one place and never remove each other's words.  Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, ranges = size // GROUP_BYTES + 1, size // RANGE_BYTES + 1
    dealt = texts.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("grp"), "id", "text")
    by_group, lengths = dealt.groupBy("grp"), levels(window)

    def ask_first(table: pa.Table) -> pa.Table:
        return _ask_first(table, lengths, ranges)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut(table, answers, window)

    def ask_longer(level: int):
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            return _ask_longer(table, answers, lengths, level, ranges)

        return ask

    answered = by_group.applyInArrow(ask_first, ASKED).groupBy("hash_range").applyInArrow(_answer, ANSWERED)
    for level in range(1, len(lengths)):
        asked = by_group.cogroup(answered.groupBy("grp")).applyInArrow(ask_longer(level), ASKED)
        answered = asked.groupBy("hash_range").applyInArrow(_answer, ANSWERED)
    return by_group.cogroup(answered.groupBy("grp")).applyInArrow(cut, PASSAGES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words known from earlier ones are gone."""
    passages = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return passages.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")

"""Which tokens of two tokenizers cover the same bytes, for texts of any length.

Both tokenizers cut a text into byte ranges.  Where a token of each ends, a group closes:
the tokens since the last such place stand for the same bytes.  The last two tokens of a
group are linked, and how often two ids are linked in the whole corpus tells which is the
usual partner of an id.

A long text is cut into pieces that are encoded by different tasks, for each tokenizer
where it can be cut.  A piece does not know whether its first tokens open a group or go on
with one, so it yields a fragment: an open start, closed groups, and an open end.  Joining
fragments is associative, so the pieces of a text are joined as a tree, each level in
parallel, until one fragment is left.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.vocabularies import Encoder, byte_bpe, piece_bpe
from chargegrid.session import ship_package, stored
from chargegrid.sources.tables import read_table

PIECE_CHARS = 1 << 16
JOINED_AT_ONCE = 8
ROWS_AT_ONCE = 256
RESULT = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
PIECE = "start long, text string, a_from int, a_to int, b_from int, b_to int"
FIRST = f"row long, doc_id long, piece int, pieces int, {PIECE}, {RESULT}"
FRAGMENT = f"row long, doc_id long, piece int, pieces int, head array<long>, tail array<long>, split boolean, valid boolean, {RESULT}"
NO_TOKENS = np.zeros((0, 3), np.int64)


def _fields(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


@dataclass
class Groups:
    """Closed groups in text form, their numbers of tokens, and the linked ids (``a << 32 | b``) of each.

    ``valid`` is False if a tokenizer does not give the text back.
    """

    text: list[str] = field(default_factory=list)
    n_a: int = 0
    n_b: int = 0
    links: list[np.ndarray] = field(default_factory=list)
    valid: bool = True

    def __add__(self, other: Groups) -> Groups:
        both = self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b, self.links + other.links
        return Groups(*both, self.valid and other.valid)

    def row(self) -> dict:
        links = np.concatenate([np.zeros(0, np.int64), *self.links])
        pairs, times = np.unique(links, return_counts=True)
        return {"n_a": self.n_a, "n_b": self.n_b, "n_groups": len(links), "groups": ";".join(self.text), "pairs": pairs, "times": times}


@functools.cache
def _signs(size: int) -> np.ndarray:
    """Every id in text form, followed by each of the three signs between ids."""
    return np.array([f"{i}{sign}" for i in range(size) for sign in ",|;"], object)


def write_groups(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text forms of two sides' ids, ordered by group, and the last token of each group on both sides.

    The ends of both sides rise, and the last two tokens end together.
    """
    at = np.searchsorted(b_ends, a_ends)
    last_a = np.flatnonzero(b_ends[at] == a_ends)
    last_b = at[last_a]
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    order, a, b = np.empty(len(a) + len(b), np.int64), a * 3, b * 3
    a[last_a] += 1
    b[last_b] += 2
    order[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = a
    order[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = b
    return _signs(1 << (int(order.max()) // 3).bit_length())[order], last_a, last_b


def closed(tokens: np.ndarray) -> Groups:
    """The groups of ordered tokens, the last of which end together."""
    if not len(tokens):
        return Groups()
    (a_ends, _, a), (b_ends, _, b) = (tokens[tokens[:, 1] == side].T for side in (0, 1))
    written, last_a, last_b = write_groups(a, a_ends, b, b_ends)
    return Groups(["".join(written.tolist())[:-1]], len(a), len(b), [a[last_a] << 32 | b[last_b]])


@dataclass
class Fragment:
    """Part of a text: tokens up to its first common end, closed groups, tokens after its last common end.

    Tokens are rows of (end byte, 0 or 1 for the tokenizer, id).  A fragment that knows no common end is
    not ``split`` and has all its tokens in ``head``.
    """

    head: np.ndarray = field(default_factory=lambda: NO_TOKENS)
    groups: Groups = field(default_factory=Groups)
    tail: np.ndarray = field(default_factory=lambda: NO_TOKENS)
    split: bool = False

    @classmethod
    def of(cls, tokens: np.ndarray, valid: bool = True) -> Fragment:
        tokens = tokens[np.lexsort((tokens[:, 1], tokens[:, 0]))]
        ends = tokens[1:, 0][tokens[1:, 0] == tokens[:-1, 0]]
        if not len(ends):
            return cls(tokens, Groups(valid=valid))
        first, last = np.searchsorted(tokens[:, 0], [ends[0], ends[-1]], "right")
        return cls(tokens[:first], closed(tokens[first:last]) + Groups(valid=valid), tokens[last:], True)

    def __add__(self, other: Fragment) -> Fragment:
        middle = Fragment.of(np.concatenate([self.tail if self.split else self.head, other.head]))
        head, between, rest = middle.head, middle.groups, middle.tail
        if self.split:
            # What this fragment left open starts a group, so the first common end closes it.
            head = self.head
            between, rest = (closed(middle.head) + between, rest) if middle.split else (Groups(), middle.head)
        groups = self.groups + between + other.groups
        return Fragment(head, groups, other.tail if other.split else rest, self.split or middle.split or other.split)

    def whole(self) -> Groups:
        """The groups of a complete text: nothing comes before its start."""
        return (closed(self.head) if self.split else Groups()) + self.groups


class Aligner:
    """Aligns texts under the two vocabularies of a folder."""

    def __init__(self, folder: str):
        self.models = (byte_bpe(folder), piece_bpe(folder))
        self.encoder = Encoder(*self.models)

    def groups(self, texts: list[str]) -> list[Groups]:
        """The groups of texts in which both tokenizers start and end together, all written at once."""
        (a, n_a, right_a), (b, n_b, right_b) = self.encoder.encode(texts)
        right = right_a & right_b
        if not right.all():
            found = self.groups([t if r else "" for t, r in zip(texts, right)])
            return [g if r else Groups(valid=False) for g, r in zip(found, right)]
        if not len(a):
            return [Groups() for _ in texts]
        a, b = a.astype(np.int64), b.astype(np.int64)
        written, last_a, last_b = write_groups(a, np.cumsum(self.models[0].sizes[a]), b, np.cumsum(self.models[1].sizes[b]))
        links = a[last_a] << 32 | b[last_b]
        tokens = np.cumsum([0, *(n_a + n_b)]).tolist()
        places = np.searchsorted(last_a, np.cumsum([0, *n_a])).tolist()
        signs = written.tolist()
        return [
            Groups(["".join(signs[x:y])[:-1]], own_a, own_b, [links[i:j]]) if own_a else Groups()
            for x, y, i, j, own_a, own_b in zip(tokens, tokens[1:], places, places[1:], n_a.tolist(), n_b.tolist())
        ]

    def pieces(self, text: str, size: int) -> list[tuple]:
        """Cut a text for each tokenizer at the first possible places from every ``size`` characters on.

        Each piece has its first byte, its text, and the ranges in it that belong to the tokenizers.
        """
        cuts = [[0], [0]]
        for at in range(size, len(text), size):
            for own, model in zip(cuts, self.models):
                own.append(model.cut(text, max(at, own[-1])))
        a, b = ([*own, len(text)] for own in cuts)
        out, start, before = [], 0, 0
        for i in range(len(a) - 1):
            low, high = min(a[i], b[i]), max(a[i + 1], b[i + 1])
            start, before = start + len(text[before:low].encode()), low
            out.append((start, text[low:high], a[i] - low, a[i + 1] - low, b[i] - low, b[i + 1] - low))
        return out

    def _opened(self, start: int, text: str, *ranges: tuple[int, int]) -> Fragment:
        """The tokens of a range of each tokenizer, whatever comes before and after them."""
        parts, valid = [NO_TOKENS], True
        for side, (x, y) in enumerate(ranges):
            if x < y:
                ids, _, right = Encoder(self.models[side]).encode([text[x:y]])[0]
                ends = np.cumsum(self.models[side].sizes[ids]) + start + len(text[:x].encode())
                parts.append(np.stack([ends, np.full(len(ids), side), ids.astype(np.int64)], 1))
                valid &= bool(right[0])
        return Fragment.of(np.concatenate(parts), valid)

    def fragment(self, start: int, text: str, a_from: int, a_to: int, b_from: int, b_to: int) -> Fragment:
        """The fragment of a piece.  Between its first and last word starts, all is closed."""
        low, high = max(a_from, b_from), min(a_to, b_to)
        first = low if a_from == b_from else next((i for i in range(low + 1, high) if _word_start(text, i)), high + 1)
        last = high if a_to == b_to else next((i for i in range(high - 1, first, -1) if _word_start(text, i)), -1)
        if first >= last:
            return self._opened(start, text, (a_from, a_to), (b_from, b_to))
        inner = Fragment(groups=self.groups([text[first:last]])[0], split=True)
        return self._opened(start, text, (a_from, first), (b_from, first)) + inner + self._opened(start, text, (last, a_to), (last, b_to))


def _word_start(text: str, i: int) -> bool:
    return text[i] in " \n" and not text[i - 1].isspace()


@functools.cache
def aligner_of(folder: str) -> Aligner:
    """The aligner of a folder, made once per process."""
    return Aligner(folder)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds[k]) for n, k in fields], [n for n, _ in fields])


def _fragment_row(f: Fragment) -> dict:
    return f.groups.row() | {"head": f.head.ravel(), "tail": f.tail.ravel(), "split": f.split, "valid": f.groups.valid}


def _read_fragment(r: dict) -> Fragment:
    links = np.repeat(np.array(r["pairs"], np.int64), np.array(r["times"], np.int64))
    groups = Groups([r["groups"]] if r["groups"] else [], r["n_a"], r["n_b"], [links], r["valid"])
    return Fragment(np.array(r["head"], np.int64).reshape(-1, 3), groups, np.array(r["tail"], np.int64).reshape(-1, 3), r["split"])


def _finished(f: Fragment) -> dict:
    groups = f.whole()
    return (groups if groups.valid else Groups()).row()


def _align_or_cut(folder: str, size: int):
    """Short texts are aligned at once; long ones become pieces for other tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(folder)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE).to_pylist()
                texts = [" " + r["text"] if r["text"] else "" for r in rows]
                short = [t if len(t) <= size else "" for t in texts]
                out = []
                for r, text, left, groups in zip(rows, texts, short, aligner.groups(short)):
                    own = {"row": r["row"], "doc_id": r["doc_id"]}
                    if len(left) == len(text):
                        out.append(own | {"piece": 0, "pieces": 1} | (groups if groups.valid else Groups()).row())
                    else:
                        cut = aligner.pieces(text, size)
                        out += [own | {"piece": i, "pieces": len(cut)} | dict(zip(_fields(PIECE), p)) for i, p in enumerate(cut)]
                yield _batch(out, FIRST)

    return run


def _make_fragments(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(folder)
        for batch in batches:
            for at in range(len(batch)):
                (r,) = batch.slice(at, 1).to_pylist()
                yield _batch([r | _fragment_row(aligner.fragment(*[r[c] for c in _fields(PIECE)]))], FRAGMENT)

    return run


def _join_fragments(group: pa.Table) -> pa.Table:
    rows = sorted(group.to_pylist(), key=lambda r: r["piece"])
    joined = functools.reduce(lambda x, y: x + y, map(_read_fragment, rows))
    left = -(-rows[0]["pieces"] // JOINED_AT_ONCE)
    row = rows[0] | {"piece": rows[0]["piece"] // JOINED_AT_ONCE, "pieces": left} | _fragment_row(joined)
    return pa.Table.from_batches([_batch([row | (_finished(joined) if left == 1 else {})], FRAGMENT)])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's sums: one row for each pair of ids."""
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        more, n = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
        pairs, where = np.unique(np.concatenate([pairs, more]), return_inverse=True)
        times = np.bincount(where, np.concatenate([times, n]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "links"])


def _usual_partners(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: how usual each text's links are in the whole table.

    The last tokens of a group end together, so the shorter is an ending of the longer.  Hence the two
    vocabularies alone bound the number of different pairs (324,297 for those used here), and all
    counts fit into every task.
    """
    counts = aligned.select("pairs", "times").mapInArrow(_count_pairs, "pair long, links long")
    table = counts.groupBy("pair").agg(F.sum("links").alias("links")).orderBy("pair").toArrow()
    pairs, links = (table[c].to_numpy() for c in ("pair", "links"))
    partner = pairs & 0xFFFFFFFF
    most = np.zeros(int(partner.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, partner, links)
    best = links == most[partner]
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("pairs")
            at = np.searchsorted(pairs, column.flatten().to_numpy(zero_copy_only=False))
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *column.value_lengths().to_pylist()])
            for_each = [np.concatenate([[0], np.cumsum(v)])[ends] for v in (times * best[at], times * links[at])]
            sums = [pa.array(np.diff(v).astype(np.int64)) for v in for_each]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *sums], [*kept, "n_best", "count_sum"])

    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(look_up, f"{schema}, n_best long, count_sum long")


def align_tokens(
    docs: DataFrame, tokenizers: str, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = False, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Groups and links between the byte-level (A) and the piece (B) tokens of every text.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``: numbers of tokens, groups and
    links; how many links are the most frequent one of their B id in the table, ties included; the sum of all links'
    frequencies; and a digest of the groups, written ``a1,a2|b1;a3|b2,b3``.  ``keep_groups`` adds them as ``groups``.

    The text is encoded after a space, without special tokens.  Texts that are null or empty, or that a
    tokenizer does not give back byte for byte, have no tokens: zeros and an empty digest.  Every row counts and
    gives a row, repeated ones too; ids may be null or repeat; other columns are not read.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    result = ["doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "pairs", "times"]
    result += ["groups"] if keep_groups else []

    # One pass over the texts writes the results of the short ones and the pieces of the long ones.
    first = texts.mapInArrow(_align_or_cut(tokenizers, piece_chars), FIRST)
    cut = ["row", "piece", "pieces", *_fields(PIECE)]
    done = stored(first.select(*result, *cut), "aligned-texts")
    columns = [c for c in done.columns if c not in cut]
    pieces = done.where("pieces > 1")
    most = pieces.agg(F.max("pieces")).first()[0]
    done = done.where("pieces = 1").select(*columns)
    if most:
        rows = pieces.select("doc_id", *cut).repartition("row", "piece")
        fragments = stored(rows.mapInArrow(_make_fragments(tokenizers), FRAGMENT), "text-fragments")
        while most > 1:
            fragments = fragments.groupBy("row", F.floor(F.col("piece") / JOINED_AT_ONCE)).applyInArrow(_join_fragments, FRAGMENT)
            most = -(-most // JOINED_AT_ONCE)
        done = done.unionByName(stored(fragments.select(*result), "joined-texts"))
    return _usual_partners(done)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])

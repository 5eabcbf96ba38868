"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph (line) is hashed to a wide vector, and a document's fingerprint is
the sum of its paragraphs' vectors.  So the order of paragraphs does not matter,
and a paragraph is inserted or deleted by adding or subtracting its vector, without
the rest of the text.

A vector has two parts.  Sixteen numbers modulo 2**64, drawn from the paragraph's
exact bytes, tell whether two multisets are equal.  256 numbers modulo 2**16 count
the paragraph's three-word shingles, each with a sign in one place; their cosine
estimates how much two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.words import keyed_runs, mix, window_hashes, word_hashes
from chargegrid.session import ship_package
from chargegrid.sources.tables import read_table

EXACT, LIKE, SHINGLE = 16, 256, 3
RANGE_BYTES = 8 << 20
NO_ID = -(2**63)
COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _shingle_counts(lines: list[str], owner: np.ndarray, texts: int) -> np.ndarray:
    """Signed shingle counts of each text; ``owner`` is the text that each line belongs to."""
    words, at = word_hashes(pa.array(lines, pa.large_string()))
    counts = np.diff(at)
    line = np.repeat(np.arange(len(lines)), counts)
    windows = window_hashes(words, SHINGLE)
    inside = np.repeat(at[1:], counts)[: len(windows)] - np.arange(len(windows)) >= SHINGLE
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([mix(words[at[i] : at[i + 1]].cumsum()[-1:])[0] for i in short], np.uint64)
    found = np.concatenate([windows[inside], whole])
    where = owner[np.concatenate([line[: len(windows)][inside], short]).astype(np.int64)]
    place = where * LIKE + (found % np.uint64(LIKE)).astype(np.int64)
    sign = 1.0 - 2.0 * ((found >> np.uint64(40)) & np.uint64(1))
    sums = np.bincount(place, sign, texts * LIKE) if len(place) else np.zeros(texts * LIKE)
    return sums.astype(np.int64).astype(np.uint16).reshape(texts, LIKE)


def fingerprints(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the shingle part of each text's fingerprint.  An empty text has no paragraph."""
    exact = np.zeros((len(texts), EXACT), np.uint64)
    lines, owner = [], []
    for i, text in enumerate(texts):
        own = text.split("\n") if text else []
        drawn = b"".join([hashlib.shake_128(line.encode()).digest(8 * EXACT) for line in own])
        exact[i] = np.frombuffer(drawn, np.uint64).reshape(-1, EXACT).sum(0, dtype=np.uint64)
        lines += own
        owner += [i] * len(own)
    return exact, _shingle_counts(lines, np.array(owner, np.int64), len(texts))


def printed(exact: np.ndarray, like: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(exact.astype("<u8").tobytes() + like.astype("<u2").tobytes()).decode()


def changed(fingerprint: str, inserted: str = "", deleted: str = "") -> str:
    """The fingerprint after paragraphs went in or out, from the old fingerprint alone."""
    raw = base64.b64decode(fingerprint)
    exact, like = np.frombuffer(raw[: 8 * EXACT], "<u8"), np.frombuffer(raw[8 * EXACT :], "<u2")
    more, less = fingerprints([inserted]), fingerprints([deleted])
    return printed(exact + more[0][0] - less[0][0], like + more[1][0] - less[1][0])


def likeness(exact_a, like_a, exact_b, like_b) -> np.ndarray:
    """How much each pair of documents shares, from 0 to 1; equal multisets give 1."""
    a, b = like_a.astype(np.int16).astype(float), like_b.astype(np.int16).astype(float)
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.clip((a * b).sum(1) / np.maximum(size, 1e-9), 0.0, 1.0)
    return np.where((exact_a == exact_b).all(1), 1.0, cosine)


def _compare(ids: list[int], texts: list[str]) -> pa.RecordBatch:
    """Every text but the last against its edit and against the text after it."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    exact, like = fingerprints(texts)
    edited_exact, edited_like = fingerprints(edited)
    n = len(edited)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([None if x == NO_ID else x for x in ids[:n]], pa.int64()),
            pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([printed(*x) for x in zip(exact[:n], like)], pa.string()),
            pa.array([printed(*x) for x in zip(edited_exact, edited_like)], pa.string()),
            pa.array(likeness(exact[:n], like[:n], edited_exact, edited_like)),
            pa.array(likeness(exact[:n], like[:n], exact[1:], like[1:])),
        ],
        [c.split()[0] for c in COMPARED.split(",")],
    )


def _compare_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of documents in descending id order, each followed by the first document after it."""
    for _, rows in keyed_runs(batches, "id_range"):
        guests = rows["guest"].to_numpy()
        end = int(np.flatnonzero(guests)[0]) + 1
        for start in range(0, end - 1, 512):
            part = rows.slice(start, min(513, end - start))
            yield _compare(part["id"].to_pylist(), [t or "" for t in part["text"].to_pylist()])


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text, and how near they are.

    The edit replaces the last ``floor(n_chars / 2)`` characters by the first as many
    of the next document in descending id order (after the last comes the first).
    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``.

    A null text is empty and has the all-zero fingerprint.  Rows without an id come
    last; rows that share an id are ordered by text.  An empty table gives no rows.
    Other columns are not read.

    The documents are shuffled once, by ranges of ids.  The first document of a
    range is copied to the range before it, so every text meets its successor.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // RANGE_BYTES + 1
    cuts = texts.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count) if count > 1 else []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("long")
    def range_of(ids):
        return ids.__class__(np.searchsorted(cuts, ids.to_numpy()))

    openers = texts.select("id").groupBy(range_of("id").alias("id_range")).agg(F.max("id").alias("id")).collect()
    openers.sort(key=lambda r: r.id_range)
    # The range before it in descending order is the next higher one; the highest range's opener closes the lowest.
    host = {r.id: openers[(i + 1) % len(openers)].id_range for i, r in enumerate(openers)}

    @F.pandas_udf("array<struct<id_range:long,guest:boolean>>")
    def places(ids):
        own = np.searchsorted(cuts, ids.to_numpy()).tolist()
        return ids.__class__(
            [
                [{"id_range": r, "guest": False}] + ([{"id_range": host[i], "guest": True}] if i in host else [])
                for i, r in zip(ids.tolist(), own)
            ]
        )

    dealt = texts.select("id", "text", F.explode(places("id")).alias("place")).select("place.*", "id", "text")
    ordered = dealt.repartition("id_range").sortWithinPartitions("id_range", "guest", F.desc("id"), "text")
    return ordered.mapInArrow(_compare_ranges, COMPARED)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edit and with the next document."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))

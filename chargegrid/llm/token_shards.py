"""Token ids in compressed files that answer questions without being unpacked whole.

A shard is a wavelet matrix: the first plane holds the highest bit of every id, in text
order; ids with a 0 there are moved before those with a 1, and the next plane holds their
next bit, and so on.  Counting ones up to a place (rank) leads a place down through the
planes, finding the k-th one (select) leads it up.  So one token is read, a token is counted
up to any place, and its occurrences are listed, from a few blocks of one file.

Planes are cut into blocks that are compressed one by one; the count of ones before each
block is stored beside them.  A directory lists the documents and their numbers of tokens.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.llm.vocabularies import ID, Encoder, byte_bpe
from chargegrid.session import scratch_path, ship_package, stored
from chargegrid.sources.tables import read_table

MAGIC = b"WMTK"
BLOCK_BITS = 1 << 15
SHARD_TOKENS = 1 << 21
END_ID = 0
ROWS_AT_ONCE = 512
NAME = "tokens-{:06d}-{:06d}.wm"
LISTED = "part int, shard int, n_tokens long"
READ = "part int, shard int, place int, doc_id long, start long, n_tokens long, ids_crc32 long"
FOUND = "doc_id long, position long"


def _packed(values: np.ndarray) -> bytes:
    data = zlib.compress(values.tobytes(), 1)
    return struct.pack("<Q", len(data)) + data


def pack_shard(tokens: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """One file: documents' ids and lengths, then the planes of all their tokens."""
    levels = max(1, int(tokens.max(initial=0)).bit_length())
    tokens = tokens.astype(np.min_scalar_type(2**levels - 1))
    known = np.array([d is not None for d in doc_ids], np.uint8)
    out = [
        MAGIC,
        struct.pack("<QQB", len(tokens), len(doc_ids), levels),
        _packed(known),
        _packed(np.array([d or 0 for d in doc_ids], "<i8")),
        _packed(np.array(lengths, "<u8")),
    ]
    for level in range(levels - 1, -1, -1):
        ones = (tokens & (1 << level)) != 0
        bits = np.packbits(ones)
        blocks = [zlib.compress(bits[i : i + BLOCK_BITS // 8].tobytes(), 1) for i in range(0, len(bits), BLOCK_BITS // 8)]
        counts = [np.count_nonzero(ones[i : i + BLOCK_BITS]) for i in range(0, len(ones), BLOCK_BITS)]
        out += [_packed(np.cumsum([0, *counts]).astype("<u8")), _packed(np.cumsum([0, *map(len, blocks)]).astype("<u8")), *blocks]
        tokens = np.concatenate([tokens[~ones], tokens[ones]])
    return b"".join(out)


class Shard:
    """A packed shard.  Positions count tokens from the shard's start."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        self.data, self.at = data, 4 + struct.calcsize("<QQB")
        self.size, _, levels = struct.unpack_from("<QQB", data, 4)
        known = self._next(np.uint8)
        self.doc_ids = [i if k else None for i, k in zip(self._next("<i8").tolist(), known)]
        self.lengths = self._next("<u8").astype(np.int64)
        self.planes = []
        for _ in range(levels):
            ones, offsets = self._next("<u8").astype(np.int64), self._next("<u8").astype(np.int64)
            self.planes.append((ones, offsets + self.at))
            self.at += int(offsets[-1])
        self._block = functools.lru_cache(64)(self._unpack)

    def _next(self, kind) -> np.ndarray:
        (n,) = struct.unpack_from("<Q", self.data, self.at)
        self.at += 8 + n
        return np.frombuffer(zlib.decompress(self.data[self.at - n : self.at]), kind)

    def _unpack(self, level: int, block: int) -> np.ndarray:
        offsets = self.planes[level][1]
        raw = np.frombuffer(zlib.decompress(self.data[offsets[block] : offsets[block + 1]]), np.uint8)
        return np.unpackbits(raw, count=min(BLOCK_BITS, self.size - block * BLOCK_BITS)).view(bool)

    def _rank(self, level: int, i: int) -> int:
        """Ones before place ``i`` of a plane."""
        block, rest = divmod(i, BLOCK_BITS)
        before = int(self.planes[level][0][block])
        return before + (int(np.count_nonzero(self._block(level, block)[:rest])) if rest else 0)

    def _select(self, level: int, bit: bool, k: int) -> int:
        """The place of the ``k``-th zero or one of a plane, counted from 0."""
        ones = self.planes[level][0]
        before = ones if bit else np.minimum(np.arange(len(ones)) * BLOCK_BITS, self.size) - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(level, block) == bit)[k - int(before[block])])

    def __getitem__(self, i: int) -> int:
        """The token at a position."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        token = 0
        for level in range(len(self.planes)):
            bit = bool(self._block(level, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._rank(level, i)
            i = self.size - int(self.planes[level][0][-1]) + ones if bit else i - ones
            token = token * 2 + bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences between two positions stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.size - int(self.planes[level][0][-1])
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token stands between two positions."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, k: int) -> int:
        """The position of a token's ``k``-th occurrence, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= k < last - first:
            raise IndexError(k)
        place = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = bool(token >> (len(self.planes) - 1 - level) & 1)
            place = self._select(level, bit, place - (self.size - int(self.planes[level][0][-1]) if bit else 0))
        return place

    def tokens(self) -> np.ndarray:
        """All tokens in text order."""
        values = np.zeros(self.size, np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            blocks = range(-(-self.size // BLOCK_BITS))
            ones = np.concatenate([self._unpack(level, b) for b in blocks]) if blocks else np.zeros(0, bool)
            zeros = self.size - int(self.planes[level][0][-1])
            above = np.empty_like(values)
            above[~ones], above[ones] = values[:zeros], values[zeros:] | np.uint32(1 << (len(self.planes) - 1 - level))
            values = above
        return values


def _save(folder: str, name: str, data: bytes) -> None:
    """Write a file under another name first, so that a half-written one is never read."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    store.create_dir(path)
    part = os.path.join(path, f"_{uuid.uuid4().hex}")
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, os.path.join(path, name))


def write_token_shards(docs: DataFrame, folder: str, tokenizers: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts in ascending id order into shard files; returns ``(part, shard, n_tokens)`` of each.

    Every document ends with one more token, id 0.  Null and empty texts have only that token.  Rows
    without an id come first; rows that share an id are ordered by a hash of their text.  An empty table
    writes no file.  Other columns are not read.

    Documents are range-partitioned by id, so shards of one part follow each other and parts do too.
    A shard closes with the document that fills it: a task holds one shard, whatever the part's size.
    ``folder`` must be new and on storage that all executors write to.  A repeated task writes the same
    files again.
    """
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in LISTED.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(byte_bpe(tokenizers, special=True))
        end, part, shard = np.array([END_ID], ID), 0, 0
        ids, found, size = [], [], 0

        def full() -> pa.RecordBatch:
            nonlocal ids, found, size, shard
            tokens = np.concatenate([x for own in found for x in (own, end)])
            _save(folder, NAME.format(part, shard), pack_shard(tokens, ids, [len(x) + 1 for x in found]))
            row = pa.RecordBatch.from_arrays([pa.array([x]).cast(k) for x, k in ((part, "int32"), (shard, "int32"), (len(tokens), "int64"))], names)
            ids, found, size, shard = [], [], 0, shard + 1
            return row

        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                part = rows.column("part")[0].as_py()
                tokens, counts, _ = encoder.encode(rows.column("text"))[0]
                for doc, own in zip(rows.column("id").to_pylist(), np.split(tokens, np.cumsum(counts)[:-1])):
                    ids.append(doc)
                    found.append(own)
                    size += len(own) + 1
                    if size >= SHARD_TOKENS:
                        yield full()
        if ids:
            yield full()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    ordered = texts.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    return stored(ordered.select(F.spark_partition_id().alias("part"), "id", "text").mapInArrow(write, LISTED), "token-shards")


def _shard_files(spark: SparkSession, folder: str) -> DataFrame:
    name = F.regexp_extract(F.col("path"), r"tokens-(\d+)-(\d+)\.wm$", 1).cast("int")
    shard = F.regexp_extract(F.col("path"), r"tokens-(\d+)-(\d+)\.wm$", 2).cast("int")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "tokens-*.wm").load(folder)
    return files.select(name.alias("part"), shard.alias("shard"), "content")


def read_token_documents(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files alone.

    ``start`` counts the tokens of all documents before it, and the checksum covers the ids as
    little-endian 32-bit numbers.  ``shards`` is what the writer returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(c) for c in ("part", "shard", "content"))):
                shard = Shard(content.as_py())
                tokens = memoryview(shard.tokens().astype(ID)).cast("B")
                ends = np.cumsum(shard.lengths)
                starts = ends - shard.lengths
                sums = [zlib.crc32(tokens[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * n, pa.int32()),
                        pa.array([number.as_py()] * n, pa.int32()),
                        pa.array(range(n), pa.int32()),
                        pa.array(shard.doc_ids, pa.int64()),
                        pa.array(starts),
                        pa.array(shard.lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    [c.split()[0] for c in READ.split(", ")],
                )

    ship_package(spark)
    # Running totals first within a part, then over the parts, of which there are as many as tasks.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("parts_before"))
    own = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    offsets = shards.select("part", "shard", own.alias("shards_before")).join(before, "part")
    docs = _shard_files(spark, folder).mapInArrow(read, READ).join(offsets, ["part", "shard"])
    start = F.col("start") + F.col("shards_before") + F.col("parts_before")
    return docs.select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """``(doc_id, position)`` of every occurrence of a token, each found by its number in its shard."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_py())
                at = np.array([shard.find(token, k) for k in range(shard.count(token))], np.int64)
                ends = np.cumsum(shard.lengths)
                doc = np.searchsorted(ends, at, "right")
                owners = pa.array([shard.doc_ids[d] for d in doc], pa.int64())
                yield pa.RecordBatch.from_arrays([owners, pa.array(at - (ends - shard.lengths)[doc])], ["doc_id", "position"])

    ship_package(spark)
    return _shard_files(spark, folder).mapInArrow(find, FOUND)


def documents_from_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, encoded into shard files in id order and read back from them."""
    folder = scratch_path(spark, "token-files")
    shards = write_token_shards(read_table(spark, data_dir, "documents"), folder, os.environ["TOKENIZER_DIR"])
    return read_token_documents(spark, folder, shards)

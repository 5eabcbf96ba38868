"""Web archives (WARC 1.1) as a Spark data source: fetched pages in compressed files, as crawlers keep them.

``spark.read.format("page_archive").load(folder)`` gives one row per stored response, and
``pages.write.format("page_archive").mode("append").save(folder)`` writes them.  Every record is a gzip
member of its own, so a large file is read by many tasks: a task takes the records that begin in its
stretch of bytes.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from chargegrid.session import ship_package

FORMAT = "page_archive"
PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string"
SPLIT_BYTES = 64 << 20
CHUNK = 1 << 16
# Page text that a task holds as Python strings, when reading and when writing.
BATCH_BYTES = 4 << 20
ROWS_AT_ONCE = 32
GZIP_START = b"\x1f\x8b\x08"


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def pack_record(page_id: int | None, url: str | None, fetched_at: datetime | None, status: int | None, html: str | None) -> bytes:
    """One response record as a gzip member; fields without a value are left out."""
    body = f"HTTP/1.1 {status or 0}\r\nContent-Type: text/html; charset=utf-8\r\n\r\n".encode() + (html or "").encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": fetched_at and fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def unpack_responses(data: bytes) -> Iterator[tuple]:
    """The pages of all response records in one unpacked member; other kinds of records give none."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        head_end = data.index(b"\r\n\r\n", start) + 4
        fields = _fields(data[start : head_end - 4])
        at = head_end + int(fields["content-length"])
        if fields.get("warc-type") != "response":
            continue
        head, _, body = data[head_end:at].partition(b"\r\n\r\n")
        status = re.match(rb"HTTP/\S+ (\d+)", head)
        date = fields.get("warc-date")
        # Archives of other crawlers name records, not pages: their id is a hash of that name.
        name = fields.get("warc-record-id", "").encode()
        page_id = fields.get("page-id") or int.from_bytes(hashlib.sha256(name).digest()[:8], "big") >> 1
        yield (
            int(page_id),
            fields.get("warc-target-uri"),
            date and datetime.fromisoformat(date),
            int(status[1]) or None if status else None,
            body.decode("utf-8", "replace"),
        )


def page_batches(pages: Iterable[tuple]) -> Iterator:
    """Pages as Arrow batches of about ``BATCH_BYTES`` of text."""
    import pyarrow as pa

    fetched = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", fetched), ("http_status", pa.int32()), ("html", pa.string())])

    def packed(rows: list[tuple]):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows, size = [], 0
    for page in pages:
        rows.append(page)
        size += len(page[-1])
        if size >= BATCH_BYTES:
            yield packed(rows)
            rows, size = [], 0
    if rows:
        yield packed(rows)


def _unpack_member(file: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at ``at``, and where the next one starts."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while not unpacker.eof:
        chunk = file.read(CHUNK)
        if not chunk:
            raise EOFError(f"archive ends within the record at byte {at}")
        parts.append(unpacker.decompress(chunk))
        at += len(chunk)
    return b"".join(parts), at - len(unpacker.unused_data)


def _first_member(file: io.BufferedReader, start: int, end: int) -> int:
    """Where the first record begins at or after ``start``; ``end`` if none begins before it.

    The three bytes that open a member may also stand inside one, so what follows must unpack to a record.
    """
    file.seek(start)
    data, found = file.read(end - start + len(GZIP_START) - 1), -1
    while (found := data.find(GZIP_START, found + 1)) >= 0:
        file.seek(start + found)
        try:
            if zlib.decompressobj(wbits=31).decompress(file.read(CHUNK), 5) == b"WARC/":
                return start + found
        except zlib.error:
            pass
    return end


@dataclass
class ArchivePart(InputPartition):
    """The records of ``path`` that begin from byte ``start`` up to ``end``."""

    path: str
    start: int
    end: int


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, split_bytes: int):
        self.folder, self.split_bytes = folder, split_bytes

    def partitions(self) -> list[ArchivePart]:
        from pyarrow import fs

        store, path = _file_system(self.folder)
        files = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            ArchivePart(f.path, start, min(start + self.split_bytes, f.size))
            for f in files
            if f.path.endswith(".warc.gz")
            for start in range(0, f.size, self.split_bytes)
        ] or [ArchivePart("", 0, 0)]

    def read(self, partition: ArchivePart) -> Iterator:
        return page_batches(self.pages(partition))

    def pages(self, partition: ArchivePart) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = _file_system(self.folder)
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as file:
            at = _first_member(file, partition.start, partition.end)
            while at < partition.end:
                data, at = _unpack_member(file, at)
                yield from unpack_responses(data)


class ArchiveWriter(DataSourceArrowWriter):
    """Writes one file per task, under a name that a repeated task uses again."""

    def __init__(self, folder: str):
        self.folder, self.run = folder, uuid.uuid4().hex

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        store, path = _file_system(self.folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        name = f"{path}/pages-{self.run}-{task.partitionId():05d}.warc.gz"
        draft = f"{name}.{task.taskAttemptId()}"
        with store.open_output_stream(draft, compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                        out.write(pack_record(row["page_id"], row["url"], row["fetched_at"], row["http_status"], row["html"]))
        store.move(draft, name)
        return WriterCommitMessage()


class PageArchive(DataSource):
    """Option ``split_bytes`` is the stretch of a file that one task reads."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES)))

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode('append')")
        return ArchiveWriter(self.options["path"])


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(PageArchive)


def write_page_archives(pages: DataFrame, folder: str) -> None:
    """Add ``(page_id, url, fetched_at, http_status, html)`` rows to the archives of ``folder``."""
    _register(pages.sparkSession)
    columns = ["page_id", "url", "fetched_at", "http_status", "html"]
    pages.select(*columns).write.format(FORMAT).mode("append").save(folder)


def read_page_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every response stored in the ``*.warc.gz`` files under ``folder``."""
    _register(spark)
    return spark.read.format(FORMAT).option("split_bytes", split_bytes).load(folder)

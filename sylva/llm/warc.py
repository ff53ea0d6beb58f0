"""WARC archives as a Spark data source, and a job that archives pages.

``spark.read.format("warc").load(folder)`` gives one row per record.  A
partition is one file.  The reader parses a record's headers first; conditions
on header columns are tested there, and payloads of records that fail them, or
that nothing asks for (option ``payload`` set to ``false``), are skipped over
without being read.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from sylva.llm.folders import file_system, new_file_name
from sylva.llm.storage import stored

#: Column of each header that has one; all are strings but the lengths.
HEADERS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Target-URI": "url",
    "WARC-Date": "date",
    "WARC-Refers-To": "refers_to",
    "WARC-Payload-Digest": "payload_digest",
    "X-Payload-Length": "payload_length",
}
SCHEMA = "record_type string, record_id string, url string, date string, refers_to string, payload_digest string, payload_length long, payload binary"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Repeated payload digests up to this number (40 bytes each) are broadcast; more are joined by shuffle.
BROADCAST_DIGESTS = 200_000
ROWS_PER_BATCH = 200


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.conditions: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if column in HEADERS.values():
                values = condition.value if isinstance(condition, In) else [condition.value]
                self.conditions.append((column, set(values)))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        system, path = file_system(self.folder)
        files = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: -f.size) if f.path.endswith(".warc") and f.size]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        system, _ = file_system(self.folder)
        rows: list[tuple] = []
        with system.open_input_file(partition.path) as raw, pa.BufferedInputStream(raw, 1 << 16) as file:
            for row in self._records(file, raw):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    def _records(self, file: pa.NativeFile, raw: pa.NativeFile) -> Iterator[tuple]:
        while version := _line(file):
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
            headers = {}
            while line := _line(file):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = int(headers["content-length"])
            row = {column: headers.get(name.lower()) for name, column in HEADERS.items()}
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            wanted = all(row[column] in values for column, values in self.conditions)
            payload = None
            if wanted and self.with_payload:
                block = file.read(length)
                http = headers.get("content-type", "").startswith("application/http")
                payload = block.partition(b"\r\n\r\n")[2] if http else block
            else:
                _skip(file, length)
            _skip(file, 4)
            if wanted:
                yield (*row.values(), payload)


def _line(file: pa.NativeFile) -> bytes:
    """The next line without its end; empty at the end of the file and after the last header."""
    line = bytearray()
    while (byte := file.read(1)) and byte != b"\n":
        line += byte
    return bytes(line).rstrip(b"\r")


def _skip(file: pa.NativeFile, length: int) -> None:
    while length and (got := len(file.read(min(length, 1 << 20)))):
        length -= got


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [*HEADERS.values(), "payload"]
    kinds = [*[pa.string()] * (len(names) - 2), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


class WarcSource(DataSource):
    """Read-only source named ``warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all ``.warc`` files under ``folder``; without payloads if they aren't needed."""
    spark.dataSource.register(WarcSource)
    # Headers can be filtered before payloads are read only if Spark hands conditions to Python sources.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def payload_facts(records: DataFrame) -> DataFrame:
    """``(record_id, payload_bytes, payload_sha1)`` from the payloads themselves, the digest in base 32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [payload.as_py() or b"" for payload in batch["payload"]]
            digests = [base64.b32encode(hashlib.sha1(payload).digest()).decode() for payload in payloads]
            sizes = pa.array([len(payload) for payload in payloads], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["record_id"], sizes, pa.array(digests, pa.string())], ["record_id", "payload_bytes", "payload_sha1"])

    return records.select("record_id", "payload").mapInArrow(run, "record_id string, payload_bytes long, payload_sha1 string")


def _header_text(value: str) -> str:
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in value)


def _record(key: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + html
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{key}>",
        "WARC-Target-URI": _header_text(url) if url else None,
        "WARC-Date": date,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "X-Payload-Length": len(html),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of every page; returns the files written.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes only
    the one with the smallest id is stored as a response; the others become
    revisits that refer to it.  Null html counts as an empty payload.  ``date``
    is the capture date that all records carry.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    repeated = (
        pages.where(F.length("html") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    repeated = stored(repeated, "repeated")
    few = repeated.count() <= BROADCAST_DIGESTS
    rows = pages.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    rows = rows.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        name, count = new_file_name(TaskContext.get().partitionId(), ""), 0
        with system.open_output_stream(f"{path}/{name}.tmp") as file:
            for batch in batches:
                for key, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    file.write(_record(key, url, html, digest, first, date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    written = stored(rows.mapInArrow(run, "name string, records long"), "archives")
    # Files get their final name here, once; those of repeated attempts keep the temporary one.
    for row in written.toLocalIterator():
        system.move(f"{path}/{row.name}.tmp", f"{path}/{row.name}.warc")
    return written

"""WARC archives as a Spark data source, and revisit records for repeated payloads.

``spark.dataSource.register(WarcSource)`` makes ``format("warc")`` readable and
writable.  Writing gives each task its own archive; an archive counts only once
the job has listed it, so attempts that failed leave nothing a reader sees.
Reading plans partitions from the list, drops records by type and header before
their payload is decoded, and skips the payload where only headers are selected.
"""

from __future__ import annotations

import base64
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from lexitrace.session import checkpoint_root, new_run_id

COLUMNS = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)
# Columns that filters on equality are applied to before a payload is decoded.
HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")
# Payloads below this many bytes are always stored in full.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LIST_SUFFIX = ".archives.json"
READ_BYTES = 1 << 14
URN = "urn:record:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI such as ``hdfs://`` or ``s3://``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def encode_record(row: dict) -> bytes:
    """One record as a gzip member of its own.

    A revisit holds the HTTP header of the full response, whose Content-Length
    tells the payload's size, but not the payload.
    """
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"] or b"")
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{URN}{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", row["target_uri"]) if row["target_uri"] else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Refers-To": f"<{URN}{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class Member:
    """Bytes of consecutive gzip members, decompressed only as far as they are asked for."""

    def __init__(self, stream) -> None:
        self.stream, self.rest, self.ready, self.inflate = stream, b"", bytearray(), None

    def _more(self) -> bool:
        if self.inflate is None or self.inflate.eof:
            self.rest = self.inflate.unused_data if self.inflate else self.rest
            self.rest = self.rest or self.stream.read(READ_BYTES)
            if not self.rest:
                return False
            self.inflate = zlib.decompressobj(wbits=31)
        data = self.rest or self.stream.read(READ_BYTES)
        self.rest = b""
        if not data:
            raise EOFError("the archive ends inside a record")
        self.ready += self.inflate.decompress(data)
        return True

    def until(self, end: bytes) -> bytes:
        """Everything up to ``end``, which is dropped; empty at the end of the file."""
        while (at := self.ready.find(end)) < 0:
            if not self._more():
                return b""
        found = bytes(self.ready[:at])
        del self.ready[: at + len(end)]
        return found

    def take(self, size: int, keep: bool) -> bytes:
        """The next ``size`` bytes; passed over without being gathered unless ``keep``."""
        parts = []
        while size:
            if not self.ready and not self._more():
                raise EOFError("the archive ends inside a record")
            part = self.ready[:size]
            del self.ready[: len(part)]
            size -= len(part)
            if keep:
                parts.append(bytes(part))
        return b"".join(parts)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(identifier: str | None) -> str | None:
    return identifier.strip("<>").removeprefix(URN) if identifier else None


def read_records(stream, wanted: dict[str, set], payload: bool = True) -> Iterator[tuple]:
    """Rows of an archive whose header columns hold ``wanted`` values.

    Headers are parsed first; the payload of any other record is skipped.
    """
    data = Member(stream)
    while head := data.until(b"\r\n\r\n"):
        h = _headers(head)
        size = int(h["content-length"])
        digest = h.get("warc-payload-digest", "").removeprefix("sha1:")
        row = {
            "record_id": _bare(h.get("warc-record-id")),
            "record_type": h.get("warc-type"),
            "target_uri": h.get("warc-target-uri"),
            "payload_digest": base64.b32decode(digest).hex() if digest else None,
            "refers_to": _bare(h.get("warc-refers-to")),
        }
        if any(row[name] not in values for name, values in wanted.items()):
            data.take(size + 4, keep=False)
            continue
        full, body = None, None
        if "application/http" in h.get("content-type", ""):
            http = data.until(b"\r\n\r\n")
            size -= len(http) + 4
            full = int(_headers(http).get("content-length", size))
        content = data.take(size, keep=payload)
        if payload and row["record_type"] != "revisit":
            body = content
        data.take(4, keep=False)
        yield (*(row[c] for c in HEADER_COLUMNS[:3]), h.get("warc-date"), row["payload_digest"], size if full is None else full, row["refers_to"], body)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters):
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute[0] in HEADER_COLUMNS:
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                held = self.wanted.get(condition.attribute[0], values)
                self.wanted[condition.attribute[0]] = held & values
            else:
                yield condition

    def partitions(self) -> list[Archive]:
        store, root = open_store(self.path)
        files = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.is_file]
        lists = [f for f in files if f.endswith(LIST_SUFFIX)]
        if lists:
            names = [name for path in lists for name in json.loads(store.open_input_stream(path).read())]
            return [Archive(name) for name in sorted(names)]
        return [Archive(path.rsplit("/", 1)[-1]) for path in sorted(files) if path.endswith(".warc.gz")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        store, root = open_store(self.path)
        with store.open_input_stream(f"{root}/{partition.path}", compression=None) as stream:
            yield from read_records(stream, self.wanted, self.payload)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[RecordBatch]) -> Written:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(batch.num_rows):
                    out.write(encode_record(batch.slice(start, 1).to_pylist()[0]))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{uuid.uuid4().hex}{LIST_SUFFIX}") as out:
            out.write(json.dumps([m.path for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Archives of a failed job stay unlisted, so no reader takes them up."""


class WarcSource(DataSource):
    """Options: ``path``, the folder; ``payload`` = false leaves payloads undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame, date: str) -> DataFrame:
    """A WARC record per row of ``pages`` (``page_id``, ``url``, ``html``).

    Of the pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the largest page_id is stored and the others revisit it.  A null html
    is an empty payload.  Rows that repeat the stored page's id are stored too.
    Only digests are shuffled to find the repeats.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", body.alias("payload"))
    full = sized.select("*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    repeated = (
        full.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = full.join(repeated, "payload_digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("stored"), F.lit(False))
    return joined.select(
        F.col("page_id").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, F.col("stored").cast("string")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``pages`` as WARC archives into ``folder``, one for each task."""
    pages.sparkSession.dataSource.register(WarcSource)
    page_records(pages, date).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of the archives in ``folder``; ``payload=False`` reads headers only."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives beside the shared checkpoints."""
    return f"{checkpoint_root(spark)}/archives-{new_run_id()}"

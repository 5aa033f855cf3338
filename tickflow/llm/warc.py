"""WARC archives: writing pages, and giving every record its own gzip member.

Archives that were compressed as one stream can only be read from the start.  The
normaliser inflates such a stream once, writes each record as a gzip member of its
own and notes where it lies in an index file beside the archive, so that any
record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import BATCH_BYTES, small_or_shuffled, stored, table
from tickflow.session import run_dir

#: Payloads of at least so many bytes are stored once.
LEAST_SHARED = 100
LEVEL = 4
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

_READ = "record_id string, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI as Spark writes it."""
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal, long enough payload, null for that one itself.

    ``pages`` has ``record_id``, ``url`` and ``payload``; null payloads count as empty.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit("")))
    pages = pages.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    first = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("digest", "first"), "first-copies")
    refers = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return pages.join(small_or_shuffled(first), "digest", "left").withColumn("refers_to", refers).drop("first")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``record_id``, ``url``, ``payload``, ``size``, ``digest`` and ``refers_to`` as WARC files, each one gzip stream.

    Rows with a ``refers_to`` become revisit records without the payload.
    """
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(again, "").otherwise(F.col("payload")))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), target), F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.concat(F.lit("X-Payload-Length: "), "size"),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)
    pages.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_record(stream) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record of an inflated stream: its head as written, its fields in lower case, and its block."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
        head.append(line)
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
    return b"".join(head), fields, block


def _normalise(source: str, folder: str, name: str) -> tuple[str, int]:
    """Rewrite one archive as ``name``; files appear under their final names only when they are whole."""
    system, path = _open(source)
    to_system, to_folder = _open(folder)
    target = f"{to_folder}/{name}.warc.gz"
    draft, index, at = f"{target}.{uuid.uuid4().hex}", [], 0
    with system.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream, to_system.open_output_stream(draft, compression=None) as out:
        while record := read_record(stream):
            head, fields, block = record
            member = gzip.compress(b"".join([head, b"\r\n", block, b"\r\n\r\n"]), LEVEL, mtime=0)
            out.write(member)
            index.append(json.dumps({"archive": target.rpartition("/")[2], "record_id": fields["warc-record-id"], "offset": at, "length": len(member)}))
            at += len(member)
    with to_system.open_output_stream(f"{draft}.index", compression=None) as out:
        out.write("".join(f"{line}\n" for line in index).encode())
    to_system.move(f"{draft}.index", f"{to_folder}/{name}.index.json")
    to_system.move(draft, target)
    return target, len(index)


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Give every record of the gzipped WARC files in ``source`` its own gzip member in ``folder``.

    Each archive is inflated once, as a stream, so memory holds one record.  Beside
    ``NAME.warc.gz`` lies ``NAME.index.json`` with a line per record: ``archive``,
    ``record_id``, ``offset``, ``length``.  NAME is the name of the source file without
    ``.warc.gz``, ``.txt.gz`` or ``.gz``; two files that would get the same one are an
    error, before anything is written.  Returns ``archive`` and ``records``, once all
    are written.  Members that are already apart stay so; blank lines between
    records are dropped.  A record that is cut off is an error.
    """
    name = F.regexp_replace(F.substring_index("path", "/", -1), r"(\.warc|\.txt)?\.gz$", "")
    files = spark.read.format("binaryFile").load(source).select("path", name.alias("name"))
    if clash := files.groupBy("name").agg(F.min("path").alias("a"), F.max("path").alias("b"), F.count("*").alias("n")).where("n > 1").first():
        raise ValueError(f"{clash.a} and {clash.b} would both become {clash.name}.warc.gz")
    system, path = _open(folder)
    system.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, name in zip(*(c.to_pylist() for c in batch.columns)):
                target, n = _normalise(file, folder, name)
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([n], pa.int64())], names=["archive", "records"])

    tasks = max(1, min(files.count(), 10_000))
    return stored(files.repartition(tasks).mapInArrow(run, "archive string, records long"), "normalised")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of normalised archives by their index, each at its own place.

    Returns ``record_id``, ``type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    and ``payload``, null for revisits.  A payload that doesn't have the digest
    noted with it is an error.
    """
    index = spark.read.schema("archive string, record_id string, offset long, length long").json(f"{folder}/*.index.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        name = archive = None
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    archive = system.open_input_file(f"{path}/{name}")
                rows.append(_parsed(archive.read_at(row["length"], row["offset"])))
                size += len(rows[-1][-1] or b"")
                if size > BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)

    return index.mapInArrow(run, _READ)


def _parsed(member: bytes) -> tuple:
    with gzip.GzipFile(fileobj=pa.BufferReader(member)) as stream:
        _, fields, block = read_record(stream)
    urn = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
    digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), int(fields["x-payload-length"])
    payload = None if fields["warc-type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
    if payload is not None and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"payload of {fields['warc-record-id']} is damaged")
    return urn("warc-record-id"), fields["warc-type"], urn("warc-refers-to"), size, digest, payload


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = ["record_id", "type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these and read them back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    pages = table(spark, folder, "pages").select(F.col("page_id").cast("long").alias("record_id"), "url", F.col("html").alias("payload"))
    raw, apart = run_dir(spark, "warc-streams"), run_dir(spark, "warc-archives")
    write_archives(with_first_copies(pages), raw)
    normalise_archives(spark, raw, apart)
    return read_archives(spark, apart).select(
        F.expr("try_cast(record_id as long)").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"),
    )

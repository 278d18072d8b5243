"""Web archives (WARC): pages written as segmented records and read back.

A long record is cut into segments: the first keeps the record's type, the
others are ``continuation`` records that name the first by its identifier.
To read them, the segments of all files are brought together by that
identifier and put in order, their total length is verified, and the chunked
transfer framing is removed from the whole. Segments are read as a sorted
stream, so a task holds one record at a time.

A page whose contents another page has, too, is a ``revisit`` record, which
refers to that page and holds no contents of its own.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.session import checkpoint_dir, checkpointed, stored

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
FILE_BYTES = 1 << 30
BATCH_BYTES = 16 << 20
LEVEL = 3
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = """record_id string, uri string, record_type string, refers_to string, payload_bytes long,
             payload_digest string, payload binary, problem string"""
#: Segments on their way to the task that joins them.
PARTS = "record_id string, number int, total long, uri string, record_type string, refers_to string, block binary, " \
        "payload_bytes long, payload_digest string, payload binary, problem string"


class BrokenRecord(ValueError):
    """A record that can't be put together; its message says why."""


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(x for p in [*parts, b""] for x in (b"%x\r\n" % len(p), p, b"\r\n"))


def from_chunks(body: bytes) -> bytes:
    """The payload without its chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            raise BrokenRecord("chunk without a size")
        if not (count := int(size, 16)):
            return b"".join(parts)
        part = body[end + 2:end + 2 + count]
        if len(part) < count or body[end + 2 + count:end + 4 + count] != b"\r\n":
            raise BrokenRecord("chunk of the wrong length")
        parts.append(part)
        at = end + 4 + count


def payload_of(block: bytes) -> bytes:
    """What an HTTP response carries, without its head and transfer framing."""
    head, blank, body = block.partition(b"\r\n\r\n")
    if not blank:
        raise BrokenRecord("no end of the HTTP head")
    fields = [x.lower().replace(b" ", b"") for x in head.split(b"\r\n")[1:]]
    return from_chunks(body) if b"transfer-encoding:chunked" in fields else body


def record(fields: list[tuple[str, str | int]], block: bytes) -> bytes:
    """One record, compressed by itself."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def page_records(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, digest: str, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of a page: a revisit, or a response in as many segments as it needs."""
    about = [("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
             ("WARC-Payload-Digest", f"sha1:{digest}")]
    if uri and not set(uri) & {"\r", "\n"}:
        about.append(("WARC-Target-URI", uri))
    if refers_to:
        yield record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"), *about,
                      ("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)], HTTP_HEAD)
        return
    block = HTTP_HEAD + to_chunks(payload)
    segments = range(0, len(block), segment_bytes)
    for number, start in enumerate(segments, 1):
        if number == 1:
            fields = [("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), *about]
        else:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}/{number}>"), ("WARC-Date", date),
                      ("WARC-Segment-Origin-ID", f"<{record_id}>")]
        if len(segments) > 1:
            fields.append(("WARC-Segment-Number", number))
            if number == len(segments):
                fields.append(("WARC-Segment-Total-Length", len(block)))
        yield record(fields, block[start:start + segment_bytes])


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"an archive record starts with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"an archive ends within record {fields.get('warc-record-id')}")
        yield fields, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` to WARC files in ``folder``.

    ``pages`` has ``record_id`` (unique), ``uri``, ``payload`` (binary),
    ``payload_digest`` (its SHA-1) and ``refers_to``: the record with the
    same payload that this one only refers to, or null. Returns one row per
    file with its ``path``; the files are written when it is computed. Each
    is named for its partition, so a repeated task replaces it.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, out, done = TaskContext.get().partitionId(), None, []

        def close() -> None:
            out.close()
            store.move(draft, posixpath.join(root, done[-1]))

        for batch in batches:
            for row in range(batch.num_rows):
                values = [c[row].as_py() for c in batch.columns]
                if out is None:
                    done.append(f"pages-{part:06d}-{len(done):06d}.warc.gz")
                    draft = posixpath.join(root, f"{done[-1]}.{uuid.uuid4().hex}.draft")
                    out = store.open_output_stream(draft, compression=None)
                    out.write(record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                                      ("WARC-Date", date), ("WARC-Filename", done[-1])], b""))
                for data in page_records(*values, date):
                    out.write(data)
                if out.tell() >= FILE_BYTES:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}" for name in done], pa.string())], ["path"])

    return (pages.select("record_id", "uri", "payload", "refers_to", "payload_digest")
            .mapInArrow(write, "path string"))


def _described(row: dict, block: bytes, keep: bool) -> dict:
    """The row of a whole record, with the length and digest of what it carries."""
    promised = row.pop("promised", None)
    try:
        payload = payload_of(block)
        digest = hashlib.sha1(payload).hexdigest()
        if promised and promised != digest:
            raise BrokenRecord("payload differs from its digest")
        return row | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload if keep else None}
    except BrokenRecord as problem:
        return row | {"problem": str(problem)}


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("block") or b"") + len(row.get("payload") or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(","))])


def _read_files(keep: bool):
    def rows(path: str) -> Iterator[dict]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
            for fields, block in read_records(file):
                kind = fields.get("warc-type")
                if kind not in ("response", "revisit", "continuation"):
                    continue
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                row = {"record_id": fields["warc-record-id"].strip("<>"), "uri": fields.get("warc-target-uri"),
                       "record_type": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
                if "warc-segment-number" in fields:
                    total = fields.get("warc-segment-total-length")
                    yield row | {"record_id": fields.get("warc-segment-origin-id", row["record_id"]).strip("<>"),
                                 "number": int(fields["warc-segment-number"]), "total": int(total) if total else None,
                                 "payload_digest": digest, "block": block}
                elif kind == "revisit":
                    yield row | {"payload_digest": digest}
                else:
                    yield _described(row | {"promised": digest}, block, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield from _batches(rows(path), _schema(PARTS))
    return run


def join_segments(keep: bool):
    """Put records together whose segments follow one another in order."""
    def whole(first: dict, blocks: list[bytes], total: int | None, copies: int) -> Iterator[dict]:
        row = {k: first[k] for k in ("record_id", "uri", "record_type", "refers_to")}
        have = sum(map(len, blocks))
        if not copies:
            found = row | {"problem": "first segment missing"}
        elif total is None:
            found = row | {"problem": "last segment missing"}
        elif have != total:
            found = row | {"problem": f"{have} of {total} bytes"}
        else:
            found = _described(row | {"promised": first["payload_digest"]}, b"".join(blocks), keep)
        for _ in range(max(copies, 1)):
            yield dict(found)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        first, blocks, last, total, copies = None, [], 0, None, 0
        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 64) for r in batch.slice(i, 64).to_pylist()):
                if row["number"] is None:
                    yield row
                    continue
                if first is None or row["record_id"] != first["record_id"]:
                    if first is not None:
                        yield from whole(first, blocks, total, copies)
                    first, blocks, last, total, copies = row, [], 0, None, 0
                copies += row["number"] == 1
                if row["number"] != last:  # a repeated segment belongs to a copy of the record
                    blocks.append(row["block"])
                    last, total = row["number"], row["total"] if row["total"] is not None else total
        if first is not None:
            yield from whole(first, blocks, total, copies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _schema(RECORDS)
        yield from _batches(({k: row.get(k) for k in schema.names} for row in rows(batches)), schema)
    return run


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All response and revisit records of WARC files, segmented ones put together again.

    ``files`` has one row per file with its ``path``. Returns one row per
    record: ``record_id``, ``uri``, ``record_type``, ``refers_to`` (of
    revisits), ``payload_bytes``, ``payload_digest`` (SHA-1 in hex) and
    ``payload``, null with ``payloads`` false, which spares shuffling the
    contents of records in one piece. A record that stands in the archives
    several times is returned as often. A record with a missing segment, a
    wrong total length, broken framing or another payload than its digest
    says is returned with ``problem`` and without contents.
    """
    parts = files.select("path").mapInArrow(_read_files(payloads), PARTS)
    return (parts.repartition("record_id").sortWithinPartitions("record_id", "number")
            .mapInArrow(join_segments(payloads), RECORDS))


def _page_id(record_id: str) -> Column:
    return F.expr(f"try_cast(split({record_id}, ':')[2] AS bigint)")


def archive_pages(pages: DataFrame, least_bytes: int = 1000, id_column: str = "page_id", uri_column: str = "url",
                  payload_column: str = "html") -> DataFrame:
    """Write pages to WARC files in the shared checkpoint folder and read them back.

    Contents are the UTF-8 text of ``html``; null counts as empty. Of pages
    with equal contents of ``least_bytes`` or more, the one with the largest
    id is stored (a null id is smaller than any other) and the others refer
    to it; smaller ones are all stored. Repeated rows are records of their
    own. Returns one row per page: ``page_id``, ``record_type``
    (``response`` or ``revisit``), ``refers_to`` (the id of the page that a
    revisit refers to), ``payload_bytes`` and ``payload_digest`` of the full
    contents, and ``problem``, null for whole records.
    """
    folder = f"{checkpoint_dir(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    named = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(uri_column).cast("string").alias("uri"),
                         payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    # Two rows share an identifier only if they are equal.
    named = named.withColumn("record_id", F.concat_ws(
        ":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.md5(F.concat_ws(" ", "payload_digest", "uri"))))
    shared = (named.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
              .agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "record_id")).alias("stored"))
              .where("copies > 1").select("payload_digest", F.col("stored.record_id").alias("stored")))
    # Read from a file, the table has a known size: it is broadcast if small, and the pages are not shuffled.
    shared = stored(shared)
    refers_to = F.when((F.octet_length("payload") >= least_bytes) & (F.col("stored") != F.col("record_id")), F.col("stored"))
    files = write_archives(named.join(shared, "payload_digest", "left").withColumn("refers_to", refers_to), f"{folder}/warc")
    found = checkpointed(read_archives(checkpointed(files), payloads=False)
                         .withColumn("page_id", _page_id("record_id")).drop("payload"))
    # Only revisits are joined: all others have no reference and would meet in one task.
    responses = found.where("record_type = 'response'").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d"))
    revisits = found.where("refers_to is not null").join(responses, "refers_to", "left").withColumns(
        {"payload_bytes": F.col("b"), "payload_digest": F.coalesce("d", "payload_digest")})
    return found.where("refers_to is null").unionByName(revisits.drop("b", "d")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", _page_id("refers_to").alias("refers_to"), "problem")

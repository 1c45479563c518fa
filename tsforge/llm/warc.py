"""WARC archives of web pages with a two-level capture index.

Every page becomes one WARC/1.1 record, compressed on its own, so that it can be
read alone. A page whose payload another page with a smaller id has is a revisit
record that refers to it. The index sorts captures by URL with the host reversed
and keeps them in compressed blocks; a sparse directory holds the first key of each
block. A lookup searches the directory, reads one block, and then the record's
byte range in its archive.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsforge.session import materialize, scratch_path

#: Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 100
ARCHIVE_BYTES = 256 << 20
BLOCK_CAPTURES = 500
#: Captures per index file.
PART_CAPTURES = 5_000
READ_BYTES = 8 << 20
CAPTURED_AT = "1970-01-01T00:00:00Z"

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def reversed_host_key(url: str | None) -> str:
    """`com,example,www)/path?query` for http://www.example.com/path?query; null and bare texts sort as they are."""
    scheme, found, rest = (url or "").partition("://")
    host, tail = re.match(r"([^/?#]*)(.*)", rest if found else "", re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + tail if found else scheme


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if `refers_to` is given."""
    http = _HTTP.format(len(payload)).encode()
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _REVISIT)]
    fields += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record that `format_record` wrote; `payload` is None for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "<urn:page:>")[10:-1]) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = CAPTURED_AT) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) to archives under `folder`.

    Returns the captures: key, page_id, file, offset and length. Null html is an
    empty payload. Each task writes files of its own, with new names at every
    attempt; only those named in the result count.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").select("digest", "first"), "digest", "left")
    rows = rows.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name = None, ""
        for batch in batches:
            captures = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = zlib.compressobj(1, wbits=31)
                data = member.compress(format_record(page_id, url, payload, digest, refers_to, date)) + member.flush()
                captures.append((reversed_host_key(url), page_id, name, out.tell(), len(data)))
                out.write(data)
            yield pa.table([pa.array(c, t) for c, t in zip(zip(*captures, strict=True), _CAPTURE.types, strict=True)], schema=_CAPTURE).to_batches()[0]
        if out:
            out.close()

    return materialize(rows.mapInArrow(run, "key string, page_id long, file string, offset long, length long"))


_CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def _order(key: str, page_id: int | None) -> tuple[bytes, bool, int]:
    """Spark's order of key and id: bytes of the text, null ids first."""
    return key.encode(), page_id is not None, page_id or 0


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures as sorted index files; returns each file's name, first key and directory range.

    A file holds compressed blocks of captures, then the directory of these blocks.
    """
    parts = 1 + captures.count() // PART_CAPTURES
    ordered = captures.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, directory, out = f"{uuid.uuid4().hex}.idx", [], None
        for batch in batches:
            rows = batch.to_pylist()
            for at in range(0, len(rows), BLOCK_CAPTURES):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                lines = [list(r.values()) for r in rows[at : at + BLOCK_CAPTURES]]
                block = zlib.compress(json.dumps(lines).encode())
                directory.append([*lines[0][:2], out.tell(), len(block)])
                out.write(block)
        if out:
            start, data = out.tell(), zlib.compress(json.dumps(directory).encode())
            out.write(data)
            out.close()
            yield pa.RecordBatch.from_pylist([{"index": name, "key": directory[0][0], "page_id": directory[0][1], "offset": start, "length": len(data)}], _INDEX)

    return materialize(ordered.mapInArrow(run, "index string, key string, page_id long, offset long, length long"))


_INDEX = pa.schema([("index", pa.string()), ("key", pa.string()), ("page_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])


def find_captures(wanted: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Byte ranges of the captures of `wanted` (page_id, url), one row per capture of a distinct pair."""
    files = sorted((r.asDict() for r in index.collect()), key=lambda r: _order(r["key"], r["page_id"]))  # one row per index file
    firsts = [_order(r["key"], r["page_id"]) for r in files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [reversed_host_key(u) for u in batch.column(1).to_pylist()]
            part = [max(0, bisect_right(firsts, _order(k, i)) - 1) for k, i in zip(keys, batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(keys, pa.string()), batch.column(0)], ["part", "key", "page_id"])

    def search(table: pa.Table) -> pa.Table:
        store, root = fs.FileSystem.from_uri(folder)
        file = files[table["part"][0].as_py()]
        found, blocks = [], {}
        with store.open_input_file(f"{root}/{file['index']}") as source:
            read = lambda offset, length: json.loads(zlib.decompress(source.read_at(length, offset)))
            directory = read(file["offset"], file["length"])
            starts = [_order(*row[:2]) for row in directory]
            wanted = sorted(set(zip(table["key"].to_pylist(), table["page_id"].to_pylist(), strict=True)), key=lambda w: _order(*w))
            for key, page_id in wanted:
                order = _order(key, page_id)
                near = range(max(0, bisect_left(starts, order) - 1), bisect_right(starts, order))
                blocks = {n: blocks[n] if n in blocks else [(tuple(c[:2]), c) for c in read(*directory[n][2:])] for n in near}
                found += [c for n in near for at, c in blocks[n] if at == (key, page_id)]
        return pa.table([pa.array([f[c] for f in found], t) for c, t in enumerate(_CAPTURE.types)], schema=_CAPTURE)

    routed = wanted.select("page_id", "url").mapInArrow(route, "part long, key string, page_id long")
    return routed.groupBy("part").applyInArrow(search, "key string, page_id long, file string, offset long, length long")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read and parse the records of `captures` (file, offset, length), each archive from front to back."""
    fields = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            records, size = [], 0
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                records.append(parse_record(zlib.decompress(source.read_at(length, offset), wbits=31)))
                size += len(records[-1]["payload"] or b"")
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    ranges = captures.select("file", "offset", "length")
    return ranges.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, fields)


def archive_pages(pages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Archive `pages` (page_id, url, html) under `folder`; returns the captures and their index."""
    captures = write_archives(pages, folder)
    return captures, write_index(captures, folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look every one up again and report what its record holds.

    Size and digest of a response are taken from the payload read back; a revisit's
    are those its record states for the payload it refers to.
    """
    pages, target = spark.read.parquet(f"{folder}/pages.parquet"), scratch_path(spark, "archive")
    _, index = archive_pages(pages, target)
    records = read_records(find_captures(pages, index, target), target)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )

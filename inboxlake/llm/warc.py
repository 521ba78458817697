"""Web archives: writing WARC files, and reading them split by byte ranges.

Every record is a gzip member of its own. A task that reads a range looks for gzip
magic bytes, accepts a member only if it decodes to the start of a WARC record, and
owns the records that start inside its range, reading past the end to finish the last.
So one large archive is read by many tasks, without an index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import read_table, stored
from inboxlake.runtime import new_run_dir, ship_package

#: Bytes of an archive that one task reads.
RANGE_BYTES = 16 << 20
#: Payloads from this size on are stored once; repeats become revisit records.
REVISIT_FROM = 1000
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_BATCH_BYTES = 4 << 20
_RECORD = "record_id string, url string, type string, digest string, refers_to string, " \
          "payload_bytes long, payload binary"


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def warc_record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit without it.

    The HTTP header holds the length of the whole payload in both cases. Characters
    that would break a header line are percent-encoded in the address.
    """
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"
    return deflate.compress(head + block + b"\r\n\r\n") + deflate.flush()


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write ``(record_id, url, payload, digest, refers_to)`` rows; returns ``(path, bytes)`` of the files.

    Each attempt of a task writes a file of its own, and only files of finished tasks are
    listed, so a lost executor leaves no doubled or partial archive among them.
    """
    ship_package(records.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for b in batches:
            for r in b.to_pylist():
                if out is None:
                    system, path = _file_system(folder)
                    system.create_dir(path, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                member = warc_record(r["record_id"], r["url"] or "", r["payload"] or b"", r["digest"], r["refers_to"])
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.record_batch([[f"{folder}/{name}"], [size]], ["path", "bytes"])

    return stored(records.select("record_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(run, "path string, bytes long"), "warc-files")


def range_records(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded records of an open archive whose gzip members start in [start, end)."""
    size, at, held = file.size(), start, b""
    while at < end:
        if len(held) < len(_MAGIC):
            held += file.read_at(min(_CHUNK, size - at - len(held)), at + len(held))
        found = held.find(_MAGIC)
        if found < 0:
            if at + len(held) >= size:
                return
            step = len(held) - len(_MAGIC) + 1
            at, held = at + step, held[step:]
            held += file.read_at(min(_CHUNK, size - at - len(held)), at + len(held))
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        record = _member(file, at, held, size)
        if record is None:
            at, held = at + 1, held[1:]
        else:
            content, at, held = record
            yield content


def _member(file, at: int, held: bytes, size: int) -> tuple[bytes, int, bytes] | None:
    """Decode the member at a place: its content, the place behind it, and bytes read from there."""
    inflate, parts, checked = zlib.decompressobj(31), [], False
    data, read = held, at + len(held)
    try:
        while True:
            parts.append(inflate.decompress(data))
            if not checked and (start := b"".join(parts)[:5]) and (len(start) == 5 or inflate.eof):
                if start != b"WARC/":
                    return None
                checked = True
            if inflate.eof:
                return b"".join(parts), read - len(inflate.unused_data), inflate.unused_data
            if read >= size:
                return None
            data = file.read_at(min(_CHUNK, size - read), read)
            read += len(data)
    except zlib.error:
        return None


def parse_record(content: bytes) -> dict:
    """The columns of a decoded record; length and digest of a response come from its payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    out = {"record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"),
           "type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if out["type"] == "revisit":
        length = next(int(line.partition(b":")[2]) for line in http.split(b"\r\n")
                      if line.lower().startswith(b"content-length:"))
        digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
        return out | {"digest": digest, "payload_bytes": length, "payload": None}
    return out | {"digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload}


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the files in ``(path, bytes)``, read by ranges of ``range_bytes``.

    ``payloads=False`` leaves the payload column null, to save moving it out of the task.
    """
    ship_package(files.sparkSession)
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (c.split() for c in _RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for b in batches:
            for r in b.to_pylist():
                system, path = _file_system(r["path"])
                with system.open_input_file(path) as file:
                    for content in range_records(file, r["start"], r["end"]):
                        row = parse_record(content)
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(rows[-1]["payload"] or b"") + 200
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = files.filter("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes)))
        .alias("start")).select("path", "start", F.least("bytes", F.col("start") + range_bytes).alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, _RECORD)


def archive_pages(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows and return ``(path, bytes)`` of the files.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest ``page_id`` is stored and the others refer to it. A null page is an empty
    payload and a null address an empty one.
    """
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"),
                        F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    kept = (rows.filter(F.octet_length("payload") >= revisit_from).groupBy("digest")
            .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    return write_warc(rows.join(kept, "digest", "left").select(
        name.alias("record_id"), "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("kept_id"), F.concat(F.lit("urn:page:"), F.col("kept_id")))
        .alias("refers_to")), folder)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then read the archives back: length, digest and kind of each record."""
    files = archive_pages(read_table(spark, source_dir, "pages"), new_run_dir(spark, "warc"))

    def number(urn: str):
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return read_warc(files, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))

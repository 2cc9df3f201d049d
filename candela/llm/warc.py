"""Web archives: writing pages as WARC records and reading archives in splits.

Each record is a gzip member of its own. Archives are read in byte ranges: Spark's text reader cuts
a range at the gzip magic number, so a task gets the candidate members that start inside its
range and reads the last one to its end. A candidate counts as a record only if its WARC header decodes. The
magic number can also occur inside compressed data; such a member arrives in fragments and is put together again.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

MAGIC = b"\x1f\x8b\x08"
DATE = "2024-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


EMPTY_MEMBER = gzip_member(b"")  # ends in a zero byte


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzipped WARC record; with ``refers_to`` a revisit, which has headers only."""
    block = HTTP + payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"\s", "", url) if url else None, "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>", "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip_member(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000) -> None:
    """Write one record per row of pages (page_id, url, html) below the new folder ``path``.

    The payload is the html in UTF-8; null html is empty. Of the records with equal payloads of at least ``min_bytes`` bytes the one
    with the largest page_id is a response and the others revisit it. All others are responses, as are rows with a
    null page_id. Every task writes one archive.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256).to_pylist()
                members = [make_record(r["page_id"], r["url"], r["payload"], r["digest"], r["last"] if r["page_id"] is not None and r["last"] != r["page_id"] else None) for r in part]
                # The text writer ends each row with the zero byte that ends the member.
                yield pa.record_batch({"member": pa.array([(m if m[-1] == 0 else m + EMPTY_MEMBER)[:-1] for m in members], pa.binary())})

    (rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "last").mapInArrow(records, "member binary")
     .select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path))


def parse_record(data: bytes) -> dict | None:
    """The fields of an uncompressed record, or None if it has no WARC header."""
    head, found, block = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        return None
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    number = {name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None for name in ("warc-record-id", "warc-refers-to")}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    payload = block[: int(fields.get("content-length", 0))].partition(b"\r\n\r\n")[2] if kind == "response" else None
    return {"page_id": number["warc-record-id"], "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": number["warc-refers-to"],
            "payload_bytes": int(fields["warc-payload-length"]) if "warc-payload-length" in fields else len(payload or b""),
            "payload_digest": base64.b32decode(digest).hex() if digest else None, "payload": payload}


def members(fragments: Iterator[bytes]) -> Iterator[tuple[bytes | None, list[bytes]]]:
    """Join the fragments that follow gzip magic numbers to members.

    Yields (uncompressed data, []) for a whole member and (None, fragments) for fragments that belong to a member starting before
    them or ending after them.
    """
    held: list[bytes] = []
    unpacker, data = None, b""
    for fragment in fragments:
        if unpacker is None:
            unpacker, data = zlib.decompressobj(31), b""
        held.append(fragment)
        try:
            data += unpacker.decompress(MAGIC + fragment)
        except zlib.error:
            yield None, held
            held, unpacker = [], None
            continue
        if unpacker.eof:
            yield data, []
            held, unpacker = [], None
        elif len(held) == 1 and len(data) >= 5 and not data.startswith(b"WARC/"):
            yield None, held
            held, unpacker = [], None
    if held:
        yield None, held


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Ranges are as long as ``spark.sql.files.maxPartitionBytes`` says, whatever the size of an archive. Revisits have a null payload; their length and
    digest are those of the payload they refer to. File names must not end in .gz, or Spark would unpack whole files
    before cutting them. Members without a WARC header are skipped.
    """
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    fragments = lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))

    def split(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        """The whole records of each range, or else the fragments that it could not join."""
        rows = ((f, s, v) for b in batches for f, s, v in zip(b["file"].to_pylist(), b["start"].to_pylist(), b["value"], strict=True))
        row = next(rows, None)
        while row:
            place = row[:2]

            def here() -> Iterator[bytes]:
                nonlocal row
                while row and row[:2] == place:
                    value, row = row[2].as_py(), next(rows, None)
                    if value:
                        yield value

            at = 0
            for data, rest in members(here()):
                if whole and data is not None and (record := parse_record(data)):
                    yield pa.RecordBatch.from_pylist([record], schema=SCHEMA)
                elif not whole and data is None:
                    yield pa.RecordBatch.from_pylist([{"file": place[0], "start": place[1], "at": at + i, "value": v} for i, v in enumerate(rest)], schema=LOOSE)
                at += max(1, len(rest))

    def join(key: tuple, group: pa.Table) -> pa.Table:
        values = group.sort_by([("start", "ascending"), ("at", "ascending")])["value"].to_pylist()
        found = (parse_record(data) for data, _ in members(iter(values)) if data is not None)
        return pa.Table.from_pylist([record for record in found if record], schema=SCHEMA)

    inside = fragments.mapInArrow(lambda batches: split(batches, True), RECORD)
    across = fragments.mapInArrow(lambda batches: split(batches, False), "file string, start long, at long, value binary")
    return inside.union(across.groupBy("file").applyInArrow(join, RECORD))


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
LOOSE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("at", pa.int64()), ("value", pa.binary())])

"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed records that can each be read on their own.
The index sorts all captures by URL key, host name reversed so that a site's
pages lie together, and packs them into compressed blocks. A sparse directory
keeps only the first key of each block: a lookup finds the block by binary
search in the directory, the capture by binary search in the block, and then
reads just that record's bytes from the archive.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.shared import arrow_address, fresh_folder, read_table, stored

#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
#: Captures in an index block at least; blocks grow so that the directory keeps to DIRECTORY_KEYS entries.
BLOCK_LINES = 1000
DIRECTORY_KEYS = 100_000
#: Longer URL keys are cut, with a digest of the whole key, so the directory's size is bounded in bytes too.
KEY_CHARACTERS = 500
#: Bytes after which a task begins another archive file.
ARCHIVE_BYTES = 1 << 30

CAPTURE = "key string, page_id long, archive string, start long, length long"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: reversed host, path and query, then the page id."""
    url = url or ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        key = f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        key = url
    key = re.sub(r"\s", "%20", key)
    if len(key) > KEY_CHARACTERS:
        key = key[:KEY_CHARACTERS] + hashlib.sha1(key.encode()).hexdigest()
    return f"{key} {page_id}"


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as its own gzip member; a revisit holds the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict[str, object]:
    """Fields of a record; digest and length of the payload are those of the full one, also for revisits."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != declared or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>$", fields.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": declared, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)``; returns where each capture lies.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the
    largest page id is stored and the others refer to it. Each task writes
    files of its own under new names, and only files of finished tasks are
    listed in the result, so a task that is run again does no harm.
    """
    html = F.coalesce("html", F.lit(""))
    body = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest")
    )
    sized = body.select("page_id", "digest", F.octet_length("html").alias("bytes"))
    large = sized.where(F.col("bytes") >= REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                member = warc_record(
                    row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date
                )
                out.write(member)
                places.append((capture_key(row["url"], row["page_id"]), row["page_id"], name, at, len(member)))
                at += len(member)
            if places:
                yield _rows(places, CAPTURE)
        if out is not None:
            out.close()

    return stored(body.join(revisits, ["page_id", "digest"], "left").mapInArrow(run, CAPTURE), "captures")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "int": pa.int32()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def index_captures(captures: DataFrame) -> DataFrame:
    """Sorted captures in compressed blocks: ``first_key, block_id, lines``."""
    per_block = max(BLOCK_LINES, math.ceil(captures.count() / DIRECTORY_KEYS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(column.to_pylist() for column in batch.columns))
            while len(held) >= per_block:
                yield _rows([packed(held[:per_block])], "first_key string, block_id string, lines binary")
                held = held[per_block:]
        if held:
            yield _rows([packed(held)], "first_key string, block_id string, lines binary")

    def packed(lines: list[tuple]) -> tuple[str, str, bytes]:
        text = "\n".join("\t".join(map(str, line)) for line in lines)
        return lines[0][0], uuid.uuid4().hex, zlib.compress(text.encode())

    rows = captures.select("key", "archive", "start", "length").repartitionByRange("key").sortWithinPartitions("key")
    return stored(rows.mapInArrow(run, "first_key string, block_id string, lines binary"), "index")


def look_up(index: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, archive, start, length`` of every capture with one of the distinct ``keys(key)``.

    The directory on the driver has at most about ``DIRECTORY_KEYS`` bounded
    keys, whatever the number of captures.
    """
    entries = sorted((r["first_key"], r["block_id"]) for r in index.select("first_key", "block_id").collect())
    first_keys = [key for key, _ in entries]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                # The last block that begins before the key, and any that begin with it.
                at = max(0, bisect_left(first_keys, key) - 1)
                while at < len(entries) and first_keys[at] <= key:
                    found.append((key, entries[at][1]))
                    at += 1
            if found:
                yield _rows(found, "key string, block_id string")

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if wanted.num_rows and block.num_rows:
            lines = [line.split("\t") for line in zlib.decompress(block["lines"][0].as_py()).decode().split("\n")]
            keys_here = [line[0] for line in lines]
            for key in wanted["key"].to_pylist():
                at = bisect_left(keys_here, key)
                while at < len(lines) and keys_here[at] == key:
                    found.append((key, lines[at][1], int(lines[at][2]), int(lines[at][3])))
                    at += 1
        return pa.Table.from_batches([_rows(found, "key string, archive string, start long, length long")])

    asked = keys.select("key").distinct().mapInArrow(blocks, "key string, block_id string").groupBy("block_id")
    return asked.cogroup(index.select("block_id", "lines").groupBy("block_id")).applyInArrow(
        search, "key string, archive string, start long, length long"
    )


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read and check the records at ``places(archive, start, length)``, each by its own byte range."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(arrow_address(folder))
        name, file = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, file = row["archive"], store.open_input_file(row["archive"])
                found.append(tuple(parse_record(file.read_at(row["length"], row["start"])).values()))
            if found:
                yield _rows(found, schema)

    near = places.select("archive", "start", "length").repartitionByRange("archive", "start")
    return near.sortWithinPartitions("archive", "start").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write, index, look up and read back every page.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url``. NULL html is an empty payload and a NULL url an empty one; a page
    without id is stored in full; repeated rows and rows that share an id are
    stored each; an empty table gives no rows.
    """
    captures = write_archives(pages, folder)
    return read_records(look_up(index_captures(captures), captures.select("key")), folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, as read back from archives in the shared folder."""
    return archive_round_trip(read_table(spark, data_dir, "pages"), fresh_folder(spark, "archives"))

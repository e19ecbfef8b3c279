"""Web archives: pages written as gzipped WARC records, and a splittable reader.

Every record is a gzip member of its own.  The reader deals the archives out as
byte ranges: a task looks for the first bytes of a gzip member in its range,
accepts a place where a WARC header decodes, and owns the records that start
inside the range, even if they end beyond it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.operators.joins import maybe_broadcast

# shorter payloads are stored again rather than referred to
MIN_REVISITED = 100
SPLIT_BYTES = 16 << 20
# records that the reader hands over at once
BATCH_BYTES = 4 << 20
_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "urn:page:", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{first}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page into archives in ``folder``.

    Reads ``page_id``, ``url`` and ``html`` (null: empty).  Of pages with equal
    payloads of at least ``MIN_REVISITED`` bytes, that with the smallest page_id
    is stored and the others refer to it.  Returns path and length of the
    archives.  Each attempt of a task writes a file of its own; only files that
    are returned count, so a repeated task leaves no record twice.  Repeated rows
    have a record each; an empty table gives no archives.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digested = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    firsts = maybe_broadcast(stored(
        digested.where(F.octet_length("payload") >= MIN_REVISITED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        name, length = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, first in batch.itertuples(index=False):
                    page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                    packer = zlib.compressobj(3, wbits=31)
                    record = make_record(page_id, url, payload, digest, None if first == page_id else first, date)
                    length += out.write(packer.compress(record) + packer.flush())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [length]})

    rows = digested.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return stored(rows.mapInPandas(write, "path string, length long"), "archives")


def _unpack(file, data: bytes, at: int, offset: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``data[at]``, and where the member ends.

    ``offset`` is where ``data`` starts in the file, which is read on if the
    member is longer.  None if no WARC record begins there, or neither another member
    nor the file's end follows: then it is part of a payload that was stored as it is.
    """
    unpacker, parts, size = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        piece = data[at:at + _STEP] if at < len(data) else file.read_at(_STEP, offset + at)
        if not piece:
            return None
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            return None
        at += len(piece)
        size += len(parts[-1])
        if size >= 5 and not b"".join(parts[:2])[:5] == b"WARC/" and parts[0]:
            return None
    record, end = b"".join(parts), at - len(unpacker.unused_data)
    follows = (unpacker.unused_data[:len(_MAGIC)] if len(unpacker.unused_data) >= len(_MAGIC)
               else file.read_at(len(_MAGIC), offset + end))
    return (record, end) if record.startswith(b"WARC/") and follows in (b"", _MAGIC) else None


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose gzip member starts in bytes ``start`` to ``end`` of a file."""
    data, at = file.read_at(end - start + len(_MAGIC) - 1, start), 0
    while 0 <= (at := data.find(_MAGIC, at)) < end - start:
        found = _unpack(file, data, at, start)
        if found:
            yield found[0]
        at = found[1] if found else at + 1


def parse_record(record: bytes) -> tuple[str | None, ...]:
    """Type, id, id referred to, URI, digest, payload length and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    # names in any case, and any or no space after the colon
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    kind = fields.get("warc-type")
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest"), int(length[1]) if length else None, payload if kind == "response" else None)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of gzipped WARC files, given as ``path`` and ``length``.

    Returns type, record_id, refers_to, uri, digest, length and payload; the
    payload is null where a record only refers to another.  Archives without a
    record, or none at all, give no rows; an archive listed twice is read twice.
    """
    columns = ["type", "record_id", "refers_to", "uri", "digest", "length", "payload"]
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where("length > 0").select("path", "length", F.explode(starts).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, start in batch.itertuples(index=False):
                store, name = _file_system(path)
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for record in records_in_range(file, start, min(length, start + split_bytes)):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    dealt = splits.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path", "start")
    return dealt.mapInPandas(
        read, "type string, record_id string, refers_to string, uri string, digest string, length long, payload binary")

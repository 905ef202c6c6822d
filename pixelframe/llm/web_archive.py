"""Web archives packed as ZIP files: written, indexed and read by range without unpacking.

A package stores ``archive/data.warc.gz``, one gzip member per WARC record, and
``indexes/index.cdxj``, a line per record with its place in the archive. The reader finds both
through the ZIP or ZIP64 central directory and then reads each record's bytes alone. Packages
are written and read by the tasks, through the file system that their folder's URI names; a
repeated task leaves a package that no manifest lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package
from .common import written

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 32 << 20
RECORD = "urn:page:"


def members(file) -> dict[str, tuple[int, int]]:
    """(offset, size) of the data of every stored member of a ZIP file."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x
                                        for x in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            file.seek(offset + 26)
            found[name] = offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + name_n + extra_n + note_n
    return found


def _record(row: dict) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["first_id"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if revisit else http + payload
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{RECORD}{'' if row['page_id'] is None else row['page_id']}>",
            f"WARC-Date: {row['date']}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{digest}",
            *([f"WARC-Refers-To: <{RECORD}{row['first_id']}>"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _packed(folder: str):
    def run(batches: Iterator[pa.RecordBatch]):
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.zip"
            index, at = [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(
                    out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        record = gzip.compress(_record(row), 5, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"]})
    return run


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as packages in ``folder``; returns (package).

    Of equal payloads of at least ``least_bytes`` the row with the least page_id is a response
    and the others revisit it; rows that share that id are all responses. Rows without an id
    revisit those that have one. A null html is an empty payload.
    """
    ship_package(pages.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias(
        "digest"))
    first = keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy(
        "digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    rows = keyed.join(written(first.drop("n"), "copies"), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col(
            "first_id")).alias("first_id"), F.lit(date).alias("date"))
    return written(rows.mapInArrow(_packed(folder), "package string"), "packages")


def _number(text: str) -> int | None:
    digits = text.strip("<>").removeprefix(RECORD)
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]):
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes",
             "payload"]
    kinds = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(),
                                       pa.string(), pa.int64(), pa.binary()])))
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as file:
            found = members(file)
            start, size = found[INDEX]
            file.seek(start)
            for line in file.read(size).splitlines():
                place = json.loads(line)
                file.seek(found[DATA][0] + place["offset"])
                head, _, body = gzip.decompress(file.read(place["length"])).partition(b"\r\n\r\n")
                fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                length = int(http.decode().rsplit("Content-Length: ", 1)[1])
                revisit = fields["WARC-Type"] == "revisit"
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and base64.b32encode(
                        hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record at {place['offset']} in {uri}")
                yield pa.RecordBatch.from_pylist([dict(zip(names, [
                    _number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                    fields["WARC-Type"],
                    _number(fields["WARC-Refers-To"]) if revisit else None, digest, length,
                    None if revisit else payload]))], schema=kinds)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages whose URIs are in ``packages(package)``.

    A revisit has no payload of its own, but the digest and size of the one it refers to.
    """
    ship_package(packages.sparkSession)
    return packages.mapInArrow(
        _read, "page_id bigint, url string, record_type string, refers_to bigint, "
               "payload_digest string, payload_bytes bigint, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to a new scratch folder and read every record back."""
    spark = pages.sparkSession
    packages = write_packages(pages, scratch_path(spark, "archives"))
    return read_packages(packages.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))

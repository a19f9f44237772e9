"""Web archives packaged in ZIP files: written in parallel, read by byte range.

Each archive is a ZIP file with two stored (uncompressed) members: WARC records,
each compressed on its own, and an index of their places. A reader fetches the
directory at the file's end, ZIP64 included, then the index, and from then on
any record with one range read. Nothing is unpacked, and many tasks can share
one large archive. Files are opened through Arrow's file systems, so the folder
may be in any store that those reach.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import arrow_batch, join_small, utf8, written
from lodestar.sources.warehouse import new_warehouse_root

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.idx"
#: An archive is closed once it holds so many bytes or records.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 256 << 20, 200_000
PLACES = "path string, at bigint, size bigint"
PAGES = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_copy: bool) -> bytes:
    """One WARC 1.1 record: a response, or a revisit that keeps only the HTTP header."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if is_copy else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_copy else 'response'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + " ".join(url.split()))
    if is_copy:
        fields.append(f"WARC-Refers-To: {record_name(refers_to)}")
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """A record's page id, URL, type, reference, payload size, digest and payload.

    A revisit's payload is None; its size is the original's, from the HTTP header.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[10:-1]
        return int(number) if number else None

    kind = fields["WARC-Type"]
    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"),
        int(http_fields["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload if kind == "response" else None,
    )


def store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_archives(folder: str, rows: Iterator[tuple]) -> Iterator[str]:
    """Write (page_id, url, payload, refers_to, is_copy) rows; yields each archive's path.

    Names are unique to the attempt, so a task that runs again never touches the
    files of one that succeeded.
    """
    rows = iter(rows)
    row = next(rows, None)
    while row is not None:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        files, inner = store(path)
        index, at = [], 0
        with files.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                while row is not None and at < ARCHIVE_BYTES and len(index) < ARCHIVE_RECORDS:
                    packed = gzip.compress(warc_record(*row), 1)
                    member.write(packed)
                    index.append(struct.pack("<QQ", at, len(packed)))
                    at += len(packed)
                    row = next(rows, None)
            archive.writestr(INDEX, b"".join(index))
        yield path


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Where each stored member's header begins, and its size, from the directory.

    Reads the end record, the ZIP64 end record where the archive has one, and the
    central directory; sizes and places beyond 32 bits come from the extra field.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end record")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, begin = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(begin)
    listing, members, at = file.read(length), {}, 0
    while at < length:
        method, = struct.unpack_from("<H", listing, at + 10)
        packed, plain, n, extra, comment = struct.unpack_from("<IIHHH", listing, at + 20)
        header, = struct.unpack_from("<I", listing, at + 42)
        name = listing[at + 46 : at + 46 + n].decode()
        field, stop = at + 46 + n, at + 46 + n + extra
        while field < stop:
            kind, width = struct.unpack_from("<HH", listing, field)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", listing, field + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            field += 4 + width
        if method == 0:
            members[name] = (header, packed)
        at = stop + comment
    return members


def member_start(file, header: int) -> int:
    """Where a member's data begins, after its own header."""
    file.seek(header)
    name, extra = struct.unpack_from("<HH", file.read(30), 26)
    return header + 30 + name + extra


def record_places(path: str) -> list[tuple[str, int, int]]:
    """Path, place and size of each record of an archive, from its index member."""
    files, inner = store(path)
    with files.open_input_file(inner) as file:
        members = zip_members(file)
        begin = member_start(file, members[RECORDS][0])
        file.seek(member_start(file, members[INDEX][0]))
        return [(path, begin + at, n) for at, n in struct.iter_unpack("<QQ", file.read(members[INDEX][1]))]


def archive_pages(
    pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record for each page; returns the archives' paths.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest id becomes the response and the others revisits of it. Null
    payloads are empty. Rows that repeat the largest id are all responses.
    """
    spark = pages.sparkSession
    folder = folder or new_warehouse_root(spark, "archives")
    files, inner = store(folder)
    files.create_dir(inner)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    copies = written(shared, "shared_payloads")
    decided = join_small(rows, copies, F.col("digest") == F.col("_digest"))
    is_copy = F.col("original").isNotNull() & ~F.col("page").eqNullSafe(F.col("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                ids, urls, _, refs, flags = (c.to_pylist() for c in batch.columns)
                yield from zip(ids, urls, utf8(batch.column(2)), refs, flags, strict=True)

        for path in write_archives(folder, each()):
            yield arrow_batch([(path,)], "path string")

    made = decided.select("page", "url", "payload", "original", is_copy.alias("is_copy")).mapInArrow(run, "path string")
    return written(made, "archive_list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``, read by byte range.

    Returns the page id, URL, record type, the page a revisit refers to, the full
    payload's size and base-32 SHA-1, and (unless ``payloads`` is off) the payload
    itself, which is null for revisits.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield arrow_batch(record_places(path), PLACES)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows, held = [], 0
            for path, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != opened:
                    if file is not None:
                        file.close()
                    files, inner = store(path)
                    opened, file = path, files.open_input_file(inner)
                file.seek(at)
                record = parse_record(gzip.decompress(file.read(size)))
                rows.append(record if payloads else (*record[:-1], None))
                held += size
                if held > 8 << 20:
                    yield arrow_batch(rows, PAGES)
                    rows, held = [], 0
            yield arrow_batch(rows, PAGES)
        if file is not None:
            file.close()

    # Records are dealt out in runs, so each task reads neighbouring ranges. The number of tasks
    # is given: by the few bytes of a place, adaptive execution would read all records in one.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = archives.select("path").repartition(tasks, "path").mapInArrow(places, PLACES)
    run_of = F.floor(F.col("at") / (1 << 20))
    spread = listed.repartition(tasks, F.col("path"), run_of).sortWithinPartitions("path", "at")
    read = spread.mapInArrow(records, PAGES)
    return read if payloads else read.drop("payload")

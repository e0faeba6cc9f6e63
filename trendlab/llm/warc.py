"""Web archives: writing pages as WARC records, and a reader that survives damage.

Each record is its own gzip member. The blank lines that close a record are a
member of their own, always the same bytes, so Spark's text writer can put them
between records and archives reach any file system that Spark can write to.

The reader checks each member and record. Where a check fails, it searches for
the next valid member, or in unpacked archives the next version line, goes on
from there, and reports the bytes it passed over as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
# Payloads shorter than this are stored again instead of pointing to an equal one.
REVISIT_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "file string, start long, stop long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_length long, payload binary"
)
READ_COLUMNS = [column.split()[0] for column in RECORD.split(", ")]


def _packed(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


CLOSING = _packed(b"\r\n\r\n")


def _record(row: dict) -> bytes:
    """One packed record without its closing blank lines."""
    payload = (row["payload"] or "").encode()
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["captured"],
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]) if row["url"] else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": SAME_PAYLOAD if row["refers_to"] else None,
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["refers_to"] else http + payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return _packed(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block)


def write_archives(
    pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
    records_per_file: int = 20_000,
) -> None:
    """Write every page as a record into packed archives below ``path``.

    Among pages with equal payloads of at least 1000 bytes, the one with the
    largest id is stored and the others become revisit records that point to
    it; rows that repeat that id are all stored. Smaller payloads are always
    stored. A null page is stored with an empty payload; one without id gets
    the record id ``urn:page:null`` and is never pointed to.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.coalesce("payload", F.lit(""))))
    stored = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("times"))
        .where("times > 1 and stored is not null")
        .select("digest", "stored")
    )
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("null")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.concat(F.lit("urn:page:"), F.col("stored").cast("string")))
    captured = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pack = F.arrow_udf(lambda records: pa.array([_record(r.as_py()) for r in records], pa.binary()), "binary")
    record = F.struct(
        record_id.alias("record_id"), "url", "payload", captured.alias("captured"),
        F.when(F.col("stored").isNotNull(), refers_to).alias("refers_to"),
    )
    (
        rows.join(stored, "digest", "left")
        .select(pack(record).cast("string").alias("value"))
        .write.option("lineSep", CLOSING.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _fields(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def _plain(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps in unpacked bytes: start, end, problem, header fields, block."""
    at = 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        problem, line = "no version line", VERSION_LINE.match(data, at)
        if line:
            blank = re.compile(rb"\r?\n\r?\n").search(data, at)
            fields = _fields(data[at : blank.start()]) if blank else {}
            length = fields.get("content-length", "")
            stop = blank.end() + int(length) if blank and length.isascii() and length.isdigit() else -1
            if not 0 <= stop <= len(data):
                problem = "no usable length" if stop < 0 else "cut short"
            elif data[stop : stop + 2] not in (b"\r\n", b"\n\r", b"\n\n", b""):
                problem = "wrong length"
            elif not _digest_holds(fields, block := data[blank.end() : stop]):
                problem = "wrong digest"
            else:
                yield at, stop, None, fields, block
                at = stop
                continue
        following = VERSION_LINE.search(data, at + 1)
        stop = following.start() if following else len(data)
        yield at, stop, problem, {}, b""
        at = stop


def _payload(fields: dict[str, str], block: bytes) -> bytes:
    """The block without its HTTP header."""
    if fields.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


def _digest_holds(fields: dict[str, str], block: bytes) -> bool:
    """Whether a stored payload has the SHA-1 that its header gives; other algorithms are taken on trust."""
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "revisit" or algorithm != "sha1" or len(digest) != 40:
        return True
    return hashlib.sha1(_payload(fields, block)).hexdigest() == digest.lower()


def _unpack(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """A whole gzip member that starts at ``at`` and passes its checksum, and where it ends."""
    unpack, parts, position = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and position < len(data):
            parts.append(unpack.decompress(data[position : position + (1 << 16)]))
            position += 1 << 16
    except zlib.error:
        return None
    return (b"".join(parts), min(position, len(data)) - len(unpack.unused_data)) if unpack.eof else None


def parse_archive(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records and gaps of a whole archive, packed or not; positions are those in the file."""
    if not data.startswith(MAGIC) and VERSION_LINE.search(data):
        yield from _plain(data)
        return
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        member = _unpack(view, at) if data.startswith(MAGIC, at) else None
        if member is None:
            gap = at if gap is None else gap
            at = data.find(MAGIC, at + 1)
            at = len(data) if at < 0 else at
            continue
        if gap is not None:
            yield gap, at, "damaged member", {}, b""
            gap = None
        content, stop = member
        for _, _, problem, fields, block in _plain(content):
            yield at, stop, problem, fields, block
        at = stop
    if gap is not None:
        yield gap, len(data), "damaged member", {}, b""


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows, size = [], 0
            for start, stop, problem, fields, block in parse_archive(content.as_py()):
                payload, length = _payload(fields, block), fields.get("x-payload-length", "")
                digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
                rows.append((
                    path, start, stop, problem, fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>") or None,
                    fields.get("warc-target-uri"), fields.get("warc-refers-to", "").strip("<>") or None, digest,
                    int(length) if length.isascii() and length.isdigit() else None if problem else len(payload),
                    None if problem else payload,
                ))
                size += len(payload)
                if size > 4 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[column.split()[1]] for column in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)], names=READ_COLUMNS
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, and a row for each byte range that could not be read.

    ``problem`` is null for a record; for a gap it says what failed, and
    ``start`` and ``stop`` give the range to quarantine. Each archive is read
    by one task as a whole, so files should be well below the 2 GB that one
    row can hold; ``write_archives`` cuts them by number of records. Empty
    files have no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read, RECORD)

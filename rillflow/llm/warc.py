"""Web archives (WARC): write pages with repeated payloads as revisits, and read archives that are damaged.

The reader checks every record.  Where a check fails it looks for the next start of a compressed member
or the next version line at which a whole record can be read, and goes on from there.  The bytes it
passed over are reported with the reason, so nothing is lost in silence.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import run_folder, ship_package

MIN_REVISIT = 100                    # bytes; shorter payloads are written every time
RECORD_URN = "urn:record:"           # before the id of a page in the id of its record
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("file string, offset long, length long, problem string, record_type string, record_id string, "
                  "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")

_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
_START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]|WARC/1\.[01]\r\n")
_STEP = 1 << 14                      # compressed bytes handed to the decoder at a time
_BATCH = 16 << 20                    # payload bytes in a batch of records read
_END = b"\r\n\r\n"


# ---------------------------------------------------------------- writing

def _members(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte, which is zero: the top byte of a length under 16 MB.

    A longer record is followed by an empty member, which ends in a zero too.
    """
    def member(record: bytes) -> bytes:
        data = zlib.compress(record, wbits=31)
        return (data if len(record) < 1 << 24 else data + _EMPTY_MEMBER)[:-1]
    return pa.array([member(r) for r in records.to_pylist()], pa.binary())


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(name), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")),
                                 F.lit("")) for name, value in fields))


def _record(captured: Column) -> Column:
    """A whole record of the columns id, url, payload, digest and head."""
    def urn(key: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_URN}"), F.url_encode(F.col(key).cast("string")), F.lit(">"))

    url = F.col("url")
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    revisit = F.col("head").isNotNull()
    http = _lines(("HTTP/1.1 200 OK", ""), ("Content-Type: ", "text/html; charset=utf-8"),
                  ("Content-Length: ", F.octet_length("payload").cast("string")), ("", ""))
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = _lines(
        ("WARC/1.1", ""), ("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID: ", F.coalesce(urn("id"), F.lit(f"<{RECORD_URN}>"))),
        ("WARC-Date: ", F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI: ", url),
        ("WARC-Payload-Digest: sha256:", F.col("digest")), ("WARC-Refers-To: ", F.when(revisit, urn("head"))),
        ("WARC-Profile: ", F.when(revisit, REVISIT_PROFILE)), ("Content-Type: ", "application/http;msgtype=response"),
        ("Content-Length: ", F.octet_length(block).cast("string")), ("", ""))
    return F.concat(header.cast("binary"), block, F.lit(_END))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit: int = MIN_REVISIT, compress: bool = True,
                   captured: Column | None = None) -> None:
    """Write a record of every page into new WARC files under ``folder``, one file per task.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one with the smallest id is a
    response and the others are revisits that name it.  Rows that share that id are all responses.  Null
    payloads are empty; null ids give records without an id in their name and come first only where all
    ids are null; a null URL is left out.  Other columns are ignored.  An empty table gives no records.

    ``compress`` makes every record a gzip member of its own, as archives are kept.  ``captured`` is the
    time of capture, by default the time of the run.  Spark's text writer stores the files, on whatever
    file system ``folder`` names, and ends each record with its last byte.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # written, so that Spark knows the size of the repeated payloads' table when it plans the join
    heads = os.path.join(run_folder(spark, "archive-revisits"), "heads")
    (rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest")
         .agg(F.min("id").alias("head"), F.count("*").alias("copies")).where("copies > 1 AND head IS NOT NULL")
         .select("digest", "head").write.parquet(heads))
    rows = rows.join(spark.read.parquet(heads), "digest", "left").withColumn(
        "head", F.when(~F.col("head").eqNullSafe(F.col("id")), F.col("head")))
    record = _record(F.current_timestamp() if captured is None else captured)
    if compress:
        record, last = F.arrow_udf(_members, "binary")(record), "\0"
    else:
        record, last = F.substring(record, F.lit(1), F.octet_length(record) - 1), "\n"
    rows.select(record.cast("string").alias("value")).write.option("lineSep", last).text(folder)


# ---------------------------------------------------------------- reading

class Damaged(Exception):
    """No whole record starts here.  ``end`` is known if only its content is wrong."""

    def __init__(self, reason: str, end: int | None = None):
        super().__init__(reason)
        self.end = end


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _matches(digest: str, payload: bytes) -> bool:
    """Whether a digest such as ``sha256:...``, in hexadecimal or base 32, is that of the payload."""
    name, _, value = digest.partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name.lower(), payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _parse(data, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start`` of ``data``, and where it ends."""
    if not _START.match(data, start) or data[start] != 87:
        raise Damaged("no version line")
    head_end = data.find(_END, start)
    fields = _fields(data[start: max(head_end, start)])
    size = fields.get("content-length", "")
    if head_end < 0 or not (size.isascii() and size.isdigit()):
        raise Damaged("unreadable header")
    at, end = head_end + 4, head_end + 4 + int(size)
    if data[end: end + 4] != _END:
        raise Damaged("wrong length")
    if not {"warc-type", "warc-record-id"} <= fields.keys():
        raise Damaged("incomplete header", end + 4)
    block, kind, length = data[at:end], fields.get("warc-type"), None
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        length = _fields(http).get("content-length", "")
    digest = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        return {"fields": fields, "payload": None, "payload_bytes": int(length) if length and length.isdigit() else None,
                "payload_digest": digest.partition(":")[2] or None}, end + 4
    if not _matches(digest, payload):
        raise Damaged("wrong payload digest", end + 4)
    return {"fields": fields, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest()}, end + 4


def _member(data: bytes, start: int) -> tuple[dict | None, int]:
    """The record in the gzip member at ``start``, or none if the member is empty, and where it ends."""
    decoder, parts, at = zlib.decompressobj(31), [], start
    try:
        while not decoder.eof and at < len(data):
            parts.append(decoder.decompress(data[at: at + _STEP]))
            at += _STEP
    except zlib.error:
        raise Damaged("unreadable member") from None
    if not decoder.eof:
        raise Damaged("incomplete member")
    end, content = min(at, len(data)) - len(decoder.unused_data), b"".join(parts)
    if not content:
        return None, end
    try:
        record, used = _parse(content, 0)
    except Damaged as damage:
        raise Damaged(str(damage), end) from None
    if used != len(content):
        raise Damaged("wrong length", end)
    return record, end


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict | None]]:
    """``(start, end, problem, record)`` of every whole record in ``data`` and of every gap between them.

    Records and gaps are in order and together cover all of ``data`` but empty members.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            record, end = (_member if data[at] == 0x1F else _parse)(data, at)
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            if damage.end is None:
                following = _START.search(data, at + 1)
                at = following.start() if following else len(data)
            else:
                at = damage.end
            continue
        if gap is not None:
            yield gap, at, problem, None
            gap = None
        if record is not None:
            yield at, end, None, record
        at = end
    if gap is not None:
        yield gap, len(data), problem, None


def _uri(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def _reader(payloads: bool):
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)],
                                          names=[c.split()[0] for c in RECORD_COLUMNS.split(", ")])

    def run(batches):
        for files in batches:
            for path, content in zip(files.column("path"), files.column("content")):
                rows, size, path = [], 0, path.as_py()
                for start, end, problem, record in salvage(content.as_py()):
                    found = record or {}
                    fields, payload = found.get("fields", {}), found.get("payload") if payloads else None
                    rows.append((path, start, end - start, problem, fields.get("warc-type"), _uri(fields.get("warc-record-id")),
                                 _uri(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                                 found.get("payload_bytes"), found.get("payload_digest"), payload))
                    size += 500 + len(payload or b"")
                    if size > _BATCH:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)
    return run


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under ``folder``, compressed or not, and every damaged stretch.

    Columns are file, offset, length, problem, record_type, record_id, refers_to, target_uri,
    payload_bytes, payload_digest (SHA-256) and payload.  A row with a ``problem`` is a gap: bytes of the
    file that hold no whole record; its other columns are null.  Size and digest of a revisit are those
    its header states; its payload is null.  Without ``payloads`` none are returned, but all are checked.
    A task holds one file at a time in memory, so files must be well below 2 GB.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInArrow(_reader(payloads), RECORD_COLUMNS)


def page_key(record_id: Column) -> Column:
    """The id of the page behind a record id made by :func:`write_archives`; null where it had none."""
    return F.nullif(F.url_decode(F.replace(record_id, F.lit(RECORD_URN), F.lit(""))), F.lit(""))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives; return size, digest and kind of each record as read back."""
    folder = os.path.join(run_folder(spark, "web-archives"), "archives")
    write_archives(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")), folder)
    return read_archives(spark, folder, payloads=False).where("problem IS NULL").select(
        page_key(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_key(F.col("refers_to")).cast("long").alias("refers_to"))

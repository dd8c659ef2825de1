"""Web archives: exact round trips, revisits against a plain version, and recovery from damage."""

from __future__ import annotations

import glob
import gzip
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from rillflow.llm.warc import page_key, read_archives, salvage, write_archives

COLUMNS = "page_id long, url string, html string, head string, digest string, payload string"
LONG = "<p>é漢🙂</p>" * 20


def page_rows():
    texts = [LONG, None, "", "short", "short", LONG, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
             "\r\n\r\n" * 30, "\x00\x1f" * 60, "z" * (17 << 20), LONG]
    rows = [(50 - i, f"http://a.example/{i} b\r\nX: 1", t, "h", "d", "p") for i, t in enumerate(texts)]
    return [*rows, (None, None, LONG, "", "", ""), (None, None, "n" * 200, "", "", ""), (None, None, "n" * 200, "", "", ""), rows[3], rows[14]]


def expected(rows):
    smallest = {}
    for key, _, html, *_ in rows:
        if html and len(html.encode()) >= 100 and key is not None:
            smallest[html] = min(key, smallest.get(html, key))
    out = []
    for key, _, html, *_ in rows:
        data = (html or "").encode()
        head = smallest.get(html)
        first = head is None or head == key
        out.append((key, len(data), hashlib.sha256(data).hexdigest(), "response" if first else "revisit", None if first else head))
    return sorted(out, key=str)


@pytest.mark.parametrize("compress", [True, False])
def test_archives_come_back_whole(spark, tmp_path, compress):
    rows, folder = page_rows(), str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, COLUMNS).repartition(3), folder, compress=compress)
    found = read_archives(spark, folder).withColumns({"key": page_key(F.col("record_id")).cast("long"),
                                                      "of": page_key(F.col("refers_to")).cast("long")}).collect()
    assert [r.problem for r in found] == [None] * len(rows)
    assert sorted(((r.key, r.payload_bytes, r.payload_digest, r.record_type, r.of) for r in found), key=str) == expected(rows)
    by_key = {row[0]: row for row in rows}
    for r in found:
        if r.record_type == "response" and r.key is not None:
            assert bytes(r.payload).decode() == (by_key[r.key][2] or "")
            assert r.target_uri == by_key[r.key][1].replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A")


def test_archives_are_plain_gzip_files(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(page_rows()[:5], COLUMNS).coalesce(1), folder)
    data = b"".join(gzip.open(path).read() for path in glob.glob(os.path.join(folder, "part-*")))
    assert data.count(b"WARC-Type: response\r\n") == 5 and data.endswith(b"\r\n\r\n")


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], COLUMNS), folder)
    assert read_archives(spark, folder).collect() == []


def record(number, size=300):
    payload = random.Random(number).randbytes(size)
    digest = hashlib.sha256(payload).hexdigest()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:{number}>\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
            f"Content-Length: {size}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [True, False])
def test_records_after_damage_are_recovered(compress):
    """Deliberately corrupted bytes: every record that was not touched is read, and gaps cover the rest."""
    rng = random.Random(8)
    records = [gzip.compress(record(n)) if compress else record(n) for n in range(12)]
    starts = [sum(map(len, records[:n])) for n in range(13)]
    whole = b"".join(records)
    assert [r[:3] for r in salvage(whole)] == [(a, b, None) for a, b in zip(starts, starts[1:])]
    for _ in range(300):
        kind, at = rng.choice(["flip", "cut", "insert"]), rng.randrange(len(whole))
        size = rng.randint(1, 700)
        if kind == "flip":
            data = whole[:at] + bytes([whole[at] ^ (1 << rng.randrange(8))]) + whole[at + 1:]
            hit = {n for n in range(12) if starts[n] <= at < starts[n + 1]}
        elif kind == "cut":
            data = whole[:at] + whole[at + size:]
            hit = {n for n in range(12) if starts[n] < at + size and at < starts[n + 1]}
        else:
            data = whole[:at] + rng.randbytes(size) + whole[at:]
            hit = {n for n in range(12) if starts[n] < at < starts[n + 1]}
        found = list(salvage(data))
        assert all(a[1] == b[0] for a, b in zip(found, found[1:]))
        assert not found or (found[0][0], found[-1][1]) == (0, len(data))
        read = {r["fields"]["warc-record-id"] for *_, r in found if r}
        assert {f"<urn:record:{n}>" for n in range(12) if n not in hit} <= read
        for start, end, problem, r in found:
            assert (problem is None) == (r is not None)


def test_a_record_inside_a_damaged_payload_is_not_taken_for_one():
    inner = record(99)
    outer = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:0>\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\nContent-Length: {len(inner)}\r\n\r\n"
             ).encode() + inner + b"\r\n\r\n"
    assert [x[:3] for x in salvage(outer + record(1))] == [
        (0, len(outer), "wrong payload digest"), (len(outer), len(outer) + len(record(1)), None)]

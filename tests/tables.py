"""Build small shop-table folders from hand-written rows for job tests."""

from __future__ import annotations

import datetime as dt
import os

from rillflow.sources.tables import SCHEMAS

_FIELDS = {name: schema.fieldNames() for name, schema in SCHEMAS.items()}


def ts(millis: int) -> dt.datetime:
    """UTC timestamp of epoch milliseconds."""
    return dt.datetime.fromtimestamp(millis / 1000, tz=dt.timezone.utc)


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write every shop table into ``folder``; tables not given are written empty.

    Rows are dicts; missing columns are null.
    """
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f) for f in _FIELDS[name]) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def clicks(*rows, start_seq: int = 0) -> list[dict]:
    """page_hits rows from (user, url, ts_ms[, ingest_ms]) tuples; seq is the row position."""
    out = []
    for i, row in enumerate(rows):
        user, url, ts_ms = row[:3]
        ingest = row[3] if len(row) > 3 else ts_ms
        out.append({"seq": start_seq + i, "user": user, "url": url, "ts_ms": ts_ms, "ingest_ts": ts(ingest)})
    return out

"""Streams stopped part-way and restarted from their checkpoints give the same final tables as one batch run."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from conftest import tables
from shoplens.sources import schemas
from shoplens.plans import quality


def _split(table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Write ``table`` of sf0.01 in ``order`` as ``parts`` files into a staging folder; return it and the files."""
    staging = tempfile.mkdtemp(prefix="shoplens-split-")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = f"{tables('sf0.01')}/{table}.parquet"
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    step = n // parts + 1
    files = []
    for i in range(parts):
        path = f"{staging}/{table}-{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS k FROM read_parquet('{src}')) "
            f"WHERE k > {i * step} AND k <= {(i + 1) * step}) TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return staging, files


def _deliver(files: list[str], inbox: str) -> None:
    for f in files:
        os.link(f, os.path.join(inbox, os.path.basename(f)))


HIT = {"hit_type": "PAGE", "page_path": "/", "action_type": "0"}


def _write_hits(spark, inbox, name, hits):
    """Made-up hits: (client, uuid, minutes after noon, minutes until received)."""
    noon = datetime.datetime(2017, 5, 1, 12)
    minutes = lambda n: datetime.timedelta(minutes=n)
    rows = [{**HIT, "client_id": c, "hit_uuid": u, "hit_ts": noon + minutes(at), "received_at": noon + minutes(at + wait)} for c, u, at, wait in hits]
    columns = schemas.HIT_LOG
    spark.createDataFrame([tuple(r.get(f.name) for f in columns.fields) for r in rows], columns).coalesce(1).write.parquet(f"{inbox}/{name}")


def _session(visit_id, day, exported, pageviews, date=None):
    """A made-up session export with one visit."""
    row = {f.name: None for f in schemas.SESSIONS.fields}
    totals = {f.name: None for f in schemas.SESSIONS["totals"].dataType.fields} | {"visits": 1, "pageviews": pageviews}
    row |= {"fullVisitorId": "v", "visitId": visit_id, "visitNumber": 1, "visitStartTime": visit_id, "date": date or day.strftime("%Y%m%d")}
    return row | {"totals": totals, "exported_at": exported, "session_date": day}


def _write_sessions(spark, path, rows, by_day=False):
    writer = spark.createDataFrame(rows, schemas.SESSIONS).coalesce(1).write.mode("overwrite")
    (writer.partitionBy("session_date") if by_day else writer).parquet(path)


def test_a_clean_export_breaks_no_rule(spark):
    out = tempfile.mkdtemp(prefix="out-")
    rows = [_session(1, datetime.date(2017, 1, 5), datetime.datetime(2017, 1, 6), 1)]
    found = quality.validate_sessions(spark, spark.createDataFrame(rows, schemas.SESSIONS), f"{out}/q").collect()
    assert [r.violations for r in found] == [0] * 5

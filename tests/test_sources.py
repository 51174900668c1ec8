"""CSV parsing, webhook envelopes and signatures on small made-up inputs, plus stored data checks."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import tempfile

from pyspark.sql import functions as F

from larder import schemas
from larder.plans import ledger_jobs, warehouse_jobs
from larder.sources import csv_uploads
from tests import sequential_model as model
from tests.conftest import data_root

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _uploads(spark, files):
    return spark.createDataFrame(
        [(i + 1, 1, 9, T0, f"f{i}.csv", c) for i, c in enumerate(files)],
        "upload_id BIGINT, organization_id BIGINT, uploaded_by BIGINT, uploaded_at TIMESTAMP, "
        "file_name STRING, content STRING",
    )


def test_csv_by_header_with_quotes_bom_crlf_and_blank_lines(spark):
    files = [
        "﻿extra,event_id,quantity,sku,event_type\r\n"
        '"a,b",k1, 7 ,007,SALE\r\n\r\nx,"k""2",7.0,,PURCHASE\r\n',
        "SKU,event_type,qty,event_id\nA,SALE,1,k\n",
    ]
    rows = csv_uploads.read_event_csv(_uploads(spark, files)).orderBy("row_number").collect()
    assert [(r["row_number"], r["sku"], r["event_type"], r["quantity"], r["event_id"]) for r in rows] == [
        (1, "007", "SALE", " 7 ", "k1"),
        (2, None, "PURCHASE", "7.0", 'k"2'),
    ]
    rejected = csv_uploads.rejected_uploads(_uploads(spark, files)).collect()
    assert [r["upload_id"] for r in rejected] == [2]
    assert "sku" in rejected[0]["error"] and "quantity" in rejected[0]["error"]


def test_csv_cells_may_hold_line_breaks(spark):
    files = [
        'sku,event_type,quantity,event_id,"long\nname"\r\nA,SALE,1,"k\r\n1",x\r\n\r\n"B\n\n,""b""",SALE,2,k2,y\r\n',
        # A quote that is never closed, or inside a cell, is an ordinary character.
        'sku,event_type,quantity,event_id\n5" pan,SALE,3,k3\n"open,SALE,4,k4\nC\rc,SALE,5,k5',
    ]
    rows = csv_uploads.read_event_csv(_uploads(spark, files)).orderBy("upload_id", "row_number").collect()
    assert [(r["row_number"], r["sku"], r["quantity"], r["event_id"]) for r in rows] == [
        (1, "A", "1", "k\r\n1"), (2, 'B\n\n,"b"', "2", "k2"),
        (1, '5" pan', "3", "k3"), (2, '"open', "4", "k4"), (3, "C\rc", "5", "k5"),
    ]


def test_csv_parser_equals_python_csv_on_stored_uploads(spark):
    root = data_root("odd")
    t = spark.read.parquet(f"{root}/csv_uploads.parquet")
    got = {
        (r["upload_id"], r["row_number"]): (r["sku"], r["event_type"], r["quantity"], r["event_id"])
        for r in csv_uploads.read_event_csv(t).collect()
    }
    want = {}
    for u in model.table(root, "csv_uploads"):
        header, rows = model.parse_csv(u["content"])
        if any(c not in header for c in model.REQUIRED):
            continue
        for n, cells in enumerate(rows, start=1):
            want[(u["upload_id"], n)] = tuple(
                cells[header.index(c)] if header.index(c) < len(cells) and cells[header.index(c)] != ""
                else None
                for c in model.REQUIRED
            )
    assert got == want


def _deliveries(spark, bodies, org=1, signatures=None):
    sigs = signatures or [None] * len(bodies)
    return spark.createDataFrame(
        [(i + 1, org, T0, b, s) for i, (b, s) in enumerate(zip(bodies, sigs))],
        "delivery_id BIGINT, organization_id BIGINT, received_at TIMESTAMP, body BINARY, signature STRING",
    )


def _orgs(spark, secret):
    return spark.createDataFrame(
        [(1, "a", secret, True, T0), (2, "b", None, True, T0)],
        "id BIGINT, name STRING, webhook_secret STRING, is_active BOOLEAN, created_at TIMESTAMP",
    )


def test_whole_quantities_are_not_rounded(spark):
    texts = ["7", " 7.0", "7.00000000001", "7.5", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = rows.orderBy("i").select(ledger_jobs.whole_quantity(F.col("t"))).collect()
    assert [r[0] for r in got] == [7, 7, None, None, None, None]


def test_carriage_return_alone_stays_in_its_cell(spark):
    files = ["sku,event_type,quantity,event_id\r\nA\rB,SALE,1,k1\r\nC,SALE,2,k2\n"]
    rows = csv_uploads.read_event_csv(_uploads(spark, files)).orderBy("row_number").collect()
    assert [(r["sku"], r["event_id"]) for r in rows] == [("A\rB", "k1"), ("C", "k2")]


def test_empty_ledger_has_no_dates_and_exports_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], schemas.TABLES["ledger_events"]).write.parquet(f"{root}/ledger_events.parquet")
    assert warehouse_jobs.dim_dates(spark, root).count() == 0
    runs = warehouse_jobs.export_incremental(spark, root).collect()
    assert [(r["rows_exported"], r["checkpoint_updated"]) for r in runs] == [(0, False)] * 3

"""Ledger rules: golden cases on small hand-built batches and a brute-force model on stored data."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.plans import ledger_jobs
from tests import sequential_model as model
from tests.conftest import data_root

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LEDGER_SCHEMA = (
    "id BIGINT, event_id STRING, organization_id BIGINT, product_id BIGINT, event_type STRING, "
    "quantity BIGINT, created_by_id BIGINT, created_at TIMESTAMP"
)
REQUEST_SCHEMA = (
    "seq BIGINT, organization_id BIGINT, product_id BIGINT, event_type STRING, quantity BIGINT, "
    "event_id STRING, actor BIGINT, at TIMESTAMP"
)


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(i + 1, k, o, p, t, q, None, T0) for i, (k, o, p, t, q) in enumerate(rows)], LEDGER_SCHEMA
    )


def _products(spark, ids, org=1):
    return spark.createDataFrame(
        [(i, org, f"p{i}", f"SKU-{i}", None, T0) for i in ids],
        "id BIGINT, organization_id BIGINT, name STRING, sku STRING, unit STRING, created_at TIMESTAMP",
    )


def _recipes(spark, edges, org=1):
    return spark.createDataFrame(
        [(i + 1, org, d, c, q, T0) for i, (d, c, q) in enumerate(edges)],
        "id BIGINT, organization_id BIGINT, finished_product_id BIGINT, "
        "component_product_id BIGINT, quantity BIGINT, created_at TIMESTAMP",
    )


def _stock(ledger_rows, added, product):
    base = sum(q for _, _, p, _, q in ledger_rows if p == product)
    return base + sum(r["delta"] for r in added if r["line_product_id"] == product)


@pytest.mark.parametrize("sf", ["odd"])
def test_apply_events_equals_sequential_model(spark, sf):
    root = data_root(sf)
    got = {r["seq"]: (r["status"], r["applied"]) for r in ledger_jobs.apply_events(spark, root).collect()}
    assert got == model.apply_events_model(root)


@pytest.mark.parametrize("sf", ["odd"])
def test_csv_ingest_equals_sequential_model(spark, sf):
    root = data_root(sf)
    got = {(r["upload_id"], r["row_number"]): r["status"]
           for r in ledger_jobs.ingest_events(spark, root).collect()}
    assert got == model.ingest_csv_model(root)


@pytest.mark.parametrize("sf", ["odd"])
def test_webhook_ingest_equals_sequential_model(spark, sf):
    root = data_root(sf)
    got = {(r["delivery_id"], r["row_number"]): r["status"]
           for r in ledger_jobs.ingest_webhooks(spark, root).collect()}
    assert got == model.ingest_webhooks_model(root)


def test_ingest_summary_adds_up(spark):
    root = data_root("sf0.001")
    bad = ledger_jobs.ingest_summary(spark, root).where(
        F.col("rows_processed") != F.col("rows_succeeded") + F.col("rows_failed")
    )
    assert bad.count() == 0


@pytest.mark.parametrize("lines_of", [ledger_jobs._csv_lines, ledger_jobs._webhook_lines])
def test_imports_parse_their_input_once(spark, lines_of):
    """The requests of an import are read back from storage, not parsed by every later step."""
    # Made up for the test: one uploaded file and one delivery.
    rows = {
        "csv_uploads": [(1, 1, 1, T0, "a.csv", "sku,event_type,quantity,event_id\nSKU-7,SALE,1,s1\n")],
        "webhook_deliveries": [(1, 1, T0, bytearray(b"{}"), "unsigned")],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.TABLES.items()}
    requests, _ = lines_of(SimpleNamespace(spark=spark, **tables))
    plan = requests._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan

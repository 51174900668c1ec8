"""Purchasing and catalog request streams against plain sequential models, plus listings."""

from __future__ import annotations

import pytest

from larder.plans import catalog_jobs, intake_jobs
from tests import purchasing_model as model
from tests.conftest import data_root
from tests.sequential_model import table


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_order_stream_equals_model(spark, sf):
    root = data_root(sf)
    got = {r["request_id"]: r["accepted"] for r in intake_jobs.apply_order_requests(spark, root).collect()}
    assert got == model.apply_order_requests_model(root)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_catalog_stream_equals_model(spark, sf):
    root = data_root(sf)
    got = {r["change_id"]: r["accepted"] for r in intake_jobs.apply_catalog_changes(spark, root).collect()}
    assert got == model.apply_catalog_changes_model(root)


@pytest.mark.parametrize(
    "job,actions",
    [
        (catalog_jobs.apply_order_line_changes, {"ADD_LINE", "UPDATE_LINE", "REMOVE_LINE"}),
        (catalog_jobs.submit_orders, {"SUBMIT"}),
    ],
)
def test_single_action_jobs_equal_model(spark, job, actions):
    root = data_root("odd")
    got = {r["request_id"]: r["accepted"] for r in job(spark, root).collect()}
    assert got == model.apply_order_requests_model(root, actions)


def test_receipts_follow_accepted_receives(spark):
    root = data_root("odd")
    accepted = {k for k, v in model.apply_order_requests_model(root, {"RECEIVE"}).items() if v}
    rows = catalog_jobs.receive_orders(spark, root).collect()
    assert {r["request_id"] for r in rows} <= accepted
    assert all(r["event_id"].startswith("po-") for r in rows)
    assert len({r["event_id"] for r in rows}) == len(rows)


def test_recipe_edits_equal_model(spark):
    root = data_root("odd")
    got = {r["id"]: r["quantity"] for r in catalog_jobs.apply_recipe_changes(spark, root).collect()}
    assert got == model.recipe_items_after_edits(root)


def test_orders_listing_keeps_empty_orders(spark):
    root = data_root("sf0.01")
    rows = catalog_jobs.orders_with_lines(spark, root).collect()
    orders = table(root, "purchase_orders")
    assert len(rows) == len(orders)
    for r in rows:
        ids = [ln["id"] for ln in r["lines"]]
        assert ids == sorted(ids)

"""The audit trail and the model registry, as their jobs leave them."""

from __future__ import annotations

from larder.plans import catalog_jobs, forecast_jobs
from larder.sources.tables import Tables
from tests.conftest import data_root


def test_audit_trail_names_every_action(spark):
    root = data_root("sf0.001")
    t = Tables(spark, root)
    rows = catalog_jobs.audit_trail(spark, root).collect()
    count = {a: [r for r in rows if r["action"] == a] for a in ("replay", "export", "po_submitted", "po_received")}
    assert sum(map(len, count.values())) == len(rows)
    assert len(count["replay"]) == t.ledger_events.where("organization_id is not null").select("organization_id").distinct().count()
    assert sum(int(r["detail"].split("=")[1]) for r in count["export"]) == t.ledger().count()
    submitted = catalog_jobs.submit_orders(spark, root).where("accepted").collect()
    assert sorted(r["detail"] for r in count["po_submitted"]) == sorted(f"purchase_order_id={r['purchase_order_id']}" for r in submitted)
    assert all(r["actor_id"] is not None for r in count["po_submitted"] + count["po_received"])


def test_rollback_makes_an_existing_version_champion(spark):
    rows = forecast_jobs.rollback_models(spark, data_root("sf0.001")).collect()
    assert rows and all(r["champion_version"] == 1 and r["accepted"] == (r["requested_version"] == 1) for r in rows)
    assert {r["product_id"] % 2 for r in rows if not r["accepted"]} == {1}

"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.plans import warehouse_jobs
from larder.sources.tables import Tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ledger_scans(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "FileScan" in line and "ledger_events" in line]


def uncounted_left_out(spark, root):
    """The ledger as the stock projection reads it; the projection itself is a stored table."""
    return Tables(spark, root).ledger(F.col("quantity").isNotNull())


@pytest.mark.parametrize(
    "job, pushed",
    [
        (warehouse_jobs.scope_tenant, "EqualTo(organization_id,1)"),
        (warehouse_jobs.stock_as_of, "LessThan(created_at,"),
        (uncounted_left_out, "IsNotNull(quantity)"),
    ],
)
def test_filters_reach_the_ledger_scan(spark, job, pushed):
    scans = _ledger_scans(job(spark, data_root("sf0.001")))
    assert scans and all(pushed in scan.partition("PushedFilters")[2] for scan in scans)


def test_paging_limits_rows_before_the_shuffle(spark):
    plan = _plan(warehouse_jobs.event_history(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_staging_reads_only_needed_columns(spark):
    plan = _plan(warehouse_jobs.daily_delta(spark, data_root("sf0.001")))
    assert "created_by_id" not in plan


def test_aggregates_combine_map_side(spark):
    plan = _plan(warehouse_jobs.daily_features(spark, data_root("sf0.001")))
    assert plan.count("HashAggregate") >= 2

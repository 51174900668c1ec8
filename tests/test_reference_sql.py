"""Jobs whose result SQL can state, compared row for row with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from larder.plans import catalog_jobs as cat
from larder.plans import ledger_jobs as led
from larder.plans import supply_jobs as sup
from larder.plans import warehouse_jobs as w
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

CASES = {
    "stage_events": (w.stage_events, w.STAGE_EVENTS_SQL),
    "fact_events": (w.fact_events, w.FACT_EVENTS_SQL),
    "daily_delta": (w.daily_delta, w.DAILY_DELTA_SQL),
    "event_type_breakdown": (w.event_type_breakdown, w.EVENT_TYPE_BREAKDOWN_SQL),
    "running_balance": (w.running_balance, w.RUNNING_BALANCE_SQL),
    "tenant_daily_activity": (w.tenant_daily_activity, w.TENANT_DAILY_ACTIVITY_SQL),
    "ingredient_usage": (w.ingredient_usage, w.INGREDIENT_USAGE_SQL),
    "daily_features": (w.daily_features, w.DAILY_FEATURES_SQL),
    "rolling_demand": (w.rolling_demand, w.ROLLING_DEMAND_SQL),
    "weekday_demand_profile": (w.weekday_demand_profile, w.WEEKDAY_DEMAND_PROFILE_SQL),
    "demand_quantiles": (w.demand_quantiles, w.DEMAND_QUANTILES_SQL),
    "top_products_by_demand": (w.top_products_by_demand, w.TOP_PRODUCTS_BY_DEMAND_SQL),
    "daily_closing_stock": (w.daily_closing_stock, w.DAILY_CLOSING_STOCK_SQL),
    "stockout_periods": (w.stockout_periods, w.STOCKOUT_PERIODS_SQL),
    "reconcile_receipts": (w.reconcile_receipts, w.RECONCILE_RECEIPTS_SQL),
    "check_unique": (w.check_unique, w.CHECK_UNIQUE_SQL),
    "check_not_null": (w.check_not_null, w.CHECK_NOT_NULL_SQL),
    "check_relationships": (w.check_relationships, w.CHECK_RELATIONSHIPS_SQL),
    "check_tenant_boundary": (w.check_tenant_boundary, w.CHECK_TENANT_BOUNDARY_SQL),
    "scan_ledger": (w.scan_ledger, w.SCAN_LEDGER_SQL),
    "dim_products": (w.dim_products, w.DIM_PRODUCTS_SQL),
    "dim_dates": (w.dim_dates, w.DIM_DATES_SQL),
    "current_inventory": (w.current_inventory, w.CURRENT_INVENTORY_SQL),
    "stock_as_of": (w.stock_as_of, w.STOCK_AS_OF_SQL),
    "negative_stock_products": (w.negative_stock_products, w.NEGATIVE_STOCK_PRODUCTS_SQL),
    "replay_state": (w.replay_state, w.REPLAY_STATE_SQL),
    "update_state": (w.update_state, w.UPDATE_STATE_SQL),
    "replay_summary": (w.replay_summary, w.REPLAY_SUMMARY_SQL),
    "backfill_legacy_events": (w.backfill_legacy_events, w.BACKFILL_LEGACY_EVENTS_SQL),
    "backfill_tenant": (w.backfill_tenant, w.BACKFILL_TENANT_SQL),
    "scope_tenant": (w.scope_tenant, w.SCOPE_TENANT_SQL),
    "active_tenants": (w.active_tenants, w.ACTIVE_TENANTS_SQL),
    "event_history": (w.event_history, w.EVENT_HISTORY_SQL),
    "recent_events": (w.recent_events, w.RECENT_EVENTS_SQL),
    "catalog_listing": (w.catalog_listing, w.CATALOG_LISTING_SQL),
    "normalize_quantity": (led.normalize_quantity, led.NORMALIZE_QUANTITY_SQL),
    "dedupe_events": (led.dedupe_events, led.DEDUPE_EVENTS_SQL),
    "explode_recipes": (led.explode_recipes, led.EXPLODE_RECIPES_SQL),
    "load_suppliers": (cat.load_suppliers, cat.LOAD_SUPPLIERS_SQL),
    "load_products": (cat.load_products, cat.LOAD_PRODUCTS_SQL),
    "load_recipe_items": (cat.load_recipe_items, cat.LOAD_RECIPE_ITEMS_SQL),
    "recipe_listing": (cat.recipe_listing, cat.RECIPE_LISTING_SQL),
    "create_orders": (cat.create_orders, cat.CREATE_ORDERS_SQL),
    "submit_orders": (cat.submit_orders, cat.SUBMIT_ORDERS_SQL),
    "apply_order_line_changes": (cat.apply_order_line_changes, cat.APPLY_ORDER_LINE_CHANGES_SQL),
    "apply_recipe_changes": (cat.apply_recipe_changes, cat.APPLY_RECIPE_CHANGES_SQL),
    "check_constraints": (w.check_constraints, w.CHECK_CONSTRAINTS_SQL),
    "stock_turnover": (sup.stock_turnover, sup.STOCK_TURNOVER_SQL),
    "supplier_lead_times": (sup.supplier_lead_times, sup.SUPPLIER_LEAD_TIMES_SQL),
    "stock_valuation": (sup.stock_valuation, sup.STOCK_VALUATION_SQL),
    "sellable_dishes": (sup.sellable_dishes, sup.SELLABLE_DISHES_SQL),
    "cost_of_goods_sold": (sup.cost_of_goods_sold, sup.COST_OF_GOODS_SOLD_SQL),
    "dish_costs": (sup.dish_costs, sup.DISH_COSTS_SQL),
    "repair_ledger": (w.repair_ledger, w.REPAIR_LEDGER_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql = CASES[name]
    root = data_root(sf)
    df = job(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql, df.columns)
    assert got == want, diff(got, want)

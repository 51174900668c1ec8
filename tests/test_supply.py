"""Suppliers, costs, turnover and sellable dishes: hand-worked cases and draft orders read back."""

from __future__ import annotations

import datetime as dt
import tempfile
from random import Random

import pytest
from pyspark.sql import functions as F

from larder.operators import costing, skus, supply


def test_turnover_counts_quiet_days(spark):
    days = [(1, 1, f"2025-04-{d:02d}", 10 if d <= 10 else 20) for d in range(1, 31)] + [(1, 2, "2025-04-01", -3)]
    closing = spark.createDataFrame(days, "organization_id BIGINT, product_id BIGINT, date_id STRING, closing_stock BIGINT")
    sold = spark.createDataFrame([(1, 1, dt.date(2025, 4, 3), 30)], "organization_id BIGINT, product_id BIGINT, date DATE, units_sold BIGINT")
    got = {r["product_id"]: (r["units_sold"], r["turnover"]) for r in supply.stock_turnover(closing, sold).collect()}
    assert got == {1: (30, pytest.approx(1.8)), 2: (0, None)}


def test_average_cost_weighs_quantities(spark):
    orders = spark.createDataFrame([(1, 1, "RECEIVED"), (2, 1, "DRAFT")], "id BIGINT, organization_id BIGINT, status STRING")
    lines = spark.createDataFrame(
        [(1, 1, 5, 10, "2.00"), (1, 1, 5, 30, "4.00"), (1, 1, 5, 5, None), (2, 1, 5, 9, "99.00")],
        "purchase_order_id BIGINT, organization_id BIGINT, product_id BIGINT, quantity BIGINT, unit_cost STRING",
    ).withColumn("unit_cost", F.col("unit_cost").cast("decimal(10,2)"))
    stock = spark.createDataFrame([(1, 5, 8), (1, 6, 4)], "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    got = supply.stock_valuation(stock, orders, lines).orderBy("product_id").collect()
    assert [tuple(r)[2:] for r in got] == [(8, 3.5, 28.0), (4, None, None)]


def test_dish_is_limited_by_its_scarcest_product(spark):
    recipe = spark.createDataFrame(
        [(1, 10, 20, 3), (1, 11, 20, 1), (1, 12, 21, 2)],
        "organization_id BIGINT, finished_product_id BIGINT, component_product_id BIGINT, quantity BIGINT",
    )
    stock = spark.createDataFrame([(1, 10, 9), (1, 20, 10), (1, 11, 10), (1, 12, -4)], "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    got = sorted(tuple(r)[1:] for r in supply.sellable_dishes(recipe, stock).collect())
    assert got == [(10, 3, 20), (11, 10, 11), (12, 0, 12)]


MOVES = "organization_id BIGINT, product_id BIGINT, id BIGINT, day INT, event_type STRING, quantity BIGINT, event_id STRING"


def test_units_cost_what_the_oldest_units_in_stock_cost(spark):
    rows = [
        (1, 5, 1, 1, "PURCHASE", 10, "po-1-line-1"), (1, 5, 2, 1, "PURCHASE", 10, "po-1-line-2"), (1, 5, 3, 2, "SALE", -12, "a"),
        (1, 5, 4, 3, "WASTE", -10, "b"), (1, 5, 5, 4, "RETURN", 5, "c"), (1, 6, 6, 1, "SALE", -4, "d"), (1, 6, 7, 3, "PURCHASE", 3, "po-1-line-3"),
    ]
    moves = spark.createDataFrame(rows, MOVES).withColumn("created_at", F.make_timestamp(F.lit(2025), F.lit(3), "day", F.lit(9), F.lit(0), F.lit(0)))
    lines = spark.createDataFrame(
        [(1, 1, 1, 5, "2.00"), (2, 1, 1, 5, "3.00"), (3, 1, 1, 6, "0.00")],
        "id BIGINT, purchase_order_id BIGINT, organization_id BIGINT, product_id BIGINT, unit_cost STRING",
    ).withColumn("unit_cost", F.col("unit_cost").cast("decimal(10,2)"))
    got = {(r["product_id"], r["event_type"]): (r["month"], r["units_out"], r["units_costed"], float(r["cost"])) for r in costing.cost_of_goods_sold(moves, lines).collect()}
    # The last two wasted units are the returned ones, whose cost is unknown.
    assert got == {(5, "SALE"): ("2025-03", 12, 12, 26.0), (5, "WASTE"): ("2025-03", 10, 8, 24.0), (6, "SALE"): ("2025-03", 4, 3, 0.0)}


def test_dishes_cost_what_their_dishes_cost(spark):
    # 1 needs 2 of dish 2 and one of 3; 7 and 8 need each other, and 9 needs 7.
    recipe = spark.createDataFrame(
        [(1, 1, 2, 2), (1, 1, 3, 1), (1, 2, 3, 3), (1, 7, 8, 1), (1, 8, 7, 1), (1, 9, 7, 1), (1, 9, 3, 1), (1, 6, 1, 1), (1, 6, 4, 5)],
        "organization_id BIGINT, finished_product_id BIGINT, component_product_id BIGINT, quantity BIGINT",
    )
    costs = spark.createDataFrame([(1, 3, 0.5)], "organization_id BIGINT, product_id BIGINT, average_cost DOUBLE")
    got = {r["product_id"]: tuple(r)[2:] for r in costing.dish_costs(recipe, costs).collect()}
    loop = (True, None, None, None)
    assert got == {1: (False, 1, 0, 3.5), 2: (False, 1, 0, 1.5), 6: (False, 2, 1, 3.5), 7: loop, 8: loop, 9: loop}
    assert costing.dish_costs(recipe.limit(0), costs).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_sku_suggestions_equal_a_comparison_of_all_pairs(spark):
    # Made-up SKUs with few different characters, so that many lie close together.
    random = Random(4)
    def made(longest):
        return "".join(random.choice("aB-é") for _ in range(random.randint(0, longest)))
    known = [(1 + i % 2, s, i) for i, s in enumerate({made(7) for _ in range(40)} | {"ab" * 20, "x" * 30, None})]
    asked = [(1 + i % 2, s) for i, s in enumerate([made(9) for _ in range(80)] + ["b" + "ab" * 19 + "a", " X" + "x" * 28, "x" * 33, "xx" * 9, None, "", "  "])]
    products = spark.createDataFrame(known, "organization_id BIGINT, sku STRING, id BIGINT")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in skus.suggest_skus(spark.createDataFrame(asked, "organization_id BIGINT, sku STRING"), products).collect()}
    want = {}
    for tenant, sku in asked:
        own = [(s, i) for t, s, i in known if t == tenant and s is not None]
        if sku is None or sku in [s for s, _ in own]:
            continue
        near = [(edits(sku.strip(" ").lower(), s.strip(" ").lower()), i) for s, i in own]
        least = min(d for d, _ in near)
        best = [i for d, i in near if d == least and least <= 2]
        want[tenant, sku] = (asked.count((tenant, sku)), len(best), least if best else None, best[0] if len(best) == 1 else None)
    assert got == want and {w[2] for w in want.values()} == {None, 0, 1, 2}


def test_open_orders_put_off_the_day_a_product_runs_out(spark):
    day = dt.date(2025, 5, 1)
    forecast = spark.createDataFrame(
        [(1, p, day + dt.timedelta(d), -3.0 if p == 7 else 2.0) for p in (5, 6, 7) for d in range(28)], "organization_id BIGINT, product_id BIGINT, ds DATE, yhat DOUBLE"
    )
    stock = spark.createDataFrame([(1, 5, 10), (1, 6, 10), (1, 7, 1)], "organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    suppliers = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "id BIGINT, organization_id BIGINT, name STRING")
    at = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)
    # Order 1 took two and a half days, so order 2, sent on 1 May, comes on 4 May; order 3 is overdue.
    orders = spark.createDataFrame(
        [(1, 1, 1, "RECEIVED", 9, at), (2, 1, 1, "SUBMITTED", 9, at), (3, 1, 1, "SUBMITTED", 9, at), (4, 1, 2, "SUBMITTED", 9, at + dt.timedelta(1))],
        "id BIGINT, organization_id BIGINT, supplier_id BIGINT, status STRING, created_by_id BIGINT, created_at TIMESTAMP",
    )
    lines = spark.createDataFrame([(2, 1, 5, 4), (3, 1, 5, 2), (4, 1, 6, 50)], "purchase_order_id BIGINT, organization_id BIGINT, product_id BIGINT, quantity BIGINT")
    log = spark.createDataFrame(
        [("po_submitted", "purchase_order_id=1", at), ("po_received", "purchase_order_id=1", at + dt.timedelta(2.5)),
         ("po_submitted", "purchase_order_id=2", at + dt.timedelta(30))],
        "action STRING, detail STRING, created_at TIMESTAMP",
    )
    got = sorted(tuple(r)[1:] for r in supply.reorder_dates(forecast, stock, suppliers, orders, lines, log).collect())
    assert got == [
        (5, 10, 6, dt.date(2025, 5, 8), 1, dt.date(2025, 5, 5)), (6, 10, 0, dt.date(2025, 5, 5), 2, None), (7, 1, 0, None, None, None),
    ]

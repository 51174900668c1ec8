"""Jobs on suppliers, costs and turnover of stock, and on what can be sold from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.operators import costing, reports, skus, stock, supply, warehouse
from larder.operators import forecast as fc
from larder.plans import forecast_jobs, ledger_jobs
from larder.plans.intake_jobs import Current, numbered, open_state
from larder.plans.warehouse_jobs import DAILY_CLOSING_STOCK_SQL, DAILY_FEATURES_SQL
from larder.schemas import K
from larder.sources import csv_uploads
from larder.sources.store import TableStore
from larder.sources.tables import Tables
from larder.workspace import materialize, run_dir


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per month over average stock, to find slow movers."""
    t = Tables(spark, root)
    fact = warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)
    return supply.stock_turnover(reports.daily_closing_stock(fact), feat.daily_features(fact))


def supplier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Days between submitting and receiving orders, per supplier."""
    t = Tables(spark, root)
    return supply.supplier_lead_times(t.suppliers, t.purchase_orders, t.audit_log)


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    """The money that each product's stock ties up, at average cost."""
    t = Tables(spark, root)
    return supply.stock_valuation(stock.current_inventory(t.products, t.ledger()), t.purchase_orders, t.purchase_order_lines)


def sellable_dishes(spark: SparkSession, root: str) -> DataFrame:
    """Units of each dish that stock allows to sell now."""
    t = Tables(spark, root)
    return supply.sellable_dishes(t.recipe_items, stock.replay_state(t.ledger()))


def cost_of_goods_sold(spark: SparkSession, root: str) -> DataFrame:
    """What sold, wasted and damaged units cost each month, first in, first out."""
    t = Tables(spark, root)
    moves = reports.product_events(t.ledger(F.col("quantity") != 0), t.products)
    return costing.cost_of_goods_sold(materialize(moves.drop("created_by_id"), spark, "moves"), t.purchase_order_lines)


def dish_costs(spark: SparkSession, root: str) -> DataFrame:
    """What the ingredients of each dish cost, through dishes used in other dishes."""
    t = Tables(spark, root)
    known = t.products.select("organization_id", F.col("id").alias("product_id"))
    costs = supply.average_costs(t.purchase_orders, t.purchase_order_lines).join(known, K, "left_semi")
    return costing.dish_costs(t.recipe_items, costs)


def reorder_dates(spark: SparkSession, root: str) -> DataFrame:
    """When each product runs out in the next 28 days, and by when to reorder it."""
    t = Tables(spark, root)
    forecast = fc.forecast_demand(forecast_jobs.stored_models(spark, forecast_jobs.series_of(spark, t)), days=28)
    return supply.reorder_dates(
        forecast, stock.current_inventory(t.products, t.ledger()), t.suppliers, t.purchase_orders, t.purchase_order_lines, t.audit_log
    )


def suggest_skus(spark: SparkSession, root: str) -> DataFrame:
    """The product that each unknown SKU in uploaded files and authentic deliveries was meant to name."""
    t = Tables(spark, root)
    columns = ["organization_id", "sku"]
    delivered = ledger_jobs.accepted_webhook_rows(t.webhook_deliveries, t.organizations).select(*columns)
    return skus.suggest_skus(csv_uploads.read_event_csv(t.csv_uploads).select(*columns).unionByName(delivered), t.products)


def replenish(t: Current, batch: str, advice: DataFrame) -> DataFrame:
    """Order what ``advice`` recommends: one draft per tenant and supplier, one line per product.

    Each product goes to the supplier it was last ordered from, in the name of whoever ordered
    there last.  Products that need stock but were never ordered are reported in the store's
    ``unsupplied_products``.  Returns every product with its supplier and whether it was ordered.
    """
    by = ["organization_id", "supplier_id"]
    wanted = advice.select(*K, "recommended_order_qty").join(
        supply.last_suppliers(t.purchase_orders, t.purchase_order_lines, t.suppliers), K, "left"
    )
    needed = F.col("recommended_order_qty") > 0
    wanted = materialize(wanted.withColumn("ordered", needed & F.col("supplier_id").isNotNull()), t.spark, "wanted")
    now = F.current_timestamp().alias("created_at")
    ordered = wanted.where("ordered")
    drafts = ordered.groupBy(*by).agg(F.max_by("created_by_id", "placed").alias("created_by_id"))
    orders = materialize(numbered(t, "purchase_orders", drafts.select("*", F.lit("DRAFT").alias("status"), now), by), t.spark, "drafts")
    lines = ordered.join(orders.select(*by, F.col("id").alias("purchase_order_id")), by).select(
        *K, "purchase_order_id", F.col("recommended_order_qty").alias("quantity"), F.lit(None).alias("unit_cost"), now
    )
    t.store.commit(batch, append={
        "purchase_orders": orders,
        "purchase_order_lines": numbered(t, "purchase_order_lines", lines, ["purchase_order_id", "product_id"]),
        "unsupplied_products": wanted.where(needed & F.col("supplier_id").isNull()).select(*K, "recommended_order_qty"),
    })
    return wanted.select(*K, "supplier_id", "recommended_order_qty", "ordered")


def replenish_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Turn the restock advice for all products into draft orders, one per supplier."""
    store = TableStore(spark, run_dir(spark, "replenishment"))
    open_state(store, root, "stored")
    return replenish(Current(store, Tables(spark, root)), "replenish", forecast_jobs.restock_advice(spark, root))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

STOCK_TURNOVER_SQL = f"""
WITH closing AS ({DAILY_CLOSING_STOCK_SQL}), features AS ({DAILY_FEATURES_SQL}),
stock AS (SELECT organization_id, product_id, date_id[:7] AS month, AVG(closing_stock) AS average_stock FROM closing GROUP BY ALL),
sold AS (SELECT organization_id, product_id, strftime(date, '%Y-%m') AS month, SUM(units_sold) AS units FROM features GROUP BY ALL)
SELECT organization_id, product_id, month, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold, average_stock,
       CASE WHEN average_stock > 0 THEN COALESCE(units, 0) / average_stock END AS turnover
FROM stock LEFT JOIN sold USING (organization_id, product_id, month)"""

SUPPLIER_LEAD_TIMES_SQL = """
WITH times AS (
  SELECT o.organization_id, o.supplier_id,
         (SELECT MIN(epoch_us(created_at)) FROM audit_log WHERE action = 'po_submitted' AND detail = 'purchase_order_id=' || o.id) AS submitted,
         (SELECT MIN(epoch_us(created_at)) FROM audit_log WHERE action = 'po_received' AND detail = 'purchase_order_id=' || o.id) AS received
  FROM purchase_orders o)
SELECT s.organization_id, s.id AS supplier_id, s.name, COUNT(received) AS orders_received,
       AVG((received - submitted) / 86400000000) AS average_days, MAX((received - submitted) / 86400000000) AS longest_days
FROM suppliers s LEFT JOIN times t ON t.supplier_id = s.id AND t.organization_id = s.organization_id AND received >= submitted
GROUP BY ALL"""

STOCK_VALUATION_SQL = """
WITH on_hand AS (
  SELECT p.organization_id, p.id AS product_id, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS quantity
  FROM products p LEFT JOIN (SELECT DISTINCT * FROM ledger_events) l ON l.product_id = p.id AND l.organization_id = p.organization_id
  GROUP BY ALL),
costs AS (
  SELECT l.organization_id, l.product_id, CAST(SUM(l.unit_cost * l.quantity) AS DOUBLE) / SUM(l.quantity) AS average_cost
  FROM purchase_order_lines l JOIN purchase_orders o ON o.id = l.purchase_order_id AND o.organization_id = l.organization_id
  WHERE o.status = 'RECEIVED' AND l.unit_cost IS NOT NULL GROUP BY ALL)
SELECT organization_id, product_id, quantity, average_cost, quantity * average_cost AS stock_value
FROM on_hand LEFT JOIN costs USING (organization_id, product_id)"""

SELLABLE_DISHES_SQL = """
WITH takes AS (
  SELECT organization_id, finished_product_id AS dish, component_product_id AS product_id, quantity FROM recipe_items
  UNION ALL SELECT DISTINCT organization_id, finished_product_id, finished_product_id, 1 FROM recipe_items),
stock AS (SELECT organization_id, product_id, SUM(quantity) AS s FROM (SELECT DISTINCT * FROM ledger_events) GROUP BY ALL),
allowed AS (
  SELECT organization_id, dish, product_id, CAST(GREATEST(COALESCE(ANY_VALUE(s), 0), 0) // SUM(quantity) AS BIGINT) AS units
  FROM takes LEFT JOIN stock USING (organization_id, product_id) GROUP BY ALL)
SELECT organization_id, dish AS product_id, units AS sellable_units, product_id AS limiting_product_id
FROM allowed QUALIFY row_number() OVER (PARTITION BY organization_id, dish ORDER BY units, allowed.product_id) = 1"""

COST_OF_GOODS_SOLD_SQL = """
WITH placed AS (
  SELECT l.*, SUM(ABS(quantity)) OVER (PARTITION BY organization_id, product_id, quantity > 0 ORDER BY created_at, id) AS past
  FROM (SELECT DISTINCT * FROM ledger_events) l
  WHERE quantity <> 0 AND (product_id, organization_id) IN (SELECT (id, organization_id) FROM products)),
received AS (
  SELECT i.organization_id, i.product_id, i.past - i.quantity AS start, i.past, unit_cost
  FROM placed i JOIN purchase_order_lines l ON l.organization_id = i.organization_id AND l.product_id = i.product_id
   AND i.event_id = 'po-' || l.purchase_order_id || '-line-' || l.id
  WHERE i.quantity > 0 AND unit_cost IS NOT NULL),
taken AS (SELECT *, past + quantity AS start, strftime(timezone('UTC', created_at), '%Y-%m') AS month FROM placed WHERE quantity < 0),
costed AS (
  SELECT t.id, SUM(LEAST(t.past, r.past) - GREATEST(t.start, r.start)) AS units, SUM((LEAST(t.past, r.past) - GREATEST(t.start, r.start)) * unit_cost) AS cost
  FROM taken t JOIN received r ON r.organization_id = t.organization_id AND r.product_id = t.product_id AND r.start < t.past AND t.start < r.past
  GROUP BY t.id)
SELECT organization_id, product_id, month, event_type, CAST(SUM(-quantity) AS BIGINT) AS units_out,
       CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units_costed, SUM(cost) AS cost
FROM taken LEFT JOIN costed USING (id) GROUP BY ALL"""

DISH_COSTS_SQL = """
WITH RECURSIVE recipe AS (
  SELECT organization_id, finished_product_id AS dish, component_product_id AS part, SUM(quantity) AS amount FROM recipe_items GROUP BY ALL),
reach AS (
  SELECT organization_id, dish, part FROM recipe
  UNION SELECT r.organization_id, r.dish, e.part FROM reach r JOIN recipe e ON e.organization_id = r.organization_id AND e.dish = r.part),
endless AS (
  SELECT organization_id, dish FROM reach WHERE dish = part
  UNION SELECT r.organization_id, r.dish FROM reach r JOIN reach l ON l.organization_id = r.organization_id AND l.dish = r.part AND l.dish = l.part),
needs AS (
  SELECT organization_id, dish, part, amount FROM recipe ANTI JOIN endless USING (organization_id, dish)
  UNION ALL SELECT n.organization_id, n.dish, e.part, n.amount * e.amount FROM needs n JOIN recipe e ON e.organization_id = n.organization_id AND e.dish = n.part),
base AS (
  SELECT organization_id, dish, part, SUM(amount) AS amount FROM needs
  WHERE (organization_id, part) NOT IN (SELECT (organization_id, dish) FROM recipe) GROUP BY ALL),
costs AS (
  SELECT l.organization_id, l.product_id AS part, CAST(SUM(l.unit_cost * l.quantity) AS DOUBLE) / SUM(l.quantity) AS average_cost
  FROM purchase_order_lines l JOIN purchase_orders o ON o.id = l.purchase_order_id AND o.organization_id = l.organization_id
  JOIN products p ON p.id = l.product_id AND p.organization_id = l.organization_id
  WHERE o.status = 'RECEIVED' AND l.unit_cost IS NOT NULL GROUP BY ALL)
SELECT organization_id, dish AS product_id, false AS circular, COUNT(*) AS base_ingredients,
       COUNT(*) - COUNT(average_cost) AS unpriced_ingredients, SUM(amount * average_cost) AS cost
FROM base LEFT JOIN costs USING (organization_id, part) GROUP BY ALL
UNION ALL SELECT organization_id, dish, true, NULL, NULL, NULL FROM endless"""

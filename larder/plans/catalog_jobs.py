"""Jobs for catalog changes, purchasing requests, draft orders from forecasts and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import catalog, purchasing, restock, stock
from larder.operators import forecast as fc
from larder.operators.ids import assign_ids
from larder.plans import forecast_jobs, warehouse_jobs
from larder.plans.intake_jobs import numbered
from larder.schemas import TABLES
from larder.workspace import materialize, run_dir
from larder.sources.store import TableStore
from larder.sources.tables import Tables


def _next_ids(df: DataFrame, table: DataFrame, order: list[str], spark: SparkSession, name: str):
    top = table.agg(F.max("id")).first()[0] or 0
    return assign_ids(materialize(df, spark, name), order, top)


# ---------------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------------


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Add requested products; append accepted ones with new ids."""
    t = Tables(spark, root)
    decided = catalog.product_decisions(t.catalog_changes, t.products)
    base = run_dir(spark, "load_products")
    new = decided.where("accepted").select(
        "change_id", "organization_id", "name", "sku", "unit",
        F.col("requested_at").alias("created_at"),
    )
    _next_ids(new, t.products, ["change_id"], spark, "new-products").drop("change_id").write.parquet(
        f"{base}/products_added"
    )
    return decided.select("change_id", "organization_id", "sku", "accepted")


def load_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Add requested suppliers; append accepted ones with new ids."""
    t = Tables(spark, root)
    decided = catalog.supplier_decisions(t.catalog_changes)
    base = run_dir(spark, "load_suppliers")
    new = decided.where("accepted").select(
        "change_id", "organization_id", "name", "contact_email",
        F.col("requested_at").alias("created_at"),
    )
    _next_ids(new, t.suppliers, ["change_id"], spark, "new-suppliers").drop("change_id").write.parquet(
        f"{base}/suppliers_added"
    )
    return decided.select("change_id", "organization_id", "accepted")


def load_recipe_items(spark: SparkSession, root: str) -> DataFrame:
    """Add requested recipe edges; append accepted ones with new ids."""
    t = Tables(spark, root)
    decided = catalog.recipe_add_decisions(t.catalog_changes, t.recipe_items, t.products)
    base = run_dir(spark, "load_recipe_items")
    new = decided.where("accepted").select(
        "change_id", *catalog.PAIR, "quantity", F.col("requested_at").alias("created_at")
    )
    _next_ids(new, t.recipe_items, ["change_id"], spark, "new-recipes").drop(
        "change_id"
    ).write.parquet(f"{base}/recipe_items_added")
    return decided.select("change_id", "accepted", "reason")


def apply_recipe_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply recipe updates and deletions; write rejected changes and the new recipe table."""
    t = Tables(spark, root)
    decided = catalog.recipe_edit_decisions(t.catalog_changes, t.recipe_items)
    base = run_dir(spark, "apply_recipe_changes")
    decided.where(~F.col("accepted")).select("change_id", "organization_id", "action", "target_id") \
        .write.parquet(f"{base}/rejected")
    catalog.apply_recipe_edits(t.recipe_items, decided).write.parquet(f"{base}/recipe_items")
    return spark.read.parquet(f"{base}/recipe_items")


def recipe_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each dish's ingredients with 'name (sku)' labels."""
    t = Tables(spark, root)
    return catalog.recipe_listing(t.recipe_items, t.products)


# ---------------------------------------------------------------------------------
# Purchasing
# ---------------------------------------------------------------------------------


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    """Create DRAFT orders with their lines; append accepted ones with new ids."""
    t = Tables(spark, root)
    decided = purchasing.create_orders(t.order_requests, t.suppliers, t.products)
    base = run_dir(spark, "create_orders")
    acc = materialize(decided.where("accepted"), spark, "accepted-orders")
    orders = _next_ids(
        acc.select("request_id", "organization_id", "supplier_id", "actor_id", "requested_at"),
        t.purchase_orders, ["request_id"], spark, "new-orders",
    )
    orders.select(
        "id", "organization_id", "supplier_id", F.lit("DRAFT").alias("status"),
        F.col("actor_id").alias("created_by_id"), F.col("requested_at").alias("created_at"),
    ).write.parquet(f"{base}/purchase_orders_added")
    lines = acc.select(
        "request_id", "organization_id", "requested_at", F.posexplode("lines").alias("pos", "line")
    ).join(orders.select("request_id", F.col("id").alias("purchase_order_id")), "request_id")
    _next_ids(
        lines.select(
            "request_id", "pos", "organization_id", "purchase_order_id",
            F.col("line.product_id").alias("product_id"),
            F.col("line.quantity").alias("quantity"),
            F.col("line.unit_cost").alias("unit_cost"),
            F.col("requested_at").alias("created_at"),
        ),
        t.purchase_order_lines, ["request_id", "pos"], spark, "new-lines",
    ).drop("request_id", "pos").write.parquet(f"{base}/purchase_order_lines_added")
    return decided.select("request_id", "accepted", "line_count")


def apply_order_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Edit lines of DRAFT orders; write the new line table."""
    t = Tables(spark, root)
    decided = purchasing.apply_order_line_changes(
        t.order_requests, t.purchase_orders, t.purchase_order_lines, t.products
    )
    base = run_dir(spark, "order_lines")
    stored = materialize(decided, spark, "line-decisions")
    added = stored.where((F.col("action") == "ADD_LINE") & F.col("accepted")).select(
        "request_id", "organization_id", "purchase_order_id", "product_id", "quantity",
        "unit_cost", F.col("requested_at").alias("created_at"),
    )
    new_lines = _next_ids(added, t.purchase_order_lines, ["request_id"], spark, "added-lines").drop(
        "request_id"
    )
    purchasing.edited_lines(t.purchase_order_lines, stored).unionByName(new_lines).write.parquet(
        f"{base}/purchase_order_lines"
    )
    return stored.select("request_id", "action", "accepted")


def _audit_orders(decided: DataFrame, action: str) -> DataFrame:
    return decided.where("accepted").select(
        F.lit(action).alias("action"),
        "organization_id",
        "actor_id",
        F.concat(F.lit("purchase_order_id="), F.col("purchase_order_id").cast("string")).alias("detail"),
    )


def submit_orders(spark: SparkSession, root: str) -> DataFrame:
    """Submit DRAFT orders with lines; write statuses and audit rows."""
    t = Tables(spark, root)
    decided = materialize(
        purchasing.submit_orders(t.order_requests, t.purchase_orders, t.purchase_order_lines),
        spark, "submit-decisions",
    )
    base = run_dir(spark, "submit_orders")
    done = decided.where("accepted").select(F.col("purchase_order_id").alias("id"), F.lit(True).alias("hit"))
    t.purchase_orders.join(done, "id", "left").select(
        "id", "organization_id", "supplier_id",
        F.when(F.col("hit"), F.lit("SUBMITTED")).otherwise(F.col("status")).alias("status"),
        "created_by_id", "created_at",
    ).write.parquet(f"{base}/purchase_orders")
    _audit_orders(decided, "po_submitted").write.mode("append").parquet(f"{base}/audit_log")
    return decided.select("request_id", "purchase_order_id", "accepted")


def receive_orders(spark: SparkSession, root: str) -> DataFrame:
    """Receive SUBMITTED orders: PURCHASE ledger rows per line, statuses, projection, audit."""
    t = Tables(spark, root)
    rows = materialize(
        purchasing.receive_orders(
            t.order_requests, t.purchase_orders, t.purchase_order_lines, t.ledger_events
        ),
        spark, "receipts",
    )
    base = run_dir(spark, "receive_orders")
    current = t.ledger()
    new = rows.where("added").select(
        "request_id", "event_id", "organization_id", "product_id",
        F.lit("PURCHASE").alias("event_type"), "quantity",
        F.col("actor_id").alias("created_by_id"), F.col("requested_at").alias("created_at"),
    )
    _next_ids(new, current, ["request_id", "event_id"], spark, "receipt-rows").drop(
        "request_id"
    ).write.parquet(f"{base}/ledger_additions")
    added = spark.read.parquet(f"{base}/ledger_additions")
    stock.update_state(stock.replay_state(current), added).write.parquet(f"{base}/inventory_state")
    received = purchasing.receive_decisions(t.order_requests, t.purchase_orders).where("accepted")
    done = received.select(F.col("purchase_order_id").alias("id"), F.lit(True).alias("hit"))
    t.purchase_orders.join(done, "id", "left").select(
        "id", "organization_id", "supplier_id",
        F.when(F.col("hit"), F.lit("RECEIVED")).otherwise(F.col("status")).alias("status"),
        "created_by_id", "created_at",
    ).write.parquet(f"{base}/purchase_orders")
    _audit_orders(received, "po_received").write.mode(
        "append"
    ).parquet(f"{base}/audit_log")
    return rows.select("request_id", "event_id", "product_id", "quantity", "added")


def orders_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders newest first per tenant with nested lines."""
    t = Tables(spark, root)
    return purchasing.orders_with_lines(
        t.purchase_orders, t.purchase_order_lines, t.suppliers, t.products
    )


def draft_orders(spark: SparkSession, root: str) -> DataFrame:
    """One-line DRAFT orders for the recommended restock quantity of requested pairs."""
    t = Tables(spark, root)
    reqs = t.order_requests.where(F.col("action") == "DRAFT_FROM_FORECAST")
    models = forecast_jobs.stored_models(spark, forecast_jobs.series_of(spark, t))
    inventory = stock.current_inventory(t.products, t.ledger())
    advice = restock.restock(fc.forecast_demand(models, days=7), inventory).select(
        "organization_id", "product_id", "recommended_order_qty"
    )
    sup = t.suppliers.select("organization_id", F.col("id").alias("supplier_id"), F.lit(True).alias("sup_ok"))
    own = t.products.select("organization_id", F.col("id").alias("product_id"), F.lit(True).alias("prod_ok"))
    decided = (
        reqs.join(sup, ["organization_id", "supplier_id"], "left")
        .join(own, ["organization_id", "product_id"], "left")
        .join(advice, ["organization_id", "product_id"], "left")
    )
    ok = (
        F.col("sup_ok").isNotNull()
        & F.col("prod_ok").isNotNull()
        & F.col("recommended_order_qty").isNotNull()
        & (F.col("recommended_order_qty") > 0)
    )
    out = decided.select(
        "request_id",
        "organization_id",
        "supplier_id",
        "product_id",
        "actor_id",
        "requested_at",
        F.coalesce(ok, F.lit(False)).alias("accepted"),
        F.when(ok, F.col("recommended_order_qty")).cast("bigint").alias("quantity"),
    )
    stored = materialize(out, spark, "draft-decisions")
    base = run_dir(spark, "draft_orders")
    orders = _next_ids(
        stored.where("accepted"), t.purchase_orders, ["request_id"], spark, "draft-orders"
    )
    orders.select(
        "id", "organization_id", "supplier_id", F.lit("DRAFT").alias("status"),
        F.col("actor_id").alias("created_by_id"), F.col("requested_at").alias("created_at"),
    ).write.parquet(f"{base}/purchase_orders_added")
    line_top = t.purchase_order_lines.agg(F.max("id")).first()[0] or 0
    assign_ids(
        orders.select(
            "request_id", "organization_id", F.col("id").alias("purchase_order_id"), "product_id",
            "quantity", F.lit(None).cast("decimal(10,2)").alias("unit_cost"),
            F.col("requested_at").alias("created_at"),
        ),
        ["request_id"], line_top,
    ).drop("request_id").write.parquet(f"{base}/purchase_order_lines_added")
    return stored.select("request_id", "accepted", "quantity")


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Append replays, exports, submissions and receipts to the audit log; return the new rows."""
    t = Tables(spark, root)
    replays = stock.replay_summary(t.ledger()).select(
        F.lit("replay").alias("action"),
        "organization_id",
        F.lit(None).cast("bigint").alias("actor_id"),
        F.concat(F.lit("events_processed="), F.col("events_processed").cast("string")).alias("detail"),
    )
    exports = warehouse_jobs.export_incremental(spark, root).where("rows_exported > 0").select(
        F.lit("export").alias("action"),
        F.lit(None).cast("bigint").alias("organization_id"),
        F.lit(None).cast("bigint").alias("actor_id"),
        F.concat(F.lit("rows_exported="), F.col("rows_exported").cast("string")).alias("detail"),
    )
    submitted = _audit_orders(
        purchasing.submit_orders(t.order_requests, t.purchase_orders, t.purchase_order_lines),
        "po_submitted",
    )
    received = _audit_orders(
        purchasing.receive_decisions(t.order_requests, t.purchase_orders), "po_received"
    )
    rows = replays.unionByName(exports).unionByName(submitted).unionByName(received)
    store = TableStore(spark, run_dir(spark, "audit"))
    store.adopt("stored", {"audit_log": (f"{root}/audit_log.parquet", TABLES["audit_log"].toDDL())})
    rows = rows.withColumn("created_at", F.current_timestamp())
    store.commit("actions", append={"audit_log": numbered(store, "audit_log", rows, ["action", "organization_id", "detail"])})
    return store.added("audit_log", store.version_of("stored")).select("action", "organization_id", "actor_id", "detail")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL states directly
# ---------------------------------------------------------------------------------

LOAD_SUPPLIERS_SQL = """
SELECT change_id, organization_id,
  COALESCE(length(name) BETWEEN 1 AND 255 AND (contact_email IS NULL OR length(contact_email) <= 255), false) AS accepted
FROM catalog_changes WHERE entity = 'SUPPLIER' AND action = 'ADD'"""

LOAD_PRODUCTS_SQL = """
WITH adds AS (
  SELECT c.*, COALESCE(length(c.name) BETWEEN 1 AND 255 AND length(c.sku) BETWEEN 1 AND 100
                       AND (c.unit IS NULL OR length(c.unit) <= 20), false)
              AND NOT EXISTS (SELECT 1 FROM products p
                              WHERE p.organization_id = c.organization_id AND p.sku = c.sku) AS eligible
  FROM catalog_changes c WHERE entity = 'PRODUCT' AND action = 'ADD')
SELECT change_id, organization_id, sku,
  eligible AND change_id = MIN(CASE WHEN eligible THEN change_id END)
                           OVER (PARTITION BY organization_id, sku) AS accepted
FROM adds"""

LOAD_RECIPE_ITEMS_SQL = """
WITH adds AS (
  SELECT c.*,
    CASE WHEN c.quantity IS NULL OR c.quantity <= 0 THEN 'quantity'
         WHEN c.finished_product_id = c.component_product_id THEN 'self_reference'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.finished_product_id
                          AND p.organization_id = c.organization_id) THEN 'unknown_finished'
         WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.id = c.component_product_id
                          AND p.organization_id = c.organization_id) THEN 'unknown_component'
    END AS reason,
    EXISTS (SELECT 1 FROM recipe_items r WHERE r.organization_id = c.organization_id
            AND r.finished_product_id = c.finished_product_id
            AND r.component_product_id = c.component_product_id) AS stored
  FROM catalog_changes c WHERE entity = 'RECIPE_ITEM' AND action = 'ADD'),
firsts AS (
  SELECT *, MIN(CASE WHEN reason IS NULL AND NOT stored THEN change_id END)
            OVER (PARTITION BY organization_id, finished_product_id, component_product_id) AS first_id
  FROM adds)
SELECT change_id, COALESCE(reason IS NULL AND NOT stored AND change_id = first_id, false) AS accepted,
  CASE WHEN reason IS NOT NULL THEN reason
       WHEN stored OR change_id <> first_id THEN 'duplicate' END AS reason
FROM firsts"""

RECIPE_LISTING_SQL = """
SELECT r.organization_id, r.finished_product_id,
  CAST(row_number() OVER (PARTITION BY r.organization_id, r.finished_product_id ORDER BY r.id) AS INT) AS position,
  r.id AS recipe_item_id, r.component_product_id,
  p.name || ' (' || COALESCE(p.sku, 'None') || ')' AS label, r.quantity
FROM recipe_items r LEFT JOIN products p
  ON p.id = r.component_product_id AND p.organization_id = r.organization_id"""

CREATE_ORDERS_SQL = """
WITH creates AS (SELECT * FROM order_requests WHERE action = 'CREATE'),
bad AS (
  SELECT DISTINCT c.request_id FROM creates c, unnest(c.lines) AS u(line)
  WHERE NOT COALESCE(line.quantity > 0 AND (line.unit_cost IS NULL OR line.unit_cost >= 0)
        AND EXISTS (SELECT 1 FROM products p WHERE p.id = line.product_id
                    AND p.organization_id = c.organization_id), false))
SELECT c.request_id,
  EXISTS (SELECT 1 FROM suppliers s WHERE s.id = c.supplier_id AND s.organization_id = c.organization_id)
  AND c.request_id NOT IN (SELECT request_id FROM bad) AS accepted,
  CAST(COALESCE(len(c.lines), 0) AS INT) AS line_count
FROM creates c"""

SUBMIT_ORDERS_SQL = """
WITH r AS (SELECT * FROM order_requests WHERE action = 'SUBMIT'),
j AS (
  SELECT r.request_id, r.purchase_order_id, r.organization_id,
    COALESCE(o.status = 'DRAFT', false) AND EXISTS (
      SELECT 1 FROM purchase_order_lines l
      WHERE l.purchase_order_id = r.purchase_order_id AND l.organization_id = r.organization_id
    ) AS eligible
  FROM r LEFT JOIN purchase_orders o ON o.id = r.purchase_order_id AND o.organization_id = r.organization_id)
SELECT request_id, purchase_order_id,
  COALESCE(eligible AND request_id = MIN(CASE WHEN eligible THEN request_id END)
           OVER (PARTITION BY purchase_order_id, organization_id), false) AS accepted
FROM j"""

APPLY_ORDER_LINE_CHANGES_SQL = """
WITH r AS (SELECT * FROM order_requests WHERE action IN ('ADD_LINE', 'UPDATE_LINE', 'REMOVE_LINE')),
j AS (
  SELECT r.*, o.status AS stored_status, o.id IS NOT NULL AS order_ok,
    EXISTS (SELECT 1 FROM purchase_order_lines l WHERE l.id = r.line_id
            AND l.purchase_order_id = r.purchase_order_id AND l.organization_id = r.organization_id) AS line_exists,
    EXISTS (SELECT 1 FROM products p WHERE p.id = r.product_id AND p.organization_id = r.organization_id) AS prod_ok
  FROM r LEFT JOIN purchase_orders o ON o.id = r.purchase_order_id AND o.organization_id = r.organization_id),
k AS (
  SELECT *, MIN(CASE WHEN action = 'REMOVE_LINE' AND line_exists AND order_ok THEN request_id END)
            OVER (PARTITION BY purchase_order_id, line_id, organization_id) AS removed_at
  FROM j)
SELECT request_id, action,
  COALESCE(order_ok AND stored_status = 'DRAFT' AND CASE
    WHEN action = 'ADD_LINE' THEN prod_ok AND quantity > 0 AND (unit_cost IS NULL OR unit_cost >= 0)
    WHEN action = 'UPDATE_LINE' THEN line_exists AND (removed_at IS NULL OR request_id < removed_at)
         AND quantity > 0 AND (unit_cost IS NULL OR unit_cost >= 0)
    ELSE line_exists AND request_id = removed_at END, false) AS accepted
FROM k"""

APPLY_RECIPE_CHANGES_SQL = """
WITH e AS (
  SELECT c.*, r.id IS NOT NULL AS item_exists
  FROM catalog_changes c LEFT JOIN recipe_items r
    ON r.id = c.target_id AND r.organization_id = c.organization_id
  WHERE c.entity = 'RECIPE_ITEM' AND c.action IN ('UPDATE', 'DELETE')),
d AS (SELECT target_id, organization_id, MIN(change_id) AS deleted_at
      FROM e WHERE action = 'DELETE' AND item_exists GROUP BY ALL),
u AS (
  SELECT e.target_id, e.organization_id, arg_max(e.quantity, e.change_id) AS q
  FROM e LEFT JOIN d USING (target_id, organization_id)
  WHERE e.action = 'UPDATE' AND e.item_exists AND e.quantity > 0
    AND (d.deleted_at IS NULL OR e.change_id < d.deleted_at)
  GROUP BY ALL)
SELECT r.id, r.organization_id, r.finished_product_id, r.component_product_id,
       COALESCE(u.q, r.quantity) AS quantity
FROM recipe_items r LEFT JOIN u ON u.target_id = r.id AND u.organization_id = r.organization_id
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.target_id = r.id AND d.organization_id = r.organization_id)"""

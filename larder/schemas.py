"""Table schemas and domain constants of the stock ledger."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six stock movement types, as stored in the ledger.
EVENT_TYPES = ["SALE", "PURCHASE", "ADJUSTMENT", "RETURN", "WASTE", "DAMAGE"]
# Types whose quantity is added to stock.
INFLOW_TYPES = ["PURCHASE", "RETURN"]
# Types whose quantity is taken from stock and that the oversell guard checks.
OUTFLOW_TYPES = ["SALE", "WASTE", "DAMAGE"]
# Purchase order states, in lifecycle order.
ORDER_STATUSES = ["DRAFT", "SUBMITTED", "RECEIVED"]

# Columns of one ledger event in the lake, in file order.
LAKE_COLUMNS = [
    "id",
    "event_id",
    "product_id",
    "event_type",
    "quantity",
    "created_at",
    "organization_id",
]

# Key of every per-product computation.
K = ["organization_id", "product_id"]


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ORGANIZATIONS = _s(
    ("id", LongType()),
    ("name", StringType()),
    ("webhook_secret", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
)
PRODUCTS = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("name", StringType()),
    ("sku", StringType()),
    ("unit", StringType()),
    ("created_at", TimestampType()),
)
RECIPE_ITEMS = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("finished_product_id", LongType()),
    ("component_product_id", LongType()),
    ("quantity", LongType()),
    ("created_at", TimestampType()),
)
SUPPLIERS = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("name", StringType()),
    ("contact_email", StringType()),
    ("created_at", TimestampType()),
)
PURCHASE_ORDERS = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("supplier_id", LongType()),
    ("status", StringType()),
    ("created_by_id", LongType()),
    ("created_at", TimestampType()),
)
PURCHASE_ORDER_LINES = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("purchase_order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_cost", DecimalType(10, 2)),
    ("created_at", TimestampType()),
)
LEDGER_EVENTS = _s(
    ("id", LongType()),
    ("event_id", StringType()),
    ("organization_id", LongType()),
    ("product_id", LongType()),
    ("event_type", StringType()),
    ("quantity", LongType()),
    ("created_by_id", LongType()),
    ("created_at", TimestampType()),
)
LAKE_EVENTS = _s(
    ("id", LongType()),
    ("event_id", StringType()),
    ("product_id", LongType()),
    ("event_type", StringType()),
    ("quantity", LongType()),
    ("created_at", TimestampType()),
    ("organization_id", LongType()),
)
STOCK_REQUESTS = _s(
    ("seq", LongType()),
    ("organization_id", LongType()),
    ("product_id", LongType()),
    ("event_type", StringType()),
    ("quantity", LongType()),
    ("event_id", StringType()),
    ("created_by_id", LongType()),
    ("received_at", TimestampType()),
)
WEBHOOK_DELIVERIES = _s(
    ("delivery_id", LongType()),
    ("organization_id", LongType()),
    ("received_at", TimestampType()),
    ("body", BinaryType()),
    ("signature", StringType()),
)
CSV_UPLOADS = _s(
    ("upload_id", LongType()),
    ("organization_id", LongType()),
    ("uploaded_by", LongType()),
    ("uploaded_at", TimestampType()),
    ("file_name", StringType()),
    ("content", StringType()),
)
ORDER_LINE_REQUEST = _s(
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_cost", DecimalType(10, 2)),
)
ORDER_REQUESTS = _s(
    ("request_id", LongType()),
    ("organization_id", LongType()),
    ("action", StringType()),
    ("purchase_order_id", LongType()),
    ("supplier_id", LongType()),
    ("line_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_cost", DecimalType(10, 2)),
    ("lines", ArrayType(ORDER_LINE_REQUEST)),
    ("actor_id", LongType()),
    ("requested_at", TimestampType()),
)
CATALOG_CHANGES = _s(
    ("change_id", LongType()),
    ("organization_id", LongType()),
    ("entity", StringType()),
    ("action", StringType()),
    ("target_id", LongType()),
    ("name", StringType()),
    ("sku", StringType()),
    ("unit", StringType()),
    ("contact_email", StringType()),
    ("finished_product_id", LongType()),
    ("component_product_id", LongType()),
    ("quantity", LongType()),
    ("requested_at", TimestampType()),
)

AUDIT_LOG = _s(
    ("id", LongType()),
    ("organization_id", LongType()),
    ("actor_id", LongType()),
    ("action", StringType()),
    ("detail", StringType()),
    ("created_at", TimestampType()),
)

TABLES = {
    "organizations": ORGANIZATIONS,
    "products": PRODUCTS,
    "recipe_items": RECIPE_ITEMS,
    "suppliers": SUPPLIERS,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_order_lines": PURCHASE_ORDER_LINES,
    "ledger_events": LEDGER_EVENTS,
    "stock_requests": STOCK_REQUESTS,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "csv_uploads": CSV_UPLOADS,
    "order_requests": ORDER_REQUESTS,
    "catalog_changes": CATALOG_CHANGES,
    "audit_log": AUDIT_LOG,
}

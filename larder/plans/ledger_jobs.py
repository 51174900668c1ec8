"""Jobs of the ledger's write path: direct requests, CSV uploads and webhook deliveries.

Each ingest job decides every incoming row against the stored ledger, then writes
the new ledger rows (with fresh ids), the updated stock projection and the row
outcomes below the shared folder, and returns the outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import has_fraction
from larder.operators import graph, ledger, stock
from larder.operators.ids import assign_ids
from larder.workspace import materialize, run_dir
from larder.schemas import EVENT_TYPES
from larder.sources import csv_uploads, webhooks
from larder.sources.tables import Tables

MAX_TEXT = 100


# ---------------------------------------------------------------------------------
# Row validation shared by CSV and webhook rows
# ---------------------------------------------------------------------------------


def whole_quantity(text: F.Column) -> F.Column:
    """The integer a text quantity denotes ('7', ' 7', '7.0'), else NULL.

    The digits after the point are judged as text, since a cast would round them away.
    """
    dec = F.trim(text).try_cast("decimal(38,10)")
    return F.when((dec == F.floor(dec)) & ~has_fraction(text), dec.try_cast("bigint"))


def _text_error(field: str, v: F.Column) -> F.Column:
    return (
        F.when(v.isNull(), F.lit(f"{field}: Field required"))
        .when(F.length(v) < 1, F.lit(f"{field}: String should have at least 1 character"))
        .when(
            F.length(v) > MAX_TEXT,
            F.lit(f"{field}: String should have at most {MAX_TEXT} characters"),
        )
    )


def row_checks(sku: F.Column, event_type: F.Column, quantity: F.Column, event_id: F.Column,
               quantity_text: F.Column | None = None) -> tuple[F.Column, F.Column]:
    """(error_field, error) of the first failing field in order sku, event_type, quantity, event_id."""
    sku_err = _text_error("sku", sku)
    type_err = F.when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), F.lit(ledger.TYPE_MESSAGE))
    if quantity_text is not None:
        q_err = (
            F.when(quantity_text.isNull(), F.lit(ledger.QUANTITY_MISSING))
            .when(quantity.isNull(), F.lit(ledger.QUANTITY_NOT_INT))
            .when(quantity == 0, F.lit(ledger.QUANTITY_ZERO))
        )
    else:
        q_err = F.when(quantity.isNull(), F.lit(ledger.QUANTITY_NOT_INT)).when(
            quantity == 0, F.lit(ledger.QUANTITY_ZERO)
        )
    key_err = _text_error("event_id", event_id)
    field = (
        F.when(sku_err.isNotNull(), F.lit("sku"))
        .when(type_err.isNotNull(), F.lit("event_type"))
        .when(q_err.isNotNull(), F.lit("quantity"))
        .when(key_err.isNotNull(), F.lit("event_id"))
    )
    return field, F.coalesce(sku_err, type_err, q_err, key_err)


def _resolve(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Join rows to the tenant's product with exactly their SKU (at most one by the SKU key)."""
    skus = products.where(F.col("sku").isNotNull()).select(
        "organization_id", "sku", F.col("id").alias("product_id")
    )
    return rows.join(skus, ["organization_id", "sku"], "left")


# ---------------------------------------------------------------------------------
# Commit: ledger rows with new ids, projection, outcomes
# ---------------------------------------------------------------------------------


def _commit(
    spark: SparkSession,
    t: Tables,
    name: str,
    requests: DataFrame,
    lines: DataFrame,
    id_cols: list[str],
    order_cols: list[str],
) -> tuple[DataFrame, str]:
    """Write the batch's outcome lines, new ledger rows and new projection; return outcomes."""
    base = run_dir(spark, name)
    stored = materialize(lines, spark, f"{name}-lines")
    current = t.ledger()
    additions = ledger.ledger_additions(stored, requests, id_cols, order_cols)
    # Ledger rows follow the batch order, the request before its ingredient sales.
    order = [*order_cols, "line_no", "product_id"]
    # Repeats do not change the largest id, so the rows are taken as they came.
    top = t.ledger_events.agg(F.max("id")).first()[0] or 0
    new_rows = assign_ids(materialize(additions, spark, f"{name}-additions"), order, top)
    new_rows.select(
        "id", "event_id", "organization_id", "product_id", "event_type", "quantity",
        "created_by_id", "created_at",
    ).write.parquet(f"{base}/ledger_additions")
    added = spark.read.parquet(f"{base}/ledger_additions")
    stock.update_state(stock.replay_state(current), added).write.parquet(
        f"{base}/inventory_state"
    )
    result = ledger.outcomes(stored, id_cols)
    result.write.parquet(f"{base}/outcomes")
    return spark.read.parquet(f"{base}/outcomes"), base


# ---------------------------------------------------------------------------------
# Direct stock requests
# ---------------------------------------------------------------------------------


def _stock_requests(t: Tables) -> DataFrame:
    return t.stock_requests.select(
        "seq",
        "organization_id",
        "product_id",
        "event_type",
        "quantity",
        "event_id",
        F.col("created_by_id").alias("actor"),
        F.col("received_at").alias("at"),
        ledger.request_error().alias("pre_error"),
    )


def apply_events(spark: SparkSession, root: str) -> DataFrame:
    """Apply direct stock requests in arrival order and report each request's outcome."""
    t = Tables(spark, root)
    reqs = _stock_requests(t)
    lines = ledger.apply_requests(
        reqs, t.ledger_events, t.products, t.recipe_items, ["seq"], ["seq"], check_product=True
    )
    result, _ = _commit(spark, t, "apply_events", reqs, lines, ["seq"], ["seq"])
    return result.join(reqs.select("seq", "organization_id", "event_id"), "seq").select(
        "seq", "organization_id", "event_id", "status", "applied", "error"
    )


def normalize_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Signed deltas of typed direct requests, or refusals."""
    return ledger.normalize_quantity(Tables(spark, root).stock_requests)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Whether each direct request's key is new to the ledger and first in the batch."""
    t = Tables(spark, root)
    return ledger.dedupe_events(t.stock_requests, t.ledger_events)


def explode_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Valid dish sale requests with the ingredient sales they imply."""
    t = Tables(spark, root)
    return ledger.explode_recipes(t.stock_requests, t.recipe_items, t.products)


def guard_oversell(spark: SparkSession, root: str) -> DataFrame:
    """Replay of the stored ledger under the oversell guard."""
    return ledger.guard_oversell(Tables(spark, root).ledger())


def stock_groups(spark: SparkSession, root: str) -> DataFrame:
    """Products linked by recipes, grouped per tenant."""
    return graph.stock_groups(Tables(spark, root).recipe_items)


# ---------------------------------------------------------------------------------
# CSV uploads
# ---------------------------------------------------------------------------------


def read_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of accepted CSV uploads as text; a report of the rejected files is stored."""
    uploads = Tables(spark, root).csv_uploads
    csv_uploads.rejected_uploads(uploads).write.parquet(f"{run_dir(spark, 'csv')}/rejected_uploads")
    return csv_uploads.read_event_csv(uploads)


def rejected_csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """CSV uploads rejected for a missing required column."""
    return csv_uploads.rejected_uploads(Tables(spark, root).csv_uploads)


def _csv_rows(t: Tables) -> DataFrame:
    rows = csv_uploads.read_event_csv(t.csv_uploads)
    q = whole_quantity(F.col("quantity"))
    field, error = row_checks(
        F.col("sku"), F.col("event_type"), q, F.col("event_id"), quantity_text=F.col("quantity")
    )
    return rows.select("*", q.alias("qty"), field.alias("error_field"), error.alias("check_error"))


def validate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """First failing field of every parsed CSV row."""
    rows = _csv_rows(Tables(spark, root))
    return rows.select(
        "upload_id", "row_number", F.col("error_field").isNull().alias("valid"), "error_field"
    )


def resolve_sku(spark: SparkSession, root: str) -> DataFrame:
    """Product of each parsed CSV row's SKU within the uploading tenant."""
    t = Tables(spark, root)
    rows = csv_uploads.read_event_csv(t.csv_uploads).where(F.col("sku").isNotNull())
    return _resolve(rows, t.products).select(
        "upload_id",
        "row_number",
        "product_id",
        F.when(
            F.col("product_id").isNull(),
            F.format_string("Product with SKU '%s' not found", F.col("sku")),
        ).alias("error"),
    )


def _csv_requests(t: Tables) -> DataFrame:
    rows = _resolve(_csv_rows(t), t.products)
    uploads = t.csv_uploads.select("upload_id", "uploaded_by", "uploaded_at")
    unknown = F.format_string("Product with SKU '%s' not found", F.col("sku"))
    return rows.join(uploads, "upload_id").select(
        "upload_id",
        "row_number",
        "uploaded_at",
        "organization_id",
        "product_id",
        "event_type",
        F.col("qty").alias("quantity"),
        "event_id",
        F.col("uploaded_by").alias("actor"),
        F.col("uploaded_at").alias("at"),
        F.coalesce(
            "check_error", F.when(F.col("product_id").isNull(), unknown)
        ).alias("pre_error"),
    )


CSV_IDS = ["upload_id", "row_number"]
CSV_ORDER = ["uploaded_at", "upload_id", "row_number"]


def _csv_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    # Stored, so that the files are parsed once for all steps that read their rows.
    reqs = materialize(_csv_requests(t), t.spark, "csv-requests")
    lines = ledger.apply_requests(
        reqs, t.ledger_events, t.products, t.recipe_items, CSV_IDS, CSV_ORDER, check_product=False
    )
    return reqs, lines


def _ingest_csv(spark: SparkSession, t: Tables) -> DataFrame:
    ids, order = CSV_IDS, CSV_ORDER
    reqs, lines = _csv_lines(t)
    result, base = _commit(spark, t, "ingest_events", reqs, lines, ids, order)
    csv_uploads.rejected_uploads(t.csv_uploads).write.parquet(f"{base}/rejected_uploads")
    return result.join(reqs.select(*ids, "event_id"), ids).select(
        *ids, "event_id", "status", "error"
    )


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Import CSV uploads into the ledger with partial success and per-row outcomes."""
    return _ingest_csv(spark, Tables(spark, root))


# ---------------------------------------------------------------------------------
# Webhook deliveries
# ---------------------------------------------------------------------------------


def verify_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed delivery's signature authenticates it; failed ones are set aside."""
    t = Tables(spark, root)
    quarantined = unauthentic_deliveries(t.webhook_deliveries, t.organizations)
    quarantined.write.parquet(f"{run_dir(spark, 'signatures')}/quarantine")
    return webhooks.verify_signatures(t.webhook_deliveries, t.organizations)


def flatten_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of every valid envelope; deliveries without one are set aside."""
    deliveries = Tables(spark, root).webhook_deliveries
    webhooks.rejected_envelopes(deliveries).write.parquet(f"{run_dir(spark, 'envelopes')}/quarantine")
    return webhooks.flatten_payloads(deliveries).drop("received_at")


def accepted_webhook_rows(deliveries: DataFrame, organizations: DataFrame) -> DataFrame:
    """Flattened events of deliveries that pass both the signature and the envelope checks."""
    passed = webhooks.verify_signatures(deliveries, organizations).where("passed").select(
        "delivery_id"
    )
    return webhooks.flatten_payloads(deliveries).join(passed, "delivery_id", "left_semi")


def unauthentic_deliveries(deliveries: DataFrame, organizations: DataFrame) -> DataFrame:
    """Deliveries whose signature does not authenticate them."""
    return webhooks.verify_signatures(deliveries, organizations).where(~F.col("passed")).select(
        "delivery_id", "organization_id", F.lit("signature").alias("reason")
    )


def quarantined_deliveries(deliveries: DataFrame, organizations: DataFrame) -> DataFrame:
    """Deliveries rejected whole, with the reason."""
    sig = unauthentic_deliveries(deliveries, organizations)
    env = webhooks.rejected_envelopes(deliveries).join(sig.select("delivery_id"), "delivery_id", "left_anti")
    return sig.unionByName(env)


def webhook_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries rejected whole (bad signature or malformed envelope), with the reason."""
    t = Tables(spark, root)
    return quarantined_deliveries(t.webhook_deliveries, t.organizations)


def webhook_requests(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Flattened webhook rows validated and resolved for :func:`ledger.apply_requests`."""
    field, error = row_checks(F.col("sku"), F.col("event_type"), F.col("quantity"), F.col("event_id"))
    checked = rows.select("*", error.alias("check_error"))
    resolved = _resolve(checked, products)
    unknown = F.format_string("Product with SKU '%s' not found", F.col("sku"))
    return resolved.select(
        "delivery_id",
        "row_number",
        "received_at",
        "organization_id",
        "product_id",
        "event_type",
        "quantity",
        "event_id",
        F.lit(None).cast("bigint").alias("actor"),
        F.col("received_at").alias("at"),
        F.coalesce("check_error", F.when(F.col("product_id").isNull(), unknown)).alias(
            "pre_error"
        ),
    )


WEBHOOK_IDS = ["delivery_id", "row_number"]
WEBHOOK_ORDER = ["received_at", "delivery_id", "row_number"]


def _webhook_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    rows = accepted_webhook_rows(t.webhook_deliveries, t.organizations)
    # Stored, so that the bodies are parsed once for all steps that read their events.
    reqs = materialize(webhook_requests(rows, t.products), t.spark, "webhook-requests")
    lines = ledger.apply_requests(
        reqs, t.ledger_events, t.products, t.recipe_items, WEBHOOK_IDS, WEBHOOK_ORDER,
        check_product=False,
    )
    return reqs, lines


def _ingest_webhooks(spark: SparkSession, t: Tables) -> DataFrame:
    reqs, lines = _webhook_lines(t)
    result, base = _commit(spark, t, "ingest_webhooks", reqs, lines, WEBHOOK_IDS, WEBHOOK_ORDER)
    quarantined_deliveries(t.webhook_deliveries, t.organizations).write.parquet(
        f"{base}/quarantine"
    )
    return result.join(reqs.select(*WEBHOOK_IDS, "event_id"), WEBHOOK_IDS).select(
        *WEBHOOK_IDS, "event_id", "status", "error"
    )


def ingest_webhooks(spark: SparkSession, root: str) -> DataFrame:
    """Import signed webhook deliveries into the ledger with per-row outcomes."""
    return _ingest_webhooks(spark, Tables(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Processed, succeeded and failed rows per accepted CSV upload and per accepted delivery.

    Counts come from the row outcomes; an accepted batch without data rows still gets
    a row of zeros.  Ingredient sales are not rows of a batch and are not counted.
    """
    t = Tables(spark, root)
    csv_batches = csv_uploads.upload_headers(t.csv_uploads).where(F.size("missing") == 0).select(
        F.lit("csv").alias("source"), F.col("upload_id").alias("batch_id"), "organization_id"
    )
    passed = webhooks.verify_signatures(t.webhook_deliveries, t.organizations).where("passed")
    hook_batches = (
        webhooks.parse_envelopes(t.webhook_deliveries)
        .where("valid")
        .join(passed.select("delivery_id"), "delivery_id", "left_semi")
        .select(F.lit("webhook").alias("source"), F.col("delivery_id").alias("batch_id"),
                "organization_id")
    )
    # The row outcomes of both imports, decided as the import jobs decide them (the
    # summary itself commits nothing).
    csv_rows = ledger.outcomes(_csv_lines(t)[1], CSV_IDS).select(
        F.lit("csv").alias("source"), F.col("upload_id").alias("batch_id"), "status"
    )
    hook_rows = ledger.outcomes(_webhook_lines(t)[1], WEBHOOK_IDS).select(
        F.lit("webhook").alias("source"), F.col("delivery_id").alias("batch_id"), "status"
    )
    counts = csv_rows.unionByName(hook_rows).groupBy("source", "batch_id").agg(
        F.count("*").alias("rows_processed"),
        F.count(F.when(F.col("status") == "success", 1)).alias("rows_succeeded"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("rows_failed"),
    )
    return csv_batches.unionByName(hook_batches).join(counts, ["source", "batch_id"], "left").select(
        "source",
        "batch_id",
        "organization_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_processed", "rows_succeeded", "rows_failed")],
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL states directly
# ---------------------------------------------------------------------------------

NORMALIZE_QUANTITY_SQL = """
SELECT seq,
  CASE WHEN quantity = 0 OR (quantity < 0 AND event_type <> 'ADJUSTMENT') THEN NULL
       WHEN event_type IN ('PURCHASE', 'RETURN') THEN quantity
       WHEN event_type IN ('SALE', 'WASTE', 'DAMAGE') THEN -quantity
       ELSE quantity END AS delta,
  NOT (quantity = 0 OR (quantity < 0 AND event_type <> 'ADJUSTMENT')) AS accepted
FROM stock_requests
WHERE event_type IN ('SALE','PURCHASE','ADJUSTMENT','RETURN','WASTE','DAMAGE')
  AND quantity IS NOT NULL"""

DEDUPE_EVENTS_SQL = """
SELECT r.seq, r.organization_id, r.event_id,
  r.seq = MIN(r.seq) OVER (PARTITION BY r.organization_id, r.event_id)
  AND NOT EXISTS (SELECT 1 FROM ledger_events l
                  WHERE l.organization_id = r.organization_id AND l.event_id = r.event_id) AS is_new
FROM stock_requests r WHERE r.event_id IS NOT NULL"""

EXPLODE_RECIPES_SQL = """
WITH parents AS (
  SELECT r.* FROM stock_requests r
  JOIN products p ON p.id = r.product_id AND p.organization_id = r.organization_id
  WHERE r.event_type = 'SALE' AND r.quantity > 0 AND length(r.event_id) BETWEEN 1 AND 100)
SELECT seq, event_id, product_id, 'SALE' AS event_type, -quantity AS delta, false AS is_component
FROM parents
UNION ALL
SELECT p.seq, p.event_id || ':component:' || CAST(ri.component_product_id AS VARCHAR),
       ri.component_product_id, 'SALE', -(ri.quantity * p.quantity), true
FROM parents p JOIN recipe_items ri
  ON ri.finished_product_id = p.product_id AND ri.organization_id = p.organization_id"""

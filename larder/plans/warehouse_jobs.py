"""Jobs over the ledger and the star schema: staging, dimensions, fact, reports and checks.

Each job takes a SparkSession and the folder holding the stored tables and returns
a DataFrame; jobs that must store tables write below the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.operators import quality, reports, stock, warehouse
from larder.operators.selection import lower_median
from larder.workspace import materialize, run_dir
from larder.sources import lake
from larder.sources.store import TableStore
from larder.sources.tables import Tables

# Instant of the stock-take and projection cut-over used by the reporting jobs.
STOCK_TAKE_INSTANT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def audit_rows(rows: DataFrame, path: str) -> None:
    """Append audit rows (action, organization_id, actor_id, detail) with their time."""
    rows.withColumn("created_at", F.current_timestamp()).write.mode("append").parquet(path)


def _fact(t: Tables) -> DataFrame:
    return warehouse.fact_events(warehouse.stage_events(t.ledger()), t.products)


def scan_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger for export: lake columns plus UTC year, month and day."""
    return lake.scan_ledger(Tables(spark, root).ledger())


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Staged lake events with their UTC date id."""
    return warehouse.stage_events(Tables(spark, root).ledger())


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension, written to the shared folder and read back."""
    t = Tables(spark, root)
    path = run_dir(spark, "dim_products")
    warehouse.dim_products(t.products).write.parquet(path)
    return spark.read.parquet(path)


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension over the ledger's UTC days (first to last event, inclusive), if any."""
    span = warehouse.stage_events(Tables(spark, root).ledger_events).agg(
        F.min("date_id").alias("first"), F.max("date_id").alias("last")
    ).first()
    if span["first"] is None:
        return warehouse.dim_dates(spark).limit(0)
    return warehouse.dim_dates(spark, span["first"], span["last"])


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """The event fact, written to the shared folder and read back."""
    path = run_dir(spark, "fact_events")
    _fact(Tables(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def materialize_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the star schema in full and report each table's row count."""
    t = Tables(spark, root)
    return warehouse.materialize_warehouse(
        spark, t.ledger(), t.products, run_dir(spark, "warehouse")
    )


def daily_delta(spark: SparkSession, root: str) -> DataFrame:
    """Signed movement per product and UTC day."""
    return reports.daily_delta(_fact(Tables(spark, root)))


def event_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Event counts and signed sums per event type, ranked."""
    return reports.event_type_breakdown(_fact(Tables(spark, root)))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Every fact event with its product's closing balance that day."""
    return reports.running_balance(_fact(Tables(spark, root)))


def daily_closing_stock(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock per product for every day from its first event on."""
    return reports.daily_closing_stock(_fact(Tables(spark, root)))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a product had no stock at the close of the day."""
    return reports.stockout_periods(_fact(Tables(spark, root)))


def tenant_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Event counts and signed sums per tenant, day and type."""
    return reports.tenant_daily_activity(_fact(Tables(spark, root)))


def approx_active_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products moved per tenant and day."""
    return reports.approx_active_products(_fact(Tables(spark, root)))


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient units consumed by dish sales per product and day."""
    return reports.ingredient_usage(_fact(Tables(spark, root)))


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """First page of 50 events per product, oldest first."""
    t = Tables(spark, root)
    return reports.event_history(t.ledger(), t.products, limit=50, offset=0)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """Newest 20 events per product with totals and page counts."""
    t = Tables(spark, root)
    return reports.recent_events(t.ledger(), t.products, page_size=20, offset=0)


def catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """Products and suppliers of each tenant by name."""
    t = Tables(spark, root)
    return reports.catalog_listing(t.products, t.suppliers)


def scope_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Tenant 1's own ledger rows."""
    t = Tables(spark, root)
    return reports.scope_tenant(t.ledger(F.col("organization_id") == 1), t.products, organization_id=1)


def active_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Tenants covered when no tenant is named."""
    return reports.active_tenants(Tables(spark, root).organizations)


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand of every product."""
    t = Tables(spark, root)
    return stock.current_inventory(t.products, t.ledger())


def negative_stock_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock on hand is negative."""
    t = Tables(spark, root)
    return stock.negative_stock_products(t.products, t.ledger())


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every product at the stock-take instant."""
    t = Tables(spark, root)
    before = F.col("created_at") < F.lit(STOCK_TAKE_INSTANT).cast("timestamp")
    return stock.stock_as_of(t.products, t.ledger(before), STOCK_TAKE_INSTANT)


def replay_state(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stock projection of every tenant and store it, replacing rebuilt tenants."""
    t = Tables(spark, root)
    state = stock.replay_state(t.ledger())
    path = run_dir(spark, "inventory_state")
    (
        state.repartition("organization_id", "product_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("organization_id")
        .parquet(path)
    )
    audit_rows(
        stock.replay_summary(t.ledger()).select(
            F.lit("replay").alias("action"),
            "organization_id",
            F.lit(None).cast("bigint").alias("actor_id"),
            F.concat(F.lit("events_processed="), F.col("events_processed").cast("string")).alias(
                "detail"
            ),
        ),
        run_dir(spark, "audit_log"),
    )
    return spark.read.schema(
        "product_id BIGINT, quantity BIGINT, organization_id BIGINT"
    ).parquet(path).select("organization_id", "product_id", "quantity")


def replay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events processed and products rebuilt per tenant by a replay."""
    return stock.replay_summary(Tables(spark, root).ledger())


def update_state(spark: SparkSession, root: str) -> DataFrame:
    """Store the projection at the cut-over, then fold the ledger rows after it into that table."""
    t = Tables(spark, root)
    counted = F.col("organization_id").isNotNull() & F.col("quantity").isNotNull()
    cut = F.lit(STOCK_TAKE_INSTANT).cast("timestamp")
    store = TableStore(spark, run_dir(spark, "projection"))
    store.commit("cut-over", replace={"inventory": stock.replay_state(t.ledger(counted & (F.col("created_at") < cut)))})
    batch = t.ledger(counted & (F.col("created_at") >= cut))
    store.commit("batch", replace={"inventory": stock.update_state(store.inventory, batch)})
    return store.inventory


def backfill_legacy_events(spark: SparkSession, root: str) -> DataFrame:
    """Derived keys and zero quantities for legacy ledger rows; the repaired ledger is written."""
    t = Tables(spark, root)
    stock.repair_keys(t.ledger()).write.parquet(f"{run_dir(spark, 'ledger_repaired')}/ledger_events")
    return stock.backfill_legacy_events(t.ledger())


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the ledger so that it keeps all constraints, and set the other rows aside.

    The repaired ledger is tested before it is stored together with the rows set aside and
    the stock projection rebuilt from what was kept; if a test fails, nothing is stored.
    """
    t = Tables(spark, root)
    rows = materialize(stock.repair_ledger(t.ledger(), t.products), spark, "repaired-rows")
    kept = rows.where("problem is null").drop("problem")
    quality.require_passing(quality.run_data_tests(warehouse.stage_events(kept), warehouse.dim_products(t.products)))
    TableStore(spark, run_dir(spark, "repaired_ledger")).commit("repair", replace={
        "ledger_events": kept, "quarantined_events": rows.where("problem is not null"), "inventory": stock.replay_state(kept),
    })
    return rows.select("id", "organization_id", "event_id", "quantity", "problem")


def backfill_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Tenants copied from products onto ledger rows without one; the repaired ledger is written."""
    t = Tables(spark, root)
    stock.repair_tenants(t.ledger(), t.products).write.parquet(
        f"{run_dir(spark, 'ledger_repaired')}/ledger_events"
    )
    return stock.backfill_tenant(t.ledger(), t.products)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Idempotency keys on two or more fact rows of a tenant."""
    return quality.check_unique(_fact(Tables(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows missing an event id, product id or quantity."""
    return quality.check_not_null(_fact(Tables(spark, root)))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged events whose product exists nowhere."""
    t = Tables(spark, root)
    return quality.check_relationships(warehouse.stage_events(t.ledger()), t.products)


def check_tenant_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Staged events recorded under another tenant than their product's."""
    t = Tables(spark, root)
    return quality.check_tenant_boundary(warehouse.stage_events(t.ledger()), t.products)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, check and tenant foreign-key violations across the stored tables."""
    t = Tables(spark, root)
    return quality.check_constraints(
        t.products, t.recipe_items, t.suppliers, t.purchase_orders, t.purchase_order_lines,
        t.ledger_events,
    )


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then run its data tests over the stored tables.

    Returns the report; :func:`build_and_test_warehouse` is the pipeline step that
    fails the run when a test fails.
    """
    t = Tables(spark, root)
    out = run_dir(spark, "warehouse")
    warehouse.materialize_warehouse(spark, t.ledger(), t.products, out).collect()
    fact = spark.read.parquet(f"{out}/fact_inventory_events")
    dims = spark.read.parquet(f"{out}/dim_products")
    return quality.run_data_tests(fact, dims)


def build_and_test_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline step: rebuild the warehouse and stop with an error if a data test fails."""
    return quality.require_passing(run_data_tests(spark, root))


def reconcile_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the ledger as stored (repeats included) and reconcile the lake with it."""
    t = Tables(spark, root)
    lake_root = run_dir(spark, "lake")
    lake.write_lake(lake.scan_ledger(t.ledger_events), lake_root, mode="overwrite")
    return quality.reconcile_export(t.ledger(), lake.scan_lake(spark, lake_root), lake.stored_columns(spark, lake_root))


def write_lake(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as the partitioned lake and return what reads back."""
    t = Tables(spark, root)
    lake_root = run_dir(spark, "lake")
    lake.write_lake(lake.scan_ledger(t.ledger()), lake_root, mode="overwrite")
    return lake.read_lake(spark, lake_root).select(*lake.schemas.LAKE_COLUMNS)


def scan_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lay out a lake with current folders and a legacy folder, then scan it whole."""
    t = Tables(spark, root)
    lake_root = run_dir(spark, "lake")
    ledger = t.ledger()
    lake.write_lake(
        lake.scan_ledger(ledger.where(F.col("organization_id").isNotNull())),
        lake_root,
        mode="overwrite",
    )
    legacy = ledger.where(F.col("organization_id").isNull()).select(
        *[c for c in lake.schemas.LAKE_COLUMNS if c != "organization_id"]
    )
    legacy.write.mode("overwrite").parquet(f"{lake_root}/legacy")
    return lake.scan_lake(spark, lake_root)


def export_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Three export runs: full over the older half, incremental over all, then an empty run."""
    t = Tables(spark, root)
    ledger = t.ledger()
    m = lower_median(ledger, "id")
    base = run_dir(spark, "export")
    lake_root, state = f"{base}/lake", f"{base}/state"
    audit = run_dir(spark, "audit_log")
    runs = [
        lake.export_incremental(
            spark, ledger.where(F.col("id") <= m), lake_root, state, incremental=False
        ),
        lake.export_incremental(spark, ledger, lake_root, state, incremental=True),
        lake.export_incremental(spark, ledger, lake_root, state, incremental=True),
    ]
    exported = [(r["rows_exported"],) for r in runs if r["rows_exported"] > 0]
    if exported:
        audit_rows(
            spark.createDataFrame(exported, "n BIGINT").select(
                F.lit("export").alias("action"),
                F.lit(None).cast("bigint").alias("organization_id"),
                F.lit(None).cast("bigint").alias("actor_id"),
                F.concat(F.lit("rows_exported="), F.col("n").cast("string")).alias("detail"),
            ),
            audit,
        )
    rows = [
        (i + 1, r["rows_exported"], r["partitions_written"], r["files_written"], r["mode"],
         r["checkpoint_updated"])
        for i, r in enumerate(runs)
    ]
    return spark.createDataFrame(
        rows,
        "run INT, rows_exported BIGINT, partitions_written BIGINT, files_written BIGINT, "
        "mode STRING, checkpoint_updated BOOLEAN",
    )


def reconcile_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts missing from the ledger, booked differently or not explained by an order."""
    t = Tables(spark, root)
    return quality.reconcile_receipts(t.purchase_orders, t.purchase_order_lines, t.ledger_events)


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, purchased and net change per product and day."""
    return feat.daily_features(_fact(Tables(spark, root)))


def rolling_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily features with the seven-row rolling mean of units sold."""
    return feat.rolling_demand(feat.daily_features(_fact(Tables(spark, root))))


def weekday_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean units sold per product and weekday."""
    return feat.weekday_demand_profile(feat.daily_features(_fact(Tables(spark, root))))


def demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of daily units sold per product."""
    return feat.demand_quantiles(feat.daily_features(_fact(Tables(spark, root))))


def top_products_by_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's ten best sellers over the last 28 days."""
    t = Tables(spark, root)
    return reports.top_products_by_demand(feat.daily_features(_fact(t)), t.products)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  Tests run
# each statement and compare it with the job of the same name.
# ---------------------------------------------------------------------------------

# The ledger with each id once, staged with its UTC day, and joined to products.
FACT_EVENTS_CTE = """
WITH led AS (SELECT DISTINCT * FROM ledger_events),
staged AS (
  SELECT id, event_id, product_id, event_type, quantity, created_at, organization_id,
         strftime(timezone('UTC', created_at), '%Y-%m-%d') AS date_id
  FROM led),
fact AS (
  SELECT s.event_id, s.product_id, s.date_id, s.event_type, s.quantity, s.created_at,
         s.organization_id
  FROM staged s JOIN products p ON s.product_id = p.id AND s.organization_id = p.organization_id)
"""

STAGE_EVENTS_SQL = FACT_EVENTS_CTE + "SELECT * FROM staged"

FACT_EVENTS_SQL = FACT_EVENTS_CTE + "SELECT * FROM fact"

DAILY_DELTA_SQL = FACT_EVENTS_CTE + """
SELECT organization_id, product_id, date_id, CAST(SUM(quantity) AS BIGINT) AS daily_delta
FROM fact GROUP BY ALL"""

EVENT_TYPE_BREAKDOWN_SQL = FACT_EVENTS_CTE + """
SELECT event_type, COUNT(*) AS event_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, event_type) AS INT) AS rank
FROM fact GROUP BY event_type"""

RUNNING_BALANCE_SQL = FACT_EVENTS_CTE + """
SELECT organization_id, product_id, event_id, created_at, date_id, quantity,
       CAST(SUM(quantity) OVER (PARTITION BY organization_id, product_id ORDER BY date_id)
            AS BIGINT) AS running_balance
FROM fact"""

TENANT_DAILY_ACTIVITY_SQL = FACT_EVENTS_CTE + """
SELECT organization_id, date_id, event_type, COUNT(*) AS event_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM fact GROUP BY ALL"""

INGREDIENT_USAGE_SQL = FACT_EVENTS_CTE + """
SELECT organization_id, product_id, date_id, CAST(SUM(abs(quantity)) AS BIGINT) AS consumed,
       COUNT(*) AS dish_sales
FROM fact WHERE event_type = 'SALE' AND contains(event_id, ':component:') GROUP BY ALL"""

DAILY_FEATURES_CTE = FACT_EVENTS_CTE + """,
features AS (
  SELECT organization_id, product_id, CAST(date_id AS DATE) AS date,
    CAST(COALESCE(SUM(CASE WHEN event_type IN ('SALE','DAMAGE','WASTE') THEN abs(quantity) END), 0) AS BIGINT) AS units_sold,
    CAST(COALESCE(SUM(CASE WHEN event_type IN ('PURCHASE','RETURN') THEN quantity END), 0) AS BIGINT) AS units_purchased,
    CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS net_delta
  FROM fact GROUP BY ALL)
"""

DAILY_FEATURES_SQL = DAILY_FEATURES_CTE + "SELECT * FROM features"

ROLLING_DEMAND_SQL = DAILY_FEATURES_CTE + """
SELECT *, AVG(units_sold) OVER (PARTITION BY organization_id, product_id ORDER BY date
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d
FROM features"""

WEEKDAY_DEMAND_PROFILE_SQL = DAILY_FEATURES_CTE + """
SELECT organization_id, product_id, dayname(date) AS day_of_week, COUNT(*) AS feature_rows,
       AVG(units_sold) AS mean_units_sold
FROM features GROUP BY ALL"""

DEMAND_QUANTILES_SQL = DAILY_FEATURES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id, product_id ORDER BY units_sold) AS r,
         COUNT(*) OVER (PARTITION BY organization_id, product_id) AS n
  FROM features)
SELECT organization_id, product_id, ANY_VALUE(n) AS feature_rows,
       MAX(CASE WHEN r = CEIL(0.5 * n) THEN units_sold END) AS p50_units_sold,
       MAX(CASE WHEN r = CEIL(0.9 * n) THEN units_sold END) AS p90_units_sold
FROM ranked GROUP BY organization_id, product_id"""

TOP_PRODUCTS_BY_DEMAND_SQL = DAILY_FEATURES_CTE + """,
sold AS (
  SELECT organization_id, product_id, CAST(SUM(units_sold) AS BIGINT) AS units_sold
  FROM features WHERE date > (SELECT MAX(date) FROM features) - INTERVAL 28 DAY
  GROUP BY ALL HAVING SUM(units_sold) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY units_sold DESC, product_id) AS rank
  FROM sold)
SELECT r.organization_id, CAST(r.rank AS INT) AS rank, r.product_id, p.name, r.units_sold
FROM ranked r LEFT JOIN products p ON p.id = r.product_id AND p.organization_id = r.organization_id
WHERE r.rank <= 10"""

DAILY_CLOSING_STOCK_SQL = FACT_EVENTS_CTE + """,
daily AS (SELECT organization_id, product_id, CAST(date_id AS DATE) AS d, SUM(quantity) AS s
          FROM fact GROUP BY ALL),
spans AS (SELECT organization_id, product_id, MIN(d) AS first_day FROM daily GROUP BY ALL),
cal AS (
  SELECT organization_id, product_id, CAST(unnest(generate_series(first_day,
         (SELECT MAX(d) FROM daily), INTERVAL 1 DAY)) AS DATE) AS d
  FROM spans)
SELECT c.organization_id, c.product_id, strftime(c.d, '%Y-%m-%d') AS date_id,
       CAST(COALESCE(SUM(s) OVER (PARTITION BY c.organization_id, c.product_id ORDER BY c.d), 0) AS BIGINT) AS closing_stock,
       s IS NOT NULL AS has_events
FROM cal c LEFT JOIN daily USING (organization_id, product_id, d)"""

STOCKOUT_PERIODS_SQL = f"""
WITH closing AS ({DAILY_CLOSING_STOCK_SQL}),
outs AS (SELECT organization_id, product_id, CAST(date_id AS DATE) AS d,
                row_number() OVER (PARTITION BY organization_id, product_id ORDER BY date_id) AS n
         FROM closing WHERE COALESCE(closing_stock, 0) <= 0)
SELECT organization_id, product_id, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(*) AS days,
       MAX(d) = (SELECT MAX(CAST(date_id AS DATE)) FROM closing) AS ongoing
FROM outs GROUP BY organization_id, product_id, d - CAST(n AS INT)"""

RECONCILE_RECEIPTS_SQL = """
WITH expected AS (
  SELECT l.organization_id, 'po-' || o.id || '-line-' || l.id AS event_id, l.quantity, l.product_id
  FROM purchase_order_lines l JOIN purchase_orders o
    ON o.id = l.purchase_order_id AND o.organization_id = l.organization_id AND o.status = 'RECEIVED'),
booked AS (
  SELECT DISTINCT * FROM ledger_events
  WHERE organization_id IS NOT NULL AND regexp_full_match(event_id, 'po-[0-9]+-line-[0-9]+')),
judged AS (
  SELECT organization_id, event_id, any_value(e.quantity) AS ordered_quantity, e.event_id IS NOT NULL AS known,
         COUNT(b.id) AS n, SUM(COALESCE(b.quantity, 0)) AS total,
         bool_and(b.event_type = 'PURCHASE' AND b.product_id = e.product_id) AS same
  FROM expected e FULL JOIN booked b USING (organization_id, event_id)
  GROUP BY organization_id, event_id, e.event_id)
SELECT organization_id, event_id,
       CASE WHEN n = 0 THEN 'missing' WHEN NOT known THEN 'unexpected' ELSE 'different' END AS problem,
       ordered_quantity, CAST(CASE WHEN n > 0 THEN total END AS BIGINT) AS booked_quantity
FROM judged WHERE n = 0 OR NOT known OR NOT same OR total <> ordered_quantity"""

CHECK_UNIQUE_SQL = FACT_EVENTS_CTE + """
SELECT organization_id, event_id, COUNT(*) AS row_count FROM fact
WHERE event_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1"""

CHECK_NOT_NULL_SQL = FACT_EVENTS_CTE + """
SELECT 'event_id' AS column_name, organization_id, event_id, product_id, created_at FROM fact WHERE event_id IS NULL
UNION ALL
SELECT 'product_id', organization_id, event_id, product_id, created_at FROM fact WHERE product_id IS NULL
UNION ALL
SELECT 'quantity', organization_id, event_id, product_id, created_at FROM fact WHERE quantity IS NULL"""

CHECK_RELATIONSHIPS_SQL = FACT_EVENTS_CTE + """
SELECT id, organization_id, product_id FROM staged
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)"""

CHECK_TENANT_BOUNDARY_SQL = FACT_EVENTS_CTE + """
SELECT s.id, s.event_id, s.organization_id, s.product_id, p.organization_id AS product_organization_id
FROM staged s JOIN products p ON s.product_id = p.id
WHERE s.organization_id IS NOT NULL AND s.organization_id <> p.organization_id"""

SCAN_LEDGER_SQL = """
SELECT id, event_id, product_id, event_type, quantity, created_at, organization_id,
       strftime(timezone('UTC', created_at), '%Y') AS year,
       strftime(timezone('UTC', created_at), '%m') AS month,
       strftime(timezone('UTC', created_at), '%d') AS day
FROM (SELECT DISTINCT * FROM ledger_events)"""

DIM_DATES_SQL = """
WITH span AS (
  SELECT MIN(CAST(timezone('UTC', created_at) AS DATE)) AS a,
         MAX(CAST(timezone('UTC', created_at) AS DATE)) AS b
  FROM ledger_events),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT strftime(d, '%Y-%m-%d') AS date_id, year(d) AS year, month(d) AS month,
       day(d) AS day, quarter(d) AS quarter, dayname(d) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM days"""

DIM_PRODUCTS_SQL = """
SELECT id AS product_id, name, sku, created_at, organization_id FROM products"""

CURRENT_INVENTORY_SQL = """
WITH led AS (SELECT DISTINCT * FROM ledger_events),
sums AS (SELECT organization_id, product_id, SUM(COALESCE(quantity, 0)) AS q
         FROM led WHERE organization_id IS NOT NULL GROUP BY ALL)
SELECT p.organization_id, p.id AS product_id, CAST(COALESCE(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN sums s ON s.organization_id = p.organization_id AND s.product_id = p.id"""

STOCK_AS_OF_SQL = """
WITH led AS (SELECT DISTINCT * FROM ledger_events
             WHERE created_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'),
sums AS (SELECT organization_id, product_id, SUM(COALESCE(quantity, 0)) AS q
         FROM led WHERE organization_id IS NOT NULL GROUP BY ALL)
SELECT p.organization_id, p.id AS product_id, CAST(COALESCE(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN sums s ON s.organization_id = p.organization_id AND s.product_id = p.id"""

NEGATIVE_STOCK_PRODUCTS_SQL = """
WITH led AS (SELECT DISTINCT * FROM ledger_events),
sums AS (SELECT organization_id, product_id, SUM(COALESCE(quantity, 0)) AS q
         FROM led WHERE organization_id IS NOT NULL GROUP BY ALL)
SELECT p.organization_id, p.id AS product_id, p.name, p.sku, CAST(s.q AS BIGINT) AS quantity
FROM products p JOIN sums s ON s.organization_id = p.organization_id AND s.product_id = p.id
WHERE s.q < 0"""

REPLAY_STATE_SQL = """
SELECT organization_id, product_id, CAST(SUM(COALESCE(quantity, 0)) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM ledger_events) WHERE organization_id IS NOT NULL GROUP BY ALL"""

UPDATE_STATE_SQL = REPLAY_STATE_SQL.replace(
    "WHERE organization_id IS NOT NULL", "WHERE organization_id IS NOT NULL AND quantity IS NOT NULL"
)

REPLAY_SUMMARY_SQL = """
SELECT organization_id, COUNT(DISTINCT id) AS events_processed,
       COUNT(DISTINCT product_id) AS products_rebuilt
FROM ledger_events WHERE organization_id IS NOT NULL GROUP BY organization_id"""

BACKFILL_LEGACY_EVENTS_SQL = """
SELECT id, COALESCE(event_id, 'backfill_' || CAST(id AS VARCHAR)) AS event_id,
       CAST(COALESCE(quantity, 0) AS BIGINT) AS quantity,
       (event_id IS NULL OR quantity IS NULL) AS repaired
FROM (SELECT DISTINCT * FROM ledger_events)"""

BACKFILL_TENANT_SQL = """
SELECT l.id, l.product_id, COALESCE(l.organization_id, p.organization_id) AS organization_id,
       (l.organization_id IS NULL AND p.organization_id IS NOT NULL) AS repaired
FROM (SELECT DISTINCT * FROM ledger_events) l LEFT JOIN products p ON p.id = l.product_id"""

SCOPE_TENANT_SQL = """
SELECT l.id, l.product_id, l.event_type, l.quantity, l.created_at
FROM (SELECT DISTINCT * FROM ledger_events) l
JOIN products p ON p.id = l.product_id AND p.organization_id = 1
WHERE l.organization_id = 1"""

ACTIVE_TENANTS_SQL = "SELECT id AS organization_id, name FROM organizations WHERE is_active"

EVENT_HISTORY_SQL = """
WITH ev AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.organization_id, l.product_id
                                 ORDER BY l.created_at, l.id) AS position
  FROM (SELECT DISTINCT * FROM ledger_events) l
  JOIN products p ON p.id = l.product_id AND p.organization_id = l.organization_id)
SELECT organization_id, product_id, CAST(position AS INT) AS position, id, event_id, event_type,
       quantity, created_at
FROM ev WHERE position <= 50"""

RECENT_EVENTS_SQL = """
WITH ev AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.organization_id, l.product_id
                                 ORDER BY l.created_at DESC, l.id DESC) AS position,
         COUNT(*) OVER (PARTITION BY l.organization_id, l.product_id) AS total
  FROM (SELECT DISTINCT * FROM ledger_events) l
  JOIN products p ON p.id = l.product_id AND p.organization_id = l.organization_id)
SELECT organization_id, product_id, CAST(position AS INT) AS position, total,
       CAST(greatest(1, ceil(total / 20)) AS BIGINT) AS pages,
       strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M') AS event_time,
       event_type, quantity, event_id
FROM ev WHERE position <= 20"""

CATALOG_LISTING_SQL = """
SELECT 'product' AS entity, organization_id,
       CAST(row_number() OVER (PARTITION BY organization_id ORDER BY name COLLATE "binary", id) AS INT) AS position,
       id, name, sku
FROM products
UNION ALL
SELECT 'supplier', organization_id,
       CAST(row_number() OVER (PARTITION BY organization_id ORDER BY name COLLATE "binary", id) AS INT),
       id, name, NULL
FROM suppliers"""

CHECK_CONSTRAINTS_SQL = """
WITH led AS (SELECT DISTINCT * FROM ledger_events)
SELECT 'products_sku_unique' AS rule, 'products' AS table_name, p.id AS row_id FROM products p
WHERE p.sku IS NOT NULL AND p.organization_id IS NOT NULL
  AND (SELECT COUNT(*) FROM products q WHERE q.organization_id = p.organization_id AND q.sku = p.sku) > 1
UNION ALL
SELECT 'events_id_unique', 'ledger_events', id FROM (
  SELECT id, COUNT(DISTINCT row(id, event_id, organization_id, product_id, event_type, quantity,
                                created_by_id, created_at)) AS variants
  FROM ledger_events GROUP BY id) WHERE variants > 1
UNION ALL
SELECT 'events_key_unique', 'ledger_events', id FROM led l
WHERE organization_id IS NOT NULL AND event_id IS NOT NULL
  AND (SELECT COUNT(*) FROM led m WHERE m.organization_id = l.organization_id AND m.event_id = l.event_id) > 1
UNION ALL
SELECT 'events_product_fk', 'ledger_events', id FROM led l
WHERE product_id IS NOT NULL AND organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id AND p.organization_id = l.organization_id)
UNION ALL
SELECT 'recipe_quantity', 'recipe_items', id FROM recipe_items WHERE quantity <= 0
UNION ALL
SELECT 'recipe_self', 'recipe_items', id FROM recipe_items WHERE finished_product_id = component_product_id
UNION ALL
SELECT 'recipe_pair_unique', 'recipe_items', id FROM recipe_items r
WHERE (SELECT COUNT(*) FROM recipe_items s WHERE s.finished_product_id = r.finished_product_id
       AND s.component_product_id = r.component_product_id) > 1
UNION ALL
SELECT 'recipe_fk', 'recipe_items', id FROM recipe_items r
WHERE r.organization_id IS NOT NULL AND (
  (r.finished_product_id IS NOT NULL AND NOT EXISTS (
     SELECT 1 FROM products p WHERE p.id = r.finished_product_id AND p.organization_id = r.organization_id))
  OR (r.component_product_id IS NOT NULL AND NOT EXISTS (
     SELECT 1 FROM products p WHERE p.id = r.component_product_id AND p.organization_id = r.organization_id)))
UNION ALL
SELECT 'order_supplier_fk', 'purchase_orders', id FROM purchase_orders o
WHERE supplier_id IS NOT NULL AND organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.id = o.supplier_id AND s.organization_id = o.organization_id)
UNION ALL
SELECT 'line_quantity', 'purchase_order_lines', id FROM purchase_order_lines WHERE quantity <= 0
UNION ALL
SELECT 'line_order_fk', 'purchase_order_lines', id FROM purchase_order_lines l
WHERE purchase_order_id IS NOT NULL AND organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.id = l.purchase_order_id AND o.organization_id = l.organization_id)
UNION ALL
SELECT 'line_product_fk', 'purchase_order_lines', id FROM purchase_order_lines l
WHERE product_id IS NOT NULL AND organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = l.product_id AND p.organization_id = l.organization_id)"""

REPAIR_LEDGER_SQL = """
WITH judged AS (
  SELECT l.id, COALESCE(l.organization_id, p.organization_id) AS organization_id, COALESCE(event_id, 'backfill_' || l.id) AS event_id,
         COALESCE(quantity, 0) AS quantity,
         CASE WHEN p.id IS NULL THEN 'unknown_product' WHEN l.organization_id <> p.organization_id THEN 'wrong_tenant' END AS problem
  FROM (SELECT DISTINCT * FROM ledger_events) l LEFT JOIN products p ON p.id = l.product_id)
SELECT id, organization_id, event_id, quantity,
       COALESCE(problem, CASE WHEN id > MIN(id) FILTER (problem IS NULL) OVER (PARTITION BY organization_id, event_id) THEN 'repeated_key' END) AS problem
FROM judged"""

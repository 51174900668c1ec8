"""Reports over the warehouse fact and the ledger: deltas, balances, paging, listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.ids import positions
from larder.schemas import K


def daily_delta(fact: DataFrame) -> DataFrame:
    """Signed quantity per product and UTC day (NULL quantities ignored)."""
    return fact.groupBy(*K, "date_id").agg(F.sum("quantity").cast("bigint").alias("daily_delta"))


def event_type_breakdown(fact: DataFrame) -> DataFrame:
    """Event count and signed quantity per event type, ranked most frequent first.

    The ranking window runs over the aggregated table, one row per event type.
    """
    agg = fact.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    w = Window.orderBy(F.desc("event_count"), F.asc("event_type"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def running_balance(fact: DataFrame) -> DataFrame:
    """Every fact row with its product's closing balance on the row's day.

    Events are summed per product and day first (partial aggregate), the running
    sum runs over one row per day, and the result joins back on (product, day).
    This equals the RANGE-frame running sum ordered by day while never buffering a
    hot product's events in one window.
    """
    daily = fact.groupBy(*K, "date_id").agg(F.sum("quantity").alias("day_sum"))
    w = Window.partitionBy(*K).orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    closing = daily.select(
        *K, "date_id", F.sum("day_sum").over(w).cast("bigint").alias("running_balance")
    )
    return fact.join(closing, [*K, "date_id"]).select(
        *K, "event_id", "created_at", "date_id", "quantity", "running_balance"
    )


def daily_closing_stock(fact: DataFrame) -> DataFrame:
    """Closing stock of each product for every UTC day from its first event to the last fact day.

    Days without events are filled from a per-product calendar; the running sum runs
    over one row per product and day.
    """
    daily = fact.groupBy(*K, "date_id").agg(F.sum("quantity").alias("day_sum"))
    last_day = fact.agg(F.max("date_id").alias("last_day"))
    spans = daily.groupBy(*K).agg(F.min("date_id").alias("first_day")).crossJoin(last_day)
    calendar = spans.select(
        *K,
        F.explode(
            F.sequence(F.to_date("first_day"), F.to_date("last_day"), F.expr("INTERVAL 1 DAY"))
        ).alias("d"),
    ).select(*K, F.date_format("d", "yyyy-MM-dd").alias("date_id"))
    w = Window.partitionBy(*K).orderBy("date_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(daily, [*K, "date_id"], "left")
        .select(
            *K,
            "date_id",
            F.coalesce(F.sum("day_sum").over(w), F.lit(0)).cast("bigint").alias("closing_stock"),
            F.col("day_sum").isNotNull().alias("has_events"),
        )
    )


def stockout_periods(fact: DataFrame) -> DataFrame:
    """Longest runs of days that a product closed without stock, from its first event on.

    Stock only changes on days with events, so each such day stands for the days up to the
    next one, and neighbouring days without stock are joined into one period.
    """
    daily = fact.groupBy(*K, F.to_date("date_id").alias("day")).agg(F.sum("quantity").alias("moved"))
    order = Window.partitionBy(*K).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last_day = fact.agg(F.to_date(F.max("date_id")).alias("last_day"))
    days = daily.crossJoin(F.broadcast(last_day)).select(
        *K, "day", "last_day", (F.coalesce(F.sum("moved").over(so_far), F.lit(0)) > 0).alias("in_stock"),
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), "last_day").alias("until"),
    )
    # Days in stock seen so far number the periods between them.
    days = days.withColumn("period", F.count(F.when(F.col("in_stock"), 1)).over(so_far)).where(~F.col("in_stock"))
    return days.groupBy(*K, "period", "last_day").agg(F.min("day").alias("first_date"), F.max("until").alias("last_date")).select(
        *K, "first_date", "last_date", (F.datediff("last_date", "first_date") + 1).cast("bigint").alias("days"),
        (F.col("last_date") == F.col("last_day")).alias("ongoing"),
    )


def tenant_daily_activity(fact: DataFrame) -> DataFrame:
    """Event count and signed quantity per tenant, UTC day and event type."""
    return fact.groupBy("organization_id", "date_id", "event_type").agg(
        F.count("*").alias("event_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def approx_active_products(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct products moved per tenant and UTC day (HyperLogLog++).

    Sketches merge map-side, so a hot tenant-day costs one small sketch per task.
    """
    return fact.groupBy("organization_id", "date_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("active_products")
    )


def ingredient_usage(fact: DataFrame) -> DataFrame:
    """Units of each ingredient consumed by dish sales per UTC day, from derived sale keys."""
    derived = fact.where(
        (F.col("event_type") == "SALE") & F.col("event_id").contains(":component:")
    )
    return derived.groupBy(*K, "date_id").agg(
        F.sum(F.abs("quantity")).cast("bigint").alias("consumed"),
        F.count("*").alias("dish_sales"),
    )


def product_events(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Ledger rows (each id once) whose (product, tenant) is a product's."""
    keys = products.select("organization_id", F.col("id").alias("product_id"))
    return ledger.join(keys, K, "left_semi")


def event_history(
    ledger: DataFrame, products: DataFrame, limit: int = 50, offset: int = 0
) -> DataFrame:
    """One page of every product's events, oldest first by (created_at, id).

    ``row_number`` with an upper bound lets Spark insert a per-task group limit
    before the shuffle, so a hot product ships at most ``offset + limit`` rows from
    each task.
    """
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    if offset < 0:
        raise ValueError("offset must not be negative")
    w = Window.partitionBy(*K).orderBy("created_at", "id")
    ranked = product_events(ledger, products).withColumn("position", F.row_number().over(w))
    return ranked.where(
        (F.col("position") <= offset + limit) & (F.col("position") > offset)
    ).select(
        *K,
        F.col("position").cast("int").alias("position"),
        "id",
        "event_id",
        "event_type",
        "quantity",
        "created_at",
    )


def recent_events(
    ledger: DataFrame,
    products: DataFrame,
    page_size: int = 20,
    offset: int = 0,
    event_type: str | None = None,
) -> DataFrame:
    """Each product's newest events, one page, with the total and page count.

    The total is a grouped count (partial aggregate), the page a bounded
    ``row_number``; neither buffers a hot product's whole history in one task.
    """
    events = product_events(ledger, products)
    if event_type is not None:
        events = events.where(F.col("event_type") == event_type)
    totals = events.groupBy(*K).agg(F.count("*").alias("total"))
    w = Window.partitionBy(*K).orderBy(F.desc("created_at"), F.desc("id"))
    page = events.withColumn("position", F.row_number().over(w)).where(
        (F.col("position") <= offset + page_size) & (F.col("position") > offset)
    )
    return page.join(totals, K).select(
        *K,
        (F.col("position") - offset).cast("int").alias("position"),
        "total",
        F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(page_size))).cast("bigint").alias(
            "pages"
        ),
        F.date_format(
            F.to_utc_timestamp("created_at", F.current_timezone()), "yyyy-MM-dd HH:mm"
        ).alias("event_time"),
        "event_type",
        "quantity",
        "event_id",
    )


def catalog_listing(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each tenant's products and suppliers by name (code-point order), ties by id."""
    both = products.select(
        F.lit("product").alias("entity"), "organization_id", "id", "name", "sku"
    ).unionByName(
        suppliers.select(
            F.lit("supplier").alias("entity"),
            "organization_id",
            "id",
            "name",
            F.lit(None).cast("string").alias("sku"),
        )
    )
    return positions(both, ["entity", "organization_id"], ["name", "id"]).select(
        "entity", "organization_id", "position", "id", "name", "sku"
    )


def scope_tenant(ledger: DataFrame, products: DataFrame, organization_id: int) -> DataFrame:
    """One tenant's ledger rows whose product is that tenant's; everything else is not found.

    The tenant filter is pushed into both scans before the semi join.
    """
    own = products.where(F.col("organization_id") == organization_id)
    rows = ledger.where(F.col("organization_id") == organization_id)
    return product_events(rows, own).select(
        "id", "product_id", "event_type", "quantity", "created_at"
    )


def active_tenants(organizations: DataFrame) -> DataFrame:
    """Tenants that feature building and training cover when none is named."""
    return organizations.where(F.col("is_active")).select(
        F.col("id").alias("organization_id"), "name"
    )


def top_products_by_demand(
    features: DataFrame, products: DataFrame, days: int = 28, top: int = 10
) -> DataFrame:
    """Each tenant's best-selling products over the last ``days`` days of the features.

    The window ends on the largest feature date overall.  Sales are summed per
    product first; ranking then runs over one row per product.
    """
    last = features.agg(F.max("date").alias("last_date"))
    window = features.crossJoin(last).where(
        F.col("date") > F.date_sub(F.col("last_date"), days)
    )
    sold = window.groupBy(*K).agg(F.sum("units_sold").cast("bigint").alias("units_sold"))
    w = Window.partitionBy("organization_id").orderBy(F.desc("units_sold"), "product_id")
    ranked = (
        sold.where(F.col("units_sold") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
    )
    names = products.select("organization_id", F.col("id").alias("product_id"), "name")
    return ranked.join(names, K, "left").select(
        "organization_id", F.col("rank").cast("int").alias("rank"), "product_id", "name",
        "units_sold",
    )

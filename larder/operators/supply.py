"""What stock costs, how fast it turns over, who supplies it, and what can be sold from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import utc_date
from larder.schemas import K


def stock_turnover(closing: DataFrame, features: DataFrame) -> DataFrame:
    """Units sold per product and month over the mean closing stock of the month's days.

    ``closing`` has a row for every day from a product's first event on, so quiet days count.
    Without stock on average there is no turnover (NULL).
    """
    stock = closing.groupBy(*K, F.substring("date_id", 1, 7).alias("month")).agg(F.avg("closing_stock").alias("average_stock"))
    sold = features.groupBy(*K, F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("units_sold").alias("sold"))
    units = F.coalesce("sold", F.lit(0)).cast("bigint")
    return stock.join(sold, [*K, "month"], "left").select(
        *K, "month", units.alias("units_sold"), "average_stock",
        F.when(F.col("average_stock") > 0, units / F.col("average_stock")).alias("turnover"),
    )


def order_steps(audit_log: DataFrame) -> DataFrame:
    """When each order was first logged as submitted and received (microseconds), by ``detail``."""
    when = {a: F.min(F.when(F.col("action") == a, F.col("created_at"))) for a in ("po_submitted", "po_received")}
    return audit_log.where(F.col("action").isin(*when)).groupBy("detail").agg(
        F.unix_micros(when["po_submitted"]).alias("submitted"), F.unix_micros(when["po_received"]).alias("received")
    )


def _named_order(orders: DataFrame) -> DataFrame:
    """``orders`` with the ``detail`` by which audit rows name them."""
    return orders.withColumn("detail", F.concat(F.lit("purchase_order_id="), F.col("id").cast("string")))


def supplier_lead_times(suppliers: DataFrame, orders: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Days from submitting to receiving an order, per supplier, from the first audit row of each.

    An audit row names its order in ``detail``; its tenant is not used, since old rows carry a
    wrong one.  Orders without both rows, or received before they were submitted, don't count.
    """
    steps = order_steps(audit_log).where("received >= submitted")
    days = (F.col("received") - F.col("submitted")) / F.lit(86_400_000_000)
    found = _named_order(orders).join(steps, "detail").groupBy("organization_id", "supplier_id").agg(
        F.count("*").alias("n"), F.avg(days).alias("average_days"), F.max(days).alias("longest_days")
    )
    named = suppliers.select("organization_id", F.col("id").alias("supplier_id"), "name")
    return named.join(found, ["organization_id", "supplier_id"], "left").select(
        *named.columns, F.coalesce("n", F.lit(0)).alias("orders_received"), "average_days", "longest_days"
    )


def average_costs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Average cost paid per unit of a product, over lines of received orders.

    Lines without a cost are left out; a cost of zero is a cost.
    """
    received = orders.where("status = 'RECEIVED'").select(F.col("id").alias("purchase_order_id"), "organization_id")
    paid = lines.where("unit_cost is not null").join(received, ["purchase_order_id", "organization_id"], "left_semi")
    cost = F.sum(F.col("unit_cost") * F.col("quantity")).cast("double") / F.sum("quantity")
    return paid.groupBy(*K).agg(cost.alias("average_cost"))


def stock_valuation(inventory: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock on hand times the average cost paid per unit."""
    return inventory.join(average_costs(orders, lines), K, "left").select(
        *K, "quantity", "average_cost", (F.col("quantity") * F.col("average_cost")).alias("stock_value")
    )


def sellable_dishes(recipe_items: DataFrame, stock: DataFrame) -> DataFrame:
    """How many units of each dish can be sold now, and which product runs out first.

    A sale takes one unit of the dish itself and its recipe's amounts, one level deep; ties
    go to the smallest product id.  ``stock`` may lack products without events.
    """
    dish = F.col("finished_product_id").alias("dish")
    takes = recipe_items.select("organization_id", dish, F.col("component_product_id").alias("product_id"), "quantity").unionByName(
        recipe_items.select("organization_id", dish).distinct().select("*", F.col("dish").alias("product_id"), F.lit(1).alias("quantity"))
    ).groupBy("organization_id", "dish", "product_id").agg(F.sum("quantity").alias("taken"))
    on_hand = stock.select(*K, F.greatest("quantity", F.lit(0)).alias("on_hand"))
    allowed = F.expr("coalesce(on_hand, 0) div taken")
    first = takes.join(on_hand, K, "left").groupBy("organization_id", "dish").agg(
        F.min(F.struct(allowed.alias("units"), "product_id")).alias("least")
    )
    return first.select(
        "organization_id", F.col("dish").alias("product_id"), F.col("least.units").alias("sellable_units"),
        F.col("least.product_id").alias("limiting_product_id"),
    )


def last_suppliers(orders: DataFrame, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The tenant's own supplier that each product was last ordered from, and who ordered."""
    known = suppliers.select("organization_id", F.col("id").alias("supplier_id"))
    placed = orders.join(known, ["organization_id", "supplier_id"], "left_semi").select(
        "organization_id", F.col("id").alias("purchase_order_id"), "supplier_id", "created_by_id", F.struct("created_at", "id").alias("placed")
    )
    ordered = lines.select("organization_id", "purchase_order_id", "product_id").join(placed, ["organization_id", "purchase_order_id"])
    return ordered.groupBy(*K).agg(F.max(F.struct("placed", "supplier_id", "created_by_id")).alias("last")).select(
        *K, "last.supplier_id", "last.created_by_id", "last.placed"
    )


def reorder_dates(
    forecast: DataFrame, inventory: DataFrame, suppliers: DataFrame, orders: DataFrame, lines: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """The day on which each forecast product runs out, and by when to order it again.

    Stock at the close of a day is today's, plus what open orders bring, minus the forecast
    demand up to then.  An open order arrives its supplier's average lead time after it was
    submitted; one that is overdue is expected on the first day, and one whose supplier never
    delivered is not counted on.
    """
    lead = F.ceil("average_days").cast("int").alias("lead_days")
    leads = supplier_lead_times(suppliers, orders, audit_log).select("organization_id", "supplier_id", lead)
    submitted = _named_order(orders.where("status = 'SUBMITTED'")).join(order_steps(audit_log), "detail", "left")
    submitted = submitted.join(leads.where("lead_days is not null"), ["organization_id", "supplier_id"])
    sent = utc_date(F.coalesce(F.timestamp_micros("submitted"), "created_at"))
    due = submitted.select("organization_id", F.col("id").alias("purchase_order_id"), F.date_add(sent, F.col("lead_days")).alias("due"))
    span = forecast.groupBy(*K).agg(F.min("ds").alias("first_day"), F.max("ds").alias("last_day"))
    arriving = lines.select(*K, "purchase_order_id", "quantity").join(due, ["organization_id", "purchase_order_id"]).join(span, K)
    arriving = arriving.where("due <= last_day").groupBy(*K, F.greatest("due", "first_day").alias("ds")).agg(F.sum("quantity").alias("arrived"))
    # A window holds one row per forecast day of a product.
    so_far = Window.partitionBy(*K).orderBy("ds")
    on_hand = inventory.select(*K, F.col("quantity").alias("current_inventory"))
    days = forecast.join(arriving, [*K, "ds"], "left").join(on_hand, K, "left").select(
        *K, "ds", "arrived", F.coalesce("current_inventory", F.lit(0)).alias("current_inventory"),
        F.coalesce(F.sum("arrived").over(so_far), F.lit(0)).alias("arrived_so_far"), F.sum(F.greatest("yhat", F.lit(0.0))).over(so_far).alias("demand"),
    )
    empty = F.col("current_inventory") + F.col("arrived_so_far") - F.col("demand") <= 0
    products = days.groupBy(*K, "current_inventory").agg(
        F.coalesce(F.sum("arrived"), F.lit(0)).alias("incoming"), F.min(F.when(empty, F.col("ds"))).alias("run_out_date")
    )
    usual = last_suppliers(orders, lines, suppliers).select(*K, "supplier_id").join(leads, ["organization_id", "supplier_id"], "left")
    return products.join(usual, K, "left").select(
        *K, "current_inventory", "incoming", "run_out_date", "supplier_id", F.date_sub("run_out_date", F.col("lead_days")).alias("order_by")
    )

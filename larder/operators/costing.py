"""What sold, wasted and damaged units cost, and what a dish's ingredients cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import utc_date_id
from larder.schemas import K
from larder.workspace import materialize


def cost_of_goods_sold(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Units taken out per product, month and event type, at what first-in-first-out units cost.

    ``moves`` holds each ledger row once, of known products only, and is read several times,
    so pass a stored table.  A product's n-th unit out is its n-th unit in: both sides are
    intervals on one axis of counted units.  Days are laid over each other first, then the rows of
    each pair of days that meet, so that a product's whole history never lies in one task.
    """
    rows = moves.where("quantity <> 0").select(
        *K, "id", "created_at", "event_type", "event_id", utc_date_id("created_at").alias("day"),
        (F.col("quantity") > 0).alias("received"), F.abs("quantity").alias("units"),
    )
    side = [*K, "received"]
    days = rows.groupBy(*side, "day").agg(F.sum("units").alias("units"))
    days = days.withColumn("past", F.sum("units").over(Window.partitionBy(*side).orderBy("day"))).withColumn("start", F.col("past") - F.col("units"))
    met = _shared(days.where("received"), days.where("not received"), K, ["day"]).select(
        *K, F.col("start").alias("low"), F.col("past").alias("high"), F.col("incoming.day").alias("day_in"), F.col("outgoing.day").alias("day_out")
    )
    in_day = F.sum("units").over(Window.partitionBy(*side, "day").orderBy("created_at", "id"))
    placed = rows.withColumn("in_day", in_day).join(days.select(*side, "day", F.col("start").alias("before")), [*side, "day"]).withColumn(
        "past", F.col("before") + F.col("in_day")
    ).withColumn("start", F.col("past") - F.col("units"))

    paid = lines.where("unit_cost is not null").select(
        *K, F.format_string("po-%d-line-%d", "purchase_order_id", "id").alias("event_id"), "unit_cost"
    )
    priced = placed.where(F.col("received") & F.col("event_id").startswith("po-")).join(paid, [*K, "event_id"])
    month = F.substring("day", 1, 7).alias("month")
    taken = placed.where("not received").select("*", month)

    def within(part: DataFrame, day: str) -> DataFrame:
        """The pieces of each row that fall into a pair of days."""
        cut = part.join(met.withColumn("day", F.col(day)), [*K, "day"])
        return cut.withColumn("start", F.greatest("start", "low")).withColumn("past", F.least("past", "high")).where("start < past")

    pieces = _shared(within(priced, "day_in"), within(taken, "day_out"), [*K, "day_in", "day_out"], ["unit_cost"], ["month", "event_type"])
    units = F.col("past") - F.col("start")
    by = [*K, "month", "event_type"]
    costed = pieces.groupBy(*K, "outgoing.month", "outgoing.event_type").agg(
        F.sum(units).alias("costed"), F.sum(units.cast("decimal(20,0)") * F.col("incoming.unit_cost")).cast("decimal(38,2)").alias("cost")
    )
    total = rows.where("not received").groupBy(*K, month, "event_type").agg(F.sum("units").alias("units_out"))
    return total.join(costed, by, "left").select(*by, "units_out", F.coalesce("costed", F.lit(0)).alias("units_costed"), "cost")


def _shared(incoming: DataFrame, outgoing: DataFrame, by: list[str], kept: list[str], kept_out: list[str] | None = None) -> DataFrame:
    """The stretches (start, past) that an incoming and an outgoing interval have in common.

    On either side the intervals of one ``by`` don't overlap, so sorting all starts and
    carrying the last interval of each side forward finds every common stretch in one pass.
    Returns ``by``, start, past and the two intervals with their ``kept`` columns.
    """

    def held(columns: list[str]) -> Column:
        return F.struct("past", *columns)

    both = incoming.select(*by, "start", held(kept).alias("incoming")).unionByName(
        outgoing.select(*by, "start", held(kept_out or kept).alias("outgoing")), allowMissingColumns=True
    )
    order = Window.partitionBy(*by).orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    last = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("incoming", "outgoing")]
    open_ = both.select(*by, "start", F.lead("start").over(order).alias("next"), *last).where("incoming is not null and outgoing is not null")
    return open_.withColumn("past", F.least("next", "incoming.past", "outgoing.past")).where("start < past").drop("next")


def base_ingredients(recipe_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What one unit of each dish takes of products without a recipe, and the circular dishes.

    Dishes are resolved from the bottom up: each round takes those whose ingredients are all
    base products or resolved dishes, so a dish's recipe is expanded once, however many others
    use it, and there are as many rounds as recipes are deep.  What is left in the end leads to a dish
    that needs itself.  Returns (K, ingredient_id, amount) and (K).
    """
    spark = recipe_items.sparkSession
    waiting = recipe_items.groupBy(
        "organization_id", F.col("finished_product_id").alias("product_id"), F.col("component_product_id").alias("ingredient_id")
    ).agg(F.sum("quantity").alias("amount"))
    waiting = materialize(waiting, spark, "recipes")
    resolved = waiting.limit(0)
    while True:
        unresolved = waiting.select("organization_id", F.col("product_id").alias("ingredient_id")).distinct()
        blocked = waiting.join(unresolved, ["organization_id", "ingredient_id"], "left_semi").select(*K).distinct()
        ready = waiting.join(blocked, K, "left_anti")
        parts = resolved.select(
            "organization_id", F.col("product_id").alias("ingredient_id"), F.col("ingredient_id").alias("part_id"), F.col("amount").alias("part_amount")
        )
        expanded = ready.join(parts, ["organization_id", "ingredient_id"], "left").groupBy(
            *K, F.coalesce("part_id", "ingredient_id").alias("ingredient_id")
        ).agg(F.sum(F.col("amount") * F.coalesce("part_amount", F.lit(1))).alias("amount"))
        level = materialize(expanded, spark, "resolved-recipes")
        if level.isEmpty():
            return resolved, waiting.select(*K).distinct()
        resolved = resolved.unionByName(level)
        waiting = materialize(waiting.join(blocked, K, "left_semi"), spark, "recipes")


def dish_costs(recipe_items: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost of one unit of each dish at its base ingredients' average cost.

    ``costs`` holds K and average_cost.  Ingredients without a cost are counted, not guessed;
    a dish whose recipe leads back to itself or to another such dish has no cost.
    """
    needs, circular = base_ingredients(recipe_items)
    priced = needs.join(costs.select("organization_id", F.col("product_id").alias("ingredient_id"), "average_cost"), ["organization_id", "ingredient_id"], "left")
    dishes = priced.groupBy(*K).agg(
        F.lit(False).alias("circular"), F.count("*").alias("base_ingredients"),
        F.count_if(F.col("average_cost").isNull()).alias("unpriced_ingredients"), F.sum(F.col("amount") * F.col("average_cost")).alias("cost"),
    )
    return dishes.unionByName(circular.withColumn("circular", F.lit(True)), allowMissingColumns=True)

"""Catalog changes in bulk: new products, suppliers and recipe edges, recipe edits.

Each operator takes the stored table and a table of change requests and decides
every request with joins and grouped minima over the request order, so that the
first qualifying request per key wins without an ordered loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["organization_id", "finished_product_id", "component_product_id"]


def _len_between(c: F.Column, lo: int, hi: int) -> F.Column:
    return c.isNotNull() & F.length(c).between(lo, hi)


def _changes(changes: DataFrame, entity: str, actions: tuple[str, ...]) -> DataFrame:
    return changes.where((F.col("entity") == entity) & F.col("action").isin(*actions))


def product_decisions(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Decide product additions: valid fields and a SKU new to the tenant, first request wins."""
    adds = _changes(changes, "PRODUCT", ("ADD",))
    fields_ok = (
        _len_between(F.col("name"), 1, 255)
        & _len_between(F.col("sku"), 1, 100)
        & (F.col("unit").isNull() | (F.length("unit") <= 20))
    )
    stored = products.where(F.col("sku").isNotNull()).select(
        "organization_id", "sku", F.lit(True).alias("taken")
    ).distinct()
    checked = adds.join(stored, ["organization_id", "sku"], "left").withColumn(
        "eligible", fields_ok & F.col("taken").isNull()
    )
    first = (
        checked.where("eligible")
        .groupBy("organization_id", "sku")
        .agg(F.min("change_id").alias("first_id"))
    )
    return checked.join(first, ["organization_id", "sku"], "left").select(
        "change_id",
        "organization_id",
        "sku",
        F.coalesce(F.col("eligible") & (F.col("change_id") == F.col("first_id")), F.lit(False)).alias(
            "accepted"
        ),
        "name",
        "unit",
        "requested_at",
    )


def supplier_decisions(changes: DataFrame) -> DataFrame:
    """Decide supplier additions: a valid name and an e-mail of at most 255 characters."""
    adds = _changes(changes, "SUPPLIER", ("ADD",))
    ok = _len_between(F.col("name"), 1, 255) & (
        F.col("contact_email").isNull() | (F.length("contact_email") <= 255)
    )
    return adds.select(
        "change_id",
        "organization_id",
        F.coalesce(ok, F.lit(False)).alias("accepted"),
        "name",
        "contact_email",
        "requested_at",
    )


def _recipe_add_checks(adds: DataFrame, products: DataFrame) -> DataFrame:
    own = products.select("organization_id", F.col("id").alias("pid"))
    fin = own.select("organization_id", F.col("pid").alias("finished_product_id"), F.lit(True).alias("fin_ok"))
    comp = own.select(
        "organization_id", F.col("pid").alias("component_product_id"), F.lit(True).alias("comp_ok")
    )
    joined = adds.join(fin, ["organization_id", "finished_product_id"], "left").join(
        comp, ["organization_id", "component_product_id"], "left"
    )
    reason = (
        F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("quantity"))
        .when(F.col("finished_product_id") == F.col("component_product_id"), F.lit("self_reference"))
        .when(F.col("fin_ok").isNull(), F.lit("unknown_finished"))
        .when(F.col("comp_ok").isNull(), F.lit("unknown_component"))
    )
    return joined.withColumn("reason", reason)


def recipe_add_decisions(
    changes: DataFrame, recipe_items: DataFrame, products: DataFrame, deleted_at: DataFrame | None = None
) -> DataFrame:
    """Decide recipe edge additions in change order, giving the first failing reason.

    A pair the tenant already has is a duplicate; with ``deleted_at`` (pair, the
    change id that deleted the stored edge) an addition after that deletion may
    add the pair again.  Among the remaining requests per pair, the first wins.
    """
    adds = _recipe_add_checks(_changes(changes, "RECIPE_ITEM", ("ADD",)), products)
    stored = recipe_items.select(*PAIR, F.lit(True).alias("stored")).distinct()
    adds = adds.join(stored, PAIR, "left")
    if deleted_at is not None:
        adds = adds.join(deleted_at, PAIR, "left")
    else:
        adds = adds.withColumn("deleted_at", F.lit(None).cast("bigint"))
    free = F.col("stored").isNull() | (
        F.col("deleted_at").isNotNull() & (F.col("change_id") > F.col("deleted_at"))
    )
    adds = adds.withColumn("eligible", F.col("reason").isNull() & free)
    first = adds.where("eligible").groupBy(*PAIR).agg(F.min("change_id").alias("first_id"))
    decided = adds.join(first, PAIR, "left").withColumn(
        "accepted", F.coalesce(F.col("eligible") & (F.col("change_id") == F.col("first_id")), F.lit(False))
    )
    return decided.select(
        "change_id",
        *PAIR,
        "quantity",
        "requested_at",
        "accepted",
        F.when(~F.col("accepted"), F.coalesce("reason", F.lit("duplicate"))).alias("reason"),
    )


def recipe_edit_decisions(changes: DataFrame, recipe_items: DataFrame) -> DataFrame:
    """Decide recipe updates and deletions in change order against the stored edges.

    A target must be a stored edge of the change's tenant not deleted by an earlier
    accepted change; an update needs a positive quantity.  The first valid deletion
    of an edge is the accepted one, and updates after it are refused.
    """
    edits = _changes(changes, "RECIPE_ITEM", ("UPDATE", "DELETE"))
    items = recipe_items.select(
        F.col("id").alias("target_id"),
        "organization_id",
        F.col("finished_product_id").alias("item_finished"),
        F.col("component_product_id").alias("item_component"),
        F.lit(True).alias("exists"),
    )
    joined = edits.join(items, ["target_id", "organization_id"], "left")
    first_delete = (
        joined.where((F.col("action") == "DELETE") & F.col("exists").isNotNull())
        .groupBy("target_id", "organization_id")
        .agg(F.min("change_id").alias("deleted_at"))
    )
    joined = joined.join(first_delete, ["target_id", "organization_id"], "left")
    alive = F.col("exists").isNotNull() & (
        F.col("deleted_at").isNull() | (F.col("change_id") <= F.col("deleted_at"))
    )
    accepted = F.when(
        F.col("action") == "DELETE", alive & (F.col("change_id") == F.col("deleted_at"))
    ).otherwise(
        alive
        & (F.col("deleted_at").isNull() | (F.col("change_id") < F.col("deleted_at")))
        & F.col("quantity").isNotNull()
        & (F.col("quantity") > 0)
    )
    return joined.select(
        "change_id",
        "organization_id",
        "action",
        "target_id",
        "quantity",
        "item_finished",
        "item_component",
        "deleted_at",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )


def apply_recipe_edits(recipe_items: DataFrame, decisions: DataFrame) -> DataFrame:
    """The stored edges after accepted updates (last one wins) and deletions."""
    acc = decisions.where("accepted")
    deleted = acc.where(F.col("action") == "DELETE").select(
        F.col("target_id").alias("id"), "organization_id"
    )
    updated = (
        acc.where(F.col("action") == "UPDATE")
        .groupBy(F.col("target_id").alias("id"), "organization_id")
        .agg(F.max_by("quantity", "change_id").alias("new_quantity"))
    )
    return (
        recipe_items.join(deleted, ["id", "organization_id"], "left_anti")
        .join(updated, ["id", "organization_id"], "left")
        .select(
            "id",
            "organization_id",
            "finished_product_id",
            "component_product_id",
            F.coalesce("new_quantity", "quantity").alias("quantity"),
        )
    )


def deletion_times(edit_decisions: DataFrame) -> DataFrame:
    """Per stored pair: the change id of its accepted deletion."""
    return (
        edit_decisions.where((F.col("action") == "DELETE") & F.col("accepted"))
        .select(
            "organization_id",
            F.col("item_finished").alias("finished_product_id"),
            F.col("item_component").alias("component_product_id"),
            F.col("change_id").alias("deleted_at"),
        )
        .groupBy(*PAIR)
        .agg(F.min("deleted_at").alias("deleted_at"))
    )


def recipe_listing(recipe_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each dish's ingredients in recipe-item order, labelled ``name (sku)``."""
    from pyspark.sql import Window

    labels = products.select(
        "organization_id",
        F.col("id").alias("component_product_id"),
        F.concat(
            F.col("name"), F.lit(" ("), F.coalesce(F.col("sku"), F.lit("None")), F.lit(")")
        ).alias("label"),
    )
    w = Window.partitionBy("organization_id", "finished_product_id").orderBy("id")
    return recipe_items.join(labels, ["organization_id", "component_product_id"], "left").select(
        "organization_id",
        "finished_product_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("id").alias("recipe_item_id"),
        "component_product_id",
        "label",
        "quantity",
    )

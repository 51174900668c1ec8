"""Data tests of the warehouse and constraint audits of the stored tables.

Every check returns its violating rows; an empty result is a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import LAKE_COLUMNS


def check_unique(fact: DataFrame, keys: tuple[str, ...] = ("organization_id", "event_id")) -> DataFrame:
    """Keys (by default the tenant's idempotency key) carried by two or more fact rows."""
    return (
        fact.where(F.col("event_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_not_null(fact: DataFrame) -> DataFrame:
    """One row per fact row and per missing column among event_id, product_id, quantity.

    All three columns are checked in one scan; ``stack`` unpivots the failures.
    """
    cols = ["event_id", "product_id", "quantity"]
    flagged = fact.where(" OR ".join(f"{c} IS NULL" for c in cols))
    stacked = flagged.select(
        "organization_id",
        "event_id",
        "product_id",
        "created_at",
        F.explode(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        ).alias("column_name"),
    )
    return stacked.where(F.col("column_name").isNotNull()).select(
        "column_name", "organization_id", "event_id", "product_id", "created_at"
    )


def check_relationships(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged events whose product id is no product's id in any tenant."""
    ids = products.select(F.col("id").alias("product_id"))
    return (
        staged.where(F.col("product_id").isNotNull())
        .join(ids, "product_id", "left_anti")
        .select("id", "organization_id", "product_id")
    )


def check_tenant_boundary(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged events recorded under another tenant than their product's (joined on product only)."""
    owners = products.select(
        F.col("id").alias("product_id"), F.col("organization_id").alias("product_organization_id")
    )
    return staged.join(owners, "product_id").where(
        F.col("organization_id").isNotNull()
        & (F.col("organization_id") != F.col("product_organization_id"))
    ).select("id", "event_id", "organization_id", "product_id", "product_organization_id")


def reconcile_export(db: DataFrame, lake: DataFrame, stored_columns: list[str]) -> DataFrame:
    """Compare an exported lake with the ledger it came from.

    ``db`` holds each id once; ``stored_columns`` are those of the lake's files, whatever
    schema ``lake`` was read with.  Surplus repeated keys are lake rows with a key minus
    distinct (tenant, key) pairs, a NULL tenant counting as one value.  Both sides
    reduce to one row before the final cross join of two single rows.
    """
    db_side = db.agg(F.count("*").alias("db_rows"))
    keyed = lake.where(F.col("event_id").isNotNull())
    lake_side = lake.agg(F.count("*").alias("parquet_rows")).crossJoin(
        keyed.agg(F.count("*").alias("keyed")).crossJoin(
            keyed.select("organization_id", "event_id").distinct().agg(
                F.count("*").alias("distinct_keys")
            )
        )
    )
    schema_ok = sorted(stored_columns) == sorted(LAKE_COLUMNS)
    return db_side.crossJoin(lake_side).select(
        "db_rows",
        "parquet_rows",
        (F.col("db_rows") == F.col("parquet_rows")).alias("row_count_match"),
        (F.col("keyed") - F.col("distinct_keys")).alias("duplicate_event_ids"),
        F.lit(schema_ok).alias("schema_valid"),
    )


def _violations(df: DataFrame, rule: str, table: str, id_col: str = "id") -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(id_col).alias("row_id")
    )


def _missing(child: DataFrame, parent: DataFrame, child_keys: list, parent_keys: list) -> DataFrame:
    """Child rows whose non-NULL composite key matches no parent row."""
    cond = None
    for c, p in zip(child_keys, parent_keys):
        e = child[c] == parent[p]
        cond = e if cond is None else cond & e
    non_null = None
    for c in child_keys:
        e = F.col(c).isNotNull()
        non_null = e if non_null is None else non_null & e
    return child.where(non_null).join(parent, cond, "left_anti")


def check_constraints(
    products: DataFrame,
    recipe_items: DataFrame,
    suppliers: DataFrame,
    purchase_orders: DataFrame,
    purchase_order_lines: DataFrame,
    ledger_stored: DataFrame,
) -> DataFrame:
    """Audit stored tables against the source keys, checks and tenant-composite foreign keys.

    ``ledger_stored`` is the ledger as stored, repeats included.  NULL values never
    violate a foreign key.  Each rule is a predicate, a grouped count or an anti
    join; the rules are unioned into one (rule, table_name, row_id) report.
    """
    prod_keys = products.select(F.col("id").alias("p_id"), F.col("organization_id").alias("p_org"))
    ledger = ledger_stored.dropDuplicates(["id"])

    def repeated(df: DataFrame, keys: list) -> DataFrame:
        """Rows whose non-NULL key occurs on two or more rows (counted, then joined back)."""
        keyed = df.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        dupes = keyed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
        return keyed.join(dupes.select(*keys), keys, "left_semi")

    checks = [
        _violations(repeated(products, ["organization_id", "sku"]), "products_sku_unique", "products"),
        _violations(
            ledger_stored.groupBy("id")
            .agg(F.count_distinct(F.struct(*ledger_stored.columns)).alias("variants"))
            .where("variants > 1"),
            "events_id_unique",
            "ledger_events",
        ),
        _violations(
            repeated(ledger, ["organization_id", "event_id"]), "events_key_unique", "ledger_events"
        ),
        _violations(
            _missing(ledger, prod_keys, ["product_id", "organization_id"], ["p_id", "p_org"]),
            "events_product_fk",
            "ledger_events",
        ),
        _violations(recipe_items.where(F.col("quantity") <= 0), "recipe_quantity", "recipe_items"),
        _violations(
            recipe_items.where(F.col("finished_product_id") == F.col("component_product_id")),
            "recipe_self",
            "recipe_items",
        ),
        _violations(
            repeated(recipe_items, ["finished_product_id", "component_product_id"]),
            "recipe_pair_unique",
            "recipe_items",
        ),
        _violations(
            _missing(recipe_items, prod_keys, ["finished_product_id", "organization_id"], ["p_id", "p_org"])
            .unionByName(
                _missing(
                    recipe_items, prod_keys, ["component_product_id", "organization_id"], ["p_id", "p_org"]
                )
            )
            .dropDuplicates(["id"]),
            "recipe_fk",
            "recipe_items",
        ),
        _violations(
            _missing(
                purchase_orders,
                suppliers.select(F.col("id").alias("s_id"), F.col("organization_id").alias("s_org")),
                ["supplier_id", "organization_id"],
                ["s_id", "s_org"],
            ),
            "order_supplier_fk",
            "purchase_orders",
        ),
        _violations(
            purchase_order_lines.where(F.col("quantity") <= 0), "line_quantity", "purchase_order_lines"
        ),
        _violations(
            _missing(
                purchase_order_lines,
                purchase_orders.select(F.col("id").alias("o_id"), F.col("organization_id").alias("o_org")),
                ["purchase_order_id", "organization_id"],
                ["o_id", "o_org"],
            ),
            "line_order_fk",
            "purchase_order_lines",
        ),
        _violations(
            _missing(purchase_order_lines, prod_keys, ["product_id", "organization_id"], ["p_id", "p_org"]),
            "line_product_fk",
            "purchase_order_lines",
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def run_data_tests(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Run the warehouse data tests and report each test's failing rows and verdict."""
    dims = dim_products.select(
        "product_id", F.col("organization_id").alias("product_organization_id")
    )
    unique = check_unique(fact).agg(
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).alias("failures")
    ).select(F.lit("unique_event_id").alias("test_name"), "failures")
    nulls = fact.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in ("event_id", "product_id", "quantity")]
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"not_null_{c}").alias("test_name"), F.col(c).alias("failures"))
                    for c in ("event_id", "product_id", "quantity")
                ]
            )
        ).alias("t")
    ).select("t.*")
    rel = (
        fact.where(F.col("product_id").isNotNull())
        .join(dims.select("product_id"), "product_id", "left_anti")
        .agg(F.count("*").alias("failures"))
        .select(F.lit("relationships_product_id").alias("test_name"), "failures")
    )
    boundary = (
        fact.join(dims, "product_id")
        .where(F.col("organization_id") != F.col("product_organization_id"))
        .agg(F.count("*").alias("failures"))
        .select(F.lit("tenant_boundary").alias("test_name"), "failures")
    )
    out = unique.unionByName(nulls).unionByName(rel).unionByName(boundary)
    return out.select(
        "test_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


class DataTestFailure(RuntimeError):
    """Raised when a warehouse build's data tests find failing rows."""


def require_passing(results: DataFrame) -> DataFrame:
    """Fail the run when any data test of :func:`run_data_tests` has failures.

    Only the failing tests (a handful of rows) reach the driver for the message.
    """
    failing = results.where(~F.col("passed")).select("test_name", "failures").collect()
    if failing:
        listed = ", ".join(f"{r['test_name']}={r['failures']}" for r in failing)
        raise DataTestFailure(f"warehouse data tests failed: {listed}")
    return results


def reconcile_receipts(orders: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Receipts that the ledger lacks, books differently, or holds without a received order.

    Every line of a received order is expected under ``po-<order>-line-<line>``.  ``ledger``
    may hold copies of a row; only rows whose key has that form are made unique and summed.
    """
    key = ["organization_id", "event_id"]
    received = orders.where("status = 'RECEIVED'").select(F.col("id").alias("purchase_order_id"), "organization_id")
    expected = lines.join(received, ["purchase_order_id", "organization_id"]).select(
        "organization_id", F.format_string("po-%d-line-%d", "purchase_order_id", "id").alias("event_id"),
        F.col("quantity").alias("ordered_quantity"), F.col("product_id").alias("ordered_product"), F.lit(True).alias("expected"),
    )
    rows = ledger.where(F.col("organization_id").isNotNull() & F.col("event_id").rlike(r"^po-[0-9]+-line-[0-9]+\z"))
    booked = rows.dropDuplicates(["id"]).groupBy(*key).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("booked_quantity"),
        F.min("product_id").alias("least"), F.max("product_id").alias("most"),
        F.bool_and(F.col("event_type") == "PURCHASE").alias("purchases"), F.lit(True).alias("booked"),
    )
    product = F.col("ordered_product")
    same = F.col("purchases") & (F.col("least") == product) & (F.col("most") == product)
    problem = (
        F.when(F.col("booked").isNull(), "missing").when(F.col("expected").isNull(), "unexpected")
        .when(~(same & F.col("booked_quantity").eqNullSafe(F.col("ordered_quantity"))), "different")
    )
    return (
        expected.join(booked, key, "full").withColumn("problem", problem).where("problem is not null")
        .select(*key, "problem", "ordered_quantity", "booked_quantity")
    )

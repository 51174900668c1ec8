"""Purchase orders in bulk: creation, line edits, submission, receipt and the order listing.

Requests arrive in ``request_id`` order.  Every decision that depends on earlier
requests of the same order (a line removed earlier, an order already submitted)
is a grouped minimum or a running sum over that order's requests, so orders are
decided in parallel and no Python loop is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.ids import positions
LINE_ACTIONS = ("ADD_LINE", "UPDATE_LINE", "REMOVE_LINE")


def _cost_ok(c: F.Column) -> F.Column:
    return c.isNull() | (c >= 0)


def create_orders(requests: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Decide CREATE requests: a supplier of the tenant and only valid lines (or none).

    Lines are exploded with their list position and checked against the tenant's
    products; ``bool_and`` per request rejects the order on any bad line.
    Returns request_id, accepted, line_count and the request's columns.
    """
    creates = requests.where(F.col("action") == "CREATE")
    sup = suppliers.select(
        "organization_id", F.col("id").alias("supplier_id"), F.lit(True).alias("sup_ok")
    )
    own = products.select(
        "organization_id", F.col("id").alias("line_product_id"), F.lit(True).alias("prod_ok")
    )
    lines = creates.select(
        "request_id", "organization_id", F.posexplode_outer("lines").alias("pos", "line")
    ).select(
        "request_id",
        "organization_id",
        F.col("line.product_id").alias("line_product_id"),
        F.col("line.quantity").alias("line_quantity"),
        F.col("line.unit_cost").alias("line_cost"),
        F.col("pos").isNull().alias("no_line"),
    )
    line_ok = lines.join(own, ["organization_id", "line_product_id"], "left").select(
        "request_id",
        (
            F.col("no_line")
            | (
                F.col("prod_ok").isNotNull()
                & (F.col("line_quantity") > 0)
                & _cost_ok(F.col("line_cost"))
            )
        ).alias("ok"),
    )
    all_ok = line_ok.groupBy("request_id").agg(F.bool_and(F.coalesce("ok", F.lit(False))).alias("lines_ok"))
    return (
        creates.join(sup, ["organization_id", "supplier_id"], "left")
        .join(all_ok, "request_id", "left")
        .select(
            "request_id",
            "organization_id",
            "supplier_id",
            "actor_id",
            "requested_at",
            "lines",
            F.coalesce(F.col("sup_ok") & F.col("lines_ok"), F.lit(False)).alias("accepted"),
            F.when(F.col("lines").isNull(), F.lit(0))
            .otherwise(F.size("lines"))
            .cast("int")
            .alias("line_count"),
        )
    )


def _with_order(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Requests joined to their order when it belongs to the request's tenant."""
    o = orders.select(
        F.col("id").alias("purchase_order_id"),
        "organization_id",
        F.col("status").alias("stored_status"),
        F.lit(True).alias("order_ok"),
    )
    return requests.join(o, ["purchase_order_id", "organization_id"], "left").withColumn(
        "order_ok", F.coalesce("order_ok", F.lit(False))
    )


def _line_validity(reqs: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line edits checked as if the order stayed a draft: ``line_ok`` per request.

    UPDATE and REMOVE need a stored line of the order not removed by an earlier
    valid REMOVE; ADD needs a product of the tenant.  Quantity and cost rules apply
    to ADD and UPDATE.
    """
    stored = lines.select(
        F.col("id").alias("line_id"),
        "purchase_order_id",
        "organization_id",
        F.lit(True).alias("line_exists"),
    )
    own = products.select("organization_id", F.col("id").alias("product_id"), F.lit(True).alias("prod_ok"))
    edits = reqs.where(F.col("action").isin(*LINE_ACTIONS))
    edits = edits.join(stored, ["line_id", "purchase_order_id", "organization_id"], "left").join(
        own, ["organization_id", "product_id"], "left"
    )
    removes = (
        edits.where(
            (F.col("action") == "REMOVE_LINE") & F.col("line_exists").isNotNull() & F.col("order_ok")
        )
        .groupBy("purchase_order_id", "line_id", "organization_id")
        .agg(F.min("request_id").alias("removed_at"))
    )
    edits = edits.join(removes, ["purchase_order_id", "line_id", "organization_id"], "left")
    present = F.col("line_exists").isNotNull() & (
        F.col("removed_at").isNull() | (F.col("request_id") <= F.col("removed_at"))
    )
    amounts_ok = (F.col("quantity") > 0) & _cost_ok(F.col("unit_cost"))
    ok = (
        F.when(F.col("action") == "ADD_LINE", F.col("prod_ok").isNotNull() & amounts_ok)
        .when(
            F.col("action") == "UPDATE_LINE",
            present
            & (F.col("removed_at").isNull() | (F.col("request_id") < F.col("removed_at")))
            & amounts_ok,
        )
        .otherwise(present & (F.col("request_id") == F.col("removed_at")))
    )
    return edits.withColumn("line_ok", F.coalesce(ok & F.col("order_ok"), F.lit(False)))


def apply_order_line_changes(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Decide line edits of DRAFT orders in request order (statuses stay as stored)."""
    reqs = _with_order(requests.where(F.col("action").isin(*LINE_ACTIONS)), orders)
    decided = _line_validity(reqs, lines, products)
    return decided.select(
        "request_id",
        "action",
        "organization_id",
        "purchase_order_id",
        "line_id",
        "product_id",
        "quantity",
        "unit_cost",
        "requested_at",
        (F.col("line_ok") & (F.col("stored_status") == "DRAFT")).alias("accepted"),
    )


def edited_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stored lines after accepted updates (the last wins) and removals; additions come separately."""
    acc = decisions.where("accepted")
    removed = acc.where(F.col("action") == "REMOVE_LINE").select(F.col("line_id").alias("id"))
    updated = (
        acc.where(F.col("action") == "UPDATE_LINE")
        .groupBy(F.col("line_id").alias("id"))
        .agg(
            F.max_by(F.struct("quantity", "unit_cost"), "request_id").alias("upd"),
        )
    )
    return (
        lines.join(removed, "id", "left_anti")
        .join(updated, "id", "left")
        .select(
            "id",
            "organization_id",
            "purchase_order_id",
            "product_id",
            F.when(F.col("upd").isNotNull(), F.col("upd.quantity")).otherwise(F.col("quantity")).alias(
                "quantity"
            ),
            F.when(F.col("upd").isNotNull(), F.col("upd.unit_cost")).otherwise(F.col("unit_cost")).alias(
                "unit_cost"
            ),
            "created_at",
        )
    )


def _first_per_order(reqs: DataFrame, eligible: F.Column) -> DataFrame:
    first = (
        reqs.where(eligible)
        .groupBy("purchase_order_id", "organization_id")
        .agg(F.min("request_id").alias("first_id"))
    )
    return reqs.join(first, ["purchase_order_id", "organization_id"], "left").withColumn(
        "accepted",
        F.coalesce(eligible & (F.col("request_id") == F.col("first_id")), F.lit(False)),
    )


def submit_orders(requests: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Accept the first SUBMIT of each DRAFT order of the tenant that has a stored line."""
    reqs = _with_order(requests.where(F.col("action") == "SUBMIT"), orders)
    has_line = lines.select("purchase_order_id", "organization_id").distinct().withColumn(
        "has_line", F.lit(True)
    )
    reqs = reqs.join(has_line, ["purchase_order_id", "organization_id"], "left")
    eligible = F.col("order_ok") & (F.col("stored_status") == "DRAFT") & F.col("has_line").isNotNull()
    return _first_per_order(reqs, eligible).select(
        "request_id", "purchase_order_id", "organization_id", "actor_id", "accepted"
    )


def receive_orders(
    requests: DataFrame, orders: DataFrame, lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Accept the first RECEIVE of each SUBMITTED order; one PURCHASE per stored line.

    Keys are ``po-<order>-line-<line>``; a key already in the ledger is not added
    again, so a retried receipt adds only the missing lines.
    Returns request_id, event_id, product_id, quantity, added, plus actor and tenant.
    """
    return receipts(receive_decisions(requests, orders).where("accepted"), lines, ledger)


def receive_decisions(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Decide RECEIVE requests: the first per SUBMITTED order of the tenant is accepted."""
    reqs = _with_order(requests.where(F.col("action") == "RECEIVE"), orders)
    eligible = F.col("order_ok") & (F.col("stored_status") == "SUBMITTED")
    return _first_per_order(reqs, eligible)


def receipts(accepted: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """PURCHASE rows for every line of the accepted receipts, flagged ``added`` when new."""
    order_lines = lines.select(
        F.col("id").alias("line_id"),
        "purchase_order_id",
        "organization_id",
        F.col("product_id").alias("line_product_id"),
        F.col("quantity").alias("line_quantity"),
    )
    rows = accepted.select("request_id", "purchase_order_id", "organization_id", "actor_id", "requested_at").join(
        order_lines, ["purchase_order_id", "organization_id"]
    ).withColumn(
        "event_id",
        F.format_string("po-%d-line-%d", F.col("purchase_order_id"), F.col("line_id")),
    )
    # Only ledger keys that the receipts can repeat are made distinct.
    keys = (
        ledger.select("organization_id", "event_id")
        .join(rows.select("organization_id", "event_id"), ["organization_id", "event_id"], "left_semi")
        .distinct().withColumn("recorded", F.lit(True))
    )
    return rows.join(keys, ["organization_id", "event_id"], "left").select(
        "request_id",
        "event_id",
        F.col("line_product_id").alias("product_id"),
        F.col("line_quantity").alias("quantity"),
        F.col("recorded").isNull().alias("added"),
        "organization_id",
        "actor_id",
        "requested_at",
        "purchase_order_id",
    )


def apply_order_requests(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Decide the whole purchasing stream in request order, each against earlier effects.

    Per stored order: line edits are valid as if it stayed a draft until the first
    SUBMIT that finds a line (the running count of stored, added and removed lines
    before it); edits after that SUBMIT are refused; the first RECEIVE after the
    order is SUBMITTED is accepted.  Orders made by CREATE get new ids no request
    names, so they are decided by :func:`create_orders` alone.
    Returns request_id, action, accepted, plus the request columns.
    """
    stream = requests.where(F.col("action") != "DRAFT_FROM_FORECAST")
    created = create_orders(stream, suppliers, products).select(
        "request_id", F.lit("CREATE").alias("action"), "accepted"
    )
    rest = _with_order(
        stream.where(F.col("action").isin(*LINE_ACTIONS, "SUBMIT", "RECEIVE")), orders
    )
    edits = _line_validity(rest, lines, products)
    others = rest.where(~F.col("action").isin(*LINE_ACTIONS)).withColumn(
        "line_ok", F.lit(False)
    )
    cols = ["request_id", "action", "purchase_order_id", "organization_id", "order_ok",
            "stored_status", "line_ok"]
    both = edits.select(*cols).unionByName(others.select(*cols))
    stored_count = lines.groupBy("purchase_order_id", "organization_id").agg(
        F.count("*").alias("stored_lines")
    )
    step = (
        F.when((F.col("action") == "ADD_LINE") & F.col("line_ok"), 1)
        .when((F.col("action") == "REMOVE_LINE") & F.col("line_ok"), -1)
        .otherwise(0)
    )
    w = Window.partitionBy("purchase_order_id", "organization_id").orderBy("request_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    both = both.join(stored_count, ["purchase_order_id", "organization_id"], "left").withColumn(
        "lines_before",
        F.coalesce("stored_lines", F.lit(0)) + F.coalesce(F.sum(step).over(w), F.lit(0)),
    )
    draft = F.col("stored_status") == "DRAFT"
    submit_ok = (
        (F.col("action") == "SUBMIT") & F.col("order_ok") & draft & (F.col("lines_before") >= 1)
    )
    firsts = both.where(submit_ok).groupBy("purchase_order_id", "organization_id").agg(
        F.min("request_id").alias("submitted_at")
    )
    both = both.join(firsts, ["purchase_order_id", "organization_id"], "left")
    submitted = (F.col("stored_status") == "SUBMITTED") | (
        draft & F.col("submitted_at").isNotNull() & (F.col("request_id") > F.col("submitted_at"))
    )
    receive_ok = (F.col("action") == "RECEIVE") & F.col("order_ok") & submitted
    recv = both.where(receive_ok).groupBy("purchase_order_id", "organization_id").agg(
        F.min("request_id").alias("received_at_req")
    )
    both = both.join(recv, ["purchase_order_id", "organization_id"], "left")
    before_submit = F.col("submitted_at").isNull() | (F.col("request_id") < F.col("submitted_at"))
    accepted = (
        F.when(F.col("action").isin(*LINE_ACTIONS), F.col("line_ok") & draft & before_submit)
        .when(F.col("action") == "SUBMIT", F.col("request_id") == F.col("submitted_at"))
        .otherwise(F.col("request_id") == F.col("received_at_req"))
    )
    decided = both.select(
        "request_id", "action", F.coalesce(accepted, F.lit(False)).alias("accepted")
    )
    unknown = stream.where(
        ~F.col("action").isin("CREATE", *LINE_ACTIONS, "SUBMIT", "RECEIVE")
    ).select("request_id", "action", F.lit(False).alias("accepted"))
    return created.unionByName(decided).unionByName(unknown)


def orders_with_lines(
    orders: DataFrame,
    lines: DataFrame,
    suppliers: DataFrame,
    products: DataFrame,
    status: str | None = None,
) -> DataFrame:
    """Orders newest first per tenant with supplier name and lines nested in line-id order.

    ``status`` keeps only orders in that state (the filter reaches the order scan).
    """
    if status is not None:
        orders = orders.where(F.col("status") == status)
    names = products.select(
        "organization_id", F.col("id").alias("product_id"), F.col("name").alias("product_name")
    )
    nested = (
        lines.join(names, ["organization_id", "product_id"], "left")
        .groupBy(F.col("purchase_order_id").alias("id"), "organization_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("id", "product_id", "product_name", "quantity", "unit_cost")
                )
            ).alias("lines")
        )
    )
    sup = suppliers.select(
        "organization_id",
        F.col("id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
    )
    placed = positions(orders, ["organization_id"], [F.desc("created_at"), F.desc("id")])
    empty = F.array().cast(
        "array<struct<id:bigint,product_id:bigint,product_name:string,quantity:bigint,unit_cost:decimal(10,2)>>"
    )
    return (
        placed.join(nested, ["id", "organization_id"], "left")
        .join(sup, ["organization_id", "supplier_id"], "left")
        .select(
            "organization_id",
            "position",
            "id",
            "supplier_id",
            "supplier_name",
            "status",
            "created_at",
            F.coalesce("lines", empty).alias("lines"),
        )
    )

"""One run over everything that arrived, on tables that change together.

Five batches follow each other: catalog changes, purchasing requests, CSV files, webhook
deliveries and direct stock requests.  Each reads the catalog, recipes, orders, ledger and
stock that the one before it left, and commits all its effects at once (see
:mod:`larder.sources.store`).  A run that was stopped goes on after its last commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import catalog, ledger, purchasing, stock
from larder.operators.ids import assign_ids
from larder.plans import ledger_jobs
from larder.schemas import K, TABLES
from larder.sources import csv_uploads
from larder.sources.store import TableStore
from larder.sources.tables import Tables, unique_ledger
from larder.workspace import materialize, run_dir

#: Stored tables that the batches change.
STATE = ["products", "suppliers", "recipe_items", "purchase_orders", "purchase_order_lines", "ledger_events", "audit_log"]


class Current:
    """State tables from the store, everything that arrived from the stored tables."""

    def __init__(self, store: TableStore, arrived: Tables):
        self.store, self.arrived, self.spark = store, arrived, store.spark

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.store if name in self.store else self.arrived, name)


def numbered(t: Current, table: str, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with new ids that go on after those of ``table``, with the table's columns."""
    top = getattr(t, table).agg(F.max("id")).first()[0] or 0
    found = assign_ids(materialize(rows, t.spark, f"new-{table}"), order, top)
    return found.select(*(F.col(f.name).cast(f.dataType) for f in TABLES[table]))


def catalog_changes(t: Current, batch: str) -> None:
    """Add products, suppliers and recipe items; update and delete recipe items."""
    changes = t.catalog_changes
    when = F.col("requested_at").alias("created_at")
    products = materialize(catalog.product_decisions(changes, t.products), t.spark, "products")
    suppliers = catalog.supplier_decisions(changes)
    edits = materialize(catalog.recipe_edit_decisions(changes, t.recipe_items), t.spark, "recipe-edits")
    adds = catalog.recipe_add_decisions(changes, t.recipe_items, t.products, deleted_at=catalog.deletion_times(edits))
    adds = materialize(adds, t.spark, "recipe-additions")
    edited = catalog.apply_recipe_edits(t.recipe_items, edits).join(t.recipe_items.select("id", "created_at"), "id")
    new_items = numbered(t, "recipe_items", adds.where("accepted").select("*", when), ["change_id"])
    decided = [d.select("change_id", "accepted") for d in (products, suppliers, edits, adds)]
    decided = decided[0].union(decided[1]).union(decided[2]).union(decided[3])
    outcomes = changes.select("change_id", "entity", "action").join(decided, "change_id", "left")
    t.store.commit(
        batch,
        append={
            "products": numbered(t, "products", products.where("accepted").select("*", when), ["change_id"]),
            "suppliers": numbered(t, "suppliers", suppliers.where("accepted").select("*", when), ["change_id"]),
            "catalog_outcomes": outcomes.withColumn("accepted", F.coalesce("accepted", F.lit(False))),
        },
        replace={"recipe_items": edited.unionByName(new_items)},
    )


def order_requests(t: Current, batch: str) -> None:
    """Create orders, edit their lines, submit and receive them; receipts enter the ledger."""
    requests = t.order_requests
    decided = purchasing.apply_order_requests(requests, t.purchase_orders, t.purchase_order_lines, t.suppliers, t.products)
    decided = materialize(requests.join(decided.select("request_id", "accepted"), "request_id"), t.spark, "order-decisions")
    accepted = decided.where("accepted")
    when = F.col("requested_at").alias("created_at")

    orders = assign_ids(
        accepted.where("action = 'CREATE'").select("request_id", "organization_id", "supplier_id", "actor_id", "requested_at", "lines"),
        ["request_id"], t.purchase_orders.agg(F.max("id")).first()[0] or 0,
    )
    created = orders.select(
        "id", "organization_id", "supplier_id", F.lit("DRAFT").alias("status"), F.col("actor_id").alias("created_by_id"), when
    )
    columns = ["organization_id", "purchase_order_id", "product_id", "quantity", "unit_cost", "created_at"]
    with_orders = orders.select(
        "request_id", F.posexplode("lines").alias("place", "line"), "organization_id", F.col("id").alias("purchase_order_id"), when
    ).select("request_id", "place", "line.*", "organization_id", "purchase_order_id", "created_at")
    alone = accepted.where("action = 'ADD_LINE'").select("*", F.lit(0).alias("place"), when)
    new_lines = with_orders.select("request_id", "place", *columns).union(alone.select("request_id", "place", *columns))
    lines = purchasing.edited_lines(t.purchase_order_lines, accepted).unionByName(
        numbered(t, "purchase_order_lines", new_lines, ["request_id", "place"])
    )
    lines = materialize(lines, t.spark, "order-lines")

    # A submitted order refuses edits, so its lines are already those of the receipt.
    received = accepted.where("action = 'RECEIVE'")
    booked = purchasing.receipts(received, lines, t.ledger_events).where("added").select(
        "request_id", "event_id", "organization_id", "product_id", F.lit("PURCHASE").alias("event_type"), "quantity",
        F.col("actor_id").alias("created_by_id"), when,
    )
    additions = materialize(numbered(t, "ledger_events", booked, ["request_id", "event_id"]), t.spark, "receipts")
    steps = {"SUBMIT": ("po_submitted", "SUBMITTED"), "RECEIVE": ("po_received", "RECEIVED")}
    step = F.create_map(*[F.lit(x) for action, names in steps.items() for x in (action, names[0])])
    moved = accepted.where(F.col("action").isin(*steps))
    audit = moved.select(
        "request_id", "organization_id", "actor_id", step[F.col("action")].alias("action"),
        F.concat(F.lit("purchase_order_id="), F.col("purchase_order_id")).alias("detail"), when,
    )
    reached = moved.groupBy(F.col("purchase_order_id").alias("id"), "organization_id").agg(
        F.when(F.bool_or(F.col("action") == "RECEIVE"), "RECEIVED").otherwise("SUBMITTED").alias("reached")
    )
    statuses = t.purchase_orders.join(reached, ["id", "organization_id"], "left").withColumn("status", F.coalesce("reached", "status"))
    t.store.commit(
        batch,
        append={
            "ledger_events": additions,
            "audit_log": numbered(t, "audit_log", audit, ["request_id"]),
            "order_outcomes": decided.select("request_id", "action", "accepted"),
        },
        replace={
            "purchase_orders": statuses.select(*created.columns).unionByName(created), "purchase_order_lines": lines,
            "inventory": stock.update_state(t.inventory, additions),
        },
    )


def stock_batch(t: Current, batch: str, requests: DataFrame, ids: list[str], order: list[str], outcomes: str, check_product: bool, **others: DataFrame) -> None:
    """Decide stock requests of one kind; their events enter the ledger and the stock."""
    opening = t.inventory.withColumnRenamed("quantity", "opening")
    requests = materialize(requests, t.spark, "requests")
    lines = materialize(
        ledger.apply_requests(requests, t.ledger_events, t.products, t.recipe_items, ids, order, check_product, opening), t.spark, "decided-lines"
    )
    additions = ledger.ledger_additions(lines, requests, ids, order)
    additions = materialize(numbered(t, "ledger_events", additions, [*order, "line_no", "product_id"]), t.spark, "events")
    decided = ledger.outcomes(lines, ids).join(requests.select(*ids, "organization_id", "event_id"), ids)
    t.store.commit(
        batch,
        append={"ledger_events": additions, outcomes: decided, **others},
        replace={"inventory": stock.update_state(t.inventory, additions)},
    )


def csv_files(t: Current, batch: str) -> None:
    """Import the rows of uploaded files; files without a required column are set aside."""
    rejected = csv_uploads.rejected_uploads(t.csv_uploads)
    ids, order = ledger_jobs.CSV_IDS, ledger_jobs.CSV_ORDER
    stock_batch(t, batch, ledger_jobs._csv_requests(t), ids, order, "csv_outcomes", False, rejected_uploads=rejected)


def webhook_deliveries(t: Current, batch: str) -> None:
    """Import the events of authentic deliveries; the others are set aside with a reason."""
    rows = ledger_jobs.accepted_webhook_rows(t.webhook_deliveries, t.organizations)
    quarantined = ledger_jobs.quarantined_deliveries(t.webhook_deliveries, t.organizations)
    ids, order = ledger_jobs.WEBHOOK_IDS, ledger_jobs.WEBHOOK_ORDER
    requests = ledger_jobs.webhook_requests(rows, t.products)
    stock_batch(t, batch, requests, ids, order, "webhook_outcomes", False, quarantined_deliveries=quarantined)


def stock_requests(t: Current, batch: str) -> None:
    """Apply direct stock requests in arrival order."""
    stock_batch(t, batch, ledger_jobs._stock_requests(t), ["seq"], ["seq"], "request_outcomes", True)


BATCHES: list[Callable[[Current, str], None]] = [catalog_changes, order_requests, csv_files, webhook_deliveries, stock_requests]


def open_state(store: TableStore, root: str, run: str) -> int:
    """The version in which ``run`` starts: the store's own state, or at first the stored tables."""
    started = store.version_of(f"{run}/start")
    if started is None:
        if "products" not in store:
            store.adopt(f"{run}/tables", {name: (f"{root}/{name}.parquet", TABLES[name].toDDL()) for name in STATE})
        # Stock is summed from the ledger once; every batch then adds what it changes.
        inventory = {} if "inventory" in store else {"inventory": stock.replay_state(unique_ledger(store.ledger_events))}
        store.commit(f"{run}/start", replace=inventory)
        started = store.version
    return started


def apply_arrivals(store: TableStore, root: str, run: str = "first") -> DataFrame:
    """Apply all that arrived in the tables of ``root`` to the store, each batch once.

    ``run`` names these arrivals: after a stop, the same name goes on where the run ended,
    and nothing is applied twice.  Returns for every product that was there at the start its
    stock before and after the run and the number of ledger rows that the run added for it.
    """
    start = open_state(store, root, run)
    t = Current(store, Tables(store.spark, root))
    for batch in BATCHES:
        if store.version_of(f"{run}/{batch.__name__}") is None:
            batch(t, f"{run}/{batch.__name__}")
    before = store.read("inventory", start).withColumnRenamed("quantity", "quantity_before")
    after = store.inventory.withColumnRenamed("quantity", "quantity_after")
    events = store.added("ledger_events", start).groupBy(*K).agg(F.count("*").alias("events_added"))
    products = store.read("products", start).select("organization_id", F.col("id").alias("product_id"))
    found = products.join(before, K, "left").join(after, K, "left").join(events, K, "left")
    figures = ["quantity_before", "quantity_after", "events_added"]
    return found.select(*K, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures))


def run_intake(spark: SparkSession, root: str) -> DataFrame:
    """Apply all that arrived to one shared state and show what it did to each product's stock."""
    return apply_arrivals(TableStore(spark, run_dir(spark, "intake")), root)


def apply_one(spark: SparkSession, root: str, batch: Callable[[Current, str], None], outcomes: str) -> DataFrame:
    """Apply one batch to the stored tables in a new store and return its outcomes."""
    store = TableStore(spark, run_dir(spark, outcomes))
    open_state(store, root, "only")
    batch(Current(store, Tables(spark, root)), "only/batch")
    return store.read(outcomes)


def apply_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole catalog stream in change order: change_id, entity, action, accepted."""
    return apply_one(spark, root, catalog_changes, "catalog_outcomes")


def apply_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole purchasing stream in request order: request_id, action, accepted."""
    return apply_one(spark, root, order_requests, "order_outcomes")

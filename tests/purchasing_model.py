"""Plain sequential models of the purchasing and catalog request streams, for brute-force checks."""

from __future__ import annotations

from tests.sequential_model import table


def _cost_ok(c) -> bool:
    return c is None or c >= 0


def apply_order_requests_model(root: str, actions: set | None = None) -> dict:
    """request_id -> accepted for every request except DRAFT_FROM_FORECAST, in order.

    With ``actions``, only requests of those actions are applied (the others are
    ignored), as the single-action jobs do.
    """
    orders = {o["id"]: dict(o) for o in table(root, "purchase_orders")}
    lines = {}
    for ln in table(root, "purchase_order_lines"):
        lines[ln["id"]] = dict(ln)
    suppliers = {(s["organization_id"], s["id"]) for s in table(root, "suppliers")}
    products = {(p["organization_id"], p["id"]) for p in table(root, "products")}
    next_line = max(lines, default=0) + 1
    out = {}
    for r in sorted(table(root, "order_requests"), key=lambda r: r["request_id"]):
        org, act = r["organization_id"], r["action"]
        if act == "DRAFT_FROM_FORECAST" or (actions is not None and act not in actions):
            continue
        if act == "CREATE":
            ok = (org, r["supplier_id"]) in suppliers and all(
                (org, ln["product_id"]) in products and ln["quantity"] is not None
                and ln["quantity"] > 0 and _cost_ok(ln["unit_cost"])
                for ln in (r["lines"] or [])
            )
            out[r["request_id"]] = ok
            continue
        order = orders.get(r["purchase_order_id"])
        if order is None or order["organization_id"] != org:
            out[r["request_id"]] = False
            continue
        current = [ln for ln in lines.values()
                   if ln["purchase_order_id"] == order["id"] and ln["organization_id"] == org]
        ok = False
        if act in ("ADD_LINE", "UPDATE_LINE", "REMOVE_LINE"):
            if order["status"] == "DRAFT":
                amounts = r["quantity"] is not None and r["quantity"] > 0 and _cost_ok(r["unit_cost"])
                if act == "ADD_LINE":
                    ok = (org, r["product_id"]) in products and amounts
                    if ok:
                        lines[next_line] = {"id": next_line, "purchase_order_id": order["id"],
                                            "organization_id": org}
                        next_line += 1
                else:
                    present = any(ln["id"] == r["line_id"] for ln in current)
                    if act == "UPDATE_LINE":
                        ok = present and amounts
                    else:
                        ok = present
                        if ok:
                            del lines[r["line_id"]]
        elif act == "SUBMIT":
            ok = order["status"] == "DRAFT" and len(current) >= 1
            if ok:
                order["status"] = "SUBMITTED"
        elif act == "RECEIVE":
            ok = order["status"] == "SUBMITTED"
            if ok:
                order["status"] = "RECEIVED"
        out[r["request_id"]] = ok
    return out


def recipe_items_after_edits(root: str) -> dict:
    """id -> quantity of stored recipe items after the UPDATE and DELETE changes alone."""
    items = {r["id"]: dict(r) for r in table(root, "recipe_items")}
    for c in sorted(table(root, "catalog_changes"), key=lambda c: c["change_id"]):
        if c["entity"] != "RECIPE_ITEM" or c["action"] not in ("UPDATE", "DELETE"):
            continue
        item = items.get(c["target_id"])
        if item is None or item["organization_id"] != c["organization_id"]:
            continue
        if c["action"] == "DELETE":
            del items[c["target_id"]]
        elif c["quantity"] is not None and c["quantity"] > 0:
            item["quantity"] = c["quantity"]
    return {i: r["quantity"] for i, r in items.items()}


def apply_catalog_changes_model(root: str) -> dict:
    """change_id -> accepted for every catalog change, in order."""
    skus = {(p["organization_id"], p["sku"]) for p in table(root, "products") if p["sku"] is not None}
    products = {(p["organization_id"], p["id"]) for p in table(root, "products")}
    items = {r["id"]: dict(r) for r in table(root, "recipe_items")}
    pairs = {(r["organization_id"], r["finished_product_id"], r["component_product_id"])
             for r in items.values()}
    out = {}

    def length_ok(v, lo, hi):
        return v is not None and lo <= len(v) <= hi

    for c in sorted(table(root, "catalog_changes"), key=lambda c: c["change_id"]):
        org, ent, act = c["organization_id"], c["entity"], c["action"]
        ok = False
        if ent == "PRODUCT" and act == "ADD":
            ok = (length_ok(c["name"], 1, 255) and length_ok(c["sku"], 1, 100)
                  and (c["unit"] is None or len(c["unit"]) <= 20) and (org, c["sku"]) not in skus)
            if ok:
                skus.add((org, c["sku"]))
        elif ent == "SUPPLIER" and act == "ADD":
            ok = length_ok(c["name"], 1, 255) and (c["contact_email"] is None or len(c["contact_email"]) <= 255)
        elif ent == "RECIPE_ITEM" and act == "ADD":
            pair = (org, c["finished_product_id"], c["component_product_id"])
            ok = (c["quantity"] is not None and c["quantity"] > 0
                  and c["finished_product_id"] != c["component_product_id"]
                  and (org, c["finished_product_id"]) in products
                  and (org, c["component_product_id"]) in products
                  and pair not in pairs)
            if ok:
                pairs.add(pair)
        elif ent == "RECIPE_ITEM" and act in ("UPDATE", "DELETE"):
            item = items.get(c["target_id"])
            present = item is not None and item["organization_id"] == org
            if act == "UPDATE":
                ok = present and c["quantity"] is not None and c["quantity"] > 0
            else:
                ok = present
                if ok:
                    del items[c["target_id"]]
                    pairs.discard((org, item["finished_product_id"], item["component_product_id"]))
        out[c["change_id"]] = ok
    return out

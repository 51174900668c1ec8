"""A plain sequential model of the ledger rules, one request at a time, for brute-force checks.

It reads the stored tables with PyArrow (no Spark) and applies requests in order the
way a single-threaded service would: validate, deduplicate by key, check the
product and the sign, refuse oversells, and sell a dish's ingredients all or
nothing under derived keys.
"""

from __future__ import annotations

import csv
import hashlib
import hmac
import json
import math
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

EVENT_TYPES = {"SALE", "PURCHASE", "ADJUSTMENT", "RETURN", "WASTE", "DAMAGE"}
OUTFLOWS = {"SALE", "WASTE", "DAMAGE"}
REQUIRED = ["sku", "event_type", "quantity", "event_id"]


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


class Ledger:
    """Stored ledger state: balances per (tenant, product) and recorded keys."""

    def __init__(self, root: str | None, tables: dict | None = None):
        def rows_of(name):
            return tables[name] if tables is not None else table(root, name)

        seen = {}
        for r in rows_of("ledger_events"):
            seen[r["id"]] = r
        self.rows = list(seen.values())
        self.balance = defaultdict(int)
        self.keys = set()
        for r in self.rows:
            if r["organization_id"] is not None:
                self.balance[(r["organization_id"], r["product_id"])] += r["quantity"] or 0
                if r["event_id"] is not None:
                    self.keys.add((r["organization_id"], r["event_id"]))
        self.products = {(p["organization_id"], p["id"]) for p in rows_of("products")}
        self.sku = {(p["organization_id"], p["sku"]): p["id"] for p in rows_of("products")
                    if p["sku"] is not None}
        self.recipes = defaultdict(list)
        for ri in rows_of("recipe_items"):
            self.recipes[(ri["organization_id"], ri["finished_product_id"])].append(
                (ri["component_product_id"], ri["quantity"])
            )

    def apply(self, org, pid, etype, qty, key, check_product=True):
        """Apply one validated request; returns (status, applied)."""
        if (org, key) in self.keys:
            return "success", False
        if check_product and (org, pid) not in self.products:
            return "failed", False
        if qty == 0 or (qty < 0 and etype != "ADJUSTMENT"):
            return "failed", False
        delta = -qty if etype in OUTFLOWS else qty
        if etype in OUTFLOWS and self.balance[(org, pid)] + delta < 0:
            return "failed", False
        parts = []
        if etype == "SALE":
            for comp, per_unit in self.recipes.get((org, pid), []):
                ckey = f"{key}:component:{comp}"
                if (org, ckey) in self.keys:
                    continue
                need = per_unit * qty
                if self.balance[(org, comp)] - need < 0:
                    return "failed", False
                parts.append((comp, need, ckey))
        self.balance[(org, pid)] += delta
        self.keys.add((org, key))
        for comp, need, ckey in parts:
            self.balance[(org, comp)] -= need
            self.keys.add((org, ckey))
        return "success", True


def _key_ok(k) -> bool:
    return isinstance(k, str) and 1 <= len(k) <= 100


def apply_events_model(root: str | None, tables: dict | None = None) -> dict:
    """seq -> (status, applied) for every direct stock request."""
    led = Ledger(root, tables)
    out = {}
    requests = tables["stock_requests"] if tables is not None else table(root, "stock_requests")
    for r in sorted(requests, key=lambda r: r["seq"]):
        t, q, k = r["event_type"], r["quantity"], r["event_id"]
        if t not in EVENT_TYPES or q is None or q == 0 or not _key_ok(k):
            out[r["seq"]] = ("failed", False)
            continue
        out[r["seq"]] = led.apply(r["organization_id"], r["product_id"], t, q, k)
    return out


def parse_csv(content: str):
    """(header, rows) of one upload as the ingest reads it; rows keep their cells as text."""
    text = content[1:] if content.startswith("﻿") else content
    lines = re.split(r"\r?\n", text)
    header = next(csv.reader([lines[0]]))
    rows = []
    for line in lines[1:]:
        if line == "":
            continue
        rows.append(next(csv.reader([line])))
    return header, rows


def whole(text):
    if text is None:
        return None
    try:
        v = float(text.strip())
    except ValueError:
        return None
    if not math.isfinite(v) or v != int(v):
        return None
    return int(v)


def _row_ok(sku, etype, qty, key) -> bool:
    return _key_ok(sku) and etype in EVENT_TYPES and qty is not None and qty != 0 and _key_ok(key)


def ingest_csv_model(root: str) -> dict:
    """(upload_id, row_number) -> status for every data row of accepted uploads."""
    led = Ledger(root)
    out = {}
    uploads = sorted(table(root, "csv_uploads"), key=lambda u: (u["uploaded_at"], u["upload_id"]))
    for u in uploads:
        header, rows = parse_csv(u["content"])
        if any(c not in header for c in REQUIRED):
            continue
        pos = {c: header.index(c) for c in REQUIRED}
        for n, cells in enumerate(rows, start=1):
            vals = {c: (cells[i] if i < len(cells) and cells[i] != "" else None) for c, i in pos.items()}
            qty = whole(vals["quantity"])
            if not _row_ok(vals["sku"], vals["event_type"], qty, vals["event_id"]):
                out[(u["upload_id"], n)] = "failed"
                continue
            org = u["organization_id"]
            pid = led.sku.get((org, vals["sku"]))
            if pid is None:
                out[(u["upload_id"], n)] = "failed"
                continue
            out[(u["upload_id"], n)] = led.apply(org, pid, vals["event_type"], qty, vals["event_id"],
                                                 check_product=False)[0]
    return out


def _json_quantity(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v == int(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def envelope(body: bytes):
    """The (source, events) of a valid envelope, else None."""
    try:
        doc = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    src, events = doc.get("source"), doc.get("events")
    if not (isinstance(src, str) and 1 <= len(src) <= 50) or not isinstance(events, list):
        return None
    if len(events) > 1000:
        return None
    for e in events:
        if not isinstance(e, dict):
            return None
        if not (isinstance(e.get("sku"), str) and 1 <= len(e["sku"]) <= 100):
            return None
        if not isinstance(e.get("event_type"), str):
            return None
        if not (isinstance(e.get("external_id"), str) and 1 <= len(e["external_id"]) <= 100):
            return None
        if "quantity" not in e or _json_quantity(e["quantity"]) is None:
            return None
    return src, events


def signature_ok(delivery, secrets) -> bool:
    org = delivery["organization_id"]
    if org not in secrets:
        return False
    secret = secrets[org]
    if secret is None:
        return True
    expected = hmac.new(secret.encode("utf-8"), delivery["body"], hashlib.sha256).hexdigest()
    return delivery["signature"] == expected


def ingest_webhooks_model(root: str) -> dict:
    """(delivery_id, row_number) -> status for every event of accepted deliveries."""
    led = Ledger(root)
    secrets = {o["id"]: o["webhook_secret"] for o in table(root, "organizations")}
    out = {}
    deliveries = sorted(table(root, "webhook_deliveries"), key=lambda d: (d["received_at"], d["delivery_id"]))
    for d in deliveries:
        env = envelope(d["body"])
        if env is None or not signature_ok(d, secrets):
            continue
        src, events = env
        for n, e in enumerate(events, start=1):
            key = f"{src}:{e['external_id']}"
            qty = _json_quantity(e["quantity"])
            if not _row_ok(e["sku"], e["event_type"], qty, key):
                out[(d["delivery_id"], n)] = "failed"
                continue
            org = d["organization_id"]
            pid = led.sku.get((org, e["sku"]))
            if pid is None:
                out[(d["delivery_id"], n)] = "failed"
                continue
            out[(d["delivery_id"], n)] = led.apply(org, pid, e["event_type"], qty, key,
                                                   check_product=False)[0]
    return out


def guard_model(root: str) -> dict:
    """id -> (accepted, balance_after) of the stored ledger replayed under the guard."""
    rows = [r for r in Ledger(root).rows if r["quantity"] is not None]
    bal = defaultdict(int)
    out = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        g = (r["organization_id"], r["product_id"])
        q = r["quantity"]
        ok = not (r["event_type"] in OUTFLOWS and bal[g] + q < 0)
        if ok:
            bal[g] += q
        out[r["id"]] = (ok, bal[g])
    return out

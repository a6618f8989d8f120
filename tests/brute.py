"""Brute-force versions of the warehouse rules, in plain Python.

They read the parquet tables row by row and apply each rule literally, so
tests can compare the Spark plans against an independent implementation.
Only for small inputs.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MAX_AMOUNT = Decimal("99999999.99")


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def whole(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def price(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("100000000") else None


def scan_city(folder):
    return [(whole(r["id"]), r["name"], r["state"]) for r in rows(folder, "city_file")]


def scan_product(folder):
    return [(whole(r["id"]), r["name"], r["category"], price(r["base_price"])) for r in rows(folder, "product_file")]


def single_valid(parsed, valid):
    by_id = defaultdict(list)
    for r in parsed:
        if r[0] is not None:
            by_id[r[0]].append(r)
    out = {}
    for k, rs in by_id.items():
        if all(valid(r) for r in rs) and len(set(rs)) == 1:
            out[k] = rs[0]
    return out


def dim_city(folder):
    def valid(r):
        return None not in r and len(r[2]) <= 2 and len(r[1]) <= 255

    return single_valid(scan_city(folder), valid)


def dim_product(folder):
    def valid(r):
        return None not in r and len(r[1]) <= 255 and len(r[2]) <= 255

    return single_valid(scan_product(folder), valid)


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def feed_records(payload: str):
    """``None`` for a malformed document, else ``[(id_text, name), ...]``."""
    try:
        root = ET.fromstring(payload.encode("utf-8"))
    except ET.ParseError:
        return None
    out = []
    for el in root.iter():
        if local(el.tag) != "return":
            continue
        id_el = next((c for c in el if local(c.tag) == "id"), None)
        name_el = next((c for c in el if local(c.tag) == "name"), None)
        id_text = None if id_el is None else "".join(id_el.itertext())
        name = None if name_el is None else "".join(name_el.itertext())
        out.append((id_text, name))
    return out


def responses(folder):
    seen = {}
    for r in rows(folder, "salesman_feed"):
        seen.setdefault(r["response_id"], r)
    return seen


def judge(folder):
    """response_id -> (fetched_at, records or None, reason or None)."""
    out = {}
    for rid, r in responses(folder).items():
        recs = feed_records(r["payload"])
        if recs is None:
            out[rid] = (r["fetched_at"], None, "malformed")
            continue
        ids = [whole(i) for i, _ in recs]
        if any(i is None for i in ids):
            reason = "bad_id"
        elif any(n is None for _, n in recs):
            reason = "missing_name"
        elif any(len(n) > 255 for _, n in recs):
            reason = "name_too_long"
        elif len(set(ids)) < len(ids):
            reason = "repeated_id"
        else:
            reason = None
        out[rid] = (r["fetched_at"], recs, reason)
    return out


def dim_salesman(folder):
    judged = judge(folder)
    order = sorted((v[0], rid) for rid, v in judged.items() if v[2] is None)
    names = {}
    for fetched, rid in order:
        for id_text, name in judged[rid][1]:
            names[whole(id_text)] = name
    return names


def valid_headers(folder):
    by_id = defaultdict(list)
    for r in rows(folder, "sale_headers"):
        by_id[r["id"]].append((r["salesman_id"], r["city_id"], r["date"]))
    return {k: v[0] for k, v in by_id.items() if len(set(v)) == 1 and None not in v[0]}


def latest_items(folder):
    by_id = defaultdict(set)
    for r in rows(folder, "sale_items"):
        by_id[r["id"]].add((r["sale_id"], r["product_id"], r["quantity"], r["unit_price"], r["committed_at"]))
    out = {}
    for k, vs in by_id.items():
        top = max(v[4] for v in vs)
        at_top = [v for v in vs if v[4] == top]
        if len(at_top) == 1:
            out[k] = (at_top[0], len(vs))
    return out


def clean_facts(folder):
    """id -> fact tuple in the fact column order."""
    headers = valid_headers(folder)
    cities, products, salesmen = dim_city(folder), dim_product(folder), dim_salesman(folder)
    out = {}
    for k, (v, _) in latest_items(folder).items():
        sale_id, product_id, quantity, unit_price, _ = v
        if k <= 0 or None in (sale_id, product_id, quantity, unit_price):
            continue
        h = headers.get(sale_id)
        if h is None:
            continue
        salesman_id, city_id, d = h
        if salesman_id not in salesmen or city_id not in cities or product_id not in products:
            continue
        total = quantity * unit_price
        if abs(total) > MAX_AMOUNT:
            continue
        out[k] = (k, sale_id, salesman_id, city_id, product_id, quantity, unit_price, total, d)
    return out

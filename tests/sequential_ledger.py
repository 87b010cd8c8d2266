"""A plain sequential stock ledger, used as the brute-force check of the Spark ledger.

It walks every product's lines one at a time in (order_ts, line_id) order,
applying receipts at the close of their due day.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def _cents(x) -> int:
    return int((Decimal(x) * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def simulate(data_dir, start=dt.date(2017, 1, 1)):
    products = {r["product_id"]: r for r in _read(data_dir, "products")}
    seen, lines = set(), []
    for r in _read(data_dir, "order_lines"):
        if r["line_id"] in seen:
            continue
        seen.add(r["line_id"])
        if r["quantity"] is not None and r["quantity"] > 0 and r["product_id"] in products:
            lines.append(r)
    opening = {}
    for r in _read(data_dir, "opening_stock"):
        p = r["product_id"]
        cost = products.get(p, {}).get("cost_price")
        amount = r["cost_price_amount"]
        if amount is None and cost is not None:
            amount = cost * r["quantity"]
        q, v = opening.get(p, (0, 0))
        opening[p] = (q + r["quantity"], v + (_cents(amount) if amount is not None else 0))
    receipts = defaultdict(lambda: [0, 0])
    for r in _read(data_dir, "purchase_orders"):
        st = r["status"]
        if st is None or st.strip().lower() != "pending":
            continue
        day = r["delivery_date"].date()
        p = r["product_id"]
        if day < start or p not in opening:
            continue
        cost = r["order_cost"]
        if cost is None:
            unit = products.get(p, {}).get("cost_price")
            cost = None if unit is None else unit * r["order_quantity"]
        receipts[(p, day)][0] += r["order_quantity"]
        receipts[(p, day)][1] += _cents(cost) if cost is not None else 0

    by_product = defaultdict(list)
    for r in lines:
        by_product[r["product_id"]].append(r)
    rec_by_product = defaultdict(dict)
    for (p, day), val in receipts.items():
        rec_by_product[p][day] = val

    alloc, cogs, closes = {}, {}, {}
    for p in set(by_product) | set(opening):
        q, v = opening.get(p, (0, 0))
        q = max(q, 0)
        ls = sorted(by_product.get(p, []), key=lambda r: (r["order_ts"], r["line_id"]))
        days = sorted({r["order_ts"].date() for r in ls} | set(rec_by_product.get(p, {})))
        per_day = defaultdict(list)
        for r in ls:
            per_day[r["order_ts"].date()].append(r)
        for day in days:
            for r in per_day.get(day, []):
                n = min(r["quantity"], q)
                alloc[r["line_id"]] = (n, r["quantity"] - n)
                if n > 0:
                    c = v if n >= q else (2 * abs(v) * n + q) // (2 * q) * (1 if v >= 0 else -1)
                    q -= n
                    v -= c
                    cogs[r["line_id"]] = c
            if day in rec_by_product.get(p, {}):
                rq, rc = rec_by_product[p][day]
                q += rq
                v += rc
            if p in opening:
                closes[(p, day)] = (q, v)
    return {"alloc": alloc, "cogs": cogs, "closes": closes, "opening": opening,
            "products": products, "lines": {r["line_id"]: r for r in lines}}

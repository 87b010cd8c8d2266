"""Random small shops: the Spark ledger equals a plain loop, whatever the input order."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockroom.operators import ledger as lg

START = dt.date(2017, 1, 1)


def _loop(lines, opening, receipts):
    out = {}
    for p in {l[4] for l in lines}:
        q, v = opening.get(p, (0, 0))
        q = max(q, 0)
        mine = sorted((l for l in lines if l[4] == p), key=lambda l: (l[2], l[0]))
        days = sorted({l[2].date() for l in mine} | {d for (pp, d) in receipts if pp == p})
        for day in days:
            for l in (x for x in mine if x[2].date() == day):
                n = min(l[5], q)
                c = 0
                if n:
                    c = v if n >= q else (2 * v * n + q) // (2 * q)
                    q, v = q - n, v - c
                out[l[0]] = (n, l[5] - n, c)
            if (p, day) in receipts and p in opening:
                rq, rc = receipts[(p, day)]
                q, v = q + rq, v + rc
    return out


line = st.tuples(st.integers(1, 3), st.integers(0, 5), st.integers(0, 23), st.integers(1, 9))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    raw=st.lists(line, min_size=1, max_size=40),
    stock=st.dictionaries(st.integers(1, 3), st.tuples(st.integers(0, 12), st.integers(0, 5000)), max_size=3),
    rec=st.dictionaries(st.tuples(st.integers(1, 3), st.integers(0, 5)),
                        st.tuples(st.integers(1, 8), st.integers(0, 3000)), max_size=4),
    parts=st.integers(1, 5),
)
def test_allocation_and_cost_equal_a_loop(spark, raw, stock, rec, parts):
    lines = [(i + 1, i + 1, dt.datetime.combine(START + dt.timedelta(days=d), dt.time(h)), None, p, q)
             for i, (p, d, h, q) in enumerate(raw)]
    receipts = {(p, START + dt.timedelta(days=d)): v for (p, d), v in rec.items() if p in stock}
    df = spark.createDataFrame(
        [(l[0], l[1], l[2], l[2].date(), l[3], l[4], l[5]) for l in lines],
        "line_id long, order_id long, order_ts timestamp_ntz, order_date date, customer_id long, "
        "product_id long, quantity int").repartition(parts)
    opening = spark.createDataFrame([(p, q, v) for p, (q, v) in stock.items()],
                                    "product_id long, q0 long, v0 long")
    rdf = spark.createDataFrame([(p, d, q, c) for (p, d), (q, c) in receipts.items()],
                                "product_id long, day date, r_qty long, r_cents long")
    prices = spark.createDataFrame([(p, Decimal("1.2500")) for p in (1, 2, 3)], "product_id long, price decimal(10,4)")
    days = lg.ledger_days(df, opening, rdf)
    alloc = lg.allocate(df, opening, rdf, True, days)
    costed = {r.line_id: r.cogs_cents for r in lg.cost_shipments(alloc, days, opening, rdf, prices, parts).collect()}
    got = {r.line_id: (r.shipped_qty, r.backorder_qty, costed.get(r.line_id, 0)) for r in alloc.collect()}
    assert got == _loop(lines, stock, receipts)

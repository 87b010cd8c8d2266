"""The replay with reorders on a small made-up shop (four products, ten lines, four days)."""

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.operators import replay

D = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame(
        [(1, 1, Decimal("8.0000"), Decimal("6.0000"), 3, 2), (2, 2, Decimal("5.0000"), Decimal("4.0000"), 2, 3),
         (3, 1, Decimal("20.0000"), Decimal("15.0000"), 5, 5), (4, 2, Decimal("9.0000"), Decimal("7.0000"), 0, 0)],
        "product_id long, supplier_id long, price decimal(10,4), cost_price decimal(10,4), "
        "reorder_level int, reorder_quantity int")
    suppliers = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "supplier_id long, lead_time int, delay_time int")
    stock = spark.createDataFrame([(1, 2, 1005), (2, 3, 1000), (4, 0, 0)], "product_id long, q0 long, v0 long")
    rows = [(1, 1, D(2016, 12, 30), 1, 1), (2, 1, D(2016, 12, 30), 1, 2), (3, 2, D(2016, 12, 30), 2, 1),
            (4, 2, D(2016, 12, 30), 2, 3), (5, 3, D(2016, 12, 30), 1, 1), (6, 4, D(2016, 12, 31), 1, 1),
            (7, 4, D(2016, 12, 31), 1, 2), (8, 5, D(2017, 1, 1), 1, 1), (9, 6, D(2017, 1, 2), 1, 1),
            (10, 6, D(2017, 1, 2), 1, 2)]
    lines = spark.createDataFrame(
        [(lid, oid, dt.datetime.combine(day, dt.time(9, 0, lid)), day, cust, pid, 1)
         for lid, oid, day, cust, pid in rows],
        "line_id long, order_id long, order_ts timestamp_ntz, order_date date, customer_id long, "
        "product_id long, quantity int")
    orders = spark.createDataFrame([], "purchase_id long, product_id long, due date, qty long, cents long")
    out = replay.replay(stock, orders, lines, products, suppliers, D(2016, 12, 30), D(2017, 1, 2)).unionByName(
        replay.unstocked_backorders(lines, stock, D(2016, 12, 30), D(2017, 1, 2)))
    return out.collect()


def test_sales_costs(shop):
    sales = {r.ref_id: (r.amount, r.cost) for r in shop if r.record_type == "sale"}
    assert sales == {1: (800, 503), 2: (500, 333), 3: (800, 502), 7: (500, 334), 9: (800, 600),
                     10: (500, 383)}


def test_backorders(shop):
    assert sorted(r.ref_id for r in shop if r.record_type == "backorder") == [4, 5, 6, 8]


def test_reorders_and_receipts(shop):
    orders = sorted((r.product_id, r.day, r.due, r.qty, r.amount) for r in shop if r.record_type == "order")
    assert orders == [(1, D(2016, 12, 30), D(2017, 1, 1), 2, 1200), (1, D(2016, 12, 31), D(2017, 1, 2), 2, 1200),
                      (2, D(2016, 12, 31), D(2017, 1, 1), 3, 1200)]


def test_snapshots(shop):
    snap = {(r.product_id, r.day): (r.qty, r.amount) for r in shop if r.record_type == "snapshot"}
    assert snap[(1, D(2016, 12, 30))] == (0, 0) and snap[(2, D(2016, 12, 30))] == (2, 667)
    assert snap[(2, D(2016, 12, 31))] == (1, 333)
    assert snap[(1, D(2017, 1, 1))] == (2, 1200) and snap[(2, D(2017, 1, 1))] == (4, 1533)
    assert snap[(1, D(2017, 1, 2))] == (3, 1800) and snap[(2, D(2017, 1, 2))] == (3, 1150)
    assert [snap[(4, D(2016, 12, 30) + dt.timedelta(days=i))] for i in range(4)] == [(0, 0)] * 4
    assert not any(p == 3 for p, _ in snap)


def test_overdue_orders_hold_back_reorders_and_never_arrive(spark):
    products = spark.createDataFrame(
        [(1, 1, Decimal("8"), Decimal("6"), 3, 2), (2, 1, Decimal("8"), Decimal("6"), 3, 2),
         (3, 2, Decimal("8"), Decimal("6"), 3, 3), (4, 1, Decimal("8"), Decimal("6"), 1, 0)],
        "product_id long, supplier_id long, price decimal(10,4), cost_price decimal(10,4), "
        "reorder_level int, reorder_quantity int")
    suppliers = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "supplier_id long, lead_time int, delay_time int")
    stock = spark.createDataFrame([(p, 0, 0) for p in (1, 2, 3, 4)], "product_id long, q0 long, v0 long")
    orders = spark.createDataFrame([(9, 1, D(2016, 12, 1), 5, 3000)],
                                   "purchase_id long, product_id long, due date, qty long, cents long")
    lines = spark.createDataFrame([], "line_id long, order_id long, order_ts timestamp_ntz, order_date date, "
                                      "customer_id long, product_id long, quantity int")
    out = replay.replay(stock, orders, lines, products, suppliers, D(2017, 1, 1), D(2017, 1, 3)).collect()
    raised = sorted((r.product_id, r.day.day, r.qty) for r in out if r.record_type == "order")
    assert raised == [(2, 1, 2), (2, 2, 2), (3, 1, 3), (4, 1, 0), (4, 2, 0), (4, 3, 0)]
    assert sorted((r.product_id, r.day.day) for r in out if r.record_type == "receipt") == [(2, 2), (2, 3), (4, 2), (4, 3)]


def test_lines_are_served_and_costed_once(spark):
    """Sales, lost units and stock values come from one pass, and idle days need no rows of their own."""
    products = spark.createDataFrame([(1, 1, Decimal("8"), Decimal("6"), 0, 0)], "product_id long, supplier_id long, "
                                     "price decimal(10,4), cost_price decimal(10,4), reorder_level int, reorder_quantity int")
    suppliers = spark.createDataFrame([(1, 1, 0)], "supplier_id long, lead_time int, delay_time int")
    stock = spark.createDataFrame([(1, 3, 1000)], "product_id long, q0 long, v0 long")
    orders = spark.createDataFrame([], "purchase_id long, product_id long, due date, qty long, cents long")
    lines = spark.createDataFrame(
        [(n, n, dt.datetime(2017, 1, 2, 9, n), D(2017, 1, 2), 1, 1, 2) for n in (1, 2)],
        "line_id long, order_id long, order_ts timestamp_ntz, order_date date, customer_id long, product_id long, quantity int")
    out = replay.replay(stock, orders, lines, products, suppliers, D(2017, 1, 1), D(2017, 1, 3))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "sequence(" not in plan
    rows = sorted((r.record_type, r.day.day, r.qty, r.amount, r.cost) for r in out.collect())
    assert rows == [("backorder", 2, 1, None, None), ("sale", 2, 1, 800, 333), ("sale", 2, 2, 1600, 667),
                    ("snapshot", 1, 3, 1000, None), ("snapshot", 2, 0, 0, None), ("snapshot", 3, 0, 0, None)]

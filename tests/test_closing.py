"""Closing days one by one gives the tables of the whole year's replay, and a close that fails leaves no trace."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.plans import backfill, closing

DAYS = [dt.date(2017, 1, n) for n in range(1, 5)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root, scratch):
    folder, out, year = (f"{root}/{request.param}" for root in (data_root, f"{scratch}/close", f"{scratch}/close-year"))
    backfill.stock_ledger_backfill(spark, folder, year)
    snapshots = [closing.daily_close(spark, folder, out, day) for day in DAYS]
    return folder, out, year, snapshots


def _rows(frame, columns=None):
    return sorted((tuple(r) for r in frame.select(columns or sorted(frame.columns)).collect()), key=repr)


def test_tables_equal_the_replay(spark, case):
    _, out, year, snapshots = case
    days = closing.ClosedDays(spark, out)
    until = F.lit(DAYS[-1])
    for name, day in (("sales_fact", "order_date"), ("orders_fact", "order_date"), ("backorders_fact", "date_backorder"),
                      ("daily_inventory_fact", "inventory_date")):
        expected = spark.read.parquet(f"{year}/{name}")
        if name == "orders_fact":  # an order's lines may be on several days only if the export has them so
            assert {r.order_id for r in days.table(name).collect()} == {
                r.order_id for r in spark.read.parquet(f"{year}/sales_fact").where(F.col("order_date") <= until).collect()}
        else:
            assert _rows(days.table(name)) == _rows(expected.where(F.col(day) <= until), sorted(days.table(name).columns)), name
    assert sum(s.count() for s in snapshots) == days.table("daily_inventory_fact").count()
    last = days.table("daily_inventory_fact").where(F.col("inventory_date") == until)
    assert _rows(days.table("inventory_fact"), ["product_id", "quantity", "cost_price"]) == _rows(last, ["product_id", "quantity", "cost_price"])


def test_purchase_orders_are_raised_and_completed(spark, case):
    folder, out, year, _ = case
    found = {r.purchase_id: r for r in closing.ClosedDays(spark, out).table("purchase_fact").collect()}
    exported = {r.purchase_id: r for r in spark.read.parquet(f"{folder}/purchase_orders.parquet").collect()}
    ledger = spark.read.parquet(f"{year}/ledger").where(F.col("day") <= F.lit(DAYS[-1]))
    received = {r.ref_id for r in ledger.where("record_type = 'receipt' and ref_id > 0").collect()}
    assert {p for p, r in found.items() if p in exported} == received
    assert all(found[p].status == "completed" and found[p].order_quantity == exported[p].order_quantity for p in received)
    raised = {r.purchase_id: r for r in spark.read.parquet(f"{year}/purchase_fact").collect()
              if r.purchase_id not in exported and r.order_date <= DAYS[-1]}
    assert {p for p in found if p not in exported} == set(raised)
    arrived = {(r.product_id, -r.ref_id) for r in ledger.where("record_type = 'receipt' and ref_id < 0").collect()}
    for p, row in raised.items():
        own = (row.product_id, (row.order_date - dt.date(2000, 1, 1)).days)
        assert found[p].status == ("completed" if own in arrived else "pending")
        assert tuple(found[p])[1:7] == tuple(row[c] for c in closing._PURCHASES[1:7])


def test_a_close_that_fails_leaves_the_day_before(spark, case, monkeypatch):
    folder, out, _, _ = case
    days, write = closing.ClosedDays(spark, out), closing.write_table
    before = {name: _rows(days.table(name)) for name in closing.FACTS}

    def fails(frame, path, *rest):
        if "orders_fact" in path:
            raise OSError("no space left")
        write(frame, path, *rest)

    monkeypatch.setattr(closing, "write_table", fails)
    with pytest.raises(OSError):
        closing.daily_close(spark, folder, out, DAYS[-1] + dt.timedelta(days=1))
    monkeypatch.undo()
    assert {name: _rows(days.table(name)) for name in closing.FACTS} == before
    closing.daily_close(spark, folder, out, DAYS[-1])  # closed again, the last day is replaced by the same
    assert {name: _rows(days.table(name)) for name in closing.FACTS} == before


def test_days_close_in_order(spark, case, scratch):
    folder, out, _, _ = case
    for folder_out, day in ((out, DAYS[0]), (out, dt.date(2017, 3, 1)), (f"{scratch}/never-closed", DAYS[1])):
        with pytest.raises(closing.ClosingOrderError):
            closing.daily_close(spark, folder, folder_out, day)

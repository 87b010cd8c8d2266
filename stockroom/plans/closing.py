"""Closing business days one after the other, each as one commit.

A close writes its tables into a folder of its own. What counts is the list of closes: one row for each close,
written last, that names the folder of the day. A close that stops halfway has no row, so the tables still read
as they did after the day before, and the day can simply be closed again.

Purchase orders change after they are raised. A close writes only the orders it raised or completed, and readers
take the latest row of each order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import date_lit
from stockroom.functions.money import from_cents
from stockroom.operators import demand, replay, warehouse
from stockroom.operators import ledger as lg
from stockroom.plans.backfill import YEAR_START, ledger_facts_core
from stockroom.plans.common import Tables
from stockroom.sources.tables import new_run_folder, write_table

FACTS = ("sales_fact", "orders_fact", "backorders_fact", "purchase_fact", "daily_inventory_fact", "inventory_fact")
_CLOSES = "day date, close string, last_purchase_id long, number int"
_PURCHASES = ["purchase_id", "order_date", "delivery_date", "supplier_id", "product_id", "order_quantity", "order_cost", "status"]


class ClosingOrderError(RuntimeError):
    """Raised when a day is closed before the day before it, or after a later one."""


class ClosedDays:
    """The tables that daily closes keep under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def closes(self) -> list[Row]:
        """The close that counts for each day, in order of days."""
        try:
            rows = self.spark.read.schema(_CLOSES).parquet(f"{self.root}/closes").orderBy("number").collect()
        except AnalysisException:
            return []
        return sorted({row.day: row for row in rows}.values(), key=lambda row: row.day)

    def of_close(self, name: str, close: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/close={close}")

    def table(self, name: str) -> DataFrame:
        """One of the six ``FACTS`` as of the last closed day. Purchase orders of the export that never changed are not in it."""
        closes = self.closes()
        if name == "inventory_fact":
            return self.of_close(name, closes[-1].close)
        days = self.spark.createDataFrame([(row.close, row.day) for row in closes], "close string, close_day date")
        rows = self.spark.read.parquet(f"{self.root}/{name}").join(F.broadcast(days), "close").drop("close")
        if name != "purchase_fact":
            return rows.drop("close_day")
        latest = F.max_by(F.struct(*_PURCHASES), "close_day")
        return rows.groupBy("purchase_id").agg(latest.alias("latest")).select("latest.*")

    def commit(self, day: dt.date, close: str, last_purchase_id: int) -> None:
        """Make the tables of ``close`` count; the last step of closing ``day``."""
        try:
            number = self.spark.read.schema(_CLOSES).parquet(f"{self.root}/closes").agg(F.max("number")).first()[0] + 1
        except AnalysisException:
            number = 1
        row = self.spark.createDataFrame([(day, close, last_purchase_id)], "day date, close string, last_purchase_id long")
        write_table(row, f"{self.root}/closes/number={number}")


def _closed_before(days: ClosedDays, day: dt.date) -> Row | None:
    """The close that ``day`` follows, or None if it is the first day."""
    closes = days.closes()
    last = closes[-1].day if closes else YEAR_START - dt.timedelta(days=1)
    if day not in (last, last + dt.timedelta(days=1)) or day < YEAR_START:
        raise ClosingOrderError(f"the last closed day is {last}; only that day and the next can be closed, not {day}")
    earlier = [row for row in closes if row.day < day]
    return earlier[-1] if earlier else None


def _purchases(t: Tables, days: ClosedDays, before: Row | None, long_table: DataFrame, day: dt.date,
               last_id: int) -> DataFrame:
    """The purchase orders that a day raised or completed, as they stand at its close."""
    rec = F.col("record_type")
    raised = long_table.where(rec == "order").join(t.products.select("product_id", "supplier_id"), "product_id", "left").select(
        "product_id", "supplier_id", F.col("day").alias("order_date"), F.col("due").alias("delivery_date"),
        F.col("qty").cast("int").alias("order_quantity"), from_cents(F.col("amount"), 12).alias("order_cost"),
        F.lit("pending").alias("status"))
    raised = warehouse.assign_surrogate_keys(raised, ["product_id"], last_id, "purchase_id")
    known = t.purchase_orders.withColumns({c: F.to_date(c) for c in ("order_date", "delivery_date")}).select(_PURCHASES)
    if before is not None:
        known = known.unionByName(days.table("purchase_fact").where(F.col("order_date").between(
            date_lit(YEAR_START), date_lit(day - dt.timedelta(days=1))) & (F.col("purchase_id") <= last_id)).join(
                known.select("purchase_id"), "purchase_id", "left_anti").select(_PURCHASES))
    received = long_table.where(rec == "receipt").select(F.col("ref_id").alias("purchase_id"))
    completed = known.join(received, "purchase_id", "left_semi").withColumn("status", F.lit("completed"))
    return completed.unionByName(raised.select(_PURCHASES))


def daily_close(spark: SparkSession, data_dir: str, out_dir: str | None = None, day: dt.date = YEAR_START) -> DataFrame:
    """Close one business day; returns that day's snapshots.

    Continues from the close of the day before under ``out_dir`` (the first day from the opening stock): sells the
    day's lines, receives the orders due and completes them, raises reorders and snapshots stock. Writes sales,
    order headers, backorders, purchase orders, snapshots and stock, which :class:`ClosedDays` reads. The last
    closed day can be closed again, which replaces it; any other day but the next is refused.
    """
    t = Tables(spark, data_dir)
    days = ClosedDays(spark, out_dir or new_run_folder(spark, "daily_close"))
    before = _closed_before(days, day)
    if before is None:
        stock = lg.opening_state(t.opening_stock, t.products)
        orders = replay.open_orders_from_export(t.purchase_orders, t.products)
        last_id = t.purchase_orders.agg(F.max("purchase_id")).first()[0] or 0
    else:
        stock, orders = days.of_close("stock_state", before.close), days.of_close("order_state", before.close)
        last_id = before.last_purchase_id
    close = uuid.uuid4().hex[:12]
    path = f"{days.root}/{{}}/close={close}".format
    lines = demand.valid_lines(t.order_lines, t.products).where(F.col("order_date") == F.lit(day))
    write_table(replay.replay(stock, orders, lines, t.products, t.suppliers, day, day, work_dir=path("_work")).unionByName(
        replay.unstocked_backorders(lines, stock, day, day)), path("ledger"))
    ledger = days.of_close("ledger", close)
    write_table(_purchases(t, days, before, ledger, day, last_id), path("purchase_fact"))
    purchases = days.of_close("purchase_fact", close)
    for name, fact in ledger_facts_core(ledger).items():
        write_table(fact, path(name))
    write_table(days.of_close("daily_inventory_fact", close).select(
        F.col("product_id").alias("inventory_id"), "product_id", F.col("quantity").cast("int").alias("quantity"),
        F.col("cost_price").cast("decimal(12,2)").alias("cost_price")), path("inventory_fact"))
    # open orders are known by their purchase id from now on
    new_stock, new_orders = replay.state_after(ledger, orders, day)
    numbers = purchases.where(F.col("status") == "pending").select("product_id", F.col("purchase_id").alias("number"))
    raised = new_orders.where("purchase_id < 0").join(numbers, "product_id").withColumn("purchase_id", F.col("number"))
    write_table(new_stock, path("stock_state"))
    write_table(new_orders.where("purchase_id >= 0").unionByName(raised.drop("number")), path("order_state"))
    days.commit(day, close, purchases.agg(F.max("purchase_id")).first()[0] if raised.count() else last_id)
    return days.of_close("daily_inventory_fact", close).select(
        "product_id", "inventory_date", "quantity", F.col("cost_price").alias("cost_value"))

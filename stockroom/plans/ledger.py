"""Stock-ledger jobs over the 2017 order lines.

Opening stock is the export's opening stock; receipts are the pending
purchase orders due from 2017-01-01, arriving at the close of their due day.
No reorders are raised here (see :mod:`stockroom.plans.backfill` for the
replay with reorders).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import date_lit
from stockroom.operators import demand
from stockroom.operators import ledger as lg
from stockroom.operators import reports
from stockroom.plans.common import Tables
from stockroom.sources.tables import new_run_folder, overwrite_partitions

YEAR_START = dt.date(2017, 1, 1)
YEAR_END = dt.date(2017, 12, 31)


class Ledger:
    """The ledger of one data folder, built lazily from its export tables."""

    def __init__(self, spark: SparkSession, data_dir: str, missing_stock_as_zero: bool = False):
        self.t = Tables(spark, data_dir)
        t = self.t
        self.lines = demand.valid_lines(t.order_lines, t.products)
        self.opening = lg.opening_state(t.opening_stock, t.products, missing_stock_as_zero)
        self.receipts = lg.scheduled_receipts(t.purchase_orders, t.products, self.opening, YEAR_START)
        self.days = lg.ledger_days(self.lines, self.opening, self.receipts)

    def allocated(self, keep_balances: bool = False) -> DataFrame:
        return lg.allocate(self.lines, self.opening, self.receipts, keep_balances, self.days)

    def costed(self) -> DataFrame:
        shipped = lg.cost_shipments(self.allocated(True), self.days, self.opening, self.receipts,
                                    self.t.products)
        return lg.cost_sales(shipped)

    def year_receipts(self) -> DataFrame:
        return self.receipts.where(F.col("day") <= date_lit(YEAR_END))

    def year_sales(self) -> DataFrame:
        return self.costed().where(F.col("order_date").between(date_lit(YEAR_START), date_lit(YEAR_END)))


_ALLOC_COLS = ["line_id", "order_id", "order_date", "customer_id", "product_id", "quantity",
               "shipped_qty", "backorder_qty"]


def allocate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every valid 2017 line into shipped and backordered units, first come first served."""
    return Ledger(spark, data_dir).allocated().select(*_ALLOC_COLS)


def availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid line's product had stock when the ledger opened."""
    led = Ledger(spark, data_dir)
    return lg.availability(led.lines, led.opening)


AVAILABILITY_CHECK_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) line_id, product_id, quantity FROM order_lines),
s AS (SELECT product_id, sum(quantity) AS q FROM opening_stock GROUP BY 1)
SELECT l.line_id, l.product_id, coalesce(s.q > 0, false) AS available
FROM l LEFT JOIN s ON s.product_id = l.product_id
WHERE l.quantity > 0 AND l.product_id IN (SELECT product_id FROM products)
"""


def record_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unserved units of every line as lost-sale backorder rows."""
    return lg.record_backorders(Ledger(spark, data_dir).allocated())


def backorders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unserved units and backorder rows per product over 2017."""
    return reports.backorders_by_product(lg.record_backorders(Ledger(spark, data_dir).allocated()))


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header with a flat handling expense per order that shipped anything."""
    return lg.build_order_headers(Ledger(spark, data_dir).allocated())


def daily_fulfilment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and units shipped or backordered per order date."""
    return lg.daily_fulfilment_counts(Ledger(spark, data_dir).allocated())


def cost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and moving-average cost of every shipped line."""
    return Ledger(spark, data_dir).costed()


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock units and value per stocked product at the close of 2017-12-31."""
    led = Ledger(spark, data_dir)
    return lg.closing_stock(led.year_sales(), led.opening, led.year_receipts())


def daily_stock_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Closing stock of every stocked product on every day of 2017, written partitioned by date.

    Rerunning a date replaces its partition instead of adding a second snapshot.
    """
    led = Ledger(spark, data_dir)
    snaps = lg.daily_snapshots(led.year_sales(), led.opening, led.year_receipts(), YEAR_START, YEAR_END)
    path = out_dir or new_run_folder(spark, "daily_inventory_fact")
    overwrite_partitions(snaps, path, ["inventory_date"])
    return spark.read.parquet(path).select(
        "product_id", F.col("inventory_date").cast("date").alias("inventory_date"), "quantity",
        "cost_value")


def monthly_sales_vs_backorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 sales per month beside shipped units and units lost to stock-outs."""
    led = Ledger(spark, data_dir)
    return lg.monthly_sales_vs_backorders(led.allocated(), led.t.products)


def fill_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ordered units shipped per month and category in 2017: where stock-outs hurt."""
    led = Ledger(spark, data_dir)
    return lg.fill_rate_by_category(led.allocated(), led.t.products, led.t.product_categories)


def fill_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and fill rate per month for store and web sales in 2017."""
    return lg.fill_rate_by_channel(Ledger(spark, data_dir).allocated())


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock of 2017 in days of average 2017 shipments, per stocked product."""
    led = Ledger(spark, data_dir)
    in_year = F.col("order_date").between(date_lit(YEAR_START), date_lit(YEAR_END))
    days = (YEAR_END - YEAR_START).days + 1
    return lg.stock_cover(led.allocated().where(in_year), led.opening, led.year_receipts(), days)

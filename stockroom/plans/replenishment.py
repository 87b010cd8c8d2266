"""Replenishment jobs: assortment, inventory position, purchase orders, receipts, reorder policy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import demand
from stockroom.operators import replenishment as rp
from stockroom.operators import reports
from stockroom.plans.common import Tables
from stockroom.sources.tables import (
    append_table, latest_version, new_run_folder, read_latest_version, read_version, write_next_version,
    write_table,
)

LEDGER_OPEN = dt.date(2017, 1, 1)
RECEIPT_DAY = dt.date(2017, 1, 15)
WINDOW = (rp.RECALIBRATION_START, rp.RECALIBRATION_END)


def active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on sale with price and unit cost."""
    return rp.active_assortment(Tables(spark, data_dir).products)


ACTIVE_ASSORTMENT_SQL = """
SELECT product_id, product_name, CAST(round(price, 2) AS DECIMAL(12,2)) AS price,
       CAST(round(cost_price, 2) AS DECIMAL(12,2)) AS cost_price
FROM products WHERE reorder_quantity > 0
"""


def reorder_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's reorder settings and supplier beside its opening units."""
    t = Tables(spark, data_dir)
    return rp.reorder_settings(t.products, t.opening_stock)


REORDER_SETTINGS_SQL = """
SELECT p.product_id, p.product_name, p.reorder_level, p.reorder_quantity, p.supplier_id,
       CAST(s.q AS BIGINT) AS stock_qty
FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM opening_stock GROUP BY 1) s
  ON s.product_id = p.product_id
"""


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock, open purchase quantity and lead time of every purchased product at ledger open."""
    t = Tables(spark, data_dir)
    return rp.inventory_position(t.products, t.opening_stock, t.purchase_orders, t.suppliers)


INVENTORY_POSITION_SQL = """
SELECT p.product_id, p.reorder_level, p.reorder_quantity, CAST(s.q AS BIGINT) AS available_qty,
       CAST(coalesce(po.q, 0) AS BIGINT) AS pending_qty, su.lead_time
FROM products p
LEFT JOIN (SELECT product_id, sum(quantity) AS q FROM opening_stock GROUP BY 1) s ON s.product_id = p.product_id
LEFT JOIN (SELECT product_id, sum(order_quantity) AS q FROM purchase_orders
           WHERE lower(trim(status)) = 'pending' GROUP BY 1) po ON po.product_id = p.product_id
LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id
WHERE p.reorder_level > 0
"""


def _new_orders(t: Tables) -> DataFrame:
    new = rp.generate_purchase_orders(t.products, t.opening_stock, t.purchase_orders, t.suppliers,
                                      LEDGER_OPEN)
    return rp.number_purchase_orders(new, t.purchase_orders)


def purchase_order_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raise purchase orders on 2017-01-01 and append them to a copy of the purchase table.

    The purchase table is copied once into ``out_dir`` and the new orders are
    appended to the copy; the export itself is never modified.
    """
    t = Tables(spark, data_dir)
    orders = _new_orders(t).select(
        "purchase_id", "product_id", "supplier_id", "order_date", "delivery_date", "order_quantity",
        "order_cost", "status",
    )
    path = out_dir or new_run_folder(spark, "purchase_orders")
    write_table(t.purchase_orders.select(
        "purchase_id", "product_id", "supplier_id", F.to_date("order_date").alias("order_date"),
        F.to_date("delivery_date").alias("delivery_date"), "order_quantity", "order_cost", "status"),
        path)
    new_path = f"{path}_new"
    write_table(orders, new_path)
    append_table(spark.read.parquet(new_path), path)
    return spark.read.parquet(new_path)


PURCHASE_ORDER_CANDIDATES_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM opening_stock GROUP BY 1),
po AS (SELECT product_id, sum(order_quantity) AS q FROM purchase_orders
       WHERE lower(trim(status)) = 'pending' GROUP BY 1)
SELECT p.product_id, p.supplier_id, DATE '2017-01-01' AS order_date,
       CAST(DATE '2017-01-01' + su.lead_time AS DATE) AS delivery_date,
       p.reorder_quantity AS order_quantity,
       CAST(round(p.cost_price * p.reorder_quantity, 2) AS DECIMAL(12,2)) AS order_cost,
       'pending' AS status
FROM products p JOIN s ON s.product_id = p.product_id
JOIN suppliers su ON su.supplier_id = p.supplier_id
LEFT JOIN po ON po.product_id = p.product_id
WHERE p.reorder_level > 0 AND p.reorder_level > s.q + coalesce(po.q, 0)
"""


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the new purchase orders, continuing the purchase id sequence without gaps."""
    return _new_orders(Tables(spark, data_dir)).select("product_id", "purchase_id")


SURROGATE_KEY_ASSIGNMENT_SQL = f"""
WITH c AS ({PURCHASE_ORDER_CANDIDATES_SQL})
SELECT product_id, CAST((SELECT max(purchase_id) FROM purchase_orders)
                        + row_number() OVER (ORDER BY product_id) AS BIGINT) AS purchase_id
FROM c
"""


def goods_receipt_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      day: dt.date = RECEIPT_DAY) -> DataFrame:
    """Receive the orders due on ``day`` (2017-01-15) into stock and mark them completed.

    Stock and purchase orders are versioned tables under ``out_dir``; a new
    folder starts from the opening stock and the exported purchase orders.
    Each run writes the next version of both, so the version being read is
    never overwritten, and a second run for the same day receives nothing
    twice because its orders are already completed. Returns the new stock.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "goods_receipt")
    stock_dir, po_dir = f"{root}/stock", f"{root}/purchase_orders"
    if latest_version(spark, stock_dir) is None:
        write_next_version(spark, rp.stock_from_opening(t.opening_stock, t.products).withColumn(
            "received_qty", F.lit(0).cast("bigint")), stock_dir)
    if latest_version(spark, po_dir) is None:
        write_next_version(spark, t.purchase_orders, po_dir)
    stock = read_latest_version(spark, stock_dir).select("product_id", "quantity", "cost_value")
    orders = read_latest_version(spark, po_dir)
    new_stock, completed = rp.receive_goods(stock, orders, t.products, day)
    write_next_version(spark, completed, po_dir)
    version = write_next_version(spark, new_stock, stock_dir)
    return read_version(spark, stock_dir, version).select("product_id", "quantity", "cost_value",
                                                          "received_qty")


GOODS_RECEIPT_RUN_SQL = """
WITH s AS (
  SELECT o.product_id, sum(o.quantity) AS q,
         sum(round(coalesce(o.cost_price_amount, o.quantity * p.cost_price), 2)) AS v
  FROM opening_stock o LEFT JOIN products p ON p.product_id = o.product_id GROUP BY 1),
r AS (
  SELECT po.product_id, sum(po.order_quantity) AS q,
         sum(coalesce(po.order_cost, round(po.order_quantity * p.cost_price, 2))) AS v
  FROM purchase_orders po LEFT JOIN products p ON p.product_id = po.product_id
  WHERE lower(trim(po.status)) = 'pending' AND CAST(po.delivery_date AS DATE) = DATE '2017-01-15'
  GROUP BY 1)
SELECT s.product_id, CAST(s.q + coalesce(r.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(s.v, 0) + coalesce(r.v, 0) AS DECIMAL(18,2)) AS cost_value,
       CAST(coalesce(r.q, 0) AS BIGINT) AS received_qty
FROM s LEFT JOIN r ON r.product_id = s.product_id
"""


def _cleaned(t: Tables) -> DataFrame:
    return reports.stock_count_cleanup(t.stock_counts)


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero closing counts per product in the recalibration window."""
    return rp.stockout_days(_cleaned(Tables(spark, data_dir)), *WINDOW)


_KEPT = """
kept AS (
  SELECT * FROM (
    SELECT product_id, CAST(inventory_date AS DATE) AS d, quantity,
           row_number() OVER (PARTITION BY product_id, CAST(inventory_date AS DATE)
                              ORDER BY inventory_date DESC, daily_inventory_id DESC) AS rn
    FROM stock_counts) WHERE rn = 1),
outs AS (SELECT product_id, count(*) AS n FROM kept
         WHERE d BETWEEN DATE '2016-06-01' AND DATE '2017-05-31' AND quantity = 0 GROUP BY 1)
"""

STOCKOUT_DAYS_SQL = f"WITH {_KEPT} SELECT product_id, CAST(n AS BIGINT) AS stockout_days FROM outs"


def demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out-adjusted daily sales per product over the recalibration window."""
    t = Tables(spark, data_dir)
    return rp.demand_rate(t.shipped_lines, _cleaned(t), *WINDOW)


_RATE = f"""
{_KEPT},
sold AS (SELECT product_id, sum(quantity) AS q, count(DISTINCT order_date) AS days
         FROM shipped_lines WHERE order_date BETWEEN DATE '2016-06-01' AND DATE '2017-05-31' GROUP BY 1),
rate AS (SELECT s.product_id, s.q AS sold_qty, s.days AS sales_days, 365 - coalesce(o.n, 0) AS qty_days_os
         FROM sold s LEFT JOIN outs o ON o.product_id = s.product_id)
"""


def _div_round_int(num: str, den: str, places: int) -> str:
    k = 10 ** places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    q = (f"(sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {k} + abs({den})) "
         f"// (2 * abs({den}))))")
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END)"


DEMAND_RATE_SQL = f"""
WITH {_RATE}
SELECT product_id, CAST(sold_qty AS BIGINT) AS sold_qty, CAST(sales_days AS BIGINT) AS sales_days,
       CAST(qty_days_os AS BIGINT) AS qty_days_os,
       CAST({_div_round_int('sold_qty', 'qty_days_os', 2)} AS DECIMAL(20,2)) AS sold_per_day
FROM rate
"""


def _policy(t: Tables) -> DataFrame:
    rates = rp.demand_rate(t.shipped_lines, _cleaned(t), *WINDOW)
    return rp.calc_reorder_policy(rates, t.products, t.suppliers)


def reorder_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reorder level and lot per product sold in the recalibration window."""
    return _policy(Tables(spark, data_dir))


_POLICY = f"""
{_RATE},
pol AS (
  SELECT r.*, su.lead_time, su.delay_time,
    CASE WHEN su.supplier_id IS NULL THEN NULL
         ELSE {_div_round_int('(su.lead_time + su.delay_time) * r.sold_qty', 'r.qty_days_os', 0)} END AS new_level,
    CASE WHEN su.supplier_id IS NULL THEN NULL
         ELSE {_div_round_int('su.lead_time * r.sold_qty', 'r.qty_days_os', 0)} END AS new_lot
  FROM rate r LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN suppliers su ON su.supplier_id = p.supplier_id)
"""

REORDER_POLICY_SQL = f"""
WITH {_POLICY}
SELECT product_id, CAST({_div_round_int('sold_qty', 'qty_days_os', 2)} AS DECIMAL(20,2)) AS sold_per_day,
       lead_time, delay_time, CAST(new_level AS INTEGER) AS new_level, CAST(new_lot AS INTEGER) AS new_lot
FROM pol
"""


def reorder_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in reorder level and lot valued at unit cost."""
    t = Tables(spark, data_dir)
    return rp.reorder_policy_impact(t.products, _policy(t))


REORDER_POLICY_IMPACT_SQL = f"""
WITH {_POLICY}
SELECT p.product_id, p.reorder_level AS old_level, CAST(new_level AS INTEGER) AS new_level,
       p.reorder_quantity AS old_lot, CAST(new_lot AS INTEGER) AS new_lot,
       CAST((new_level - p.reorder_level) * p.cost_price AS DECIMAL(22,4)) AS diff_level,
       CAST((new_lot - p.reorder_quantity) * p.cost_price AS DECIMAL(22,4)) AS diff_qty
FROM pol JOIN products p ON p.product_id = pol.product_id
WHERE new_level IS NOT NULL AND new_lot IS NOT NULL
"""


def reorder_recalibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recalibrate every product's reorder level and lot and publish a new product table version.

    The product table under ``out_dir`` is versioned: a new folder starts with
    the exported products as version 0, and each run writes the recalibrated
    table as the next version beside the one it read.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "products_dim")
    if latest_version(spark, root) is None:
        write_next_version(spark, t.products, root)
    current = read_latest_version(spark, root).select(*t.products.columns)
    updated = rp.apply_reorder_policy(current, _policy(t))
    version = write_next_version(spark, updated, root)
    return read_version(spark, root, version).select(
        "product_id", "reorder_level", "reorder_quantity", "old_reorder_level", "old_reorder_quantity"
    )


REORDER_RECALIBRATION_SQL = f"""
WITH {_POLICY}
SELECT p.product_id, CAST(coalesce(pol.new_level, p.reorder_level) AS INTEGER) AS reorder_level,
       CAST(coalesce(pol.new_lot, p.reorder_quantity) AS INTEGER) AS reorder_quantity,
       p.reorder_level AS old_reorder_level, p.reorder_quantity AS old_reorder_quantity
FROM products p LEFT JOIN pol ON pol.product_id = p.product_id
  AND pol.new_level IS NOT NULL AND pol.new_lot IS NOT NULL
"""

PURCHASE_ORDER_RUN_SQL = f"""
WITH c AS ({PURCHASE_ORDER_CANDIDATES_SQL})
SELECT CAST((SELECT max(purchase_id) FROM purchase_orders) + row_number() OVER (ORDER BY product_id)
            AS BIGINT) AS purchase_id,
       product_id, supplier_id, order_date, delivery_date, order_quantity, order_cost, status
FROM c
"""


def service_level_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder level that would have covered demand in 95 % of 2017's delivery periods, beside today's level."""
    t = Tables(spark, data_dir)
    return rp.service_levels(demand.demanded(t.order_lines, t.products), t.products, t.suppliers,
                             dt.date(2017, 1, 1), dt.date(2017, 12, 31))


SERVICE_LEVEL_REORDER_POINTS_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines WHERE quantity > 0),
d AS (SELECT product_id, CAST(order_ts AS DATE) AS day, sum(quantity) AS units FROM l GROUP BY 1, 2),
c AS (SELECT p.product_id, p.reorder_level, s.lead_time + s.delay_time AS cover_days
      FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id),
g AS (SELECT product_id, cover_days, CAST(range AS DATE) AS first_day
      FROM c, range(DATE '2017-01-01', DATE '2018-01-02', INTERVAL 1 DAY)
      WHERE CAST(range AS DATE) + cover_days <= DATE '2018-01-01'),
periods AS (SELECT g.product_id, first_day, coalesce(sum(units), 0) AS units
      FROM g LEFT JOIN d ON d.product_id = g.product_id AND day >= first_day AND day < first_day + cover_days
      GROUP BY 1, 2),
ranked AS (SELECT product_id, units, row_number() OVER (PARTITION BY product_id ORDER BY units) AS place,
                  count(*) OVER (PARTITION BY product_id) AS n FROM periods)
SELECT c.product_id, CAST(c.cover_days AS INTEGER) AS cover_days, CAST(r.units AS BIGINT) AS service_level, c.reorder_level
FROM c LEFT JOIN ranked r ON r.product_id = c.product_id AND r.place = (95 * r.n + 99) // 100
"""

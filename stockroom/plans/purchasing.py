"""Purchasing report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import reports, timelines
from stockroom.plans.common import Tables, sql_round_div as rd
from stockroom.plans.inventory import CLEAN_COUNTS_CTE

FAST_MOVER = 1


def incoming_goods_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost still due per delivery date with its share of the month's due total."""
    return reports.incoming_goods_forecast(Tables(spark, data_dir).purchase_orders)


INCOMING_GOODS_FORECAST_SQL = f"""
WITH d AS (
  SELECT CAST(delivery_date AS DATE) AS delivery_date, sum(order_cost) AS c
  FROM purchase_orders WHERE lower(trim(status)) = 'pending' AND order_cost IS NOT NULL GROUP BY 1),
m AS (SELECT *, sum(c) OVER (PARTITION BY year(delivery_date), month(delivery_date)) AS t FROM d)
SELECT delivery_date, CAST(c AS DECIMAL(18,2)) AS cost_due, CAST(t AS DECIMAL(18,2)) AS month_total,
       CAST({rd('100 * c', 't', 2)} AS DECIMAL(9,2)) AS share_percent
FROM m
"""


def open_purchases_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of purchase orders not completed, per supplier."""
    return reports.open_purchases_by_supplier(Tables(spark, data_dir).purchase_orders)


OPEN_PURCHASES_BY_SUPPLIER_SQL = """
SELECT supplier_id, CAST(round(sum(order_cost), 0) AS DECIMAL(18,0)) AS open_cost,
       CAST(count(*) AS BIGINT) AS open_orders
FROM purchase_orders WHERE status IS NOT NULL AND lower(trim(status)) <> 'completed'
GROUP BY 1
"""


def purchase_unit_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased quantity, cost and weighted unit cost per product and order month."""
    return reports.purchase_unit_cost_trend(Tables(spark, data_dir).purchase_orders)


PURCHASE_UNIT_COST_TREND_SQL = f"""
SELECT product_id, year(order_date) AS year, month(order_date) AS month,
       CAST(sum(order_quantity) AS BIGINT) AS qty, CAST(sum(order_cost) AS DECIMAL(18,2)) AS cost,
       CAST({rd('sum(order_cost)', 'sum(order_quantity)', 2)} AS DECIMAL(18,2)) AS unit_cost
FROM purchase_orders WHERE order_cost IS NOT NULL GROUP BY 1, 2, 3
"""


def product_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest fifty purchase orders of the fast-moving product 1."""
    return reports.product_purchase_history(Tables(spark, data_dir).purchase_orders, FAST_MOVER, 50)


PRODUCT_PURCHASE_HISTORY_SQL = """
SELECT * FROM purchase_orders WHERE product_id = 1 ORDER BY order_date, purchase_id LIMIT 50
"""


def last_purchase_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost booked for every shipped line beside the unit cost of the latest purchase before it."""
    t = Tables(spark, data_dir)
    return timelines.last_purchase_cost(t.shipped_lines, t.purchase_orders)


LAST_PURCHASE_COST_SQL = f"""
WITH bought AS (
  SELECT product_id, CAST(order_date AS DATE) AS day, purchase_id,
         CAST({rd('order_cost', 'order_quantity', 4)} AS DECIMAL(18,4)) AS unit_cost
  FROM purchase_orders WHERE order_cost IS NOT NULL AND order_quantity > 0
  QUALIFY row_number() OVER (PARTITION BY product_id, CAST(order_date AS DATE)
                             ORDER BY order_date DESC, purchase_id DESC) = 1)
SELECT s.sales_id, s.product_id, s.order_date, s.cost_price, b.purchase_id,
       b.unit_cost AS purchase_unit_cost, CAST(s.cost_price - b.unit_cost AS DECIMAL(18,4)) AS cost_gap
FROM shipped_lines s ASOF LEFT JOIN bought b ON s.product_id = b.product_id AND s.order_date > b.day
"""


def stockouts_and_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock-out of the counted history with the purchase orders that were on their way.

    Tells goods that came late from goods that nobody had ordered.
    """
    t = Tables(spark, data_dir)
    periods = timelines.stockouts(reports.stock_count_cleanup(t.stock_counts))
    return timelines.open_orders_during(periods, t.purchase_orders)


STOCKOUTS_AND_OPEN_ORDERS_SQL = f"""
WITH {CLEAN_COUNTS_CTE},
series AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY inventory_date)
          - row_number() OVER (PARTITION BY product_id, coalesce(quantity, 1) = 0 ORDER BY inventory_date) AS series
  FROM kept),
outs AS (SELECT product_id, min(inventory_date) AS first_date, max(inventory_date) AS last_date
         FROM series WHERE quantity = 0 GROUP BY product_id, series),
p AS (SELECT product_id, purchase_id, CAST(order_date AS DATE) AS ordered, CAST(delivery_date AS DATE) AS due
      FROM purchase_orders WHERE coalesce(lower(trim(status)), '') <> 'cancelled')
SELECT o.product_id, o.first_date, o.last_date, p.purchase_id,
       CAST(CASE WHEN p.purchase_id IS NULL THEN 0
            ELSE date_diff('day', greatest(first_date, ordered), least(last_date, due)) + 1 END AS INTEGER) AS days_on_order
FROM outs o LEFT JOIN p ON p.product_id = o.product_id AND ordered <= last_date AND due >= first_date AND ordered <= due
"""

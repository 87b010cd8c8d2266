"""Dashboard estimate jobs over the 2017 order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import ntz_lit
from stockroom.operators import demand, sketches
from stockroom.plans.common import Tables
from stockroom.sources.tables import new_run_folder, overwrite_partitions

YEAR_START = dt.date(2017, 1, 1)
YEAR_END = dt.date(2017, 12, 31)


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return sketches.approx_distinct_customers_monthly(Tables(spark, data_dir).order_lines)


APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL = """
SELECT year(order_ts) AS year, month(order_ts) AS month,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_customers
FROM order_lines GROUP BY 1, 2
"""


def approx_daily_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of daily units per product over the 365 days of 2017."""
    t = Tables(spark, data_dir)
    return sketches.daily_demand_quantiles(demand.demanded(t.order_lines, t.products),
                                           YEAR_START, YEAR_END)


APPROX_DAILY_DEMAND_QUANTILES_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
v AS (SELECT * FROM l WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)),
d AS (SELECT product_id, CAST(order_ts AS DATE) AS day, sum(quantity) AS units FROM v GROUP BY 1, 2),
grid AS (SELECT p.product_id, g.day FROM (SELECT DISTINCT product_id FROM v) p,
         (SELECT CAST(range AS DATE) AS day FROM range(DATE '2017-01-01', DATE '2018-01-01', INTERVAL 1 DAY)) g),
full_days AS (SELECT grid.product_id, coalesce(d.units, 0) AS units,
              row_number() OVER (PARTITION BY grid.product_id ORDER BY coalesce(d.units, 0)) AS rk
              FROM grid LEFT JOIN d ON d.product_id = grid.product_id AND d.day = grid.day)
SELECT product_id,
       CAST(max(units) FILTER (WHERE rk = 183) AS DOUBLE) AS p50,
       CAST(max(units) FILTER (WHERE rk = 347) AS DOUBLE) AS p95
FROM full_days GROUP BY 1
"""


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty products by units ordered in 2017."""
    t = Tables(spark, data_dir)
    return sketches.top_products(demand.demanded(t.order_lines, t.products), 20)


def customer_reach_by_level(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated distinct customers per month for every product, category, group and the whole assortment.

    Sketches of each day's customers are kept under ``out_dir``. With ``first`` and ``last``, only lines ordered
    on those days are read and only their sketches replaced; the estimates cover all days kept so far.
    """
    t = Tables(spark, data_dir)
    path = out_dir or new_run_folder(spark, "customer_sketches")
    lines = t.order_lines
    if first:
        lines = lines.where(F.col("order_ts") >= ntz_lit(f"{first} 00:00:00"))
    if last:
        lines = lines.where(F.col("order_ts") < ntz_lit(f"{last + dt.timedelta(days=1)} 00:00:00"))
    overwrite_partitions(sketches.customer_sketches(demand.demanded(lines, t.products, "customer_id")), path, ["order_date"])
    return sketches.customer_reach(spark.read.parquet(path), t.products, t.product_categories)


# Exact counts, which the estimates approach.
CUSTOMER_REACH_BY_LEVEL_SQL = """
WITH v AS (
  SELECT year(order_ts) AS year, month(order_ts) AS month, customer_id, p.product_id, p.category_id, c.group_id
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  LEFT JOIN product_categories c ON c.category_id = p.category_id
  WHERE quantity > 0 AND customer_id IS NOT NULL)
SELECT year, month, 'product' AS level, product_id AS item_id, count(DISTINCT customer_id) AS customers FROM v GROUP BY ALL
UNION ALL SELECT year, month, 'category', category_id, count(DISTINCT customer_id) FROM v
  WHERE category_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT year, month, 'group', group_id, count(DISTINCT customer_id) FROM v WHERE group_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT year, month, 'all', NULL, count(DISTINCT customer_id) FROM v GROUP BY ALL
"""

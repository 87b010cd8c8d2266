"""Inventory report jobs over legacy stock counts and opening stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import reports
from stockroom.plans.common import Tables, sql_round_div as rd
from stockroom.sources.tables import new_run_folder, overwrite_partitions

FAST_MOVER = 1
LAST_LEGACY_DAY = dt.date(2016, 12, 31)

# The latest count of every product and day, the kept row of the clean counts.
CLEAN_COUNTS_CTE = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, CAST(inventory_date AS DATE) AS inventory_date, daily_inventory_id,
           quantity, cost_price_amount,
           count(*) OVER (PARTITION BY product_id, CAST(inventory_date AS DATE)) AS recounts,
           row_number() OVER (PARTITION BY product_id, CAST(inventory_date AS DATE)
                              ORDER BY inventory_date DESC, daily_inventory_id DESC) AS rn
    FROM stock_counts) WHERE rn = 1)
"""


def stock_count_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean closing count per product and day, written partitioned by date.

    The clean table is written under ``out_dir`` (a fresh folder under the
    session's warehouse directory by default) and returned as read back.
    """
    cleaned = reports.clean_counts_table(
        reports.stock_count_cleanup(Tables(spark, data_dir).stock_counts)
    )
    path = out_dir or new_run_folder(spark, "clean_stock_counts")
    overwrite_partitions(cleaned, path, ["inventory_date"])
    back = spark.read.parquet(path)
    return back.select(
        "product_id", F.col("inventory_date").cast("date").alias("inventory_date"),
        "daily_inventory_id", "quantity", "cost_price", F.col("recounts").cast("bigint"),
    )


STOCK_COUNT_CLEANUP_SQL = f"""
WITH {CLEAN_COUNTS_CTE}
SELECT product_id, inventory_date, daily_inventory_id, quantity,
       CAST(round(cost_price_amount, 2) AS DECIMAL(12,2)) AS cost_price,
       CAST(recounts AS BIGINT) AS recounts
FROM kept
"""


def _cleaned(t: Tables) -> DataFrame:
    return reports.stock_count_cleanup(t.stock_counts)


def stock_value_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total closing stock value of the latest sixty counted dates."""
    return reports.stock_value_by_day(_cleaned(Tables(spark, data_dir)), 60)


STOCK_VALUE_BY_DAY_SQL = f"""
WITH {CLEAN_COUNTS_CTE}
SELECT inventory_date, CAST(round(sum(cost_price_amount), 2) AS DECIMAL(18,2)) AS total_value,
       CAST(count(*) AS BIGINT) AS products
FROM kept GROUP BY 1 ORDER BY 1 DESC LIMIT 60
"""

_MONTHLY_SALES_CTE = """
ms AS (
  SELECT year(order_date) AS year, month(order_date) AS month,
         CAST(round(sum(cost_price * quantity), 2) AS DECIMAL(18,2)) AS sum_cogs,
         CAST(round(sum((price - coalesce(discount, 0)) * quantity - cost_price * quantity), 2)
              AS DECIMAL(18,2)) AS sum_profit
  FROM shipped_lines GROUP BY 1, 2)
"""


def monthly_stock_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product-day stock value per month beside cost of sales and profit."""
    t = Tables(spark, data_dir)
    return reports.monthly_stock_vs_sales(_cleaned(t), t.shipped_lines)


MONTHLY_STOCK_VS_SALES_SQL = f"""
WITH {CLEAN_COUNTS_CTE}, {_MONTHLY_SALES_CTE},
st AS (SELECT year(inventory_date) AS year, month(inventory_date) AS month,
              sum(cost_price_amount) AS s, count(cost_price_amount) AS n FROM kept GROUP BY 1, 2)
SELECT st.year, st.month, CAST({rd('st.s', 'st.n', 2)} AS DECIMAL(18,2)) AS avg_stock,
       ms.sum_cogs, ms.sum_profit
FROM st LEFT JOIN ms ON ms.year = st.year AND ms.month = st.month
"""


def inventory_roi_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: mean daily stock value, cost of sales, profit, ROI and months of cover."""
    t = Tables(spark, data_dir)
    return reports.inventory_roi_turnover(_cleaned(t), t.shipped_lines)


INVENTORY_ROI_TURNOVER_SQL = f"""
WITH {CLEAN_COUNTS_CTE}, {_MONTHLY_SALES_CTE},
daily AS (SELECT inventory_date, sum(cost_price_amount) AS total FROM kept GROUP BY 1),
m AS (SELECT year(inventory_date) AS year, month(inventory_date) AS month,
             CAST({rd('sum(total)', 'count(total)', 2)} AS DECIMAL(18,2)) AS avg_inv_cost
      FROM daily GROUP BY 1, 2)
SELECT m.year, m.month, m.avg_inv_cost, ms.sum_cogs, ms.sum_profit,
       CAST({rd('100 * ms.sum_profit', 'm.avg_inv_cost', 2)} AS DECIMAL(18,2)) AS roi,
       CAST({rd('m.avg_inv_cost', 'ms.sum_cogs', 1)} AS DECIMAL(18,1)) AS inv_turnover_month
FROM m LEFT JOIN ms ON ms.year = m.year AND ms.month = m.month
"""


def product_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted (date, quantity) pairs of the fast-moving product 1."""
    return reports.product_stock_history(Tables(spark, data_dir).stock_counts, FAST_MOVER)


PRODUCT_STOCK_HISTORY_SQL = """
SELECT DISTINCT CAST(inventory_date AS DATE) AS inventory_date, quantity
FROM stock_counts WHERE product_id = 1
"""


def stock_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stocked product: value, units, price, catalogue cost and moving-average unit cost."""
    t = Tables(spark, data_dir)
    return reports.stock_unit_cost(t.opening_stock, t.products)


STOCK_UNIT_COST_SQL = f"""
WITH a AS (SELECT product_id, sum(quantity) AS q, sum(cost_price_amount) AS v
           FROM opening_stock GROUP BY 1)
SELECT a.product_id, CAST(a.q AS BIGINT) AS quantity,
       CAST(round(a.v, 2) AS DECIMAL(18,2)) AS stock_value, p.price, p.cost_price,
       CAST({rd('a.v', 'a.q', 2)} AS DECIMAL(18,2)) AS avg_unit_cost
FROM a LEFT JOIN products p ON p.product_id = a.product_id
"""


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last legacy closing count (2016-12-31) beside the opening stock of each product."""
    t = Tables(spark, data_dir)
    return reports.reconcile_snapshot(_cleaned(t), t.opening_stock, LAST_LEGACY_DAY)


RECONCILE_SNAPSHOT_SQL = f"""
WITH {CLEAN_COUNTS_CTE},
s AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS stock_qty,
             CAST(sum(cost_price_amount) AS DECIMAL(18,4)) AS stock_cost
      FROM opening_stock GROUP BY 1)
SELECT s.product_id, s.stock_qty, s.stock_cost, k.quantity AS daily_qty,
       k.cost_price_amount AS daily_cost
FROM s LEFT JOIN kept k ON k.product_id = s.product_id AND k.inventory_date = DATE '2016-12-31'
"""


def stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening stock per product group and category."""
    t = Tables(spark, data_dir)
    return reports.stock_by_category(t.opening_stock, t.products, t.product_categories,
                                     t.product_groups)


STOCK_BY_CATEGORY_SQL = """
SELECT g.group_name, c.category_name, CAST(count(*) AS BIGINT) AS sku_qty,
       CAST(sum(o.quantity) AS BIGINT) AS stock_qty,
       CAST(round(sum(o.cost_price_amount), 2) AS DECIMAL(18,2)) AS stock_cost
FROM opening_stock o LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
LEFT JOIN product_groups g ON g.group_id = c.group_id
GROUP BY 1, 2
"""

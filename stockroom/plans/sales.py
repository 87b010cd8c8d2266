"""Sales and customer report jobs over the shipped-line history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import reports
from stockroom.plans.common import Tables, sql_round_div as rd


def revenue_by_country_and_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer country and country of origin, with each origin's share."""
    t = Tables(spark, data_dir)
    return reports.revenue_by_country_and_origin(
        t.shipped_lines, t.customers, t.products, t.suppliers, t.places
    )


REVENUE_BY_COUNTRY_AND_ORIGIN_SQL = f"""
WITH known AS (SELECT DISTINCT country FROM places),
origin AS (
  SELECT p.product_id, s.country AS made_in
  FROM products p LEFT JOIN suppliers s
    ON s.supplier_id = p.supplier_id AND s.country IN (SELECT country FROM known)),
cc AS (SELECT customer_id, country FROM customers WHERE country IN (SELECT country FROM known)),
pairs AS (
  SELECT cc.country AS customer_country, o.made_in,
         sum((l.price - coalesce(l.discount, 0)) * l.quantity) AS rev
  FROM shipped_lines l LEFT JOIN origin o ON o.product_id = l.product_id
  LEFT JOIN cc ON cc.customer_id = l.customer_id
  GROUP BY 1, 2),
tot AS (SELECT *, sum(rev) OVER (PARTITION BY customer_country) AS ctot FROM pairs)
SELECT customer_country, made_in,
       CAST(round(ctot, 2) AS DECIMAL(18,2)) AS revenue_customer_country,
       CAST(round(rev, 2) AS DECIMAL(18,2)) AS revenue_per_origin,
       CAST({rd('100 * rev', 'ctot', 2)} AS DECIMAL(9,2)) AS share_in_group
FROM tot
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, cost of sales and profit per year and month in whole currency units."""
    return reports.monthly_sales(Tables(spark, data_dir).shipped_lines)


MONTHLY_SALES_SQL = """
SELECT year(order_date) AS year, month(order_date) AS month,
  CAST(round(sum((price - coalesce(discount, 0)) * quantity), 0) AS DECIMAL(18,0)) AS sales,
  CAST(round(sum(cost_price * quantity), 0) AS DECIMAL(18,0)) AS cogs,
  CAST(round(sum((price - coalesce(discount, 0)) * quantity - cost_price * quantity), 0) AS DECIMAL(18,0)) AS profit
FROM shipped_lines GROUP BY 1, 2
"""


def product_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: units, cost of sales, unit cost, profit and return on sales."""
    return reports.product_monthly_margin(Tables(spark, data_dir).shipped_lines)


PRODUCT_MONTHLY_MARGIN_SQL = f"""
WITH a AS (
  SELECT product_id, year(order_date) AS year, month(order_date) AS month,
         sum(quantity) AS q, sum(cost_price * quantity) AS c,
         sum((price - coalesce(discount, 0)) * quantity - cost_price * quantity) AS p
  FROM shipped_lines GROUP BY 1, 2, 3)
SELECT product_id, year, month, CAST(q AS BIGINT) AS sum_qty,
  CAST(round(c, 2) AS DECIMAL(18,2)) AS sum_cogs,
  CAST({rd('c', 'q', 2)} AS DECIMAL(18,2)) AS cogs_1pcs,
  CAST(round(p, 2) AS DECIMAL(18,2)) AS sum_profit,
  CAST({rd('100 * p', 'c + p', 2)} AS DECIMAL(9,2)) AS ros_percent
FROM a
"""


def avg_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month and per day by the fixed thirty-day rule."""
    return reports.avg_daily_orders(Tables(spark, data_dir).shipped_lines)


AVG_DAILY_ORDERS_SQL = """
SELECT year(order_date) AS year, month(order_date) AS month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT order_id) // 30 AS BIGINT) AS orders_per_day
FROM shipped_lines GROUP BY 1, 2
"""


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer id of the shipped-line history."""
    return reports.orders_per_customer(Tables(spark, data_dir).shipped_lines)


ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM shipped_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per known country."""
    t = Tables(spark, data_dir)
    return reports.customers_per_country(t.customers, t.places)


CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country AS customer_country, CAST(count(*) AS BIGINT) AS qty_in_country
FROM customers WHERE country IN (SELECT country FROM places) GROUP BY 1
"""


def customers_per_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per resolved place with the place's country and city."""
    t = Tables(spark, data_dir)
    return reports.customers_per_geo(t.customers, t.places)


CUSTOMERS_PER_GEO_SQL = """
WITH g AS (SELECT country, min(geo_id) AS geo_id FROM places GROUP BY 1),
c AS (SELECT g.geo_id, count(*) AS qty FROM customers cu JOIN g ON g.country = cu.country GROUP BY 1)
SELECT c.geo_id, p.country, p.city, CAST(c.qty AS BIGINT) AS qty
FROM c JOIN places p ON p.geo_id = c.geo_id
"""


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category with SKUs, revenue, cogs, margin and opening stock."""
    t = Tables(spark, data_dir)
    return reports.category_scorecard(
        t.product_categories, t.product_groups, t.products, t.shipped_lines, t.opening_stock
    )


CATEGORY_SCORECARD_SQL = f"""
WITH s AS (
  SELECT p.category_id, sum((l.price - coalesce(l.discount, 0)) * l.quantity) AS rev,
         sum(l.cost_price * l.quantity) AS cogs
  FROM shipped_lines l JOIN products p ON p.product_id = l.product_id GROUP BY 1),
st AS (
  SELECT p.category_id, sum(o.quantity) AS q, sum(o.cost_price_amount) AS v
  FROM opening_stock o JOIN products p ON p.product_id = o.product_id GROUP BY 1),
k AS (SELECT category_id, count(*) AS n FROM products GROUP BY 1)
SELECT c.category_id, c.category_name, g.group_name,
  CAST(coalesce(k.n, 0) AS BIGINT) AS skus,
  CAST(round(coalesce(s.rev, 0), 2) AS DECIMAL(18,2)) AS revenue,
  CAST(round(coalesce(s.cogs, 0), 2) AS DECIMAL(18,2)) AS cogs,
  CAST({rd('100 * (coalesce(s.rev, 0) - coalesce(s.cogs, 0))', 'coalesce(s.rev, 0)', 2)} AS DECIMAL(9,2)) AS margin_percent,
  CAST(coalesce(st.q, 0) AS BIGINT) AS stock_qty,
  CAST(round(coalesce(st.v, 0), 2) AS DECIMAL(18,2)) AS stock_value
FROM product_categories c LEFT JOIN product_groups g ON g.group_id = c.group_id
LEFT JOIN k ON k.category_id = c.category_id
LEFT JOIN s ON s.category_id = c.category_id
LEFT JOIN st ON st.category_id = c.category_id
"""


def assortment_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's rank and A, B or C class by revenue in the shipped-line history."""
    t = Tables(spark, data_dir)
    return reports.assortment_abc(t.products, t.shipped_lines)


ASSORTMENT_ABC_SQL = f"""
WITH r AS (
  SELECT p.product_id, coalesce(sum((l.price - coalesce(l.discount, 0)) * l.quantity), 0) AS rev
  FROM products p LEFT JOIN shipped_lines l ON l.product_id = p.product_id GROUP BY 1),
c AS (
  SELECT *, row_number() OVER w AS place, sum(greatest(rev, 0)) OVER w AS upto, sum(greatest(rev, 0)) OVER () AS total
  FROM r WINDOW w AS (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, CAST({rd("rev", "1", 2)} AS DECIMAL(18,2)) AS revenue, place AS revenue_rank,
       CAST({rd("upto * 100", "total", 2)} AS DECIMAL(5,2)) AS cumulative_share,
       CASE WHEN rev <= 0 THEN 'C' WHEN (upto - rev) * 100 < total * 80 THEN 'A'
            WHEN (upto - rev) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""

"""Warehouse load and sales-mart jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import ntz_lit
from stockroom.operators import mart, quality, warehouse
from stockroom.plans.common import Tables
from stockroom.sources.schemas import WORKING_SCHEMAS
from stockroom.sources.tables import append_table, new_run_folder, table_exists, write_table

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2030, 1, 1)
BATCH_CUTOFF = "2016-12-01 00:00:00"


def product_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with their group; categories whose group is missing are kept."""
    t = Tables(spark, data_dir)
    return warehouse.load_product_hierarchy(t.product_categories, t.product_groups)


PRODUCT_HIERARCHY_LOAD_SQL = """
SELECT c.category_id, c.category_name, c.description, c.group_id, g.group_name
FROM product_categories c LEFT JOIN product_groups g ON g.group_id = c.group_id
"""


def supplier_geo_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension: suppliers whose country names a known place."""
    t = Tables(spark, data_dir)
    return warehouse.load_suppliers(t.suppliers, t.places)


_GEO = "g AS (SELECT country, min(geo_id) AS geo_id FROM places GROUP BY 1)"

SUPPLIER_GEO_RESOLUTION_SQL = f"""
WITH {_GEO}
SELECT s.supplier_id, s.supplier_name, s.email, s.lead_time, s.delay_time, s.delivery_cycle, g.geo_id
FROM suppliers s JOIN g ON g.country = s.country
"""


def customer_geo_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: customers whose country names a known place."""
    t = Tables(spark, data_dir)
    return warehouse.load_customers(t.customers, t.places)


CUSTOMER_GEO_RESOLUTION_SQL = f"""
WITH {_GEO}
SELECT c.customer_id, c.customer_name, c.email, g.geo_id FROM customers c JOIN g ON g.country = c.country
"""


def product_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with money narrowed to cents."""
    return warehouse.load_products(Tables(spark, data_dir).products)


PRODUCT_DIM_LOAD_SQL = """
SELECT product_id, product_name, CAST(round(price, 2) AS DECIMAL(12,2)) AS price,
       CAST(round(cost_price, 2) AS DECIMAL(12,2)) AS cost_price, reorder_level, reorder_quantity,
       category_id, supplier_id
FROM products
"""


def opening_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse stock from the opening stock, total value narrowed to cents."""
    return warehouse.load_opening_inventory(Tables(spark, data_dir).opening_stock)


OPENING_INVENTORY_LOAD_SQL = """
SELECT inventory_id, product_id, quantity, CAST(round(cost_price_amount, 2) AS DECIMAL(12,2)) AS cost_price
FROM opening_stock
"""


def mart_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products flattened with category, group, supplier and supplier country."""
    t = Tables(spark, data_dir)
    return mart.mart_dim_products(t.products, t.product_categories, t.product_groups, t.suppliers,
                                  t.places)


MART_DIM_PRODUCTS_SQL = f"""
WITH {_GEO},
sc AS (SELECT s.supplier_id, s.supplier_name, p.country
       FROM suppliers s JOIN g ON g.country = s.country JOIN places p ON p.geo_id = g.geo_id)
SELECT pr.product_id, pr.product_name, CAST(round(pr.price, 2) AS DECIMAL(12,2)) AS price,
       c.category_name, gr.group_name, sc.supplier_name, sc.country
FROM products pr LEFT JOIN product_categories c ON c.category_id = pr.category_id
LEFT JOIN product_groups gr ON gr.group_id = c.group_id
LEFT JOIN sc ON sc.supplier_id = pr.supplier_id
"""


def mart_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved customers with their country."""
    t = Tables(spark, data_dir)
    return mart.mart_dim_customers(t.customers, t.places)


MART_DIM_CUSTOMERS_SQL = f"""
WITH {_GEO}
SELECT c.customer_id, c.customer_name, p.country
FROM customers c JOIN g ON g.country = c.country JOIN places p ON p.geo_id = g.geo_id
"""


def _count_written(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    return quality.row_counts({name: spark.read.parquet(path) for name, path in written.items()})


def warehouse_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load master data and opening stock into eight warehouse tables; return their row counts.

    Rejected rows are written beside the tables for review: categories whose
    group is missing, and suppliers and customers whose country names no place.
    Rerunning replaces the tables.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "warehouse")
    tables = {
        "calendar_dim": warehouse.build_calendar(spark, CALENDAR_START, CALENDAR_END),
        "geo_dim": t.places,
        "group_dim": t.product_groups,
        "category_dim": t.product_categories,
        "suppliers_dim": warehouse.load_suppliers(t.suppliers, t.places),
        "customers_dim": warehouse.load_customers(t.customers, t.places),
        "products_dim": warehouse.load_products(t.products),
        "inventory_fact": warehouse.load_opening_inventory(t.opening_stock),
    }
    rejects = {
        "categories_without_group": warehouse.orphan_categories(t.product_categories, t.product_groups),
        "suppliers_unknown_country": warehouse.unresolved_geo(t.suppliers, t.places),
        "customers_unknown_country": warehouse.unresolved_geo(t.customers, t.places),
    }
    written = {}
    for name, df in tables.items():
        written[name] = f"{root}/{name}"
        write_table(df, written[name])
    for name, df in rejects.items():
        write_table(df, f"{root}/rejects/{name}")
    return _count_written(spark, written)


def sales_mart_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the sales mart and validate its keys; returns the sales fact as written.

    Writes dim_calendar, dim_products, dim_customers and fact_sales
    (partitioned by year and month of the order date). Key violations of the
    fact are written to ``key_violations``; no row is dropped.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "sales_mart")
    dims = {
        "dim_calendar": warehouse.build_calendar(spark, CALENDAR_START, CALENDAR_END),
        "dim_products": mart.mart_dim_products(t.products, t.product_categories, t.product_groups,
                                               t.suppliers, t.places),
        "dim_customers": mart.mart_dim_customers(t.customers, t.places),
    }
    for name, df in dims.items():
        write_table(df, f"{root}/{name}")
    fact = mart.mart_fact_sales(t.shipped_lines).withColumn("year", F.year("order_date")).withColumn(
        "month", F.month("order_date")
    )
    write_table(fact, f"{root}/fact_sales", ["year", "month"])
    written = spark.read.parquet(f"{root}/fact_sales")
    dim_p = spark.read.parquet(f"{root}/dim_products")
    dim_c = spark.read.parquet(f"{root}/dim_customers")
    violations = reduce(DataFrame.unionByName, [
        quality.check_primary_key(written, "sales_id", "fact_sales").select(
            "table_name", F.lit("sales_id").alias("column_name"), "key_value", "rows"),
        quality.check_foreign_key(written, "product_id", dim_p, "product_id", "fact_sales").select(
            F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
            "key_value", "rows"),
        quality.check_foreign_key(written, "customer_id", dim_c, "customer_id", "fact_sales").select(
            F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
            "key_value", "rows"),
    ])
    write_table(violations, f"{root}/key_violations")
    return written.select(
        "sales_id", "order_id", "order_date", "product_id", "quantity", "sales", "cogs", "profit",
        "customer_id",
    )


SALES_MART_PUBLISH_SQL = """
SELECT sales_id, order_id, order_date, product_id, quantity,
       CAST(round((price - coalesce(discount, 0)) * quantity, 2) AS DECIMAL(12,2)) AS sales,
       CAST(round(cost_price * quantity, 2) AS DECIMAL(12,2)) AS cogs,
       CAST(round((price - coalesce(discount, 0)) * quantity, 2) - round(cost_price * quantity, 2)
            AS DECIMAL(12,2)) AS profit,
       customer_id
FROM shipped_lines
"""


def product_batch_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the products created since 2016-12-01 to the product dimension, as a checked batch.

    A new dimension starts with the products created earlier; one that ``out_dir`` already holds is kept. The
    job fails, writing nothing, when the batch repeats a product id of the dimension or of its own. Returns
    the dimension as written, with the load each row came from.
    """
    t = Tables(spark, data_dir)
    path = out_dir or new_run_folder(spark, "product_dim")
    cols = ["product_id", "product_name", "created_at"]
    base = t.products.where(F.col("created_at") < ntz_lit(BATCH_CUTOFF)).select(
        *cols, F.lit("base").alias("loaded_in"))
    batch = t.products.where(F.col("created_at") >= ntz_lit(BATCH_CUTOFF)).select(
        *cols, F.lit("batch").alias("loaded_in"))
    stored = table_exists(spark, path)
    warehouse.checked_append(spark.read.parquet(path) if stored else base, batch, "product_id")
    if not stored:
        write_table(base, path)
    append_table(batch, path)
    return spark.read.parquet(path).select(*cols, "loaded_in")


PRODUCT_BATCH_APPEND_SQL = """
SELECT product_id, product_name, created_at,
       CASE WHEN created_at < TIMESTAMP '2016-12-01' THEN 'base' ELSE 'batch' END AS loaded_in
FROM products
"""


def sandbox_reset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reset the working layer: empty activity tables, working stock back to opening stock.

    Returns the working stock as written. Running it twice leaves the same state.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "sandbox")
    for name in ("sales_fact", "orders_fact", "backorders_fact", "daily_inventory_fact", "purchase_fact"):
        write_table(spark.createDataFrame([], WORKING_SCHEMAS[name]), f"{root}/{name}")
    write_table(warehouse.load_opening_inventory(t.opening_stock), f"{root}/inventory_fact")
    return spark.read.schema(WORKING_SCHEMAS["inventory_fact"]).parquet(f"{root}/inventory_fact")


SANDBOX_RESET_SQL = OPENING_INVENTORY_LOAD_SQL


WAREHOUSE_LOAD_SQL = f"""
WITH {_GEO}
SELECT 'calendar_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count
  FROM range(DATE '2016-01-01', DATE '2030-01-02', INTERVAL 1 DAY)
UNION ALL SELECT 'geo_dim', count(*) FROM places
UNION ALL SELECT 'group_dim', count(*) FROM product_groups
UNION ALL SELECT 'category_dim', count(*) FROM product_categories
UNION ALL SELECT 'suppliers_dim', count(*) FROM suppliers s JOIN g ON g.country = s.country
UNION ALL SELECT 'customers_dim', count(*) FROM customers c JOIN g ON g.country = c.country
UNION ALL SELECT 'products_dim', count(*) FROM products
UNION ALL SELECT 'inventory_fact', count(*) FROM opening_stock
"""

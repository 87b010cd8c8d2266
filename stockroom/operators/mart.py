"""The star-schema sales mart: flattened dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.money import money
from stockroom.operators import warehouse


def line_revenue() -> Column:
    """Revenue of a shipped line: (price - discount) x quantity, exact."""
    return (F.col("price") - F.coalesce(F.col("discount"), F.lit(0))) * F.col("quantity")


def line_cogs() -> Column:
    """Cost of sales of a shipped line: unit cost x quantity, exact."""
    return F.col("cost_price") * F.col("quantity")


def supplier_countries(suppliers: DataFrame, places: DataFrame) -> DataFrame:
    """``supplier_id, supplier_name, country`` for suppliers whose place resolves."""
    resolved = warehouse.load_suppliers(suppliers, places)
    return resolved.join(places.select("geo_id", "country"), "geo_id", "left").select(
        "supplier_id", "supplier_name", "country"
    )


def mart_dim_customers(customers: DataFrame, places: DataFrame) -> DataFrame:
    """``customer_id, customer_name, country`` of resolved customers."""
    resolved = warehouse.load_customers(customers, places)
    return resolved.join(places.select("geo_id", "country"), "geo_id", "left").select(
        "customer_id", "customer_name", "country"
    )


def mart_dim_products(products: DataFrame, categories: DataFrame, groups: DataFrame,
                      suppliers: DataFrame, places: DataFrame) -> DataFrame:
    """Products flattened with category, group, supplier and the supplier's country."""
    hierarchy = (
        warehouse.load_product_hierarchy(categories, groups).select(
            "category_id", "category_name", "group_name"
        )
    )
    return (
        products.select("product_id", "product_name", "price", "category_id", "supplier_id")
        .join(hierarchy, "category_id", "left")
        .join(supplier_countries(suppliers, places), "supplier_id", "left")
        .select(
            "product_id", "product_name", money("price", 2, 12).alias("price"),
            "category_name", "group_name", "supplier_name", "country",
        )
    )


def mart_fact_sales(shipped_lines: DataFrame) -> DataFrame:
    """Sales fact: one row per shipped line with rounded sales, cogs and their difference."""
    sales = money(line_revenue(), 2, 12)
    cogs = money(line_cogs(), 2, 12)
    return shipped_lines.select(
        "sales_id", "order_id", "order_date", "product_id", "quantity",
        sales.alias("sales"), cogs.alias("cogs"),
        (sales - cogs).cast("decimal(12,2)").alias("profit"),
        "customer_id",
    )

"""Dashboard estimates over the order-line feed.

Each estimate is one pass of a mergeable aggregate: partial results are
combined map-side, so a hot product or customer never concentrates rows
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import date_lit


def approx_distinct_customers_monthly(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per month, estimated with HyperLogLog++ (relative error ``rsd``)."""
    return order_lines.groupBy(
        F.year("order_ts").alias("year"), F.month("order_ts").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))


def daily_demand_quantiles(valid_lines: DataFrame, start: dt.date, end: dt.date,
                           quantiles=(0.5, 0.95)) -> DataFrame:
    """Quantiles of a product's daily units over every day of ``[start, end]``, idle days as 0.

    Only days with demand are materialised: the idle days are all zeros and
    sort first, so the value at rank ``r`` is 0 when ``r`` is at most the
    number of idle days and otherwise the ``(r - idle)``-th smallest busy day.
    Each product holds at most one value per day, a bounded list.
    """
    n_days = (end - start).days + 1
    daily = (
        valid_lines.where(F.col("order_date").between(date_lit(start), date_lit(end)))
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    per_product = daily.groupBy("product_id").agg(
        F.sort_array(F.collect_list("units")).alias("busy"))
    idle = F.lit(n_days) - F.size("busy")
    cols = []
    for q in quantiles:
        rank = F.ceil(F.lit(q) * F.lit(n_days)).cast("int")
        value = F.when(rank <= idle, F.lit(0)).otherwise(F.element_at("busy", rank - idle))
        cols.append(value.cast("double").alias(f"p{round(q * 100)}"))
    return per_product.select("product_id", *cols)


def top_products(valid_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most units ordered (a top-k report over one aggregate)."""
    return (
        valid_lines.groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("est_units"))
        .orderBy(F.col("est_units").desc(), "product_id")
        .limit(k)
    )


#: Registers of a customer sketch, as a power of two: a relative standard error of 0.8 %.
SKETCH_BITS = 14


def customer_sketches(valid_lines: DataFrame) -> DataFrame:
    """``(order_date, product_id, customers)``: a mergeable sketch of each product's customers on each day."""
    return valid_lines.where(F.col("customer_id").isNotNull()).groupBy("order_date", "product_id").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def customer_reach(sketches: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimated distinct customers per month of every product, category and group, and of all together.

    Daily sketches are merged to one per product and month before they count towards the levels above.
    """
    monthly = sketches.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "product_id"
    ).agg(F.hll_union_agg("customers").alias("customers"))
    placed = monthly.join(products.select("product_id", "category_id"), "product_id", "left").join(
        categories.select("category_id", "group_id"), "category_id", "left")
    level = lambda name, item: F.struct(F.lit(name).alias("level"), item.cast("bigint").alias("item_id"))
    levels = F.array(level("product", F.col("product_id")), level("category", F.col("category_id")),
                     level("group", F.col("group_id")), level("all", F.lit(None)))
    return (
        placed.select("year", "month", "customers", F.inline(levels))
        .where((F.col("level") == "all") | F.col("item_id").isNotNull())
        .groupBy("year", "month", "level", "item_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"))
    )

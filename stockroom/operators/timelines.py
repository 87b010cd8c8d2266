"""Joins of two histories by time: the latest purchase before a sale, orders open during a stock-out.

Neither compares all rows of a product with each other. The as-of join carries the latest purchase
from day to day, so a window holds at most one row per day of a product, however many lines it
sold. The interval join cuts time into ranges and meets only intervals that share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.codes import status_code
from stockroom.functions.money import ratio

#: Days in a range of the interval join; about as long as a purchase order is on its way.
RANGE_DAYS = 32


def _day_number(day: Column | str) -> Column:
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


def last_purchase_cost(shipped_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every shipped line beside the unit cost of its product's latest purchase on an earlier day.

    Purchases without a cost or units are left out. A line without an earlier purchase, a product or
    a date has nulls.
    """
    bought = purchase_orders.where(F.col("order_cost").isNotNull() & (F.col("order_quantity") > 0)).groupBy(
        "product_id", F.to_date("order_date").alias("day")
    ).agg(F.max(F.struct("order_date", "purchase_id", "order_cost", "order_quantity")).alias("bought"))
    sold = shipped_lines.select("product_id", F.col("order_date").alias("day")).where("day is not null").distinct()
    earlier = Window.partitionBy("product_id").orderBy(_day_number("day")).rangeBetween(Window.unboundedPreceding, -1)
    latest = (
        sold.unionByName(bought, allowMissingColumns=True)
        .withColumn("latest", F.last("bought", ignorenulls=True).over(earlier))
        .where(F.col("bought").isNull() & F.col("latest").isNotNull())
        .select("product_id", F.col("day").alias("order_date"), F.col("latest.purchase_id").alias("purchase_id"),
                ratio(F.col("latest.order_cost"), F.col("latest.order_quantity"), 4).alias("purchase_unit_cost"))
    )
    return shipped_lines.select("sales_id", "product_id", "order_date", "cost_price").join(
        latest, ["product_id", "order_date"], "left"
    ).select(
        "sales_id", "product_id", "order_date", "cost_price", "purchase_id", "purchase_unit_cost",
        (F.col("cost_price") - F.col("purchase_unit_cost")).cast("decimal(18,4)").alias("cost_gap"))


def stockouts(cleaned_counts: DataFrame) -> DataFrame:
    """``(product_id, first_date, last_date)`` of every unbroken series of zero counts."""
    by_day = Window.partitionBy("product_id").orderBy("inventory_date")
    empty = F.coalesce(F.col("quantity") == 0, F.lit(False))
    return (
        cleaned_counts.select("product_id", "inventory_date", empty.alias("empty"))
        .withColumn("series", F.count_if(~F.col("empty")).over(by_day))
        .where("empty").groupBy("product_id", "series")
        .agg(F.min("inventory_date").alias("first_date"), F.max("inventory_date").alias("last_date"))
        .drop("series")
    )


def _range(day: Column) -> Column:
    return F.floor(_day_number(day) / RANGE_DAYS)


def open_orders_during(periods: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every ``(product_id, first_date, last_date)`` with each purchase order on its way meanwhile.

    An order is on its way from its order date to its delivery date, unless cancelled. Both sides are
    repeated for each range of days that they touch and meet by product and range; a pair counts only
    in the range in which its overlap begins. A period without an order has one row with a null
    ``purchase_id`` and 0 days.
    """
    orders = purchase_orders.where(F.coalesce(status_code() != "cancelled", F.lit(True))).select(
        "product_id", "purchase_id", F.to_date("order_date").alias("ordered"), F.to_date("delivery_date").alias("due")
    ).where("ordered <= due")
    ranges = lambda first, last: F.explode(F.sequence(_range(F.col(first)), _range(F.col(last)))).alias("range")
    begin, end = F.greatest("first_date", "ordered"), F.least("last_date", "due")
    overlaps = (
        periods.select("*", ranges("first_date", "last_date"))
        .join(orders.select("*", ranges("ordered", "due")), ["product_id", "range"])
        .where((begin <= end) & (_range(begin) == F.col("range")))
        .groupBy("product_id", "first_date", "purchase_id")
        .agg(F.max(F.datediff(end, begin) + 1).alias("days_on_order"))
    )
    return periods.join(overlaps, ["product_id", "first_date"], "left").select(
        "product_id", "first_date", "last_date", "purchase_id",
        F.coalesce("days_on_order", F.lit(0)).cast("int").alias("days_on_order"))

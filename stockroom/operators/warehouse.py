"""Loading legacy master data into the warehouse dimensions.

The fixed lookup tables (places, product groups, categories) are small by
construction and are broadcast after a row-count check; everything that
grows with the business (products, customers, suppliers, stock) is joined
without hints so that Spark's size estimate and adaptive execution choose
the strategy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.dates import date_lit
from stockroom.functions.money import money


def country_places(places: DataFrame) -> DataFrame:
    """One place per country: the smallest ``geo_id`` (a country may list several cities)."""
    return places.groupBy("country").agg(F.min("geo_id").alias("geo_id"))


def resolve_geo(df: DataFrame, places: DataFrame, match_col: str = "country") -> DataFrame:
    """Attach ``geo_id`` by exact country name; rows whose name matches no place drop out.

    ``match_col`` names the column holding the country; legacy rows with city
    and country swapped carry a city there and so do not resolve.
    """
    lookup = country_places(places).withColumnRenamed("country", "_geo_country")
    return df.join(lookup, df[match_col] == lookup["_geo_country"], "inner").drop("_geo_country")


def unresolved_geo(df: DataFrame, places: DataFrame, match_col: str = "country") -> DataFrame:
    """Rows of ``df`` whose country names no place (the ones :func:`resolve_geo` drops)."""
    lookup = places.select(F.col("country").alias("_geo_country")).distinct()
    return df.join(lookup, df[match_col] == lookup["_geo_country"], "left_anti")


def load_suppliers(suppliers: DataFrame, places: DataFrame, match_col: str = "country") -> DataFrame:
    """Supplier dimension: suppliers with a resolved place."""
    return resolve_geo(suppliers, places, match_col).select(
        "supplier_id", "supplier_name", "email", "lead_time", "delay_time", "delivery_cycle",
        "geo_id",
    )


def load_customers(customers: DataFrame, places: DataFrame, match_col: str = "country") -> DataFrame:
    """Customer dimension: customers with a resolved place; names and emails as stored."""
    return resolve_geo(customers, places, match_col).select(
        "customer_id", "customer_name", "email", "geo_id"
    )


def load_product_hierarchy(categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Categories with their group name; a category whose group is missing keeps a NULL name."""
    g = groups.select("group_id", "group_name")
    return categories.join(g, "group_id", "left").select(
        "category_id", "category_name", "description", "group_id", "group_name"
    )


def orphan_categories(categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Categories that point at a group that does not exist."""
    return categories.join(groups.select("group_id"), "group_id", "left_anti")


def load_products(products: DataFrame) -> DataFrame:
    """Product dimension: every product, money narrowed from four to two places."""
    return products.select(
        "product_id", "product_name",
        money("price", 2, 12).alias("price"),
        money("cost_price", 2, 12).alias("cost_price"),
        "reorder_level", "reorder_quantity", "category_id", "supplier_id",
    )


def load_opening_inventory(opening_stock: DataFrame) -> DataFrame:
    """Warehouse stock: every opening row; total value narrowed to two places."""
    return opening_stock.select(
        "inventory_id", "product_id", "quantity",
        money("cost_price_amount", 2, 12).alias("cost_price"),
    )


def build_calendar(spark, start=dt.date(2016, 1, 1), end=dt.date(2030, 1, 1)) -> DataFrame:
    """One row per day, both ends included.

    ``date_id`` is yyyymmdd, ``week`` the ISO week, ``week_day`` the lower-case
    short day name and ``leap`` whether the year is a leap year. The range is
    generated by ``sequence`` on the executors, not on the driver.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("interval 1 day"))).alias("date")
    )
    y = F.year("date")
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
        y.alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        "date",
        F.lower(F.date_format("date", "E")).alias("week_day"),
        (((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)).alias("leap"),
    )


#: Values of a numeric ordering key that are numbered together.
KEY_RANGE = 10_000


def assign_surrogate_keys(df: DataFrame, order_by: list[str], start: int, key: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, without gaps.

    Rows are bucketed by their first ordering key: by value, or in ranges of
    ``KEY_RANGE`` if it is a number. Each bucket numbers its own rows with
    ``row_number`` and adds the row count of all earlier buckets, so no window
    ever holds the whole table. Buckets follow from the data alone; the counts
    and the numbering agree however Spark plans them.
    """
    first = F.col(order_by[0])
    numeric = isinstance(df.schema[order_by[0]].dataType, T.NumericType)
    ranged = df.withColumn("_bucket", F.floor(first / KEY_RANGE) if numeric else first)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        F.col("_bucket").alias("_of"),
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    w = Window.partitionBy("_bucket").orderBy(*order_by)
    return (
        ranged.withColumn("_rn", F.row_number().over(w))
        .join(offsets, F.col("_bucket").eqNullSafe(F.col("_of")))
        .withColumn(key, (F.lit(start) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_of", "_rn", "_offset")
    )


class DuplicateKeyError(ValueError):
    """Raised when an appended batch repeats a key that already exists."""


def checked_append(base: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``base`` plus ``batch``; fails before anything is written if a key repeats.

    The check is one semi join; only its count reaches the driver.
    """
    clashes = batch.select(key).join(base.select(key), key, "left_semi")
    repeated_in_batch = batch.groupBy(key).count().where("count > 1")
    bad = clashes.limit(1).count() + repeated_in_batch.limit(1).count()
    if bad:
        raise DuplicateKeyError(f"batch repeats existing values of {key}")
    return base.unionByName(batch, allowMissingColumns=True)

"""Replenishment: inventory position, purchase orders, goods receipt and reorder policy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.codes import is_pending
from stockroom.functions.dates import as_date, date_lit
from stockroom.functions.money import money
from stockroom.operators import warehouse


def active_assortment(products: DataFrame) -> DataFrame:
    """Products on sale (positive reorder lot) with price and unit cost in cents."""
    return products.where(F.col("reorder_quantity") > 0).select(
        "product_id", "product_name", money("price", 2, 12).alias("price"),
        money("cost_price", 2, 12).alias("cost_price"),
    )


def opening_quantities(opening_stock: DataFrame) -> DataFrame:
    """Units on hand per product at the opening of the ledger."""
    return opening_stock.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("qty"))


def pending_quantities(purchase_orders: DataFrame) -> DataFrame:
    """Open (pending) purchase quantity per product, overdue orders included."""
    return (
        purchase_orders.where(is_pending())
        .groupBy("product_id")
        .agg(F.sum("order_quantity").cast("bigint").alias("pending_qty"))
    )


def reorder_settings(products: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Every product's reorder level, lot and supplier beside its opening units."""
    return products.join(opening_quantities(opening_stock), "product_id", "left").select(
        "product_id", "product_name", "reorder_level", "reorder_quantity", "supplier_id",
        F.col("qty").alias("stock_qty"),
    )


def inventory_position(products: DataFrame, opening_stock: DataFrame, purchase_orders: DataFrame,
                       suppliers: DataFrame) -> DataFrame:
    """Stock on hand, open purchase quantity and supplier lead time of purchased products."""
    return (
        products.where(F.col("reorder_level") > 0)
        .select("product_id", "reorder_level", "reorder_quantity", "supplier_id")
        .join(opening_quantities(opening_stock), "product_id", "left")
        .join(pending_quantities(purchase_orders), "product_id", "left")
        .join(suppliers.select("supplier_id", "lead_time"), "supplier_id", "left")
        .select(
            "product_id", "reorder_level", "reorder_quantity",
            F.col("qty").alias("available_qty"),
            F.coalesce(F.col("pending_qty"), F.lit(0)).cast("bigint").alias("pending_qty"),
            "lead_time",
        )
    )


def generate_purchase_orders(products: DataFrame, opening_stock: DataFrame,
                             purchase_orders: DataFrame, suppliers: DataFrame, day) -> DataFrame:
    """One lot per product whose stock plus open orders lies strictly below its reorder level.

    Candidates have a positive reorder level, a stock row and a known
    supplier. The order is due after the supplier's lead time and valued at
    unit cost. Keys are not assigned here (see :func:`number_purchase_orders`).
    """
    d = as_date(day)
    cand = (
        products.where(F.col("reorder_level") > 0)
        .select("product_id", "supplier_id", "reorder_level", "reorder_quantity", "cost_price")
        .join(opening_quantities(opening_stock), "product_id", "inner")
        .join(suppliers.select("supplier_id", "lead_time"), "supplier_id", "inner")
        .join(pending_quantities(purchase_orders), "product_id", "left")
    )
    short = F.col("reorder_level") > F.col("qty") + F.coalesce(F.col("pending_qty"), F.lit(0))
    return cand.where(short).select(
        "product_id", "supplier_id",
        date_lit(d).alias("order_date"),
        F.date_add(date_lit(d), F.col("lead_time")).alias("delivery_date"),
        F.col("reorder_quantity").alias("order_quantity"),
        money(F.col("cost_price") * F.col("reorder_quantity"), 2, 12).alias("order_cost"),
        F.lit("pending").alias("status"),
    )


def number_purchase_orders(new_orders: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Continue the purchase id sequence: the k-th new order by product id gets max id + k."""
    start = purchase_orders.agg(F.max("purchase_id")).first()[0] or 0
    return warehouse.assign_surrogate_keys(new_orders, ["product_id"], int(start), "purchase_id")


def receive_goods(stock: DataFrame, purchase_orders: DataFrame, products: DataFrame, day,
                  include_overdue: bool = False) -> tuple[DataFrame, DataFrame]:
    """Receive the pending orders due on ``day`` into stock and complete them.

    ``stock`` has one row per product with ``quantity`` and ``cost_value``.
    Several orders of one product due the same day are all received. A NULL
    order cost counts as quantity times unit cost. Returns the new stock and
    the purchase table with the received orders marked 'completed'.
    With ``include_overdue`` orders due before ``day`` are received as well.
    """
    d = date_lit(day)
    due_date = F.to_date("delivery_date")
    due = is_pending() & ((due_date <= d) if include_overdue else (due_date == d))
    unit_cost = products.select("product_id", "cost_price")
    received = (
        purchase_orders.where(due)
        .join(unit_cost, "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("order_quantity").cast("bigint").alias("received_qty"),
            F.sum(F.coalesce(F.col("order_cost"),
                             F.round(F.col("order_quantity") * F.col("cost_price"), 2))).alias("rv"),
        )
    )
    new_stock = stock.join(received, "product_id", "left").select(
        "product_id",
        (F.col("quantity") + F.coalesce(F.col("received_qty"), F.lit(0))).cast("bigint").alias("quantity"),
        (F.col("cost_value") + F.coalesce(F.col("rv"), F.lit(0))).cast("decimal(18,2)").alias("cost_value"),
        F.coalesce(F.col("received_qty"), F.lit(0)).cast("bigint").alias("received_qty"),
    )
    completed = purchase_orders.withColumn(
        "status", F.when(due, F.lit("completed")).otherwise(F.col("status"))
    )
    return new_stock, completed


def stock_from_opening(opening_stock: DataFrame, products: DataFrame) -> DataFrame:
    """Stock per product: units, and value as the sum of each row's amount rounded to cents.

    A NULL amount counts as units times the product's unit cost.
    """
    amount = F.coalesce(F.col("cost_price_amount"), F.col("quantity") * F.col("cost_price"))
    return (
        opening_stock.join(products.select("product_id", "cost_price"), "product_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.coalesce(F.sum(F.round(amount, 2)), F.lit(0)).cast("decimal(18,2)").alias("cost_value"),
        )
    )


# ------------------------------------------------------ reorder policy

RECALIBRATION_START = dt.date(2016, 6, 1)
RECALIBRATION_END = dt.date(2017, 5, 31)


def stockout_days(cleaned_counts: DataFrame, start, end) -> DataFrame:
    """Per product, days in ``[start, end]`` whose closing count was zero."""
    return (
        cleaned_counts.where(
            F.col("inventory_date").between(date_lit(start), date_lit(end)) & (F.col("quantity") == 0)
        )
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("stockout_days"))
    )


def demand_rate(shipped_lines: DataFrame, cleaned_counts: DataFrame, start, end) -> DataFrame:
    """Stock-out-adjusted daily sales per product sold in ``[start, end]``.

    ``qty_days_os`` is the number of calendar days in the window minus the
    product's stock-out days; the rate is NULL when no in-stock day remains.
    """
    days = (as_date(end) - as_date(start)).days + 1
    sold = (
        shipped_lines.where(F.col("order_date").between(date_lit(start), date_lit(end)))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("sold_qty"),
             F.countDistinct("order_date").cast("bigint").alias("sales_days"))
    )
    out = stockout_days(cleaned_counts, start, end)
    in_stock = (F.lit(days) - F.coalesce(F.col("stockout_days"), F.lit(0))).cast("bigint")
    return sold.join(out, "product_id", "left").select(
        "product_id", "sold_qty", "sales_days", in_stock.alias("qty_days_os"),
        F.round(F.try_divide(F.col("sold_qty").cast("decimal(20,0)"), in_stock.cast("decimal(20,0)")), 2)
        .cast("decimal(20,2)").alias("sold_per_day"),
    )


def _scaled_round(num, den):
    """round(num / den) half away from zero for integers, exact (multiply before dividing)."""
    return F.round(F.try_divide(num.cast("decimal(24,0)"), den.cast("decimal(24,0)")), 0).cast("int")


def calc_reorder_policy(rates: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """New reorder level and lot from the demand rate and the supplier's lead and delay times.

    level = (lead + delay) x rate and lot = lead x rate, with the rate kept
    as the exact fraction sold / in-stock days and rounded only at the end.
    """
    sup = suppliers.select("supplier_id", "lead_time", "delay_time")
    j = rates.join(products.select("product_id", "supplier_id"), "product_id", "left").join(
        sup, "supplier_id", "left"
    )
    sold, days = F.col("sold_qty"), F.col("qty_days_os")
    lead, delay = F.col("lead_time"), F.col("delay_time")
    ok = (days != 0) & lead.isNotNull()
    return j.select(
        "product_id", "sold_per_day", "lead_time", "delay_time",
        F.when(ok, _scaled_round((lead + delay) * sold, days)).alias("new_level"),
        F.when(ok, _scaled_round(lead * sold, days)).alias("new_lot"),
    )


def reorder_policy_impact(products: DataFrame, policy: DataFrame) -> DataFrame:
    """Change in level and lot valued at unit cost, for products with a new policy."""
    p = policy.where(F.col("new_level").isNotNull() & F.col("new_lot").isNotNull())
    return p.join(products.select("product_id", "reorder_level", "reorder_quantity", "cost_price"),
                  "product_id").select(
        "product_id",
        F.col("reorder_level").alias("old_level"), "new_level",
        F.col("reorder_quantity").alias("old_lot"), "new_lot",
        ((F.col("new_level") - F.col("reorder_level")) * F.col("cost_price")).cast("decimal(22,4)").alias("diff_level"),
        ((F.col("new_lot") - F.col("reorder_quantity")) * F.col("cost_price")).cast("decimal(22,4)").alias("diff_qty"),
    )


def apply_reorder_policy(products: DataFrame, policy: DataFrame) -> DataFrame:
    """Products with new level and lot where a policy exists; the others keep theirs.

    Adds ``old_reorder_level`` and ``old_reorder_quantity`` for review.
    """
    p = policy.where(F.col("new_level").isNotNull() & F.col("new_lot").isNotNull()).select(
        "product_id", "new_level", "new_lot"
    )
    return products.join(p, "product_id", "left").select(
        *[c for c in products.columns if c not in ("reorder_level", "reorder_quantity")],
        F.coalesce(F.col("new_level"), F.col("reorder_level")).alias("reorder_level"),
        F.coalesce(F.col("new_lot"), F.col("reorder_quantity")).alias("reorder_quantity"),
        F.col("reorder_level").alias("old_reorder_level"),
        F.col("reorder_quantity").alias("old_reorder_quantity"),
    )


# ------------------------------------------------------ service levels

def service_levels(valid_lines: DataFrame, products: DataFrame, suppliers: DataFrame, start, end,
                   percent: int = 95) -> DataFrame:
    """Per product, the units that cover demand in ``percent`` % of past delivery periods, beside its reorder level.

    A delivery period is any stretch of as many days in ``[start, end]`` as the supplier's lead and delay times
    take; idle days count. A product's days become one list of running totals, so every stretch is a difference
    of two entries. Without a known supplier, or with periods longer than the dates given, the level is NULL.
    """
    start, end = as_date(start), as_date(end)
    n_days = (end - start).days + 1
    opening = start - dt.timedelta(days=1)
    idle = products.select("product_id", F.explode(F.sequence(date_lit(opening), date_lit(end))).alias("order_date"),
                           F.lit(0).alias("quantity"))
    daily = (
        valid_lines.where(F.col("order_date").between(date_lit(start), date_lit(end)))
        .select("product_id", "order_date", "quantity").unionByName(idle)
        .groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))
    )
    running = F.sum("units").over(Window.partitionBy("product_id").orderBy("order_date"))
    # demand is never negative, so sorting the running totals puts them in order of their days
    totals = daily.select("product_id", running.alias("total")).groupBy("product_id").agg(
        F.sort_array(F.collect_list("total")).alias("totals"))
    cover = F.col("cover_days")
    stretches = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.lit(n_days) - cover), lambda i: F.get("totals", i + cover) - F.get("totals", i)))
    rank = F.floor((F.lit(percent) * (n_days + 1 - cover) + 99) / 100).cast("int")
    covering = suppliers.select("supplier_id", (F.col("lead_time") + F.col("delay_time")).cast("int").alias("cover_days"))
    return (
        products.select("product_id", "supplier_id", "reorder_level").join(covering, "supplier_id", "left")
        .join(totals, "product_id", "left")
        .select("product_id", "cover_days",
                F.when(cover.between(0, n_days), F.get(stretches, rank - 1)).cast("bigint").alias("service_level"),
                "reorder_level")
    )

"""Sales, customer, inventory and purchasing reports.

Every report aggregates the large fact table first and joins the small
dimensions afterwards, so joins see one row per key instead of one row per
line, and partial (map-side) aggregation shrinks each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.codes import is_pending, status_code
from stockroom.functions.dates import date_lit
from stockroom.functions.money import money, percent, ratio
from stockroom.operators import warehouse
from stockroom.operators.mart import line_cogs, line_revenue


# ---------------------------------------------------------------- sales

def revenue_by_country_and_origin(shipped_lines: DataFrame, customers: DataFrame,
                                  products: DataFrame, suppliers: DataFrame,
                                  places: DataFrame) -> DataFrame:
    """Revenue per customer country and supplier ("made in") country.

    ``share_in_group`` is the origin's percent of its customer country's
    revenue. Countries that match no place, walk-in sales and unknown
    customers or suppliers form NULL groups. Lines are first reduced to one
    row per (customer, origin) so the customer join sees aggregated rows.
    """
    known = places.select("country").distinct()
    origin = (
        products.select("product_id", "supplier_id")
        .join(suppliers.select("supplier_id", "country").join(known, "country", "left_semi"),
              "supplier_id", "left")
        .select("product_id", F.col("country").alias("made_in"))
    )
    per_customer = (
        shipped_lines.select("customer_id", "product_id", line_revenue().alias("revenue"))
        .join(origin, "product_id", "left")
        .groupBy("customer_id", "made_in")
        .agg(F.sum("revenue").alias("revenue"))
    )
    cust_country = customers.select("customer_id", "country").join(known, "country", "left_semi")
    per_pair = (
        per_customer.join(cust_country, "customer_id", "left")
        .groupBy(F.col("country").alias("customer_country"), "made_in")
        .agg(F.sum("revenue").alias("revenue_per_origin"))
    )
    country_total = F.sum("revenue_per_origin").over(Window.partitionBy("customer_country"))
    return per_pair.select(
        "customer_country", "made_in",
        money(country_total, 2).alias("revenue_customer_country"),
        money("revenue_per_origin", 2).alias("revenue_per_origin"),
        percent(F.col("revenue_per_origin"), country_total, 2).alias("share_in_group"),
    )


def _year_month(col: str):
    return [F.year(col).alias("year"), F.month(col).alias("month")]


def monthly_sales(shipped_lines: DataFrame) -> DataFrame:
    """Sales, cost of sales and profit per year and month, summed exactly, then to whole units."""
    agg = shipped_lines.groupBy(*_year_month("order_date")).agg(
        F.sum(line_revenue()).alias("sales"), F.sum(line_cogs()).alias("cogs")
    )
    return agg.select(
        "year", "month", money("sales", 0), money("cogs", 0),
        money(F.col("sales") - F.col("cogs"), 0).alias("profit"),
    )


def product_monthly_margin(shipped_lines: DataFrame, product_ids=None, by_year: bool = True) -> DataFrame:
    """Per product and month: units, cost of sales, unit cost, profit and return on sales.

    ``ros_percent`` is profit over sales (cogs + profit). With ``by_year``
    false the same month of different years is merged.
    """
    lines = shipped_lines
    if product_ids is not None:
        lines = lines.where(F.col("product_id").isin(list(product_ids)))
    keys = _year_month("order_date") if by_year else [F.month("order_date").alias("month")]
    agg = lines.groupBy("product_id", *keys).agg(
        F.sum("quantity").cast("bigint").alias("sum_qty"),
        F.sum(line_cogs()).alias("cogs"),
        F.sum(line_revenue() - line_cogs()).alias("profit"),
    )
    return agg.select(
        "product_id", *[c for c in ("year", "month") if c in agg.columns],
        "sum_qty",
        money("cogs", 2).alias("sum_cogs"),
        ratio(F.col("cogs"), F.col("sum_qty"), 2).alias("cogs_1pcs"),
        money("profit", 2).alias("sum_profit"),
        percent(F.col("profit"), F.col("cogs") + F.col("profit"), 2).alias("ros_percent"),
    )


def avg_daily_orders(shipped_lines: DataFrame) -> DataFrame:
    """Orders per month and orders per day by the fixed thirty-day rule (integer division).

    The thirty-day divisor ignores the month's real length on purpose: it is
    the business's own definition of a trading month.
    """
    agg = shipped_lines.groupBy(*_year_month("order_date")).agg(
        F.countDistinct("order_id").alias("orders")
    )
    return agg.select(
        "year", "month", F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders").cast("bigint") / F.lit(30)).cast("bigint").alias("orders_per_day"),
    )


def orders_per_customer(shipped_lines: DataFrame) -> DataFrame:
    """Distinct orders per known customer id (walk-in sales excluded)."""
    return (
        shipped_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("order_id").cast("bigint").alias("orders"))
    )


def customers_per_country(customers: DataFrame, places: DataFrame) -> DataFrame:
    """Customers per known country; a country with several cities counts each customer once."""
    known = places.select("country").distinct()
    return (
        customers.join(known, "country", "left_semi")
        .groupBy(F.col("country").alias("customer_country"))
        .agg(F.count(F.lit(1)).alias("qty_in_country"))
    )


def customers_per_geo(customers: DataFrame, places: DataFrame) -> DataFrame:
    """Customers per resolved place (the country's smallest geo id), with its country and city."""
    counts = warehouse.resolve_geo(customers, places).groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("qty")
    )
    return counts.join(places, "geo_id", "left").select(
        "geo_id", "country", "city", "qty"
    )


# ----------------------------------------------------------- categories

def category_scorecard(categories: DataFrame, groups: DataFrame, products: DataFrame,
                       shipped_lines: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """One row per category: SKUs, revenue, cogs, margin and opening stock."""
    prod_cat = products.select("product_id", "category_id")
    sales = (
        shipped_lines.groupBy("product_id")
        .agg(F.sum(line_revenue()).alias("revenue"), F.sum(line_cogs()).alias("cogs"))
        .join(prod_cat, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    )
    stock = (
        opening_stock.groupBy("product_id")
        .agg(F.sum("quantity").alias("qty"), F.sum("cost_price_amount").alias("value"))
        .join(prod_cat, "product_id")
        .groupBy("category_id")
        .agg(F.sum("qty").alias("stock_qty"), F.sum("value").alias("stock_value"))
    )
    skus = prod_cat.groupBy("category_id").agg(F.count(F.lit(1)).alias("skus"))
    g = groups.select("group_id", "group_name")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    cogs = F.coalesce(F.col("cogs"), F.lit(0))
    return (
        categories.select("category_id", "category_name", "group_id")
        .join(g, "group_id", "left")
        .join(skus, "category_id", "left")
        .join(sales, "category_id", "left")
        .join(stock, "category_id", "left")
        .select(
            "category_id", "category_name", "group_name",
            F.coalesce(F.col("skus"), F.lit(0)).cast("bigint").alias("skus"),
            money(rev, 2).alias("revenue"),
            money(cogs, 2).alias("cogs"),
            F.when(rev != 0, percent(rev - cogs, rev, 2)).alias("margin_percent"),
            F.coalesce(F.col("stock_qty"), F.lit(0)).cast("bigint").alias("stock_qty"),
            money(F.coalesce(F.col("stock_value"), F.lit(0)), 2).alias("stock_value"),
        )
    )


def stock_by_category(opening_stock: DataFrame, products: DataFrame, categories: DataFrame,
                      groups: DataFrame) -> DataFrame:
    """Opening stock per (group name, category name): stock rows, units and value."""
    per_product = opening_stock.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("qty"),
        F.sum("cost_price_amount").alias("value"),
    )
    hierarchy = (
        warehouse.load_product_hierarchy(categories, groups).select(
            "category_id", "category_name", "group_name"
        )
    )
    return (
        per_product.join(products.select("product_id", "category_id"), "product_id", "left")
        .join(hierarchy, "category_id", "left")
        .groupBy("group_name", "category_name")
        .agg(
            F.sum("rows").cast("bigint").alias("sku_qty"),
            F.sum("qty").cast("bigint").alias("stock_qty"),
            money(F.sum("value"), 2).alias("stock_cost"),
        )
    )


# ------------------------------------------------------------ inventory

def stock_count_cleanup(stock_counts: DataFrame) -> DataFrame:
    """One closing count per product and calendar day: the latest count, plus the recount tally.

    The latest count is chosen with a ``max`` over a struct ordered by
    (count time, count id), a plain hash aggregate with map-side combine: no
    window and no sort over the counts.
    """
    latest = F.max(F.struct("inventory_date", "daily_inventory_id", "quantity", "cost_price_amount"))
    agg = stock_counts.groupBy(
        "product_id", F.to_date("inventory_date").alias("inventory_date")
    ).agg(latest.alias("k"), F.count(F.lit(1)).alias("recounts"))
    return agg.select(
        "product_id", "inventory_date",
        F.col("k.daily_inventory_id").alias("daily_inventory_id"),
        F.col("k.quantity").alias("quantity"),
        F.col("k.cost_price_amount").alias("cost_price_amount"),
        F.col("recounts").cast("bigint").alias("recounts"),
    )


def clean_counts_table(cleaned: DataFrame) -> DataFrame:
    """Published shape of the clean counts (value narrowed to cents)."""
    return cleaned.select(
        "product_id", "inventory_date", "daily_inventory_id", "quantity",
        money("cost_price_amount", 2, 12).alias("cost_price"), "recounts",
    )


def stock_value_by_day(cleaned: DataFrame, days: int = 60) -> DataFrame:
    """Total closing stock value of the latest ``days`` counted dates (a top-k report)."""
    per_day = cleaned.groupBy("inventory_date").agg(
        F.sum("cost_price_amount").alias("v"), F.count(F.lit(1)).alias("products")
    )
    return (
        per_day.orderBy(F.col("inventory_date").desc()).limit(days)
        .select("inventory_date", money("v", 2).alias("total_value"),
                F.col("products").cast("bigint").alias("products"))
    )


def _monthly_sales_cost(shipped_lines: DataFrame) -> DataFrame:
    return shipped_lines.groupBy(*_year_month("order_date")).agg(
        money(F.sum(line_cogs()), 2).alias("sum_cogs"),
        money(F.sum(line_revenue() - line_cogs()), 2).alias("sum_profit"),
    )


def monthly_stock_vs_sales(cleaned: DataFrame, shipped_lines: DataFrame) -> DataFrame:
    """Mean value of a product-day count per month, beside the month's cost of sales and profit."""
    stock = cleaned.groupBy(*_year_month("inventory_date")).agg(
        F.sum("cost_price_amount").alias("s"), F.count("cost_price_amount").alias("n")
    )
    return stock.join(_monthly_sales_cost(shipped_lines), ["year", "month"], "left").select(
        "year", "month", ratio(F.col("s"), F.col("n"), 2).alias("avg_stock"),
        "sum_cogs", "sum_profit",
    )


def inventory_roi_turnover(cleaned: DataFrame, shipped_lines: DataFrame) -> DataFrame:
    """Per month: mean daily stock value, cost of sales, profit, ROI and months of cover.

    ``inv_turnover_month`` is stock divided by cost of sales, i.e. how many
    months the average stock would last; that is how the business defines
    turnover. ``avg_inv_cost`` is rounded to cents before it is used.
    """
    daily = cleaned.groupBy("inventory_date").agg(F.sum("cost_price_amount").alias("total"))
    monthly = daily.groupBy(*_year_month("inventory_date")).agg(
        F.sum("total").alias("s"), F.count("total").alias("n")
    ).select("year", "month", ratio(F.col("s"), F.col("n"), 2).alias("avg_inv_cost"))
    joined = monthly.join(_monthly_sales_cost(shipped_lines), ["year", "month"], "left")
    return joined.select(
        "year", "month", "avg_inv_cost", "sum_cogs", "sum_profit",
        percent(F.col("sum_profit"), F.col("avg_inv_cost"), 2, 18).alias("roi"),
        ratio(F.col("avg_inv_cost"), F.col("sum_cogs"), 1, 18).alias("inv_turnover_month"),
    )


def product_stock_history(stock_counts: DataFrame, product_id: int) -> DataFrame:
    """Distinct (date, counted quantity) pairs of one product; a recount may add a second pair."""
    return (
        stock_counts.where(F.col("product_id") == F.lit(product_id))
        .select(F.to_date("inventory_date").alias("inventory_date"), "quantity")
        .distinct()
    )


def stock_unit_cost(opening_stock: DataFrame, products: DataFrame, product_ids=None) -> DataFrame:
    """Per stocked product: value, units, price, catalogue cost and moving-average unit cost."""
    stock = opening_stock
    if product_ids is not None:
        stock = stock.where(F.col("product_id").isin(list(product_ids)))
    agg = stock.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("cost_price_amount").alias("value"),
    )
    return agg.join(products.select("product_id", "price", "cost_price"), "product_id", "left").select(
        "product_id", "quantity", money("value", 2).alias("stock_value"), "price", "cost_price",
        ratio(F.col("value"), F.col("quantity"), 2).alias("avg_unit_cost"),
    )


def reconcile_snapshot(cleaned: DataFrame, opening_stock: DataFrame, day=None) -> DataFrame:
    """Closing count of ``day`` beside the opening stock, per stocked product.

    With ``day`` None the counts of all days are summed per product, which
    balances only while a single day is counted.
    """
    stock = opening_stock.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("stock_qty"),
        F.sum("cost_price_amount").cast("decimal(18,4)").alias("stock_cost"),
    )
    if day is None:
        counted = cleaned.groupBy("product_id").agg(
            F.sum("quantity").cast("bigint").alias("daily_qty"),
            F.sum("cost_price_amount").alias("daily_cost"))
    else:
        counted = cleaned.where(F.col("inventory_date") == date_lit(day)).select(
            "product_id", F.col("quantity").alias("daily_qty"),
            F.col("cost_price_amount").alias("daily_cost"),
        )
    return stock.join(counted, "product_id", "left")


# ----------------------------------------------------------- purchasing

def incoming_goods_forecast(purchase_orders: DataFrame) -> DataFrame:
    """Cost still due per delivery date and its share of that month's due total."""
    per_day = (
        purchase_orders.where(is_pending() & F.col("order_cost").isNotNull())
        .groupBy(F.to_date("delivery_date").alias("delivery_date"))
        .agg(F.sum("order_cost").alias("cost_due"))
    )
    month_total = F.sum("cost_due").over(Window.partitionBy(F.trunc("delivery_date", "month")))
    return per_day.select(
        "delivery_date", money("cost_due", 2).alias("cost_due"),
        money(month_total, 2).alias("month_total"),
        percent(F.col("cost_due"), month_total, 2).alias("share_percent"),
    )


def open_purchases_by_supplier(purchase_orders: DataFrame) -> DataFrame:
    """Value and count of purchase orders not completed (pending and cancelled), per supplier."""
    return (
        purchase_orders.where(status_code().isNotNull() & (status_code() != F.lit("completed")))
        .groupBy("supplier_id")
        .agg(money(F.sum("order_cost"), 0).alias("open_cost"),
             F.count(F.lit(1)).alias("open_orders"))
    )


def purchase_unit_cost_trend(purchase_orders: DataFrame, product_ids=None, by_year: bool = True) -> DataFrame:
    """Quantity, cost and weighted unit cost of purchases per product and order month."""
    po = purchase_orders.where(F.col("order_cost").isNotNull())
    if product_ids is not None:
        po = po.where(F.col("product_id").isin(list(product_ids)))
    keys = _year_month("order_date") if by_year else [F.month("order_date").alias("month")]
    agg = po.groupBy("product_id", *keys).agg(
        F.sum("order_quantity").cast("bigint").alias("qty"), F.sum("order_cost").alias("c")
    )
    return agg.select(
        "product_id", *[c for c in ("year", "month") if c in agg.columns], "qty",
        money("c", 2).alias("cost"), ratio(F.col("c"), F.col("qty"), 2).alias("unit_cost"),
    )


def product_purchase_history(purchase_orders: DataFrame, product_ids, n: int = 50) -> DataFrame:
    """The earliest ``n`` purchase orders of the given products (a top-k report)."""
    ids = [product_ids] if isinstance(product_ids, int) else list(product_ids)
    return (
        purchase_orders.where(F.col("product_id").isin(ids))
        .orderBy("order_date", "purchase_id").limit(n)
    )


def backorders_by_product(backorders: DataFrame) -> DataFrame:
    """Unserved units and backorder rows per product."""
    return backorders.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("backorder_qty"),
        F.count(F.lit(1)).alias("backorder_lines"),
    )


#: Products of revenue within this range, or of ids within it, are ranked together.
RANK_RANGE = 10_000


def assortment_abc(products: DataFrame, shipped_lines: DataFrame) -> DataFrame:
    """Products ranked by revenue, in classes A (the first 80 % of all revenue), B (up to 95 %) and C.

    Products are ranked within ranges of revenue, and those without any within ranges of ids; sums
    over whole ranges then give the rank and revenue above each, so no window holds all products.
    """
    net = (F.col("price") - F.coalesce(F.col("discount"), F.lit(0))) * F.col("quantity")
    sold = shipped_lines.groupBy("product_id").agg(F.sum(net).cast("decimal(24,4)").alias("exact"))
    exact, gain = F.col("exact"), F.greatest(F.col("exact"), F.lit(0).cast("decimal(24,4)"))
    ranged = products.select("product_id").join(sold, "product_id", "left").fillna(0, ["exact"]).withColumn(
        "range", F.struct(
            F.floor(-exact / RANK_RANGE).alias("revenue"), (exact < 0).alias("below"),
            F.when(exact == 0, F.floor(F.col("product_id") / RANK_RANGE)).otherwise(0).alias("ids")))
    sums = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum(gain).alias("gain"))
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = sums.select(
        "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("gain").over(above), F.lit(0)).alias("gain_above"), F.sum("gain").over(everything).alias("total"))
    own = Window.partitionBy("range").orderBy(exact.desc(), "product_id")
    ranked = ranged.withColumn("place", F.row_number().over(own)).withColumn(
        "upto", F.sum(gain).over(own.rowsBetween(Window.unboundedPreceding, 0))).join(ranges, "range")
    upto = (F.col("gain_above") + F.col("upto")).cast("decimal(24,4)")
    before, total = upto - gain, F.col("total").cast("decimal(24,4)")
    return ranked.select(
        "product_id", money(exact).alias("revenue"), (F.col("n_above") + F.col("place")).cast("bigint").alias("revenue_rank"),
        percent(upto, total, 2, 5).alias("cumulative_share"),
        F.when(exact <= 0, "C").when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B")
        .otherwise("C").alias("abc_class"))

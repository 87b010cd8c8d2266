"""Replay jobs with reorders over the whole of 2017.

They write the six working fact tables (sales, order headers, backorders,
purchases, daily snapshots, closing stock) from one long ledger table, which
is written first so the fold runs once and later steps read its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.money import from_cents, ratio
from stockroom.operators import demand, replay, replenishment, warehouse
from stockroom.operators import ledger as lg
from stockroom.operators.restatement import StoredLedger
from stockroom.plans.common import Tables
from stockroom.plans.replenishment import reorder_policy
from stockroom.sources.tables import computed_once, new_run_folder, overwrite_partitions, write_table

YEAR_START = dt.date(2017, 1, 1)
YEAR_END = dt.date(2017, 12, 31)
ID_EPOCH = dt.date(2000, 1, 1)


def ledger_facts_core(long_table: DataFrame) -> dict[str, DataFrame]:
    """Sales, backorders, order headers and daily snapshots from the long ledger table."""
    rec = F.col("record_type")
    sales = long_table.where(rec == "sale").select(
        F.col("ref_id").alias("sales_id"), "order_id", F.col("day").alias("order_date"), "product_id",
        F.col("qty").cast("int").alias("quantity"), from_cents(F.col("amount"), 12).alias("sales"),
        from_cents(F.col("cost"), 12).alias("cogs"),
        from_cents(F.col("amount") - F.col("cost"), 12).alias("profit"),
        F.lit(0).cast("decimal(12,2)").alias("discount"), "customer_id")
    backorders = long_table.where(rec == "backorder").select(
        F.col("ref_id").alias("backorder_id"), F.col("qty").cast("int").alias("quantity"),
        F.col("day").alias("date_backorder"), "product_id", "customer_id")
    headers = (sales.groupBy("order_id")
               .agg(F.min("order_date").alias("order_date"), F.max("customer_id").alias("customer_id"))
               .select("order_id", "order_date",
                       F.lit(lg.HEADER_EXPENSES).cast("decimal(12,2)").alias("expenses"), "customer_id"))
    snapshots = long_table.where(rec == "snapshot").select(
        (F.col("product_id") * F.lit(100000) + F.datediff("day", F.lit(ID_EPOCH))).alias("daily_inventory_id"),
        "product_id", F.col("qty").alias("quantity"), from_cents(F.col("amount")).alias("cost_price"),
        F.col("day").alias("inventory_date"))
    return {"sales_fact": sales, "backorders_fact": backorders, "orders_fact": headers,
            "daily_inventory_fact": snapshots}


def ledger_facts(long_table: DataFrame, purchase_orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Split the long ledger table into the six working fact tables."""
    rec = F.col("record_type")
    facts = ledger_facts_core(long_table)
    last = F.max_by(F.struct("qty", "amount"), "day")
    facts["inventory_fact"] = long_table.where(rec == "snapshot").groupBy("product_id").agg(
        last.alias("s")).select(
        F.col("product_id").alias("inventory_id"), "product_id", F.col("s.qty").cast("int").alias("quantity"),
        from_cents(F.col("s.amount"), 12).alias("cost_price"))
    received = long_table.where(rec == "receipt").select("product_id", "ref_id", F.lit(True).alias("got"))
    exported = (purchase_orders.join(received, [purchase_orders.purchase_id == received.ref_id], "left")
                .select("purchase_id", F.to_date("order_date").alias("order_date"),
                        F.to_date("delivery_date").alias("delivery_date"), "supplier_id",
                        purchase_orders.product_id, "order_quantity", "order_cost",
                        F.when(F.col("got"), F.lit("completed")).otherwise(F.col("status")).alias("status")))
    start = purchase_orders.agg(F.max("purchase_id")).first()[0] or 0
    new = (long_table.where(rec == "order")
           .join(received, ["product_id", "ref_id"], "left")
           .join(products.select("product_id", "supplier_id"), "product_id", "left")
           .select("product_id", "supplier_id", F.col("day").alias("order_date"), F.col("due").alias("delivery_date"),
                   F.col("qty").cast("int").alias("order_quantity"),
                   from_cents(F.col("amount"), 12).alias("order_cost"),
                   F.when(F.col("got"), F.lit("completed")).otherwise(F.lit("pending")).alias("status"),
                   (-F.col("ref_id")).alias("seq")))
    new = warehouse.assign_surrogate_keys(new, ["order_date", "product_id", "seq"], int(start), "purchase_id")
    facts["purchase_fact"] = exported.unionByName(new.drop("seq"), allowMissingColumns=True)
    return facts


def _replayed_year(t: Tables, lines: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """The long ledger table of 2017 with the reorder settings of ``products``, written under ``root``."""
    stock = lg.opening_state(t.opening_stock, t.products)
    orders = replay.open_orders_from_export(t.purchase_orders, t.products)
    long_table = replay.replay(stock, orders, lines, products, t.suppliers, YEAR_START, YEAR_END,
                               work_dir=f"{root}/_work").unionByName(
        replay.unstocked_backorders(lines, stock, YEAR_START, YEAR_END))
    write_table(long_table, f"{root}/ledger")
    return t.spark.read.parquet(f"{root}/ledger")


def _run(spark: SparkSession, data_dir: str, job: str, out_dir: str | None) -> str:
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, job)
    with computed_once(demand.demanded(t.order_lines, t.products, "order_id", "customer_id")) as lines:
        ledger = _replayed_year(t, lines, t.products, root)
    facts = ledger_facts(ledger, t.purchase_orders, t.products)
    for name, df in facts.items():
        if name == "daily_inventory_fact":
            overwrite_partitions(df, f"{root}/{name}", ["inventory_date"])
        else:
            write_table(df, f"{root}/{name}")
    return root


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/daily_inventory_fact").select(
        "product_id", F.col("inventory_date").cast("date").alias("inventory_date"), "quantity",
        F.col("cost_price").alias("cost_value"))


def stock_ledger_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all of 2017 with reorders feeding later receipts; returns the daily snapshots.

    Writes sales, order headers, backorders, purchases (exported orders with
    their new status plus the orders the ledger raised), daily snapshots and
    closing stock under ``out_dir``.
    """
    return _snapshots(spark, _run(spark, data_dir, "stock_ledger_backfill", out_dir))


def daily_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchase orders that the ledger raises on each day of 2017, and whether they arrived in the year.

    They are added to the exported orders in the purchase table of the replay under ``out_dir``.
    """
    root = _run(spark, data_dir, "daily_purchase_orders", out_dir)
    exported = Tables(spark, data_dir).purchase_orders.agg(F.max("purchase_id")).first()[0] or 0
    return spark.read.parquet(f"{root}/purchase_fact").where(F.col("purchase_id") > exported).select(
        "purchase_id", "product_id", "supplier_id", "order_date", "delivery_date", "order_quantity",
        "order_cost", "status")


def late_line_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve the order lines that came too late for the live ledger; returns the closes of 2017 that they change.

    The ledger of the lines that came in time is written under ``out_dir`` unless it is there from an earlier run,
    and then restated from each product's first late line on. :func:`corrected_facts` reads the result.
    """
    t = Tables(spark, data_dir)
    ledger = StoredLedger(spark, out_dir or new_run_folder(spark, "late_line_backfill"), YEAR_START, YEAR_END)
    received = t.order_lines.withColumn("late", demand.is_late()).where("late is not null")
    given = (lg.opening_state(t.opening_stock, t.products), replay.open_orders_from_export(t.purchase_orders, t.products))
    with computed_once(demand.demanded(received, t.products, "order_id", "customer_id", "late")) as lines:
        in_time, late = lines.where("not late").drop("late"), lines.where("late").drop("late")
        if ledger.version() is None:
            ledger.create(*given, in_time, t.products, t.suppliers)
            ledger.apply(late, in_time, *given, t.products, t.suppliers, all_lines=lines)
        else:
            ledger.apply(late, in_time, *given, t.products, t.suppliers)
    return ledger.changed_closes().select(
        "product_id", F.col("day").alias("inventory_date"), F.col("old_qty").alias("old_quantity"), F.col("qty").alias("quantity"),
        from_cents(F.col("old_cents")).alias("old_cost_value"), from_cents(F.col("cents")).alias("cost_value"))


def corrected_facts(spark: SparkSession, out_dir: str, data_dir: str) -> dict[str, DataFrame]:
    """Sales, order headers, backorders, purchases and stock of the ledger that :func:`late_line_backfill` keeps in ``out_dir``.

    They are read from the latest version of each product-day, so late lines need no rewrite of whole tables.
    """
    t = Tables(spark, data_dir)
    return ledger_facts(StoredLedger(spark, out_dir, YEAR_START, YEAR_END).ledger(), t.purchase_orders, t.products)


def _policy_outcome(long_table: DataFrame, name: str) -> DataFrame:
    """Units lost and mean closing stock value per stocked product, with column names that start with ``name``."""
    rec = F.col("record_type")
    value = F.sum(F.when(rec == "snapshot", F.col("amount")))
    days = F.count_if(rec == "snapshot")
    return long_table.where(rec.isin("snapshot", "backorder")).groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(rec == "backorder", F.col("qty"))), F.lit(0)).alias(f"{name}_lost_qty"),
        ratio(value, days * 100, 2).alias(f"{name}_avg_stock_value"), days.alias("days"),
    ).where("days > 0").drop("days")


def reorder_policy_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lost units and mean stock value of 2017 per product, with today's and with recalibrated reorder settings."""
    t = Tables(spark, data_dir)
    root = out_dir or new_run_folder(spark, "reorder_policy_backtest")
    new = replenishment.apply_reorder_policy(t.products, reorder_policy(spark, data_dir))
    write_table(new, f"{root}/products")
    with computed_once(demand.demanded(t.order_lines, t.products)) as lines:
        # neither lost units nor stock value depends on who ordered, so these ledgers leave that out
        lines = lines.withColumns({c: F.lit(None).cast("bigint") for c in ("order_id", "customer_id")})
        old_year = _replayed_year(t, lines, t.products, f"{root}/old")
        new_year = _replayed_year(t, lines, spark.read.parquet(f"{root}/products"), f"{root}/new")
    return _policy_outcome(old_year, "old").join(_policy_outcome(new_year, "new"), "product_id").select(
        "product_id", "old_lost_qty", "new_lost_qty", "old_avg_stock_value", "new_avg_stock_value")

"""The stock ledger: allocation, moving-average costing, receipts and daily snapshots.

A line's outcome depends only on its own product, so products are
independent. Two techniques keep a very busy product from landing in one
task:

* **Allocation** is the closed form of the reflected random walk (Lindley's
  recursion). With ``x`` the running net flow (opening + receipts - demand),
  the cumulative unserved units after event ``t`` are
  ``max(0, -min(x[..t]))``. The running sums are taken in two levels: a small
  per-(product, day) table carries each day's opening balance and the running
  minimum of earlier days, and the lines of one (product, day) only need a
  running sum within their day. Windows never span a product's whole history.
* **Costing** rounds every sale's cost to a cent, which makes it a true fold.
  Whenever a sale empties the stock the value is exactly 0, so the history of
  a product splits into independent *stock cycles* at every sell-out. The fold
  runs per (product, cycle) over partitions sorted by Spark and streamed
  batch by batch through ``mapInArrow``; memory stays constant however long a
  cycle is.

Receipts of purchase orders due on day ``d`` arrive at the close of ``d`` and
can first be sold on ``d + 1``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.codes import is_pending
from stockroom.functions.dates import date_lit
from stockroom.functions.money import cents, from_cents

HEADER_EXPENSES = "3.00"


# --------------------------------------------------------------- inputs

def opening_state(opening_stock: DataFrame, products: DataFrame,
                  missing_stock_as_zero: bool = False) -> DataFrame:
    """Per product with a stock row: units ``q0`` and value ``v0`` in cents.

    Each row's amount is rounded to cents before summing; a NULL amount counts
    as units times the product's unit cost. By default a product without a
    stock row has unknown stock: it never ships, receives or reorders. With
    ``missing_stock_as_zero`` every product starts with an empty stock row.
    """
    amount = F.coalesce(F.col("cost_price_amount"), F.col("quantity") * F.col("cost_price"))
    state = (
        opening_stock.join(products.select("product_id", "cost_price"), "product_id", "left")
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("q0"),
             F.coalesce(F.sum(cents(amount)), F.lit(0)).cast("bigint").alias("v0"))
    )
    if not missing_stock_as_zero:
        return state
    empty = products.select("product_id", F.lit(0).cast("bigint").alias("q0"),
                            F.lit(0).cast("bigint").alias("v0")).join(state, "product_id", "left_anti")
    return state.unionByName(empty)


def scheduled_receipts(purchase_orders: DataFrame, products: DataFrame, opening: DataFrame,
                       start, end=None) -> DataFrame:
    """Pending orders due from ``start`` (to ``end``) per product and delivery day.

    Only products with a stock row receive. A NULL order cost counts as units
    times unit cost, rounded to cents. Columns: ``product_id, day, r_qty,
    r_cents``.
    """
    day = F.to_date("delivery_date")
    cond = is_pending() & (day >= date_lit(start))
    if end is not None:
        cond = cond & (day <= date_lit(end))
    cost = F.coalesce(cents(F.col("order_cost")),
                      cents(F.col("order_quantity") * F.col("cost_price")))
    return (
        purchase_orders.where(cond)
        .join(opening.select("product_id"), "product_id", "left_semi")
        .join(products.select("product_id", "cost_price"), "product_id", "left")
        .groupBy("product_id", day.alias("day"))
        .agg(F.sum("order_quantity").cast("bigint").alias("r_qty"),
             F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("r_cents"))
    )


# ----------------------------------------------------------- allocation

def _day_balances(lines: DataFrame, opening: DataFrame, receipts: DataFrame) -> DataFrame:
    return balances_by_day(lines.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("d_qty")), opening, receipts)


def balances_by_day(demand: DataFrame, opening: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per (product, day): opening balance of the day and the lowest earlier balance.

    ``demand`` has units ``d_qty`` by product and ``day``, in one or more rows. The result has one row per
    product and day with demand or a receipt, so each product's window covers at most a few hundred rows.
    """
    events = (
        demand.select("product_id", "day", "d_qty", F.lit(0).cast("bigint").alias("r_qty"))
        .unionByName(receipts.select("product_id", "day", F.lit(0).cast("bigint").alias("d_qty"),
                                     "r_qty"))
        .groupBy("product_id", "day")
        .agg(F.sum("d_qty").alias("d_qty"), F.sum("r_qty").alias("r_qty"))
        .join(opening.select("product_id", "q0"), "product_id", "left")
        .withColumn("q0", F.greatest(F.coalesce(F.col("q0"), F.lit(0)), F.lit(0)))
    )
    w = Window.partitionBy("product_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    net_before = F.coalesce(F.sum(F.col("r_qty") - F.col("d_qty")).over(before), F.lit(0))
    x_start = F.col("q0") + net_before
    # balance after the day's sales, before its receipts: the low point of the day
    low = x_start - F.col("d_qty")
    with_start = events.withColumn("x_start", x_start).withColumn("x_low", low)
    g_before = F.least(F.col("q0"), F.coalesce(F.min("x_low").over(before), F.col("q0")))
    out = with_start.withColumn("g_before", g_before)
    # stock on hand at the start of the day and after its sales
    s_start = F.col("x_start") + F.greatest(F.lit(0), -F.col("g_before"))
    s_low = F.col("x_low") + F.greatest(F.lit(0), -F.least(F.col("g_before"), F.col("x_low")))
    sellout = ((s_start > 0) & (s_low == 0)).cast("int")
    out = out.withColumn("sellout", sellout)
    cycles_before = F.coalesce(F.sum("sellout").over(before), F.lit(0)).cast("bigint")
    return out.withColumn("cycle", cycles_before).select(
        "product_id", "day", "d_qty", "r_qty", "x_start", "g_before", "sellout", "cycle"
    )


def ledger_days(lines: DataFrame, opening: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per (product, day) balances shared by allocation and costing."""
    return _day_balances(lines, opening, receipts)


def allocate(lines: DataFrame, opening: DataFrame, receipts: DataFrame,
             keep_balances: bool = False, days: DataFrame | None = None) -> DataFrame:
    """Serve lines first come, first served per product (by ``order_ts``, then ``line_id``).

    Adds ``shipped_qty = min(quantity, stock on hand)`` and ``backorder_qty``;
    unserved units are lost. ``lines`` must be distinct valid lines with
    ``order_date``; ``opening`` has ``q0`` per product (missing means 0);
    ``receipts`` has ``r_qty`` per product and delivery ``day``. With
    ``keep_balances`` the stock cycle of each line is kept for costing.
    """
    days = (days if days is not None else _day_balances(lines, opening, receipts)).withColumnRenamed(
        "day", "order_date")
    w = (Window.partitionBy("product_id", "order_date").orderBy("order_ts", "line_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = F.col("x_start") - F.sum("quantity").over(w)
    # A shuffled hash join keeps the lines in their (product, day) partitions, so the
    # window below needs no further exchange, and never broadcasts a table that
    # grows with the number of products.
    day_cols = days.select("product_id", "order_date", "x_start", "g_before", "cycle")
    j = lines.join(day_cols.hint("shuffle_hash"), ["product_id", "order_date"], "inner").withColumn("_x", x)
    lost = F.greatest(F.lit(0), -F.least(F.col("g_before"), F.col("_x")))
    lost_prev = F.greatest(F.lit(0), -F.least(F.col("g_before"), F.col("_x") + F.col("quantity")))
    back = (lost - lost_prev).cast("int")
    out = j.withColumn("backorder_qty", back).withColumn(
        "shipped_qty", (F.col("quantity") - F.col("backorder_qty")).cast("int"))
    drop = ["_x", "x_start", "g_before"] + ([] if keep_balances else ["cycle"])
    return out.drop(*drop)


def serve_within_days(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``backorder_qty``, given the units in stock before each product-day as ``x_start``."""
    w = (Window.partitionBy("product_id", "order_date").orderBy("order_ts", "line_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    over = F.sum("quantity").over(w) - F.col("x_start")
    return lines.withColumn("backorder_qty", F.least(F.col("quantity"), F.greatest(F.lit(0), over)).cast("int"))


# -------------------------------------------------------------- costing

# Kinds of rows that the costing fold reads, in their order within a day.
OPENING, SALE, RECEIPT, CLOSE, LOST = range(5)

_FOLD_SCHEMA = ("line_id long, order_id long, order_date date, customer_id long, product_id long, "
                "qty long, sales_cents long, cogs_cents long")


def _round_div(num: int, den: int) -> int:
    """num / den rounded half away from zero, in integers (den > 0)."""
    q = (abs(num) * 2 + den) // (den * 2)
    return q if num >= 0 else -q


def integers(rb: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of whole numbers; nulls are 0, or the least number in ``product_id``."""
    null = -2 ** 63 if name == "product_id" else 0
    return pc.fill_null(rb.column(name), null).to_numpy(zero_copy_only=False)


def fold_costs(batches):
    """Moving-average stock value, folded per (product, cycle) over sorted rows.

    Yields every batch with the kinds of its rows and, in cents, the cost of each ``SALE`` and the stock value at
    each ``CLOSE``. ``OPENING`` and ``RECEIPT`` rows add units and cents; ``LOST`` rows pass untouched. State is
    carried across Arrow batches, so one cycle may span any number of batches.
    """
    key = None
    q = v = 0
    for rb in batches:
        kind = integers(rb, "kind")
        moves = np.flatnonzero(kind != LOST)
        result = np.zeros(len(kind), np.int64)
        if len(moves):
            prod, cyc = integers(rb, "product_id")[moves], integers(rb, "cycle")[moves]
            begins = np.ones(len(moves), bool)
            begins[0] = (int(prod[0]), int(cyc[0])) != key
            begins[1:] = (prod[1:] != prod[:-1]) | (cyc[1:] != cyc[:-1])
            key = int(prod[-1]), int(cyc[-1])
            values = []
            for new, k, n, amount in zip(begins.tolist(), kind[moves].tolist(), integers(rb, "qty")[moves].tolist(),
                                         integers(rb, "amount")[moves].tolist()):
                if new:
                    q = v = 0
                if k == SALE:
                    c = v if n >= q else _round_div(v * n, q)
                    q -= n
                    v -= c
                    values.append(c)
                elif k == CLOSE:
                    values.append(v)
                else:
                    q += n
                    v += amount
                    values.append(0)
            result[moves] = values
        yield rb, kind, result


def _cost_fold(batches):
    """The sales of the fold, with their cost."""
    names = ["line_id", "order_id", "day", "customer_id", "product_id", "qty", "amount"]
    for rb, kind, cogs in fold_costs(batches):
        idx = np.flatnonzero(kind == SALE)
        cols = [rb.column(name).take(pa.array(idx)) for name in names] + [pa.array(cogs[idx])]
        yield pa.RecordBatch.from_arrays(cols, names=["line_id", "order_id", "order_date", "customer_id", "product_id",
                                                      "qty", "sales_cents", "cogs_cents"])


def _fold_rows(df: DataFrame, kind, **values) -> DataFrame:
    types = {"product_id": "bigint", "cycle": "bigint", "day": "date", "kind": "int", "order_ts": "timestamp_ntz",
             "line_id": "bigint", "order_id": "bigint", "customer_id": "bigint", "qty": "bigint", "amount": "bigint",
             "lost": "bigint"}
    values = {"product_id": F.col("product_id"), "kind": kind, **values}
    return df.select(*[values.get(name, F.lit(None)).cast(t).alias(name) for name, t in types.items()])


def stock_moves(allocated: DataFrame, opening: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """The rows that :func:`fold_costs` reads: lines with their sales price, receipts with a ``cycle``, opening stock."""
    lines = _fold_rows(
        allocated.join(products.select("product_id", "price"), "product_id", "left"),
        F.when(F.col("shipped_qty") > 0, SALE).otherwise(LOST), cycle=F.col("cycle"), day=F.col("order_date"),
        order_ts=F.col("order_ts"), line_id=F.col("line_id"), order_id=F.col("order_id"),
        customer_id=F.col("customer_id"), qty=F.col("shipped_qty"),
        amount=cents(F.col("price") * F.col("shipped_qty")), lost=F.col("backorder_qty"))
    received = _fold_rows(receipts, F.lit(RECEIPT), cycle=F.col("cycle"), day=F.col("day"), qty=F.col("r_qty"),
                          amount=F.col("r_cents"))
    opened = _fold_rows(opening, F.lit(OPENING), cycle=F.lit(0), qty=F.greatest(F.col("q0"), F.lit(0)),
                        amount=F.col("v0"))
    return lines.unionByName(received).unionByName(opened)


def closes(days: DataFrame) -> DataFrame:
    """A row for the close of each product-day, which :func:`fold_costs` values; ``qty`` is its closing units."""
    return _fold_rows(days, F.lit(CLOSE), cycle=F.col("cycle") + F.col("sellout"), day=F.col("day"), qty=F.col("qty"))


def in_cycles(moves: DataFrame, partitions: int | None, *spread) -> DataFrame:
    """``moves`` dealt by product and stock cycle (and ``spread``), in the order that :func:`fold_costs` needs."""
    keys = ["product_id", "cycle", *spread]
    keyed = moves.repartition(partitions, *keys) if partitions else moves.repartition(*keys)
    return keyed.sortWithinPartitions(
        "product_id", "cycle", F.col("day").asc_nulls_first(), "kind", "order_ts", "line_id")


def cost_shipments(allocated: DataFrame, days: DataFrame, opening: DataFrame, receipts: DataFrame,
                   products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Sales price and moving-average cost, in cents, of every shipped line.

    ``allocated`` comes from :func:`allocate` with ``keep_balances``. Cost of
    shipping ``n`` of ``q`` units worth ``v`` cents is ``v * n / q`` rounded
    half away from zero. The fold is keyed by (product, stock cycle) and sorted
    by Spark, so a busy product spreads over as many tasks as it has cycles.
    """
    # a receipt at the close of a day belongs to the cycle after that day's sell-out
    received = receipts.join(days.select("product_id", "day", (F.col("cycle") + F.col("sellout")).alias("cycle")),
                             ["product_id", "day"])
    moves = stock_moves(allocated.where(F.col("shipped_qty") > 0), opening, received, products)
    return in_cycles(moves, partitions).mapInArrow(_cost_fold, _FOLD_SCHEMA)


def cost_sales(costed_cents: DataFrame) -> DataFrame:
    """Sales fact of the ledger: price, moving-average cost and profit of every shipped line."""
    return costed_cents.select(
        "line_id", "order_id", "order_date", "customer_id", "product_id",
        F.col("qty").cast("int").alias("quantity"),
        from_cents(F.col("sales_cents"), 12).alias("sales"),
        from_cents(F.col("cogs_cents"), 12).alias("cogs"),
        from_cents(F.col("sales_cents") - F.col("cogs_cents"), 12).alias("profit"),
        F.lit(0).cast("decimal(12,2)").alias("discount"),
    )


# -------------------------------------------------------- derived facts

def record_backorders(allocated: DataFrame) -> DataFrame:
    """The unserved part of every line, as lost-sale backorder rows."""
    return allocated.where(F.col("backorder_qty") > 0).select(
        F.col("line_id").alias("backorder_id"), F.col("order_date").alias("date_backorder"),
        "product_id", F.col("backorder_qty").alias("quantity"), "customer_id",
    )


def build_order_headers(allocated: DataFrame, expenses: str = HEADER_EXPENSES) -> DataFrame:
    """One header per order that shipped at least one unit, with a flat handling expense."""
    return (
        allocated.where(F.col("shipped_qty") > 0)
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), F.max("customer_id").alias("customer_id"))
        .select("order_id", "order_date", "customer_id",
                F.lit(expenses).cast("decimal(12,2)").alias("expenses"))
    )


def daily_fulfilment_counts(allocated: DataFrame) -> DataFrame:
    """Orders received, and lines and units shipped or backordered, per order date."""
    return allocated.groupBy("order_date").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count_if(F.col("shipped_qty") > 0).cast("bigint").alias("lines_shipped"),
        F.count_if(F.col("backorder_qty") > 0).cast("bigint").alias("lines_backordered"),
        F.sum("shipped_qty").cast("bigint").alias("units_shipped"),
        F.sum("backorder_qty").cast("bigint").alias("units_backordered"),
    )


def availability(lines: DataFrame, opening: DataFrame) -> DataFrame:
    """Whether each line's product had stock on hand when the ledger opened."""
    return lines.join(opening.select("product_id", "q0"), "product_id", "left").select(
        "line_id", "product_id", F.coalesce(F.col("q0") > 0, F.lit(False)).alias("available")
    )


def _daily_movements(costed: DataFrame, receipts: DataFrame) -> DataFrame:
    out = costed.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("s_qty"),
        F.sum(cents(F.col("cogs"))).cast("bigint").alias("s_cents"))
    inn = receipts.select("product_id", "day", "r_qty", "r_cents")
    return (
        out.select("product_id", "day", "s_qty", "s_cents",
                   F.lit(0).cast("bigint").alias("r_qty"), F.lit(0).cast("bigint").alias("r_cents"))
        .unionByName(inn.select("product_id", "day", F.lit(0).cast("bigint").alias("s_qty"),
                                F.lit(0).cast("bigint").alias("s_cents"), "r_qty", "r_cents"))
        .groupBy("product_id", "day")
        .agg(*[F.sum(c).alias(c) for c in ("s_qty", "s_cents", "r_qty", "r_cents")])
    )


def closing_stock(costed: DataFrame, opening: DataFrame, receipts: DataFrame) -> DataFrame:
    """Units and value per stocked product after all sales and receipts in the inputs."""
    moves = _daily_movements(costed, receipts).groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("s_qty", "s_cents", "r_qty", "r_cents")])
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return opening.join(moves, "product_id", "left").select(
        "product_id",
        (F.col("q0") + z("r_qty") - z("s_qty")).cast("bigint").alias("quantity"),
        from_cents(F.col("v0") + z("r_cents") - z("s_cents")).alias("cost_value"),
        z("s_qty").cast("bigint").alias("sold_qty"),
        z("r_qty").cast("bigint").alias("received_qty"),
    )


def daily_snapshots(costed: DataFrame, opening: DataFrame, receipts: DataFrame, start, end) -> DataFrame:
    """Closing units and value of every stocked product on every day of ``[start, end]``.

    The dense (product, day) grid is generated per product with ``sequence``;
    running sums over one product's days give the balances. Each product's
    window holds one row per day of the period.
    """
    grid = opening.select(
        "product_id", "q0", "v0",
        F.explode(F.sequence(date_lit(start), date_lit(end), F.expr("interval 1 day"))).alias("day"),
    )
    moves = _daily_movements(costed, receipts).where(F.col("day").between(date_lit(start), date_lit(end)))
    j = grid.join(moves, ["product_id", "day"], "left")
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def run(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(w)

    return j.select(
        "product_id", F.col("day").alias("inventory_date"),
        (F.col("q0") + run("r_qty") - run("s_qty")).cast("bigint").alias("quantity"),
        from_cents(F.col("v0") + run("r_cents") - run("s_cents")).alias("cost_value"),
    )


# ------------------------------------------------------ service levels

def _fill(shipped, ordered):
    return F.round(F.try_divide(F.lit(100) * shipped.cast("decimal(24,4)"), ordered.cast("decimal(24,4)")),
                   2).cast("decimal(9,2)")


def fill_rate_by_category(allocated: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units ordered, shipped and lost, and the fill rate, per month and category.

    Lines are reduced to one row per (product, month) before the product and
    category joins.
    """
    per_product = allocated.groupBy(
        "product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum("quantity").alias("o"), F.sum("shipped_qty").alias("s"), F.sum("backorder_qty").alias("b"))
    names = categories.select("category_id", "category_name")
    return (
        per_product.join(products.select("product_id", "category_id"), "product_id", "left")
        .groupBy("year", "month", "category_id")
        .agg(F.sum("o").cast("bigint").alias("units_ordered"), F.sum("s").cast("bigint").alias("units_shipped"),
             F.sum("b").cast("bigint").alias("units_lost"))
        .join(names, "category_id", "left")
        .select("year", "month", "category_id", "category_name", "units_ordered", "units_shipped",
                "units_lost", _fill(F.col("units_shipped"), F.col("units_ordered")).alias("fill_rate_percent"))
    )


def fill_rate_by_channel(allocated: DataFrame) -> DataFrame:
    """Orders, lines and units per month and sales channel, with the unit fill rate."""
    channel = F.coalesce(F.lower(F.trim(F.col("channel"))), F.lit("unknown"))
    return allocated.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), channel.alias("channel")
    ).agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units_ordered"),
        F.sum("shipped_qty").cast("bigint").alias("units_shipped"),
    ).withColumn("fill_rate_percent", _fill(F.col("units_shipped"), F.col("units_ordered")))


def monthly_sales_vs_backorders(allocated: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units shipped and units lost to stock-outs per month that shipped anything."""
    lost = F.when(F.col("backorder_qty") > 0, F.col("backorder_qty"))
    return (
        allocated.join(products.select("product_id", "price"), "product_id", "left")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(from_cents(F.sum(cents(F.col("price") * F.col("shipped_qty")))).alias("total_sales"),
             F.sum("shipped_qty").cast("bigint").alias("sales_qty"),
             F.sum(lost).cast("bigint").alias("backorder_qty"))
        .where(F.col("sales_qty") > 0)
    )


def stock_cover(allocated: DataFrame, opening: DataFrame, receipts: DataFrame, days: int) -> DataFrame:
    """Days of stock cover per stocked product: closing units over average daily units shipped.

    NULL when the product shipped nothing in the period.
    """
    shipped = allocated.groupBy("product_id").agg(F.sum("shipped_qty").cast("bigint").alias("shipped"))
    received = receipts.groupBy("product_id").agg(F.sum("r_qty").alias("received"))
    moved = opening.join(shipped, "product_id", "left").join(received, "product_id", "left").fillna(
        0, ["shipped", "received"])
    return moved.withColumn("closing_qty", F.col("q0") + F.col("received") - F.col("shipped")).select(
        "product_id", "closing_qty", F.col("shipped").alias("units_shipped"),
        F.round(F.try_divide(F.col("closing_qty").cast("decimal(24,4)") * F.lit(days),
                             F.col("shipped").cast("decimal(24,4)")), 1).cast("decimal(18,1)").alias("cover_days"),
    )

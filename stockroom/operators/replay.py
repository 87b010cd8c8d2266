"""Replaying business days with reorders: sell, receive, reorder, snapshot.

Unlike :mod:`stockroom.operators.ledger`, purchase orders raised by the
ledger feed later receipts, so a product's days depend on each other. The
dependency runs only through day totals: a day ships
``min(units at opening, units demanded)`` in total whatever the order of its
lines. The replay therefore runs in three steps:

1. **Day plan** (a fold over the days on which a product was in demand): opening
   units, units shipped, receipts, new orders and the closing units of every
   day, plus the stock cycle of each day (cycles end at sell-outs).
   Partitioned by product and streamed through ``mapInArrow``; a product's
   rows are bounded by the number of days, never by its lines.
2. **Lines** are served within their (product, day) from the day's opening
   units with the allocation window of :func:`stockroom.operators.ledger.allocate`,
   partitioned by (product, day).
3. **Costs** and the stock value of every close come from one pass of the moving-average fold
   :func:`stockroom.operators.ledger.fold_costs`, keyed by (product, cycle).

One business day of a product runs in a fixed order:

1. its lines are served by order time: ``min(quantity, on hand)`` ships,
   the rest is a lost sale; each shipment costs ``value x n / units``
   rounded half away from zero to a cent;
2. open orders due that day are received; those that were due earlier stay
   open and keep counting as pending;
3. if the reorder level is above on-hand plus open orders (strictly), one
   lot is ordered, due after the supplier's lead time and valued at unit
   cost; an unknown supplier raises nothing. An order without lead time is due
   when the day's receipts are over, so it is never received;
4. the closing units and value are recorded.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.codes import is_pending
from stockroom.functions.dates import date_lit
from stockroom.functions.money import cents
from stockroom.operators import ledger as lg

LEDGER_SCHEMA = ("record_type string, product_id long, day date, ref_id long, order_id long, "
                 "customer_id long, qty long, amount long, cost long, due date")

_LEDGER_TYPES = {"record_type": pa.string(), "product_id": pa.int64(), "day": pa.date32(), "ref_id": pa.int64(),
                 "order_id": pa.int64(), "customer_id": pa.int64(), "qty": pa.int64(), "amount": pa.int64(),
                 "cost": pa.int64(), "due": pa.date32()}

CONFIG, OPEN_ORDER, DAY = 0, 1, 2

# New orders are numbered by their order day: -(days since this epoch). A
# product raises at most one order a day, so the number is unique per product.
ORDER_EPOCH = dt.date(2000, 1, 1)

_PLAN_OUT = ["record_type", "product_id", "day", "ref_id", "qty", "amount", "due", "q_start",
             "shipped", "cycle", "sellout", "demand", "on_order"]
_PLAN_TYPES = [pa.string(), pa.int64(), pa.date32(), pa.int64(), pa.int64(), pa.int64(), pa.date32(),
               pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
PLAN_SCHEMA = ("record_type string, product_id long, day date, ref_id long, qty long, amount long, "
               "due date, q_start long, shipped long, cycle long, sellout int, demand long, on_order long")

_EPOCH = dt.date(1970, 1, 1)


def _digest(pending: list, pending_qty: int) -> int:
    """A number that tells states of open orders apart, the same in every process."""
    return hash((pending_qty, *(n for order in sorted((ref, due + _EPOCH.toordinal()) for due, _, _, ref in pending) for n in order)))


def _plan_batch(rows: list, names: list[str]) -> pa.RecordBatch:
    """``rows`` of the columns ``names`` as a batch of the day plan; dates are days since 1970."""
    given = dict(zip(names, zip(*rows)))
    columns = []
    for name, t in zip(_PLAN_OUT, _PLAN_TYPES):
        if name not in given:
            columns.append(pa.nulls(len(rows), t))
        elif t == pa.date32():
            columns.append(pa.array(given[name], pa.int32()).cast(t))
        else:
            columns.append(pa.array(given[name], t))
    return pa.RecordBatch.from_arrays(columns, names=_PLAN_OUT)


_DAY_COLUMNS = ["record_type", "product_id", "day", "qty", "q_start", "shipped", "cycle", "sellout", "demand", "on_order"]
_MOVE_COLUMNS = ["record_type", "product_id", "day", "ref_id", "qty", "amount", "due", "cycle"]


def _plan_fold(batches, end: dt.date):
    """Per product, walk its days to ``end``: ship day totals, receive, reorder, close.

    Emits ``day`` rows (opening units, units shipped and demanded, closing units in ``qty``,
    stock cycle, sell-out flag and a digest of the orders open at the close), ``receipt`` rows (with the cycle they
    arrive in) and ``order`` rows. Days without demand have no row in ``batches``.
    """
    final, first_ref = (end - _EPOCH).days, (ORDER_EPOCH - _EPOCH).days
    key = cfg = digest = None
    q = pending_qty = cycle = 0
    pending: list = []
    following = final + 1
    days, moves = [], []

    def close(day: int, units: int) -> None:
        nonlocal q, pending, pending_qty, cycle, digest, following
        q_start = q
        shipped = min(q, units)
        q -= shipped
        sellout = 1 if (q_start > 0 and q == 0) else 0
        day_cycle = cycle
        cycle += sellout
        if pending and min(pending)[0] <= day:
            for due, oq, oc, ref in pending:
                if due == day:
                    q += oq
                    pending_qty -= oq
                    moves.append(("receipt", key, day, ref, oq, oc, due, cycle))
            pending = [order for order in pending if order[0] > day]
            digest = None
        level, lot, lead, lot_cents, purchasable = cfg
        if purchasable and level > q + pending_qty:
            ref = first_ref - day
            pending.append((day + lead, lot, lot_cents, ref))
            pending_qty += lot
            digest = None
            moves.append(("order", key, day, ref, lot, lot_cents, day + lead, None))
        if digest is None:
            digest = _digest(pending, pending_qty)
        days.append(("day", key, day, q, q_start, shipped, day_cycle, sellout, units, digest))
        following = day + 1

    def close_until(day: int) -> None:
        while following < day:
            close(following, 0)

    for rb in batches:
        row = lambda i, *names: [rb.column(name)[i].as_py() for name in names]
        ints = lambda name: lg.integers(rb, name).tolist()
        dates = rb.column("day").cast(pa.int32()).fill_null(0).to_pylist()
        for i, (p, kind, day, qty) in enumerate(zip(rb.column("product_id").to_pylist(), ints("kind"), dates, ints("qty"))):
            if p != key:
                close_until(final + 1)
                key, cfg, digest, q, pending, pending_qty, cycle, following = p, None, None, 0, [], 0, 0, final + 1
            if kind == CONFIG:
                q, following = max(qty, 0), day
                cfg = row(i, "level", "lot", "lead", "lot_cents", "purchasable")
            elif kind == OPEN_ORDER:
                amount, due, ref = row(i, "amount", "due", "ref_id")
                if due is not None:
                    pending.append(((due - _EPOCH).days, qty, amount, ref))
                pending_qty += qty
            elif following <= day <= final:
                close_until(day)
                close(day, qty)
        for rows, names in ((days, _DAY_COLUMNS), (moves, _MOVE_COLUMNS)):
            if rows:
                yield _plan_batch(rows, names)
                rows.clear()
    close_until(final + 1)
    for rows, names in ((days, _DAY_COLUMNS), (moves, _MOVE_COLUMNS)):
        if rows:
            yield _plan_batch(rows, names)


def _typed(df: DataFrame, **values) -> DataFrame:
    types = {"product_id": "bigint", "day": "date", "kind": "int", "qty": "bigint", "amount": "bigint",
             "due": "date", "ref_id": "bigint", "level": "int", "lot": "int", "lead": "int",
             "lot_cents": "bigint", "purchasable": "boolean"}
    cols = []
    for name, t in types.items():
        expr = values.get(name)
        cols.append((F.lit(None) if expr is None else expr).cast(t).alias(name))
    return df.select(*cols)


def plan_days(stock: DataFrame, open_orders: DataFrame, daily_demand: DataFrame, products: DataFrame,
              suppliers: DataFrame, start: dt.date, end: dt.date, partitions: int | None = None) -> DataFrame:
    """The day plan of every stocked product over ``[start, end]`` (see the module notes).

    ``daily_demand``: ``product_id, day, d_qty``. Each product contributes one
    row per day with demand plus its configuration and open orders. If ``stock`` has a column
    ``since``, a product starts on that day instead of ``start``.
    """
    s = date_lit(start)
    first = F.coalesce(F.col("since"), s) if "since" in stock.columns else s
    cfg = (
        stock.join(products.select("product_id", "supplier_id", "reorder_level", "reorder_quantity",
                                   "cost_price"), "product_id", "left")
        .join(suppliers.select("supplier_id", "lead_time"), "supplier_id", "left")
    )
    config_rows = _typed(
        cfg, product_id=F.col("product_id"), day=first, kind=F.lit(CONFIG), qty=F.col("q0"),
        level=F.coalesce(F.col("reorder_level"), F.lit(0)),
        lot=F.coalesce(F.col("reorder_quantity"), F.lit(0)),
        lead=F.coalesce(F.col("lead_time"), F.lit(0)),
        lot_cents=F.coalesce(cents(F.col("cost_price") * F.col("reorder_quantity")), F.lit(0)),
        purchasable=F.col("lead_time").isNotNull() & (F.coalesce(F.col("reorder_level"), F.lit(0)) > 0),
    )
    order_rows = _typed(
        open_orders.join(stock.select("product_id"), "product_id", "left_semi"),
        product_id=F.col("product_id"), kind=F.lit(OPEN_ORDER), qty=F.col("qty"), amount=F.col("cents"),
        due=F.col("due"), ref_id=F.col("purchase_id"),
    )
    day_rows = _typed(
        daily_demand, product_id=F.col("product_id"), day=F.col("day"), kind=F.lit(DAY), qty=F.col("d_qty"))
    events = config_rows.unionByName(order_rows).unionByName(day_rows)
    # Dealt by an expression: where all inputs are already dealt by product, Spark would leave this exchange out,
    # and adaptive execution may still deal an input differently afterwards.
    by_product = F.struct("product_id")
    keyed = events.repartition(partitions, by_product) if partitions else events.repartition(by_product)
    ordered = keyed.sortWithinPartitions(
        "product_id", "kind", "day", "ref_id")
    return ordered.mapInArrow(lambda batches: _plan_fold(batches, end), PLAN_SCHEMA)


def replay(stock: DataFrame, open_orders: DataFrame, lines: DataFrame, products: DataFrame,
           suppliers: DataFrame, start: dt.date, end: dt.date, partitions: int | None = None,
           work_dir: str | None = None) -> DataFrame:
    """Replay ``[start, end]`` from a stock state; returns the long ledger table.

    ``stock``: ``product_id, q0, v0`` (units, value in cents); only these
    products are replayed. ``open_orders``: ``purchase_id, product_id, due,
    qty, cents`` of orders not yet received. ``lines``: distinct valid lines
    with ``order_date``. Record types: ``sale``, ``backorder``, ``receipt``,
    ``order`` (new purchase order; ``ref_id`` is minus its order day counted
    from ``ORDER_EPOCH``) and ``snapshot``. Lines of products without stock are
    not included (they are backordered in full by :func:`unstocked_backorders`).

    With ``work_dir`` the day plan is written there once and read back, so the
    steps that use it do not repeat its fold.
    """
    s, e = date_lit(start), date_lit(end)
    stocked = (lines.where(F.col("order_date").between(s, e))
               .join(stock.select("product_id"), "product_id", "left_semi"))
    demand = stocked.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.sum("quantity").cast("bigint").alias("d_qty"))
    plan = plan_days(stock, open_orders, demand, products, suppliers, start, end, partitions)
    if work_dir:
        plan.write.mode("overwrite").parquet(f"{work_dir}/day_plan")
        plan = stock.sparkSession.read.schema(PLAN_SCHEMA).parquet(f"{work_dir}/day_plan")
    return serve_days(plan, stock, stocked, products, partitions)


def _ledger_fold(batches):
    """Sales with their cost, lost units and the stock value of every close, as rows of the long ledger table."""
    for rb, kind, result in lg.fold_costs(batches):
        lost = lg.integers(rb, "lost")
        for name, rows, columns in (
            ("sale", kind == lg.SALE, {"qty": rb.column("qty"), "amount": rb.column("amount"), "cost": pa.array(result)}),
            ("backorder", lost > 0, {"qty": rb.column("lost")}),
            ("snapshot", kind == lg.CLOSE, {"qty": rb.column("qty"), "amount": pa.array(result)}),
        ):
            idx = pa.array(np.flatnonzero(rows))
            if not len(idx):
                continue
            columns |= {c: rb.column(c) for c in ("product_id", "day", "order_id", "customer_id")} | {"ref_id": rb.column("line_id")}
            taken = {c: v.take(idx) for c, v in columns.items()} | {"record_type": pa.array([name] * len(idx))}
            yield pa.RecordBatch.from_arrays(
                [taken.get(c, pa.nulls(len(idx), t)) for c, t in _LEDGER_TYPES.items()], names=list(_LEDGER_TYPES))


def serve_days(plan: DataFrame, stock: DataFrame, lines: DataFrame, products: DataFrame,
               partitions: int | None = None) -> DataFrame:
    """The long ledger table of the product-days in ``plan``; ``stock`` is that before each product's first one."""
    days = plan.where(F.col("record_type") == "day")
    receipts = plan.where(F.col("record_type") == "receipt").select(
        "product_id", "day", "cycle", F.col("qty").alias("r_qty"), F.col("amount").alias("r_cents"))
    allocated = lg.allocate(lines, stock, receipts, keep_balances=True, days=days.select(
        "product_id", "day", F.col("q_start").alias("x_start"), F.col("q_start").alias("g_before"), "cycle"))
    moves = lg.stock_moves(allocated, stock, receipts, products).unionByName(lg.closes(days))
    # lines that shipped nothing take no part in costing, so a busy product's are spread over its days
    served = lg.in_cycles(moves, partitions, F.when(F.col("kind") == lg.LOST, F.col("day"))).mapInArrow(
        _ledger_fold, LEDGER_SCHEMA)
    null_long = F.lit(None).cast("bigint")
    return served.unionByName(plan.where(F.col("record_type").isin("receipt", "order")).select(
        "record_type", "product_id", "day", "ref_id", null_long.alias("order_id"),
        null_long.alias("customer_id"), "qty", "amount", null_long.alias("cost"), "due"))


def unstocked_backorders(lines: DataFrame, stock: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines of products without a stock row: lost in full, in the long ledger shape."""
    return (
        lines.where(F.col("order_date").between(date_lit(start), date_lit(end)))
        .join(stock.select("product_id"), "product_id", "left_anti")
        .select(F.lit("backorder").alias("record_type"), "product_id", F.col("order_date").alias("day"),
                F.col("line_id").alias("ref_id"), "order_id", "customer_id",
                F.col("quantity").cast("bigint").alias("qty"), F.lit(None).cast("bigint").alias("amount"),
                F.lit(None).cast("bigint").alias("cost"), F.lit(None).cast("date").alias("due"))
    )


def open_orders_from_export(purchase_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pending exported orders, overdue ones included: ``purchase_id, product_id, due, qty, cents``."""
    cost = F.coalesce(cents(F.col("order_cost")), cents(F.col("order_quantity") * F.col("cost_price")))
    return (
        purchase_orders.where(is_pending())
        .join(products.select("product_id", "cost_price"), "product_id", "left")
        .select("purchase_id", "product_id", F.to_date("delivery_date").alias("due"),
                F.col("order_quantity").cast("bigint").alias("qty"),
                F.coalesce(cost, F.lit(0)).cast("bigint").alias("cents"))
    )


def state_after(long_table: DataFrame, open_orders: DataFrame, day: dt.date):
    """Stock and open orders at the close of ``day`` from a replay's long table.

    Returns ``(stock, open_orders)`` in the shapes :func:`replay` takes, so a
    later period continues exactly where this one stopped.
    """
    rec = F.col("record_type")
    stock = long_table.where((rec == "snapshot") & (F.col("day") == date_lit(day))).select(
        "product_id", F.col("qty").alias("q0"), F.col("amount").alias("v0"))
    raised = long_table.where(rec == "order").select(
        F.col("ref_id").alias("purchase_id"), "product_id", "due", "qty", F.col("amount").alias("cents"))
    received = long_table.where(rec == "receipt").select("product_id", F.col("ref_id").alias("purchase_id"))
    still_open = open_orders.select("purchase_id", "product_id", "due", "qty", "cents").unionByName(raised).join(
        received, ["product_id", "purchase_id"], "left_anti")
    return stock, still_open

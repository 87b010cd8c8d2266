"""Buying sessions: a customer's order lines placed in short succession.

Sessions are found in two steps. Lines of one customer and day form parts, which are few, since two
parts lie hours apart; parts of a customer then join across midnight. So a busy customer's lines are
spread over its days, and a new line changes only the parts of its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hours without an order after which a customer's next line starts a new session.
GAP_HOURS = 4


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Number runs of rows: one begins ``GAP_HOURS`` or more after the ``end`` of the row before."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    apart: Column = F.col(start) >= F.timestamp_add("HOUR", F.lit(GAP_HOURS), F.lag(end).over(in_order))
    # lines of the same moment share a running count, and so a run
    return rows.withColumn("apart", apart).withColumn("run", F.count_if("apart").over(in_order))


def day_parts(lines: DataFrame) -> DataFrame:
    """``(customer_id, order_date, parts)``: the parts of sessions that each customer's lines of a day form.

    An order's lines share their time, so an order belongs to one part.
    """
    keys = ["customer_id", "order_date"]
    return _numbered(lines, keys, "order_ts", "order_ts").groupBy(*keys, "run").agg(
        F.min("order_ts").alias("session_start"), F.max("order_ts").alias("session_end"),
        F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("units"),
    ).groupBy(*keys).agg(F.collect_list(F.struct("session_start", "session_end", "orders", "units")).alias("parts"))


def join_parts(parts: DataFrame) -> DataFrame:
    """One row per session, from the parts of all days."""
    rows = parts.select("customer_id", F.inline("parts"))
    return _numbered(rows, ["customer_id"], "session_start", "session_end").groupBy("customer_id", "run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("orders").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"),
    ).drop("run")

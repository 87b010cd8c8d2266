"""Order-line intake: de-duplication, validation and quarantine.

Repeated deliveries of a line are identical rows, so de-duplication is a
``distinct`` over whole rows: a hash aggregate, with no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.codes import channel_code
from stockroom.sources.tables import shuffle_parts

LINE_COLUMNS = ["line_id", "order_id", "order_ts", "received_ts", "customer_id", "product_id",
                "quantity", "channel"]


#: Hours after the order within which a line must be received to count in the live ledger.
IN_TIME_HOURS = 24


def is_late() -> Column:
    """Whether a line reached the platform too long after it was ordered."""
    return F.col("received_ts") > F.timestamp_add("HOUR", F.lit(IN_TIME_HOURS), F.col("order_ts"))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (repeated deliveries of a line are identical rows)."""
    return order_lines.distinct()


def valid_lines(order_lines: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct lines with a positive quantity and a known product, with ``order_date``.

    The result is hash-partitioned by (product, order date) (into
    ``partitions`` parts, by default the session's ``spark.sql.shuffle.partitions``): that one
    exchange serves the de-duplication (copies share product and date), the
    per-day demand aggregate and the within-day allocation window, and it
    spreads a busy product over as many tasks as it has trading days. The parts are never merged,
    as the de-duplication holds all lines of a part in memory.

    If there is a column ``late``, a line counts as late only if no copy of it came in time.
    """
    known = products.select("product_id")
    keyed = order_lines.where(F.col("quantity") > 0).withColumn("order_date", F.to_date("order_ts"))
    # joins on the date add this filter; stated here, all their branches share one exchange
    keyed = keyed.where(F.col("order_date").isNotNull())
    by_key = keyed.repartition(partitions or shuffle_parts(order_lines), "product_id", "order_date")
    if "late" in keyed.columns:
        single = by_key.groupBy(*[c for c in keyed.columns if c != "late"]).agg(F.min("late").alias("late"))
    else:
        single = by_key.distinct()
    return single.join(known, "product_id", "left_semi")


def demanded(order_lines: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """:func:`valid_lines` with only ``columns`` beside each line's id, time, product and units.

    The others are then neither read nor shuffled.
    """
    return valid_lines(order_lines.select("line_id", "order_ts", "product_id", "quantity", *columns), products)


def clean_demand(valid: DataFrame) -> DataFrame:
    """Published demand rows: channel trimmed and lower-cased, columns in table order."""
    return valid.select(
        "line_id", "order_id", "order_ts", "received_ts", F.to_date("order_ts").alias("order_date"),
        "customer_id", "product_id", "quantity", channel_code().alias("channel"),
    )

"""Streaming jobs: ingest, late-line quarantine, hourly demand, stock-out alerts and buying sessions.

Each job runs its stream over all available files (``availableNow``) and
returns the resulting table. Run again with the same output and checkpoint
folders and it resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.codes import channel_code
from stockroom.functions.dates import instant_to_ntz
from stockroom.operators import demand
from stockroom.operators import ledger as lg
from stockroom.operators import sessions
from stockroom.sources.tables import read_table, write_table
from stockroom.streaming.feed import deduplicated, order_line_stream, run_folders, run_to_end, unseen, write_batch

LEDGER_OPEN = dt.date(2017, 1, 1)


def _valid_flags(batch: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select("product_id", F.lit(True).alias("_known"))
    reason = (F.when(F.coalesce(F.col("quantity"), F.lit(0)) <= 0, F.lit("not_positive_quantity"))
              .when(F.col("_known").isNull(), F.lit("unknown_product")))
    return batch.join(known, "product_id", "left").withColumn("reason", reason).drop("_known")


def order_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream order lines into a clean, de-duplicated demand table partitioned by order date.

    Lines with a non-positive quantity or an unknown product go to a
    quarantine table with their reason. Returns the demand table.
    """
    out, ck = run_folders(spark, "order_line_ingest", out_dir, checkpoint)
    products = read_table(spark, data_dir, "products").select("product_id").cache()
    stream = deduplicated(order_line_stream(spark, data_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = _valid_flags(batch.drop("event_ts"), products).persist()
        good = demand.clean_demand(flagged.where(F.col("reason").isNull()))
        write_batch(good, f"{out}/demand", batch_id, ["order_date"])
        bad = flagged.where(F.col("reason").isNotNull()).select(*demand.LINE_COLUMNS, "reason")
        write_batch(bad, f"{out}/quarantine", batch_id)
        flagged.unpersist()

    run_to_end(stream.writeStream.foreachBatch(sink), ck)
    products.unpersist()
    return _read_or_empty(spark, f"{out}/demand", _DEMAND).select(
        "line_id", "order_id", "order_ts", "received_ts", F.col("order_date").cast("date"),
        "customer_id", "product_id", "quantity", "channel")


def late_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Route lines received more than 24 hours after they were placed to a backfill table."""
    out, ck = run_folders(spark, "late_line_quarantine", out_dir, checkpoint)
    stream = order_line_stream(spark, data_dir)
    late = deduplicated(stream.where(
        F.col("received_ts") > F.timestamp_add("HOUR", F.lit(24), F.col("order_ts"))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "line_id", "product_id", F.to_date("order_ts").alias("order_date"), "received_ts",
            F.timestamp_diff("SECOND", F.col("order_ts"), F.col("received_ts")).cast("bigint")
            .alias("delay_seconds"))
        write_batch(rows, f"{out}/late_lines", batch_id, ["order_date"])

    run_to_end(late.writeStream.foreachBatch(sink), ck)
    return _read_or_empty(spark, f"{out}/late_lines", _LATE).select(
        "line_id", "product_id", F.col("order_date").cast("date"), "received_ts", "delay_seconds")


def hourly_demand_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Hourly lines and units per sales channel, late lines counted in the hour they were placed.

    The aggregate runs in update mode: every micro-batch writes the windows it
    changed, and the table's current value of a window is its row from the
    latest batch. Lines count whenever they arrive, so the state keeps a row for
    every hour and channel.
    """
    out, ck = run_folders(spark, "hourly_demand", out_dir, checkpoint)
    products = read_table(spark, data_dir, "products").select("product_id")
    lines = deduplicated(order_line_stream(spark, data_dir))
    valid = lines.where(F.col("quantity") > 0).join(products, "product_id", "left_semi")
    hourly = valid.groupBy(
        F.window("event_ts", "1 hour").alias("w"),
        F.coalesce(channel_code(), F.lit("unknown")).alias("channel"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(instant_to_ntz(F.col("w.start")).alias("window_start"), "channel",
                            "lines", "units")
        write_batch(rows, f"{out}/updates", batch_id)

    run_to_end(hourly.writeStream.outputMode("update").foreachBatch(sink), ck)
    return current_hourly_demand(spark, out)


_HOURLY = "window_start timestamp_ntz, channel string, lines long, units long, batch long"


def current_hourly_demand(spark: SparkSession, out: str) -> DataFrame:
    """Latest value of every (hour, channel) written by :func:`hourly_demand_stream`.

    Reads the latest compacted table (if any) and only the update batches
    written after it.
    """
    base = _read_or_empty(spark, f"{out}/compacted", _HOURLY)
    upto = base.agg(F.max("batch")).first()[0]
    updates = _read_or_empty(spark, f"{out}/updates", _HOURLY)
    if upto is not None:
        updates = updates.where(F.col("batch") > F.lit(upto))
        base = base.where(F.col("batch") == F.lit(upto))
    latest = F.max_by(F.struct("lines", "units"), "batch")
    return base.unionByName(updates).groupBy("window_start", "channel").agg(latest.alias("v")).select(
        "window_start", "channel", F.col("v.lines").cast("bigint").alias("lines"),
        F.col("v.units").cast("bigint").alias("units"))


def compact_hourly_demand(spark: SparkSession, out: str) -> None:
    """Fold the update log of :func:`hourly_demand_stream` into one compacted table.

    The compacted table is written as a new partition tagged with the last
    batch it covers; readers then skip the older update batches.
    """
    updates = _read_or_empty(spark, f"{out}/updates", _HOURLY)
    upto = updates.agg(F.max("batch")).first()[0]
    if upto is None:
        return
    current = current_hourly_demand(spark, out).withColumn("batch", F.lit(upto).cast("bigint"))
    current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{out}/compacted_next")
    snapshot = spark.read.schema(_HOURLY).parquet(f"{out}/compacted_next").where(F.col("batch") == F.lit(upto))
    snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{out}/compacted")


_ALERT_LINES = ("line_id long, order_ts timestamp_ntz, product_id long, quantity int, order_date date, batch long")
_DAY_TOTALS = "product_id long, day date, d_qty long, batch long"
_DAY_ALERTS = ("product_id long, day date, first_backorder_ts timestamp_ntz, backordered_lines long, "
               "backordered_units long, batch long")

_DEMAND = ("line_id long, order_id long, order_ts timestamp_ntz, received_ts timestamp_ntz, customer_id long, "
           "product_id long, quantity int, channel string, order_date date, batch long")
_LATE = "line_id long, product_id long, received_ts timestamp_ntz, delay_seconds long, order_date date, batch long"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing folder is caught here
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _on_hand(totals: DataFrame, opening: DataFrame, receipts: DataFrame) -> DataFrame:
    """``product_id, day, d_qty, on_hand``: units demanded on each day, and units in stock before its first line."""
    days = lg.balances_by_day(totals, opening, receipts)
    return days.where("d_qty > 0").select(
        "product_id", "day", "d_qty", (F.col("x_start") + F.greatest(F.lit(0), -F.col("g_before"))).alias("on_hand"))


def stockout_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """One alert per product whose lines go unserved, with running counts of unserved lines and units.

    Every line is served in its place by order time, however late it arrives. A micro-batch adds its units to
    dated totals; the balances that follow from them say on which product-days the outcome changes: those short
    of stock, before or now, that have new lines or open with another stock. Only their lines are read again, and
    their alerts replace the earlier ones. A batch thus costs as much as the days it changes, and each of its
    tables is written under its number, so a repeated batch replaces itself.
    """
    out, ck = run_folders(spark, "stockout_alerts", out_dir, checkpoint)
    products = read_table(spark, data_dir, "products")
    opening = lg.opening_state(read_table(spark, data_dir, "opening_stock"), products)
    receipts = lg.scheduled_receipts(read_table(spark, data_dir, "purchase_orders"), products, opening,
                                     LEDGER_OPEN)
    known = products.select("product_id")
    valid = order_line_stream(spark, data_dir).where(F.col("quantity") > 0).join(known, "product_id", "left_semi")

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _read_or_empty(spark, f"{out}/lines", _ALERT_LINES)
        new = unseen(batch.withColumn("order_date", F.to_date("order_ts")), lines.where(F.col("batch") < batch_id))
        write_batch(new.select("line_id", "order_ts", "product_id", "quantity", "order_date"), f"{out}/lines", batch_id,
                    ["order_date"])
        lines = spark.read.schema(_ALERT_LINES).parquet(f"{out}/lines").where(F.col("batch") <= batch_id)
        write_batch(lines.where(F.col("batch") == batch_id).groupBy("product_id", F.col("order_date").alias("day")).agg(
            F.sum("quantity").alias("d_qty")), f"{out}/totals", batch_id)
        totals = spark.read.schema(_DAY_TOTALS).parquet(f"{out}/totals").where(F.col("batch") <= batch_id)
        added = totals.where(F.col("batch") == batch_id).select("product_id", "day", F.lit(True).alias("added"))
        totals = totals.join(added.select("product_id").distinct(), "product_id", "left_semi")
        before = _on_hand(totals.where(F.col("batch") < batch_id), opening, receipts).select(
            "product_id", "day", F.col("d_qty").alias("old_qty"), F.col("on_hand").alias("old_on_hand"))
        changed = (_on_hand(totals, opening, receipts).join(before, ["product_id", "day"], "left")
                   .join(added, ["product_id", "day"], "left")
                   .where("(added or on_hand <> old_on_hand) and (d_qty > on_hand or old_qty > old_on_hand)")
                   .select("product_id", "day", "on_hand", (F.col("d_qty") > F.col("on_hand")).alias("short")))
        write_table(changed, f"{out}/_changed/batch={batch_id}")
        changed = spark.read.parquet(f"{out}/_changed/batch={batch_id}")
        short = changed.where("short").select("product_id", F.col("day").alias("order_date"), F.col("on_hand").alias("x_start"))
        served = lg.serve_within_days(lines.join(short, ["product_id", "order_date"]))
        alerts = served.where("backorder_qty > 0").groupBy("product_id", F.col("order_date").alias("day")).agg(
            F.min("order_ts").alias("first_backorder_ts"), F.count("*").alias("backordered_lines"),
            F.sum("backorder_qty").cast("bigint").alias("backordered_units"))
        settled = changed.where("not short").select(
            "product_id", "day", F.lit(None).cast("timestamp_ntz").alias("first_backorder_ts"),
            F.lit(0).cast("bigint").alias("backordered_lines"), F.lit(0).cast("bigint").alias("backordered_units"))
        write_batch(alerts.unionByName(settled), f"{out}/alerts", batch_id)

    run_to_end(valid.writeStream.foreachBatch(sink), ck)
    return current_alerts(spark, out)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts of :func:`stockout_alerts_stream` so far: the latest word on each product-day, summed up by product."""
    latest = F.max_by(F.struct("first_backorder_ts", "backordered_lines", "backordered_units"), "batch")
    return (_read_or_empty(spark, f"{out}/alerts", _DAY_ALERTS).groupBy("product_id", "day").agg(latest.alias("a"))
            .where("a.backordered_lines > 0").groupBy("product_id").agg(
                F.min("a.first_backorder_ts").alias("first_backorder_ts"),
                F.sum("a.backordered_lines").cast("bigint").alias("backordered_lines"),
                F.sum("a.backordered_units").cast("bigint").alias("backordered_units")))


_SESSION_LINES = ("line_id long, order_id long, order_ts timestamp_ntz, customer_id long, quantity int, "
                  "order_date date, batch long")
_DAY_PARTS = ("customer_id long, order_date date, parts array<struct<session_start: timestamp_ntz, "
              "session_end: timestamp_ntz, orders: long, units: long>>, batch long")


def buying_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Every customer's orders grouped into sessions that lie at least four hours apart.

    A micro-batch restates the customers' days that it adds lines to, and reads only those dates again. A late
    line may so extend a session or join two.
    """
    out, ck = run_folders(spark, "buying_sessions", out_dir, checkpoint)
    known = read_table(spark, data_dir, "products").select("product_id")
    valid = order_line_stream(spark, data_dir).where(
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull()).join(known, "product_id", "left_semi")

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = _read_or_empty(spark, f"{out}/lines", _SESSION_LINES)
        new = unseen(batch.withColumn("order_date", F.to_date("order_ts")), lines.where(F.col("batch") < batch_id))
        write_batch(new.select("line_id", "order_id", "order_ts", "customer_id", "quantity", "order_date"), f"{out}/lines",
                    batch_id, ["order_date"])
        lines = _read_or_empty(spark, f"{out}/lines", _SESSION_LINES).where(F.col("batch") <= batch_id)
        added = lines.where(F.col("batch") == batch_id).select("customer_id", "order_date").distinct()
        write_batch(sessions.day_parts(lines.join(added, ["customer_id", "order_date"], "left_semi")), f"{out}/parts", batch_id)

    run_to_end(valid.writeStream.foreachBatch(sink), ck)
    return current_sessions(spark, out)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions of :func:`buying_sessions_stream` so far, from the latest word on each customer's day."""
    latest = _read_or_empty(spark, f"{out}/parts", _DAY_PARTS).groupBy("customer_id", "order_date").agg(
        F.max_by("parts", "batch").alias("parts"))
    return sessions.join_parts(latest)


ORDER_LINE_INGEST_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT line_id, order_id, order_ts, received_ts, CAST(order_ts AS DATE) AS order_date, customer_id,
       product_id, quantity, lower(trim(channel)) AS channel
FROM l WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)
"""

LATE_LINE_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT line_id, product_id, CAST(order_ts AS DATE) AS order_date, received_ts,
       CAST((epoch_us(received_ts) - epoch_us(order_ts)) // 1000000 AS BIGINT) AS delay_seconds
FROM l WHERE received_ts > order_ts + INTERVAL 24 HOUR
"""

HOURLY_DEMAND_STREAM_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
SELECT date_trunc('hour', order_ts) AS window_start, coalesce(lower(trim(channel)), 'unknown') AS channel,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM l WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)
GROUP BY 1, 2
"""

BUYING_SESSIONS_STREAM_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
v AS (SELECT * FROM l WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
o AS (SELECT customer_id, order_ts, order_id, sum(quantity) AS units FROM v GROUP BY ALL),
b AS (SELECT *, CAST(order_ts >= lag(order_ts) OVER w + INTERVAL 4 HOUR AS INTEGER) AS apart
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)),
s AS (SELECT *, sum(coalesce(apart, 0)) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS session FROM b)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units
FROM s GROUP BY customer_id, session
"""

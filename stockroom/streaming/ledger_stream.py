"""The stock ledger kept live from the order-line stream.

Every micro-batch appends its new lines to the accumulated demand. Days are
closed by event time: a line counts if it is received within 24 hours of its
order, so once lines received a day after the end of a business day have
arrived, that day is complete. The days since the last close are replayed from the stored state with
:func:`stockroom.operators.replay.replay`, the same fold the backfill uses,
and the new state (stock and open orders) is written for the next close.
Later lines, and lines that land only after their day was closed, are written
to a late table instead of being applied;
:func:`stockroom.plans.backfill.late_line_backfill` restates a ledger with them.

All outputs are written per micro-batch id, so a batch replayed after a
failure rewrites its own files and the job resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.money import from_cents
from stockroom.operators import demand, replay
from stockroom.operators import ledger as lg
from stockroom.sources.tables import read_table, write_table
from stockroom.streaming.feed import order_line_stream, run_folders, run_to_end, unseen, write_batch

LEDGER_OPEN = dt.date(2017, 1, 1)

_LINES_SCHEMA = (
    "line_id long, order_id long, order_ts timestamp_ntz, received_ts timestamp_ntz, customer_id long, "
    "product_id long, quantity int, channel string, order_date date, batch long")
_PROGRESS_SCHEMA = "max_received_ts timestamp_ntz, closed_through date, state_batch long, batch long"


class LedgerStore:
    """The written state of a live ledger under one output folder."""

    def __init__(self, spark: SparkSession, data_dir: str, out: str):
        self.spark, self.out = spark, out
        self.products = read_table(spark, data_dir, "products")
        self.suppliers = read_table(spark, data_dir, "suppliers")
        self.opening = lg.opening_state(read_table(spark, data_dir, "opening_stock"), self.products)
        self.exported_orders = replay.open_orders_from_export(
            read_table(spark, data_dir, "purchase_orders"), self.products)

    def _read(self, name: str, schema: str) -> DataFrame:
        """A table of the store; empty before its first write."""
        try:
            df = self.spark.read.schema(schema).parquet(f"{self.out}/{name}")
            df.schema  # resolves the path now, so a missing folder is caught here
            return df
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def progress(self, before_batch: int | None = None):
        """``(latest time of receipt, closed through, state batch)`` after the batches before ``before_batch``."""
        rows = self._read("progress", _PROGRESS_SCHEMA)
        if before_batch is not None:
            rows = rows.where(F.col("batch") < F.lit(before_batch))
        last = rows.orderBy(F.col("batch").desc()).limit(1).collect()
        if not last:
            return None, LEDGER_OPEN - dt.timedelta(days=1), None
        r = last[0]
        return r.max_received_ts, r.closed_through, r.state_batch

    def state(self, state_batch):
        if state_batch is None:
            return self.opening, self.exported_orders
        base = f"{self.out}/state/batch={state_batch}"
        return self.spark.read.parquet(f"{base}/stock"), self.spark.read.parquet(f"{base}/orders")

    def lines(self) -> DataFrame:
        return self._read("lines", _LINES_SCHEMA)

    def replay_period(self, first: dt.date, last: dt.date, state_batch,
                      work: str) -> tuple[DataFrame, DataFrame]:
        stock, orders = self.state(state_batch)
        period = self.lines().drop("batch").where(F.col("order_date").between(F.lit(first), F.lit(last)))
        long_table = replay.replay(stock, orders, period, self.products, self.suppliers, first, last,
                                   work_dir=work)
        return long_table.unionByName(replay.unstocked_backorders(period, stock, first, last)), orders

    def step(self, batch_id: int) -> None:
        """Close every day the watermark has passed since the last close."""
        max_ts, closed, state_batch = self.progress(batch_id)
        batch_max = self.lines().where(F.col("batch") == F.lit(batch_id)).agg(F.max("received_ts")).first()[0]
        if batch_max is not None and (max_ts is None or batch_max > max_ts):
            max_ts = batch_max
        if max_ts is not None:
            last = (max_ts - dt.timedelta(hours=demand.IN_TIME_HOURS)).date() - dt.timedelta(days=1)
            if last > closed:
                long_table, orders = self.replay_period(closed + dt.timedelta(days=1), last, state_batch,
                                                        f"{self.out}/_work/batch={batch_id}")
                write_batch(long_table, f"{self.out}/ledger", batch_id, ["record_type"])
                written = (self.spark.read.parquet(f"{self.out}/ledger")
                           .where(F.col("batch") == F.lit(batch_id)).drop("batch"))
                new_stock, new_orders = replay.state_after(written, orders, last)
                write_table(new_stock, f"{self.out}/state/batch={batch_id}/stock")
                write_table(new_orders, f"{self.out}/state/batch={batch_id}/orders")
                closed, state_batch = last, batch_id
        row = self.spark.createDataFrame([(max_ts, closed, state_batch)],
                                         "max_received_ts timestamp_ntz, closed_through date, state_batch long")
        write_batch(row, f"{self.out}/progress", batch_id)

    def close_rest(self) -> None:
        """Close every remaining seen day, as if the watermark had passed the end of the feed.

        Written apart from the stream's own output and replaced on every call,
        so a stream resumed later is not disturbed.
        """
        _, closed, state_batch = self.progress()
        path = f"{self.out}/final_ledger"
        last = self.lines().agg(F.max("order_date")).first()[0]
        if last is None or last <= closed:
            write_table(self.spark.createDataFrame([], replay.LEDGER_SCHEMA), path)
            return
        long_table, _ = self.replay_period(closed + dt.timedelta(days=1), last, state_batch, f"{self.out}/_work/final")
        write_table(long_table, path)

    def snapshots(self) -> DataFrame:
        schema = replay.LEDGER_SCHEMA + ", batch long"
        parts = [self._read("ledger", schema).drop("batch"),
                 self._read("final_ledger", replay.LEDGER_SCHEMA)]
        snaps = parts[0].unionByName(parts[1]).where(F.col("record_type") == "snapshot")
        return snaps.select("product_id", F.col("day").alias("inventory_date"),
                            F.col("qty").alias("quantity"), from_cents(F.col("amount")).alias("cost_value"))


def stock_ledger_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, final: bool = True) -> DataFrame:
    """Keep the stock ledger live from the order-line stream; returns the daily snapshots so far.

    With ``final`` the run ends by closing every day seen, as if the
    watermark had passed the end of the feed; leave it off while more files
    may still arrive.
    """
    out, ck = run_folders(spark, "stock_ledger_stream", out_dir, checkpoint)
    store = LedgerStore(spark, data_dir, out)
    known = store.products.select("product_id")
    valid = order_line_stream(spark, data_dir).where(F.col("quantity") > 0).join(known, "product_id", "left_semi")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return  # nothing arrived: the stored state stays current
            _, closed, _ = store.progress(batch_id)
            known_lines = store.lines().where(F.col("batch") < F.lit(batch_id))
            new = unseen(batch.drop("event_ts").withColumn("order_date", F.to_date("order_ts")), known_lines)
            late = demand.is_late() | (F.col("order_date") <= F.lit(closed))
            write_batch(new.where(late), f"{out}/late_lines", batch_id)
            write_batch(new.where(~late).sortWithinPartitions("order_date"), f"{out}/lines", batch_id)
            store.step(batch_id)
        finally:
            batch.unpersist()

    run_to_end(valid.writeStream.foreachBatch(sink), ck)
    if final:
        store.close_rest()
    else:
        write_table(spark.createDataFrame([], replay.LEDGER_SCHEMA), f"{out}/final_ledger")
    return store.snapshots()

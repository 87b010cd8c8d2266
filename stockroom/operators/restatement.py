"""A stored stock ledger that late order lines correct.

The ledger of :mod:`stockroom.operators.replay` is kept in versions. The first one holds all of it; each batch
of late lines adds one that holds only the product-days it restates, and readers take every product-day from
the latest version that has it.

A batch starts its products again from their stored state before their first late line. Days are planned anew
from stored day totals, a row for each product and day. A product is done on the first day after its late lines
that closes sold out, as before, with the same orders open: all that follows is then the same. Order lines are
read, served and costed again only up to that day.

A version counts once its ``restated`` table is written, which comes last, so a job that stops halfway leaves
the ledger as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import date_lit
from stockroom.operators import replay
from stockroom.sources.tables import write_table

_RESTATED = "product_id long, first date, last date, version int"


class StoredLedger:
    """The ledger of ``[start, end]`` under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, start: dt.date, end: dt.date):
        self.spark, self.root, self.start, self.end = spark, root.rstrip("/"), start, end

    def _restated(self) -> DataFrame:
        return self.spark.read.schema(_RESTATED).parquet(f"{self.root}/restated")

    def version(self) -> int | None:
        """The latest complete version, or None before the first."""
        try:
            return self._restated().agg(F.max("version")).first()[0]
        except AnalysisException:
            return None

    def _write(self, version: int, ledger: DataFrame, days: DataFrame, restated: DataFrame) -> None:
        write_table(ledger, f"{self.root}/ledger/version={version}")
        write_table(days, f"{self.root}/days/version={version}")
        write_table(restated, f"{self.root}/restated/version={version}")

    def _read(self, name: str, schema: str, version: int | None) -> DataFrame:
        upto = self.version() if version is None else version
        rows = self.spark.read.schema(f"{schema}, version int").parquet(f"{self.root}/{name}").where(F.col("version") <= upto)
        later = self._restated().where((F.col("version") <= upto) & (F.col("version") > 0)).alias("later")
        return rows.alias("own").join(
            later, (F.col("own.product_id") == F.col("later.product_id")) & (F.col("later.version") > F.col("own.version"))
            & F.col("own.day").between(F.col("later.first"), F.col("later.last")), "left_anti").drop("version")

    def ledger(self, version: int | None = None) -> DataFrame:
        """The long ledger table as of ``version``, by default the latest."""
        return self._read("ledger", replay.LEDGER_SCHEMA, version)

    def days(self, version: int | None = None) -> DataFrame:
        """The day plan as of ``version``."""
        return self._read("days", replay.PLAN_SCHEMA, version)

    def create(self, stock: DataFrame, open_orders: DataFrame, lines: DataFrame, products: DataFrame,
               suppliers: DataFrame) -> None:
        """Write the first version from ``lines``; the other arguments are those of :func:`replay.replay`."""
        work = f"{self.root}/_work/version=0"
        table = replay.replay(stock, open_orders, lines, products, suppliers, self.start, self.end, work_dir=work).unionByName(
            replay.unstocked_backorders(lines, stock, self.start, self.end))
        plan = self.spark.read.schema(replay.PLAN_SCHEMA)
        write_table(table, f"{self.root}/ledger/version=0")
        write_table(plan.parquet(f"{work}/day_plan"), f"{self.root}/days/version=0")
        write_table(self.spark.createDataFrame([(None, None, None)], "product_id long, first date, last date"),
                    f"{self.root}/restated/version=0")

    def apply(self, late: DataFrame, lines: DataFrame, stock: DataFrame, open_orders: DataFrame, products: DataFrame,
              suppliers: DataFrame, all_lines: DataFrame | None = None) -> int:
        """Serve ``late`` lines in their place; returns the version that holds the result.

        ``lines`` are those in the ledger so far; late ones may be among them. The other arguments are those the
        ledger began with. Lines that it already holds change nothing, so a batch may be applied again.

        Where it is known that the ledger holds none of the late lines, ``all_lines`` may give ``lines`` and ``late``
        as one table with every line once. They are then neither looked up in the ledger nor told apart again.
        """
        before = self.version()
        version, s = before + 1, date_lit(self.start)
        work = f"{self.root}/_work/version={version}"
        table, days = self.ledger(before), self.days(before)
        late = late.where(F.col("order_date").between(s, date_lit(self.end)))
        write_table(late if all_lines is not None else self._not_held(late, table, f"{work}/given"), f"{work}/late")
        late = self.spark.read.parquet(f"{work}/late")
        if late.isEmpty():
            return before
        touched = late.join(stock.select("product_id"), "product_id", "left_semi").groupBy("product_id").agg(
            F.min("order_date").alias("since"), F.max("order_date").alias("latest"))
        begun = self._state_before(touched, table, days, stock)
        plan = self._plan_again(touched, begun, late, table, days, open_orders, products, suppliers)
        write_table(plan, f"{work}/day_plan")
        plan = self.spark.read.schema(replay.PLAN_SCHEMA).parquet(f"{work}/day_plan")
        write_table(self._until_equal(begun, plan, table, days), f"{work}/restated")
        restated = self.spark.read.parquet(f"{work}/restated")
        kept = plan.join(restated, "product_id").where(F.col("day") <= F.col("last")).select(plan.columns)
        if all_lines is None:
            all_lines = lines.join(late.select("line_id", "order_date"), ["line_id", "order_date"], "left_anti").select(
                late.columns).unionByName(late)
        again = all_lines.join(restated, "product_id").where(
            F.col("order_date").between(F.col("first"), F.col("last"))).select(late.columns)
        ledger = replay.serve_days(kept, begun, again, products).unionByName(
            replay.unstocked_backorders(late, stock, self.start, self.end))
        self._write(version, ledger, kept, restated)
        return version

    def _not_held(self, late: DataFrame, table: DataFrame, path: str) -> DataFrame:
        """The lines of ``late``, each once, that the ledger ``table`` doesn't have; ``late`` is written to ``path``."""
        key = ["product_id", "order_date", "line_id"]
        write_table(late.dropDuplicates(["line_id"]), path)
        given = self.spark.read.parquet(path)
        held = table.where(F.col("record_type").isin("sale", "backorder")).select(
            "product_id", F.col("day").alias("order_date"), F.col("ref_id").alias("line_id")).join(given, key, "left_semi")
        return given.join(held, key, "left_anti")

    def _state_before(self, touched: DataFrame, table: DataFrame, days: DataFrame, stock: DataFrame) -> DataFrame:
        """Units and value of each product before its first late line, with that day as ``since``; ``latest`` is its last."""
        closes = table.where(F.col("record_type") == "snapshot").select(
            "product_id", F.date_add("day", 1).alias("since"), F.col("amount").alias("value"))
        opens = days.where(F.col("record_type") == "day").select("product_id", F.col("day").alias("since"), "q_start")
        return (touched.join(opens, ["product_id", "since"])
                .join(closes, ["product_id", "since"], "left").join(stock.select("product_id", "v0"), "product_id")
                .select("product_id", F.col("q_start").alias("q0"), F.coalesce("value", "v0").alias("v0"), "since", "latest"))

    def _plan_again(self, touched: DataFrame, begun: DataFrame, late: DataFrame, table: DataFrame, days: DataFrame,
                    open_orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
        """The day plan of the touched products from their first late line on."""
        demand = days.where(F.col("record_type") == "day").select("product_id", "day", "demand").unionByName(
            late.select("product_id", F.col("order_date").alias("day"), F.col("quantity").cast("long").alias("demand")))
        demand = demand.join(touched, "product_id").where("day >= since").groupBy("product_id", "day").agg(
            F.sum("demand").alias("d_qty"))
        moves = table.join(touched, "product_id").where("day < since")
        raised = moves.where(F.col("record_type") == "order").select(
            F.col("ref_id").alias("purchase_id"), "product_id", "due", "qty", F.col("amount").alias("cents"))
        received = moves.where(F.col("record_type") == "receipt").select("product_id", F.col("ref_id").alias("purchase_id"))
        still_open = open_orders.join(touched, "product_id", "left_semi").select(raised.columns).unionByName(raised).join(
            received, ["product_id", "purchase_id"], "left_anti")
        return replay.plan_days(begun, still_open, demand, products, suppliers, self.start, self.end)

    def _until_equal(self, begun: DataFrame, plan: DataFrame, table: DataFrame, days: DataFrame) -> DataFrame:
        """The days of each product that may differ: from its first late line to the first close that tells nothing of them."""
        rec = F.col("record_type")
        empty = table.where((rec == "snapshot") & (F.col("qty") == 0) & (F.col("amount") == 0)).select("product_id", "day")
        old = days.where(rec == "day").select("product_id", "day", F.col("on_order").alias("old_on_order"))
        # a sale that empties the stock takes all its value
        sold_out = (F.col("qty") == 0) & ((F.col("cycle") + F.col("sellout") > 0) | (F.col("v0") == 0))
        met = (plan.where(rec == "day").join(begun, "product_id").where(sold_out & (F.col("day") >= F.col("latest")))
               .join(empty, ["product_id", "day"]).join(old, ["product_id", "day"]).where("on_order = old_on_order"))
        last = met.groupBy("product_id").agg(F.min("day").alias("last"))
        return begun.join(last, "product_id", "left").select(
            "product_id", F.col("since").alias("first"), F.coalesce("last", date_lit(self.end)).alias("last"))

    def changed_closes(self, before: int = 0) -> DataFrame:
        """Closes that differ from those of version ``before``: ``product_id, day``, units and cents of both."""
        restated = self._restated().where(F.col("version") > before).groupBy("product_id").agg(
            F.min("first").alias("first"), F.max("last").alias("last"))

        def closes(version: int | None, name: str) -> DataFrame:
            return (self.ledger(version).where(F.col("record_type") == "snapshot").join(restated, "product_id")
                    .where(F.col("day").between(F.col("first"), F.col("last")))
                    .select("product_id", "day", F.col("qty").alias(f"{name}qty"), F.col("amount").alias(f"{name}cents")))

        return closes(before, "old_").join(closes(None, ""), ["product_id", "day"]).where("old_qty <> qty or old_cents <> cents")

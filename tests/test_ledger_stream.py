import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockroom.functions.money import from_cents
from stockroom.operators.restatement import StoredLedger
from stockroom.plans import backfill
from stockroom.streaming.ledger_stream import stock_ledger_stream


def _rows(df):
    return sorted(map(tuple, df.select("product_id", "inventory_date", "quantity", "cost_value").collect()))


@pytest.fixture(scope="module")
def in_time(spark, data_root, scratch):
    """Closes of the ledger of all lines that were received within a day."""
    backfill.late_line_backfill(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/in-time")
    ledger = StoredLedger(spark, f"{scratch}/in-time", backfill.YEAR_START, backfill.YEAR_END).ledger(0)
    return _rows(ledger.where("record_type = 'snapshot'").select(
        "product_id", F.col("day").alias("inventory_date"), F.col("qty").alias("quantity"),
        from_cents(F.col("amount")).alias("cost_value")))


def test_stream_equals_the_batch_ledger(spark, data_root, in_time):
    assert _rows(stock_ledger_stream(spark, os.path.join(data_root, "sf0.001"))) == in_time


def test_stream_resumes_across_a_stop(spark, data_root, scratch, in_time):
    src = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for name in ("products", "suppliers", "opening_stock", "purchase_orders"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{landing}/{name}.parquet")
    lines = pq.read_table(f"{src}/order_lines.parquet")
    cut = lines.column("received_ts")[len(lines) // 2]
    early = lines.filter(pc.less(lines.column("received_ts"), cut))
    later = lines.filter(pc.greater_equal(lines.column("received_ts"), cut))
    pq.write_table(early, f"{landing}/order_lines-1.parquet")
    work = tempfile.mkdtemp(prefix="ledger-", dir=scratch)
    out, ck = f"{work}/out", f"{work}/ck"
    stock_ledger_stream(spark, landing, out, ck, final=False)
    pq.write_table(later, f"{landing}/order_lines-2.parquet")
    resumed = stock_ledger_stream(spark, landing, out, ck, final=True)
    assert _rows(resumed) == in_time

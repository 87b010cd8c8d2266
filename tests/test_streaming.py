import os

import pytest
from pyspark.sql import functions as F

from stockroom.plans import ledger
from stockroom.streaming import jobs
from tests.oracle import assert_matches


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_ingest_matches_batch_rules(spark, data_dir):
    assert_matches(jobs.order_line_ingest(spark, data_dir), data_dir, jobs.ORDER_LINE_INGEST_SQL)


def test_ingest_resumes_without_repeating(spark, data_dir, scratch):
    tag = os.path.basename(data_dir)
    out, ck = f"{scratch}/ingest-resume-{tag}", f"{scratch}/ingest-resume-ck-{tag}"
    first = jobs.order_line_ingest(spark, data_dir, out, ck).count()
    again = jobs.order_line_ingest(spark, data_dir, out, ck)
    assert again.count() == first
    assert again.groupBy("line_id").count().where("count > 1").count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{data_dir}/order_lines.parquet").select("line_id").distinct().count()
    assert first + quarantined.select("line_id").distinct().count() == total


def test_late_lines(spark, data_dir):
    assert_matches(jobs.late_line_quarantine(spark, data_dir), data_dir, jobs.LATE_LINE_QUARANTINE_SQL)


def test_hourly_demand(spark, data_dir):
    assert_matches(jobs.hourly_demand_stream(spark, data_dir), data_dir, jobs.HOURLY_DEMAND_STREAM_SQL)


def test_buying_sessions(spark, data_dir):
    assert_matches(jobs.buying_sessions_stream(spark, data_dir), data_dir, jobs.BUYING_SESSIONS_STREAM_SQL)


def test_stockout_alerts_equal_batch_allocation(spark, data_dir):
    got = {tuple(r) for r in jobs.stockout_alerts_stream(spark, data_dir).collect()}
    alloc = ledger.allocate_orders(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/order_lines.parquet").select("line_id", "order_ts").distinct(),
        "line_id")
    want = {
        tuple(r) for r in alloc.where("backorder_qty > 0").groupBy("product_id").agg(
            F.min("order_ts"), F.count(F.lit(1)), F.sum("backorder_qty").cast("bigint")).collect()
    }
    assert got == want


def test_stockout_alerts_resume_across_a_stop(spark, data_root, scratch):
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    src = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="alerts-landing-", dir=scratch)
    for name in ("products", "opening_stock", "purchase_orders"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{landing}/{name}.parquet")
    lines = pq.read_table(f"{src}/order_lines.parquet")
    cut = lines.column("received_ts")[len(lines) // 2]
    pq.write_table(lines.filter(pc.less(lines.column("received_ts"), cut)), f"{landing}/order_lines-1.parquet")
    work = tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    jobs.stockout_alerts_stream(spark, landing, f"{work}/out", f"{work}/ck")
    pq.write_table(lines.filter(pc.greater_equal(lines.column("received_ts"), cut)),
                   f"{landing}/order_lines-2.parquet")
    resumed = {tuple(r) for r in jobs.stockout_alerts_stream(spark, landing, f"{work}/out", f"{work}/ck").collect()}
    batch = {tuple(r) for r in jobs.stockout_alerts_stream(spark, src).collect()}
    assert resumed == batch


def test_hourly_compaction_keeps_the_answer(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "hourly-compact")
    before = sorted(map(tuple, jobs.hourly_demand_stream(spark, d, out, f"{out}-ck").collect()))
    jobs.compact_hourly_demand(spark, out)
    after = sorted(map(tuple, jobs.current_hourly_demand(spark, out).collect()))
    assert before == after

"""A ledger that late lines correct equals one that had all lines from the start."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockroom.operators import demand, replay
from stockroom.operators import ledger as lg
from stockroom.operators.restatement import StoredLedger
from stockroom.plans import backfill
from stockroom.plans.common import Tables


def _same(a, b):
    return a.select(b.columns).exceptAll(b).count() == 0 and b.exceptAll(a.select(b.columns)).count() == 0


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root, scratch):
    folder, out = f"{data_root}/{request.param}", f"{scratch}/late-{request.param}"
    full = f"{scratch}/late-full-{request.param}"
    backfill.stock_ledger_backfill(spark, folder, full)
    return folder, out, full, backfill.late_line_backfill(spark, folder, out)


def test_corrected_ledger_equals_the_backfill(spark, case):
    folder, out, full, changed = case
    for name, fact in backfill.corrected_facts(spark, out, folder).items():
        assert _same(fact, spark.read.parquet(f"{full}/{name}")), name
    store = StoredLedger(spark, out, backfill.YEAR_START, backfill.YEAR_END)
    closes = [store.ledger(v).where("record_type = 'snapshot'").select("product_id", "day", "qty", "amount") for v in (0, 1)]
    differ = closes[1].exceptAll(closes[0]).count()
    assert changed.count() == differ > 0


def test_products_stop_where_the_ledgers_meet(spark, case):
    restated = spark.read.parquet(f"{case[1]}/restated").where("version = 1")
    assert restated.where(F.col("last") < F.lit(backfill.YEAR_END)).count() > 0


def test_applying_again_changes_nothing(spark, case):
    folder, out, _, changed = case
    before = changed.collect()
    again = backfill.late_line_backfill(spark, folder, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, before))
    assert StoredLedger(spark, out, backfill.YEAR_START, backfill.YEAR_END).version() == 1


def test_batches_in_any_order(spark, case, scratch):
    folder, out, full, _ = case
    t = Tables(spark, folder)
    lines = demand.valid_lines(t.order_lines, t.products).cache()
    late, held = lines.where(demand.is_late()), lines.where(~demand.is_late())
    stock = lg.opening_state(t.opening_stock, t.products)
    orders = replay.open_orders_from_export(t.purchase_orders, t.products)
    store = StoredLedger(spark, f"{out}-batches", backfill.YEAR_START, backfill.YEAR_END)
    store.create(stock, orders, held, t.products, t.suppliers)
    for batch in (late.where("order_date >= '2017-08-01'"), late.where("order_date < '2017-08-01' and line_id % 2 = 0"), late):
        store.apply(batch, held, stock, orders, t.products, t.suppliers)
        held = held.unionByName(batch).dropDuplicates(["line_id"])
    assert store.version() == 3
    assert _same(store.ledger(), spark.read.parquet(f"{full}/ledger"))


def test_a_job_that_stops_halfway_leaves_the_ledger(spark, case):
    """Files of a version without its last table are ignored."""
    _, out, full, _ = case
    spark.read.parquet(f"{full}/ledger").limit(50).write.parquet(f"{out}/ledger/version=2")
    store = StoredLedger(spark, out, backfill.YEAR_START, backfill.YEAR_END)
    assert store.version() == 1 and _same(store.ledger(), spark.read.parquet(f"{full}/ledger"))


def test_ledger_and_correction_share_their_lines(spark, data_root, scratch, monkeypatch):
    cleaned, original = [], demand.demanded
    monkeypatch.setattr(demand, "demanded", lambda *given: cleaned.append(original(*given)) or cleaned[-1])
    backfill.late_line_backfill(spark, f"{data_root}/sf0.001", f"{scratch}/late-once")
    assert len(cleaned) == 1 and not cleaned[0].is_cached


def test_a_line_with_a_copy_in_time_is_not_late(spark):
    at = dt.datetime(2017, 3, 1, 9)
    lines = spark.createDataFrame(
        [(1, at, 7, 2, True), (1, at, 7, 2, False), (2, at, 7, 3, True), (2, at, 7, 3, True)],
        "line_id long, order_ts timestamp_ntz, product_id long, quantity int, late boolean")
    found = demand.demanded(lines, spark.createDataFrame([(7,)], "product_id long"), "late").collect()
    assert sorted((r.line_id, r.late) for r in found) == [(1, False), (2, True)]

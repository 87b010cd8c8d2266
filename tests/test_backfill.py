import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import demand
from stockroom.plans import backfill
from stockroom.plans.common import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run(request, spark, data_root, scratch):
    d = os.path.join(data_root, request.param)
    out = os.path.join(scratch, f"backfill-{request.param}")
    snaps = backfill.stock_ledger_backfill(spark, d, out)
    return d, out, snaps


def test_every_line_is_shipped_or_lost(spark, run):
    d, out, _ = run
    t = Tables(spark, d)
    lines = demand.valid_lines(t.order_lines, t.products)
    demanded = lines.agg(F.sum("quantity")).first()[0]
    shipped = spark.read.parquet(f"{out}/sales_fact").agg(F.sum("quantity")).first()[0] or 0
    lost = spark.read.parquet(f"{out}/backorders_fact").agg(F.sum("quantity")).first()[0] or 0
    assert shipped + lost == demanded


def test_units_and_cents_are_conserved(spark, run):
    d, out, snaps = run
    long_table = spark.read.parquet(f"{out}/ledger")
    per = long_table.groupBy("product_id").agg(
        F.sum(F.when(F.col("record_type") == "sale", F.col("qty"))).alias("sold"),
        F.sum(F.when(F.col("record_type") == "sale", F.col("cost"))).alias("cogs"),
        F.sum(F.when(F.col("record_type") == "receipt", F.col("qty"))).alias("got"),
        F.sum(F.when(F.col("record_type") == "receipt", F.col("amount"))).alias("paid"))
    closing = spark.read.parquet(f"{out}/inventory_fact")
    from stockroom.operators import ledger as lg
    t = Tables(spark, d)
    opening = lg.opening_state(t.opening_stock, t.products)
    rows = opening.join(per, "product_id", "left").join(closing, "product_id").collect()
    for r in rows:
        q = max(r.q0, 0) + (r.got or 0) - (r.sold or 0)
        v = r.v0 + (r.paid or 0) - (r.cogs or 0)
        assert r.quantity == q
        assert int(r.cost_price * 100) == v
    assert snaps.where("quantity < 0").count() == 0


def test_snapshots_are_dense(spark, run):
    d, _, snaps = run
    n = Tables(spark, d).opening_stock.select("product_id").distinct().count()
    assert snaps.count() == n * 365
    assert snaps.groupBy("product_id", "inventory_date").count().where("count > 1").count() == 0


def test_purchase_ids_continue_the_sequence(spark, run):
    d, out, _ = run
    po = spark.read.parquet(f"{out}/purchase_fact")
    assert po.groupBy("purchase_id").count().where("count > 1").count() == 0
    exported_max = Tables(spark, d).purchase_orders.agg(F.max("purchase_id")).first()[0]
    new = po.where(F.col("purchase_id") > exported_max)
    n = new.count()
    if n:
        assert new.agg(F.max("purchase_id")).first()[0] == exported_max + n


def test_daily_purchase_orders_and_policy_backtest(spark, sf0001, scratch):
    orders = backfill.daily_purchase_orders(spark, sf0001, f"{scratch}/daily-orders").orderBy("purchase_id").collect()
    exported = Tables(spark, sf0001).purchase_orders.agg(F.max("purchase_id")).first()[0]
    assert orders and [o.purchase_id for o in orders] == [exported + n for n in range(1, len(orders) + 1)]
    keys = [(o.order_date, o.product_id) for o in orders]
    assert keys == sorted(set(keys)) and all(o.supplier_id is not None for o in orders)
    result = backfill.reorder_policy_backtest(spark, sf0001, f"{scratch}/backtest").collect()
    old = Tables(spark, sf0001).opening_stock.select("product_id").distinct().count()
    assert len(result) == old
    settings = {p.product_id: (p.reorder_level, p.reorder_quantity) for p in Tables(spark, sf0001).products.collect()}
    new = {p.product_id: (p.reorder_level, p.reorder_quantity) for p in spark.read.parquet(f"{scratch}/backtest/products").collect()}
    same = [r for r in result if settings.get(r.product_id) == new.get(r.product_id)]
    assert all((r.old_lost_qty, r.old_avg_stock_value) == (r.new_lost_qty, r.new_avg_stock_value) for r in same)
    lost = {r.product_id: r.q for r in spark.read.parquet(f"{scratch}/daily-orders/backorders_fact")
            .groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    assert all(r.old_lost_qty == lost.get(r.product_id, 0) for r in result)


def test_both_replays_of_the_backtest_share_their_lines(spark, sf0001, scratch, monkeypatch):
    cleaned, original = [], demand.demanded
    monkeypatch.setattr(demand, "demanded", lambda *given: cleaned.append(original(*given)) or cleaned[-1])
    backfill.reorder_policy_backtest(spark, sf0001, f"{scratch}/backtest-once")
    assert len(cleaned) == 1 and "customer_id" not in cleaned[0].columns
    assert not cleaned[0].is_cached

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.plans import ledger
from tests.sequential_ledger import simulate


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, simulate(d)


def test_allocation_matches_sequential_ledger(spark, case):
    d, ref = case
    got = {r.line_id: (r.shipped_qty, r.backorder_qty)
           for r in ledger.allocate_orders(spark, d).collect()}
    assert got == ref["alloc"]


def test_allocation_laws(spark, case):
    d, _ = case
    rows = ledger.allocate_orders(spark, d).collect()
    assert all(r.shipped_qty + r.backorder_qty == r.quantity for r in rows)
    assert all(r.shipped_qty >= 0 and r.backorder_qty >= 0 for r in rows)


def test_cost_of_sales_matches_sequential_ledger(spark, case):
    d, ref = case
    rows = ledger.cost_sales(spark, d).collect()
    got = {r.line_id: int(r.cogs * 100) for r in rows}
    assert got == ref["cogs"]
    for r in rows:
        assert r.profit == r.sales - r.cogs
        price = ref["products"][r.product_id]["price"]
        assert r.sales == (price * r.quantity).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_closing_stock_matches_sequential_ledger(spark, case):
    d, ref = case
    rows = ledger.closing_stock(spark, d).collect()
    assert {r.product_id for r in rows} == set(ref["opening"])
    last = {}
    for (p, day), val in sorted(ref["closes"].items()):
        if day <= dt.date(2017, 12, 31):
            last[p] = val
    for r in rows:
        q0, v0 = ref["opening"][r.product_id]
        q, v = last.get(r.product_id, (max(q0, 0), v0))
        assert r.quantity == q
        assert int(r.cost_value * 100) == v
        assert r.quantity >= 0


def test_snapshot_is_dense_and_ends_at_closing(spark, case):
    d, ref = case
    snaps = ledger.daily_stock_snapshot(spark, d)
    n_products = len(ref["opening"])
    assert snaps.count() == n_products * 365
    last = {r.product_id: (r.quantity, r.cost_value)
            for r in snaps.where("inventory_date = date'2017-12-31'").collect()}
    closing = {r.product_id: (r.quantity, r.cost_value) for r in ledger.closing_stock(spark, d).collect()}
    assert last == closing
    assert snaps.where("quantity < 0").count() == 0


def test_backorders_and_headers(spark, case):
    d, ref = case
    back = {r.backorder_id: r.quantity for r in ledger.record_backorders(spark, d).collect()}
    assert back == {k: b for k, (s, b) in ref["alloc"].items() if b > 0}
    heads = {r.order_id for r in ledger.order_headers(spark, d).collect()}
    shipped_orders = {ref["lines"][k]["order_id"] for k, (s, b) in ref["alloc"].items() if s > 0}
    assert heads == shipped_orders


def test_availability_matches_oracle(spark, case):
    from tests.oracle import assert_matches
    d, _ = case
    assert_matches(ledger.availability_check(spark, d), d, ledger.AVAILABILITY_CHECK_SQL)


def test_fill_rates_add_up(spark, case):
    from collections import defaultdict
    d, ref = case
    rows = ledger.fill_rate_by_category(spark, d).collect()
    ordered = sum(r.units_ordered for r in rows)
    assert ordered == sum(ref["lines"][k]["quantity"] for k in ref["alloc"])
    assert sum(r.units_shipped for r in rows) == sum(s for s, _ in ref["alloc"].values())
    by_channel = defaultdict(int)
    for k, (s, _) in ref["alloc"].items():
        ch = ref["lines"][k]["channel"]
        by_channel[(ch.strip().lower() if ch is not None else "unknown")] += s
    got = defaultdict(int)
    for r in ledger.fill_rate_by_channel(spark, d).collect():
        got[r.channel] += r.units_shipped
    assert dict(got) == dict(by_channel)


def test_stock_cover(spark, case):
    d, _ = case
    cover = {r.product_id: r for r in ledger.stock_cover_days(spark, d).collect()}
    closing = {r.product_id: r for r in ledger.closing_stock(spark, d).collect()}
    assert set(cover) == set(closing)
    for p, r in cover.items():
        assert r.closing_qty == closing[p].quantity and r.units_shipped == closing[p].sold_qty
        if r.units_shipped:
            assert abs(float(r.cover_days) - r.closing_qty * 365 / r.units_shipped) <= 0.05
        else:
            assert r.cover_days is None


def test_rerunning_the_snapshot_replaces_dates(spark, sf0001, scratch):
    out = f"{scratch}/snapshot-rerun"
    first = ledger.daily_stock_snapshot(spark, sf0001, out).count()
    again = ledger.daily_stock_snapshot(spark, sf0001, out)
    assert again.count() == first
    assert again.groupBy("product_id", "inventory_date").count().where("count > 1").count() == 0


def test_missing_stock_as_zero_lets_unstocked_products_receive(spark, sf001):
    default = ledger.Ledger(spark, sf001)
    zero = ledger.Ledger(spark, sf001, missing_stock_as_zero=True)
    n_products = default.t.products.count()
    assert zero.opening.join(default.t.products, "product_id", "left_semi").count() == n_products

    def shipped(led):
        return led.allocated().agg({"shipped_qty": "sum"}).first()[0]

    assert shipped(zero) >= shipped(default)

import datetime as dt

from stockroom.plans import sketches
from tests.oracle import oracle_rows


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r.distinct_customers
           for r in sketches.approx_distinct_customers_monthly(spark, sf001).collect()}
    _, exact = oracle_rows(sf001, sketches.APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL)
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_daily_quantiles_equal_dense_ranks(spark, sf001):
    got = {r.product_id: (r.p50, r.p95)
           for r in sketches.approx_daily_demand_quantiles(spark, sf001).collect()}
    _, exact = oracle_rows(sf001, sketches.APPROX_DAILY_DEMAND_QUANTILES_SQL)
    assert got == {p: (a, b) for p, a, b in exact}


def test_top_products_are_the_largest(spark, sf001):
    top = sketches.approx_top_products(spark, sf001).collect()
    assert len(top) == 20
    sql = """
    WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines)
    SELECT product_id, sum(quantity) FROM l
    WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products) GROUP BY 1"""
    _, exact = oracle_rows(sf001, sql)
    units = {p: float(u) for p, u in exact}
    twentieth = sorted(units.values(), reverse=True)[19]
    for r in top:
        assert abs(r.est_units - units[r.product_id]) <= 0.01 * units[r.product_id]
        assert units[r.product_id] >= twentieth * 0.99


def test_customer_reach_within_five_percent_however_days_are_added(spark, sf001, scratch):
    _, exact = oracle_rows(sf001, sketches.CUSTOMER_REACH_BY_LEVEL_SQL)
    exact = {tuple(key): n for *key, n in exact}
    out = f"{scratch}/customer-reach"
    half = sketches.customer_reach_by_level(spark, sf001, out, last=dt.date(2017, 6, 30)).collect()
    assert {r.month for r in half} == set(range(1, 7))
    added = sketches.customer_reach_by_level(spark, sf001, out, first=dt.date(2017, 7, 1)).collect()
    for rows in (added, sketches.customer_reach_by_level(spark, sf001).collect()):
        got = {(r.year, r.month, r.level, r.item_id): r.customers for r in rows}
        assert set(got) == set(exact) and len(got) == len(rows)
        assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())

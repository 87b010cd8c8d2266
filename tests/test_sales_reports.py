import pytest

from stockroom.plans import sales
from tests.oracle import assert_matches

CASES = [
    (sales.revenue_by_country_and_origin, sales.REVENUE_BY_COUNTRY_AND_ORIGIN_SQL),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.product_monthly_margin, sales.PRODUCT_MONTHLY_MARGIN_SQL),
    (sales.avg_daily_orders, sales.AVG_DAILY_ORDERS_SQL),
    (sales.orders_per_customer, sales.ORDERS_PER_CUSTOMER_SQL),
    (sales.customers_per_country, sales.CUSTOMERS_PER_COUNTRY_SQL),
    (sales.customers_per_geo, sales.CUSTOMERS_PER_GEO_SQL),
    (sales.category_scorecard, sales.CATEGORY_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches(job(spark, odd), odd, sql)

"""Plan shape: reports stay in the JVM, and windows over fact tables are partitioned."""

import contextlib
import io
import re

import pytest

from stockroom.plans import inventory, ledger, purchasing, quality, replenishment, sales, sketches

REPORTS = [
    sales.revenue_by_country_and_origin, sales.monthly_sales, sales.product_monthly_margin,
    sales.category_scorecard, inventory.stock_value_by_day, inventory.inventory_roi_turnover,
    inventory.monthly_stock_vs_sales, purchasing.incoming_goods_forecast,
    purchasing.purchase_unit_cost_trend, quality.foreign_key_violations,
    quality.column_rule_violations, replenishment.demand_rate, replenishment.reorder_policy,
    ledger.allocate_orders, ledger.daily_fulfilment_counts, purchasing.last_purchase_cost,
    purchasing.stockouts_and_open_orders, replenishment.service_level_reorder_points,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_and_partitioned_windows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for partition_spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert partition_spec.strip(), "window without PARTITION BY"


def test_fact_filters_reach_the_scan(spark, sf0001):
    plan = _plan(replenishment.demand_rate(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2016-06-01)" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(sales.monthly_sales(spark, sf0001))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "customer_id" not in read and "sales_id" not in read


def test_allocation_partitions_lines_by_product_and_day(spark, sf0001):
    plan = _plan(ledger.allocate_orders(spark, sf0001))
    assert re.search(r"Exchange hashpartitioning\(product_id#\d+L, order_date#\d+, \d+\)", plan)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert any("order_date" in w for w in windows)


def test_cost_fold_is_keyed_by_product_and_stock_cycle(spark, sf0001):
    plan = _plan(ledger.cost_sales(spark, sf0001))
    assert re.search(r"Exchange hashpartitioning\(product_id#\d+L, cycle#\d+L, \d+\)", plan)
    assert "MapInArrow" in plan


def test_column_rules_scan_each_table_once(spark, sf0001):
    job = quality.column_rule_violations(spark, sf0001)
    scans = _plan(job).count("FileScan")
    assert scans == len({r.table_name for r in job.collect()})


def test_demand_estimates_read_only_needed_columns(spark, sf0001):
    read = " ".join(re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(sketches.approx_top_products(spark, sf0001))))
    assert "line_id" in read and "channel" not in read and "received_ts" not in read and "customer_id" not in read


def test_keys_are_dealt_before_they_are_counted(spark, sf0001):
    plan = _plan(quality.primary_key_violations(spark, sf0001))
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
    assert "HashAggregate" not in plan[plan.index("Exchange"):]


def test_parts_of_order_lines_are_not_merged(spark, sf0001):
    plan = _plan(sketches.approx_top_products(spark, sf0001))
    assert re.search(r"Exchange hashpartitioning\(product_id#\d+L, order_date#\d+, \d+\), REPARTITION_BY_NUM", plan)

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators.warehouse import DuplicateKeyError
from stockroom.plans import inventory, purchasing, quality, replenishment, sales, warehouse
from tests.oracle import assert_matches

CASES = [
    (sales.assortment_abc, sales.ASSORTMENT_ABC_SQL),
    (inventory.stock_count_cleanup, inventory.STOCK_COUNT_CLEANUP_SQL),
    (inventory.stock_value_by_day, inventory.STOCK_VALUE_BY_DAY_SQL),
    (inventory.monthly_stock_vs_sales, inventory.MONTHLY_STOCK_VS_SALES_SQL),
    (inventory.inventory_roi_turnover, inventory.INVENTORY_ROI_TURNOVER_SQL),
    (inventory.product_stock_history, inventory.PRODUCT_STOCK_HISTORY_SQL),
    (inventory.stock_unit_cost, inventory.STOCK_UNIT_COST_SQL),
    (inventory.reconcile_snapshot, inventory.RECONCILE_SNAPSHOT_SQL),
    (inventory.stock_by_category, inventory.STOCK_BY_CATEGORY_SQL),
    (purchasing.incoming_goods_forecast, purchasing.INCOMING_GOODS_FORECAST_SQL),
    (purchasing.open_purchases_by_supplier, purchasing.OPEN_PURCHASES_BY_SUPPLIER_SQL),
    (purchasing.purchase_unit_cost_trend, purchasing.PURCHASE_UNIT_COST_TREND_SQL),
    (purchasing.product_purchase_history, purchasing.PRODUCT_PURCHASE_HISTORY_SQL),
    (purchasing.last_purchase_cost, purchasing.LAST_PURCHASE_COST_SQL),
    (purchasing.stockouts_and_open_orders, purchasing.STOCKOUTS_AND_OPEN_ORDERS_SQL),
    (quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    (quality.column_rule_violations, quality.COLUMN_RULE_VIOLATIONS_SQL),
    (quality.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (warehouse.product_hierarchy_load, warehouse.PRODUCT_HIERARCHY_LOAD_SQL),
    (warehouse.supplier_geo_resolution, warehouse.SUPPLIER_GEO_RESOLUTION_SQL),
    (warehouse.customer_geo_resolution, warehouse.CUSTOMER_GEO_RESOLUTION_SQL),
    (warehouse.product_dim_load, warehouse.PRODUCT_DIM_LOAD_SQL),
    (warehouse.opening_inventory_load, warehouse.OPENING_INVENTORY_LOAD_SQL),
    (warehouse.mart_dim_products, warehouse.MART_DIM_PRODUCTS_SQL),
    (warehouse.mart_dim_customers, warehouse.MART_DIM_CUSTOMERS_SQL),
    (warehouse.warehouse_load, warehouse.WAREHOUSE_LOAD_SQL),
    (warehouse.sales_mart_publish, warehouse.SALES_MART_PUBLISH_SQL),
    (warehouse.product_batch_append, warehouse.PRODUCT_BATCH_APPEND_SQL),
    (warehouse.sandbox_reset, warehouse.SANDBOX_RESET_SQL),
    (replenishment.active_assortment, replenishment.ACTIVE_ASSORTMENT_SQL),
    (replenishment.reorder_settings, replenishment.REORDER_SETTINGS_SQL),
    (replenishment.inventory_position, replenishment.INVENTORY_POSITION_SQL),
    (replenishment.purchase_order_run, replenishment.PURCHASE_ORDER_RUN_SQL),
    (replenishment.surrogate_key_assignment, replenishment.SURROGATE_KEY_ASSIGNMENT_SQL),
    (replenishment.goods_receipt_run, replenishment.GOODS_RECEIPT_RUN_SQL),
    (replenishment.stockout_days, replenishment.STOCKOUT_DAYS_SQL),
    (replenishment.demand_rate, replenishment.DEMAND_RATE_SQL),
    (replenishment.reorder_policy, replenishment.REORDER_POLICY_SQL),
    (replenishment.reorder_policy_impact, replenishment.REORDER_POLICY_IMPACT_SQL),
    (replenishment.reorder_recalibration, replenishment.REORDER_RECALIBRATION_SQL),
    (replenishment.service_level_reorder_points, replenishment.SERVICE_LEVEL_REORDER_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches(job(spark, odd), odd, sql)


def test_goods_receipt_rerun_receives_nothing_twice(spark, sf001, scratch):
    out = f"{scratch}/receipt-rerun"
    first = {r.product_id: (r.quantity, r.received_qty) for r in replenishment.goods_receipt_run(spark, sf001, out).collect()}
    second = {r.product_id: (r.quantity, r.received_qty) for r in replenishment.goods_receipt_run(spark, sf001, out).collect()}
    assert {p: q for p, (q, _) in second.items()} == {p: q for p, (q, _) in first.items()}
    assert all(r == 0 for _, r in second.values())


def test_recalibration_rerun_writes_the_next_version(spark, sf001, scratch):
    out = f"{scratch}/recalibration-rerun"
    replenishment.reorder_recalibration(spark, sf001, out)
    again = replenishment.reorder_recalibration(spark, sf001, out)
    assert again.count() == spark.read.parquet(f"{sf001}/products.parquet").count()


def test_refused_product_batch_changes_nothing(spark, sf001, scratch):
    out = f"{scratch}/products-appended"
    before = warehouse.product_batch_append(spark, sf001, out).collect()
    with pytest.raises(DuplicateKeyError):
        warehouse.product_batch_append(spark, sf001, out)
    assert sorted(spark.read.parquet(out).select(*before[0].asDict()).collect()) == sorted(before)


def test_a_batch_that_repeats_a_base_product_writes_no_dimension(spark, sf001, scratch):
    products = spark.read.parquet(f"{sf001}/products.parquet")
    again = products.limit(1).withColumn("created_at", F.lit("2016-12-05 00:00:00").cast("timestamp_ntz"))
    products.where("created_at < '2016-12-01'").limit(5).unionByName(again).write.parquet(f"{scratch}/clash/products.parquet")
    with pytest.raises(DuplicateKeyError):
        warehouse.product_batch_append(spark, f"{scratch}/clash", f"{scratch}/clash-out")
    assert not os.path.exists(f"{scratch}/clash-out")

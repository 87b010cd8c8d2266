import datetime as dt

import pytest

from pyspark.sql import functions as F

from stockroom.operators import quality, warehouse


def test_calendar_spans_both_ends(spark):
    cal = warehouse.build_calendar(spark)
    assert cal.count() == 5115
    first = cal.orderBy("date").first()
    assert first.date == dt.date(2016, 1, 1) and first.date_id == 20160101
    assert first.week == 53 and first.week_day == "fri" and first.leap is True
    days = {r.year: r.days for r in quality.calendar_days_per_year(cal).collect()}
    assert days[2016] == 366 and days[2017] == 365 and days[2030] == 1


def test_surrogate_keys_continue_without_gaps(spark):
    df = spark.createDataFrame([(p,) for p in [5, 3, 9, 1, 7, 2]], "product_id long").repartition(3)
    keyed = warehouse.assign_surrogate_keys(df, ["product_id"], 100, "purchase_id")
    assert [(r.product_id, r.purchase_id) for r in keyed.orderBy("product_id").collect()] == [
        (1, 101), (2, 102), (3, 103), (5, 104), (7, 105), (9, 106)]


def test_checked_append_refuses_repeated_keys(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "product_id long, name string")
    ok = spark.createDataFrame([(3, "c")], "product_id long, name string")
    assert warehouse.checked_append(base, ok, "product_id").count() == 3
    clash = spark.createDataFrame([(2, "again")], "product_id long, name string")
    with pytest.raises(warehouse.DuplicateKeyError):
        warehouse.checked_append(base, clash, "product_id")


def test_geo_resolution_takes_smallest_place_and_drops_unknown(spark):
    places = spark.createDataFrame([(10, "Germany", "Berlin"), (4, "Germany", "Hamburg"), (7, "France", "Paris")],
                                   "geo_id long, country string, city string")
    # made-up suppliers: one swapped city/country, one with a trailing blank
    sup = spark.createDataFrame(
        [(1, "Germany"), (2, "Paris"), (3, "France "), (4, "France")], "supplier_id long, country string")
    got = {r.supplier_id: r.geo_id for r in warehouse.resolve_geo(sup, places).collect()}
    assert got == {1: 4, 4: 7}


def test_load_rows_fills_omitted_columns(spark):
    from stockroom.sources.tables import empty_like, load_rows
    df = load_rows(spark, "places", [{"geo_id": 1, "country": "Chile"}], {"city": "unknown"})
    assert df.collect()[0].asDict() == {"geo_id": 1, "country": "Chile", "city": "unknown"}
    empty = empty_like(df)
    assert empty.count() == 0 and empty.schema == df.schema


def test_margin_by_month_keeps_or_merges_years(spark):
    from decimal import Decimal

    from stockroom.operators import reports
    # made-up shipped lines: the same month in two years
    lines = spark.createDataFrame(
        [(dt.date(2016, 7, 1), 1, 2, Decimal("5.0000"), Decimal("4.0000"), Decimal("0.0000")),
         (dt.date(2017, 7, 1), 1, 1, Decimal("6.0000"), Decimal("4.0000"), Decimal("0.0000"))],
        "order_date date, product_id long, quantity int, price decimal(10,4), cost_price decimal(10,4), "
        "discount decimal(10,4)")
    by_year = reports.product_monthly_margin(lines).collect()
    assert sorted((r.year, r.sum_qty) for r in by_year) == [(2016, 2), (2017, 1)]
    merged = reports.product_monthly_margin(lines, by_year=False).collect()
    assert [(r.month, r.sum_qty, str(r.sum_cogs), str(r.sum_profit)) for r in merged] == [(7, 3, "12.00", "4.00")]


def test_swapped_columns_can_be_matched_on_city(spark):
    places = spark.createDataFrame([(3, "Germany", "Berlin")], "geo_id long, country string, city string")
    # made-up supplier whose city and country columns are swapped
    sup = spark.createDataFrame([(1, "Berlin", "Germany")], "supplier_id long, country string, city string")
    assert warehouse.resolve_geo(sup, places).count() == 0
    assert [r.geo_id for r in warehouse.resolve_geo(sup, places, match_col="city").collect()] == [3]


def test_receipts_sum_same_day_orders_and_overdue_is_optional(spark):
    from decimal import Decimal

    from stockroom.operators import replenishment as rp
    stock = spark.createDataFrame([(1, 10, Decimal("50.00"))], "product_id long, quantity long, cost_value decimal(18,2)")
    products = spark.createDataFrame([(1, Decimal("5.0000"))], "product_id long, cost_price decimal(10,4)")
    # made-up orders: two due the same day, one overdue, one with no cost, one cancelled
    orders = spark.createDataFrame(
        [(1, 1, dt.datetime(2017, 1, 15, 8), 2, Decimal("10.00"), "pending"),
         (2, 1, dt.datetime(2017, 1, 15, 17), 3, None, " Pending"),
         (3, 1, dt.datetime(2017, 1, 10, 9), 4, Decimal("20.00"), "pending"),
         (4, 1, dt.datetime(2017, 1, 15, 9), 9, Decimal("45.00"), "CANCELLED")],
        "purchase_id long, product_id long, delivery_date timestamp_ntz, order_quantity int, "
        "order_cost decimal(12,2), status string")
    new, done = rp.receive_goods(stock, orders, products, dt.date(2017, 1, 15))
    r = new.first()
    assert (r.quantity, str(r.cost_value), r.received_qty) == (15, "75.00", 5)
    assert {x.purchase_id: x.status for x in done.collect()} == {1: "completed", 2: "completed", 3: "pending",
                                                                  4: "CANCELLED"}
    late, _ = rp.receive_goods(stock, orders, products, dt.date(2017, 1, 15), include_overdue=True)
    assert late.first().received_qty == 9


def test_surrogate_keys_of_a_written_table_have_no_repeats(spark, scratch):
    rows = spark.range(100_000).select((F.col("id") * 3).alias("product_id"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    path = f"{scratch}/numbered"
    warehouse.assign_surrogate_keys(rows.repartition(9, "note"), ["product_id"], 500, "purchase_id").write.parquet(path)
    written = spark.read.parquet(path)
    assert written.count() == 100_000
    assert written.where(F.col("purchase_id") != 501 + F.col("product_id") / 3).count() == 0

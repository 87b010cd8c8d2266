"""Streams over a feed whose later half lands first give the same results as the whole feed."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stockroom.plans import ledger
from stockroom.streaming import jobs


@pytest.fixture(scope="module")
def halves(spark, sf0001, scratch):
    """A file with the later half of the order lines, and one with the earlier half."""
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    later = F.col("order_ts") >= F.lit("2017-07-01").cast("timestamp_ntz")
    found = []
    for number, own in enumerate((later, ~later)):
        lines.where(own).coalesce(1).write.parquet(f"{scratch}/half-{number}")
        found += glob.glob(f"{scratch}/half-{number}/part-*.parquet")
    return found


@pytest.mark.parametrize("job", ["order_line_ingest", "hourly_demand_stream", "late_line_quarantine", "stockout_alerts_stream",
                                 "buying_sessions_stream"])
def test_later_half_first(spark, sf0001, scratch, halves, job):
    feed = f"{scratch}/{job}-reversed-feed"
    os.makedirs(feed)
    for name in os.listdir(sf0001):
        if name != "order_lines.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(feed, name))
    run, out, checkpoint = getattr(jobs, job), f"{scratch}/{job}-reversed", f"{scratch}/{job}-reversed-checkpoint"
    for number, half in enumerate(halves):
        shutil.copyfile(half, f"{feed}/order_lines_{number}.parquet")
        found = run(spark, feed, out, checkpoint)
    expected = run(spark, sf0001)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0


def test_alerts_over_many_batches_equal_the_batch_result(spark, sf0001, scratch):
    """Lines dealt out at random, some of them in several batches."""
    feed = f"{scratch}/alert-feed"
    os.makedirs(feed)
    for name in ("products", "opening_stock", "purchase_orders"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{feed}/{name}.parquet")
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    for number in range(4):
        part = lines.where((F.crc32(F.col("line_id").cast("string")) % 4 == number) | (F.crc32(F.col("line_id").cast("string")) % 23 == number))
        part.coalesce(1).write.parquet(f"{scratch}/alert-part-{number}")
        shutil.copyfile(glob.glob(f"{scratch}/alert-part-{number}/part-*.parquet")[0], f"{feed}/order_lines_{number}.parquet")
        found = jobs.stockout_alerts_stream(spark, feed, f"{scratch}/alerts", f"{scratch}/alerts-checkpoint")
    missed = ledger.allocate_orders(spark, sf0001).where("backorder_qty > 0").join(
        lines.select("line_id", "order_ts").distinct(), "line_id")
    expected = {p: (first, n, units) for p, first, n, units in missed.groupBy("product_id").agg(
        F.min("order_ts"), F.count("*"), F.sum("backorder_qty")).collect()}
    assert {r.product_id: tuple(r)[1:] for r in found.collect()} == expected


def test_a_late_line_joins_two_buying_sessions(spark, sf0001, scratch):
    """Made-up orders of one customer around midnight; the one in the middle arrives last, and twice."""
    feed = f"{scratch}/session-feed"
    os.makedirs(feed)
    os.symlink(f"{sf0001}/products.parquet", f"{feed}/products.parquet")
    schema = spark.read.parquet(f"{sf0001}/order_lines.parquet").schema
    at = lambda day, hour: dt.datetime(2017, 3, day, hour)
    early, middle, late = ((n, n, at(*when), at(4, 0), 7, 1, n, "web") for n, when in enumerate([(1, 20), (1, 23), (2, 2)], 1))
    found = []
    for number, rows in enumerate(([early, late], [middle, middle])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/session-part-{number}")
        shutil.copyfile(glob.glob(f"{scratch}/session-part-{number}/part-*.parquet")[0], f"{feed}/order_lines_{number}.parquet")
        run = jobs.buying_sessions_stream(spark, feed, f"{scratch}/sessions", f"{scratch}/sessions-checkpoint")
        found.append(sorted(tuple(r) for r in run.collect()))
    assert found[0] == [(7, at(1, 20), at(1, 20), 1, 1), (7, at(2, 2), at(2, 2), 1, 3)]
    assert found[1] == [(7, at(1, 20), at(2, 2), 3, 6)]

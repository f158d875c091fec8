"""Inputs and stops that a small clean test doesn't have."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.operators import reports, sketches
from orderlake.plans import lifecycle, versioned_table
from orderlake.plans.versioned_table import TableError, VersionedTable
from orderlake.session import read_table, scoped_conf
from orderlake.sources.orders import BASE_NAMES
from orderlake.streaming import order_streams as streams
from tests.conftest import normalized

T0 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _order(i: int, when=T0, arrived=None, country="US"):
    return (f"ORD{i:011d}", when, f"CUST{i % 3}", country, 20.0 + i, "USD", "PAID", arrived or when)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame([_order(i, T0 + dt.timedelta(days=i % 4)) for i in range(40)],
                                 streams.FEED_SCHEMA)


def test_a_feed_of_part_files_streams_like_one_file(spark, feed, tmp_root):
    feed.repartition(3).write.parquet(f"{tmp_root}/order_feed.parquet")
    feed.write.parquet(f"{tmp_root}/other.parquet")
    assert streams.stream_order_ingest(spark, tmp_root).count() == 40
    assert sum(r.orders for r in streams.stream_daily_revenue(spark, tmp_root).collect()) == 40


def test_an_order_dated_2100_makes_no_other_order_late(spark, tmp_root):
    for i in range(4):
        day = T0 + dt.timedelta(days=i)
        rows = [_order(10 * i + k, day) for k in range(5)]
        rows += [_order(99, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), day)] * (i == 0)
        spark.createDataFrame(rows, streams.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tmp_root}/landing")
    stream = streams.order_stream(spark, f"{tmp_root}/landing", max_files_per_trigger=1)
    counts = streams.run_watermarked_counts(spark, stream, f"{tmp_root}/out", delay="0 days").collect()
    assert [r.orders for r in sorted(counts, key=lambda r: r.order_date)] == [5, 5, 5]
    assert spark.read.parquet(f"{tmp_root}/out/dated_ahead").count() == 1


def test_strict_append_refuses_nulls_and_other_columns(spark, feed, tmp_root):
    orders = feed.select(*BASE_NAMES).withColumn("order_date", F.to_date("order_timestamp"))
    table = VersionedTable(spark, f"{tmp_root}/orders", name="orders")
    table.write(orders, required=BASE_NAMES)
    for wrong in (orders.drop("status"), orders.withColumn("note", F.lit("x")),
                  orders.withColumn("amount", F.lit("1"))):
        with pytest.raises(TableError):
            table.append(wrong)
    with pytest.raises(PySparkException, match="required column amount"):
        table.append(orders.withColumn("amount", F.lit(None).cast("double")))
    assert table.latest_version() == 0 and table.read().count() == 40
    table.append(orders)
    assert table.read().count() == 80


def test_a_stopped_retention_leaves_no_partial_version(spark, feed, tmp_root, monkeypatch):
    orders = feed.select(*BASE_NAMES).withColumn("order_date", F.to_date("order_timestamp"))
    table = VersionedTable(spark, f"{tmp_root}/orders", name="orders")
    table.write(orders, timestamp=T0)
    table.delete(F.col("amount") < 30, timestamp=T0 + dt.timedelta(hours=1))

    def stop(*_, **__):
        raise KeyboardInterrupt

    monkeypatch.setattr(versioned_table, "_delete_path", stop)
    with pytest.raises(KeyboardInterrupt):
        table.expire(retain_hours=1, now=T0 + dt.timedelta(hours=9), dry_run=False)
    with pytest.raises(TableError, match="expired"):
        table.read(0)
    assert table.read().count() == 30


def test_lifecycle_runs_again_after_a_stop_before_its_first_version(spark, sf_dir, tmp_root):
    feed, batch = (read_table(spark, sf_dir, name).limit(300) for name in ("order_feed", "order_batch"))
    lifecycle.run_order_lifecycle(spark, feed, batch, tmp_root, through=-1)
    quarantined = spark.read.parquet(f"{tmp_root}/orders_quarantine").count()
    table = lifecycle.run_order_lifecycle(spark, feed, batch, tmp_root, through=0)
    assert table.latest_version() == 0
    assert spark.read.parquet(f"{tmp_root}/orders_quarantine").count() == quarantined


def test_empty_customer_ids_count(spark):
    df = spark.createDataFrame([("US", ""), ("US", "c1"), ("US", None)], "country string, customer_id string")
    assert sketches.approx_distinct_customers(df).first().customers_estimate == 2


def test_day_filters_reach_the_scan_of_raw_orders(spark, tmp_root):
    day = dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)
    moments = [day - dt.timedelta(microseconds=1), day, day + dt.timedelta(hours=23, minutes=59),
               day + dt.timedelta(days=1)]
    spark.createDataFrame([_order(i, t) for i, t in enumerate(moments)], streams.FEED_SCHEMA
                          ).write.parquet(f"{tmp_root}/orders")
    raw = spark.read.parquet(f"{tmp_root}/orders")
    for report, rows in ((reports.partition_order_count(raw), [(2,)]),
                         (reports.daily_revenue(raw, day.date(), day.date()).select("orders"), [(2,)]),
                         (reports.top_orders(raw).select("order_id"), [("ORD00000000001",), ("ORD00000000002",)])):
        assert normalized(report.collect()) == rows
        with scoped_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            plan = report.select("*")._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(order_timestamp" in plan and "LessThan(order_timestamp" in plan

"""Streaming jobs: a stop and restart neither loses nor repeats a row."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import quality, reports
from orderlake.session import read_table
from orderlake.sources.orders import loadable_orders
from orderlake.streaming import order_streams as st
from tests.conftest import normalized


def _land(spark, sf_dir, landing, parts):
    """The feed cut into ``parts`` slices in arrival (ingested_at) order."""
    feed = read_table(spark, sf_dir, "order_feed")
    ranked = feed.withColumn("_slice", F.ntile(parts).over(Window.orderBy("ingested_at")))
    return [ranked.where(F.col("_slice") == i).drop("_slice") for i in range(1, parts + 1)]


def _write(df, folder, i):
    df.coalesce(1).write.parquet(f"{folder}/slice={i:03d}")


def test_restart_resumes_without_loss_or_repeats(spark, sf_dir, tmp_root):
    slices = _land(spark, sf_dir, f"{tmp_root}/landing", 3)
    landing = f"{tmp_root}/landing"
    _write(slices[0], landing, 0)

    def stream():
        return st.order_stream(spark, landing, schema=st.FEED_SCHEMA)

    # First run sees one slice; the job is then stopped and started twice more.
    st.run_daily_revenue(spark, stream(), f"{tmp_root}/rev")
    st.run_order_ingest(spark, stream(), f"{tmp_root}/ingest")
    st.run_quality_counts(spark, stream(), f"{tmp_root}/rules")
    _write(slices[1], landing, 1)
    _write(slices[2], landing, 2)
    rev = st.run_daily_revenue(spark, stream(), f"{tmp_root}/rev")
    rev = st.run_daily_revenue(spark, stream(), f"{tmp_root}/rev")
    ingested = st.run_order_ingest(spark, stream(), f"{tmp_root}/ingest")
    rules = st.run_quality_counts(spark, stream(), f"{tmp_root}/rules")

    feed = read_table(spark, sf_dir, "order_feed")
    batch_rev = (reports.with_utc_order_date(feed.where(F.col("order_timestamp").isNotNull()))
                 .groupBy("order_date", "country")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum(F.col("amount").cast("decimal(18,2)")).cast("double").alias("revenue")))
    assert normalized(rev.collect()) == normalized(batch_rev.collect())
    assert normalized(ingested.collect()) == normalized(loadable_orders(feed).collect())
    assert normalized(rules.collect()) == normalized(quality.check_quality_rules(feed).collect())


def test_latest_status_keeps_newest_arrival(spark, sf_dir, tmp_root):
    slices = _land(spark, sf_dir, f"{tmp_root}/landing", 2)
    landing = f"{tmp_root}/landing"
    _write(slices[1], landing, 1)      # the later arrivals land first
    state = st.run_latest_status(spark, st.order_stream(spark, landing), f"{tmp_root}/state")
    _write(slices[0], landing, 0)
    state = st.run_latest_status(spark, st.order_stream(spark, landing), f"{tmp_root}/state")
    feed = read_table(spark, sf_dir, "order_feed").where(F.col("order_id").isNotNull())
    newest = feed.groupBy("order_id").agg(F.max("ingested_at").alias("ingested_at"))
    got = state.select("order_id", "ingested_at")
    assert got.count() == newest.count()
    assert got.exceptAll(newest).count() == 0


def test_watermark_drops_rows_that_arrive_too_late(spark, tmp_root):
    landing = f"{tmp_root}/landing"
    t = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    # Made-up landings: an order, orders ten and eleven days later, then a late one.
    # Late rows are judged against the watermark of the batch before, so the
    # late order lands two batches after the jump.
    waves = [[("a", t)], [("b", t + dt.timedelta(days=10))], [("d", t + dt.timedelta(days=11))],
             [("c", t + dt.timedelta(hours=1))]]
    for i, wave in enumerate(waves):
        rows = [(oid, ts, "C1", "US", 1.0, "USD", "PAID", ts) for oid, ts in wave]
        spark.createDataFrame(rows, st.FEED_SCHEMA).coalesce(1).write.parquet(
            f"{landing}/w={i}")
        time.sleep(1.1)   # files are taken in landing (modification time) order
    out = st.run_watermarked_counts(spark, st.order_stream(spark, landing,
                                                           max_files_per_trigger=1),
                                    f"{tmp_root}/wm", delay="1 day")
    got = {r["order_date"]: r["orders"] for r in out.collect()}
    assert got.get(dt.date(2024, 3, 10)) == 1     # the late order was dropped

"""Approximate distinct customers against the exact count, group by group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import reports, sketches
from orderlake.session import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_tolerance(spark, data_root, scale):
    feed = read_table(spark, f"{data_root}/{scale}", "order_feed")
    cases = [
        (sketches.approx_distinct_customers(feed), "country", feed),
        (sketches.approx_daily_customers(feed), "order_date",
         reports.with_utc_order_date(feed.where(F.col("order_timestamp").isNotNull()))),
    ]
    for est, key, base in cases:
        exact = base.groupBy(key).agg(F.count_distinct("customer_id").alias("exact"),
                                      F.count(F.lit(1)).alias("n"))
        rows = (est.alias("e").join(exact.alias("x"),
                                    F.col(f"e.{key}").eqNullSafe(F.col(f"x.{key}")), "full")
                .collect())
        assert rows
        for r in rows:
            assert r["orders"] == r["n"]
            if r["exact"] < 100:
                assert r["customers_estimate"] == r["exact"]
            else:
                assert abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]

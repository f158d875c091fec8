"""Physical plans: filters reach the scan, partition filters prune, top-k stays bounded."""

from __future__ import annotations

from orderlake.operators import reports
from orderlake.plans import feed_reports
from orderlake.session import read_table
from orderlake.sources.orders import loadable_orders
from orderlake.sources.storage import scan_partitioned, write_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_lookup_pushes_filter_and_prunes_columns(spark, sf_dir):
    plan = _plan(feed_reports.customer_orders(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,CUST99999999)]" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_partition_count_prunes_stored_table(spark, sf_dir, tmp_root):
    rows = loadable_orders(read_table(spark, sf_dir, "order_feed"))
    path = write_partitioned(rows, f"{tmp_root}/orders")
    stored = scan_partitioned(spark, path, rows.schema)
    plan = _plan(reports.partition_order_count(stored, "US", "2024-03-15"))
    assert "PartitionFilters: [isnotnull(country" in plan
    assert "(order_date" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert (reports.partition_order_count(stored).first()[0]
            == reports.partition_order_count(rows).first()[0])


def test_top_k_is_bounded(spark, sf_dir):
    plan = _plan(feed_reports.top_customers(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_reports_use_no_python_udf(spark, sf_dir):
    for name in ["customer_summary", "late_order_report", "daily_revenue", "status_share",
                 "approx_daily_customers", "dedupe_latest_orders"]:
        plan = _plan(getattr(feed_reports, name)(spark, sf_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name

"""Each report equals its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from orderlake.plans import feed_reports, json_jobs, log_reports, table_jobs
from tests.conftest import _norm, duck_views, normalized


def _cases(module, names=None):
    found = sorted(n[:-4].lower() for n in dir(module)
                   if n.endswith("_SQL") and not n.startswith("_"))
    return [(module, n) for n in found if names is None or n in names]


FAST = (_cases(feed_reports) + _cases(log_reports) + _cases(json_jobs)
        + _cases(table_jobs, {"runner_country_report", "quality_gated_load",
                              "generate_small_file_orders", "write_order_table"}))


@pytest.mark.parametrize("module,name", FAST, ids=[n for _, n in FAST])
def test_matches_reference_sql(spark, sf_dir, module, name):
    got = getattr(module, name)(spark, sf_dir).collect()
    expected = duck_views(sf_dir).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert normalized(got) == normalized(expected)


ORDERED = ["status_distribution", "status_share", "partition_distribution", "country_summary",
           "daily_revenue", "top_orders", "top_countries", "top_customers",
           "top_payment_coupons", "payment_analysis", "preview"]


@pytest.mark.parametrize("name", ORDERED)
def test_report_order_matches(spark, sf_dir, name):
    """Ordered reports come back in the documented order, ties included."""
    got = getattr(feed_reports, name)(spark, sf_dir).collect()
    expected = duck_views(sf_dir).execute(getattr(feed_reports, name.upper() + "_SQL")).fetchall()
    assert [tuple(_norm(x) for x in r) for r in got] == [
        tuple(_norm(x) for x in r) for r in expected]


@pytest.mark.parametrize("module,name", _cases(feed_reports), ids=[n for _, n in _cases(feed_reports)])
def test_reports_on_odd_rows(spark, data_root, module, name):
    """The small table with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    got = getattr(module, name)(spark, odd).collect()
    expected = duck_views(odd).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert normalized(got) == normalized(expected)

"""The order lifecycle at the smallest scale: versions, laws and resumption."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import lifecycle
from orderlake.session import read_table
from tests.conftest import duck_views, normalized


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(spark, small_dir):
    import tempfile
    root = tempfile.mkdtemp(prefix="orderlake-lifecycle-")
    feed = read_table(spark, small_dir, "order_feed")
    batch = read_table(spark, small_dir, "order_batch")
    # A first run stopped after version 2, then resumed: the same versions result.
    lifecycle.run_order_lifecycle(spark, feed, batch, root, through=2)
    return lifecycle.run_order_lifecycle(spark, feed, batch, root)


def test_versions_match_reference_sql(spark, small_dir, table):
    got = lifecycle.version_summary(table, range(6)).collect()
    expected = duck_views(small_dir).execute(lifecycle.LIFECYCLE_VERSION_SUMMARY_SQL).fetchall()
    assert normalized(got) == normalized(expected)
    final = table.read().select(*lifecycle.LIFECYCLE_COLUMNS).collect()
    assert normalized(final) == normalized(
        duck_views(small_dir).execute(lifecycle.ORDER_LIFECYCLE_SQL).fetchall())


def test_history_and_laws(table):
    ops = [r["operation"] for r in table.history().orderBy("version").collect()]
    assert ops == ["WRITE", "UPDATE", "UPDATE", "WRITE", "UPDATE", "DELETE", "OPTIMIZE",
                   "OPTIMIZE"]
    params = table.history().where(F.col("version") == 7).first()["operationParameters"]
    assert params["zOrderBy"] == '["customer_id"]'
    counts = {r["version"]: r for r in table.change_counts().collect()}
    for v in (1, 2, 4, 5):
        assert counts[v]["rows_after"] == counts[v]["rows_before"] - (counts[v]["rows_deleted"] or 0)
    assert table.read(5).where(F.col("amount") < 10).count() == 0
    assert table.read(5).count() == table.read(7).count()


def test_old_versions_keep_their_schema(table):
    assert "payment_method" not in table.read(2).columns
    assert "payment_method" in table.read(3).columns
    assert table.read(3).where(F.col("payment_method").isNotNull()).count() > 0


@pytest.mark.parametrize("before,after", [(0, 5), (5, 7), (3, 3)])
def test_compared_versions_match_their_rows(table, before, after):
    """Versions 5 and 7 share files, which are read once."""
    got = {r["status"]: (r["count_before"], r["count_after"], r["change"])
           for r in lifecycle.compare_table_versions(table, before, after).collect()}
    then, now = ({r["status"]: r["count"] for r in table.read(v).groupBy("status").count().collect()}
                 for v in (before, after))
    assert got == {s: (then.get(s, 0), now.get(s, 0), now.get(s, 0) - then.get(s, 0)) for s in then | now}


def test_compare_versions_job_matches_reference_sql(spark, small_dir):
    got = lifecycle.compare_versions(spark, small_dir).collect()
    assert normalized(got) == normalized(duck_views(small_dir).execute(lifecycle.COMPARE_VERSIONS_SQL).fetchall())

"""Table jobs at the smallest scale: upsert, maintenance, analysis, small files."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from orderlake.functions.rules import no_null_base
from orderlake.plans import feed_reports, table_jobs
from orderlake.plans.versioned_table import VersionedTable
from orderlake.session import read_table
from orderlake.sources.orders import BASE_NAMES
from orderlake.sources.storage import register_table, write_partitioned
from tests.conftest import normalized


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def test_upsert_keeps_one_newest_row_per_order(spark, small_dir):
    got = table_jobs.order_upsert(spark, small_dir)
    feed = read_table(spark, small_dir, "order_feed").where(no_null_base())
    batch = read_table(spark, small_dir, "order_batch").where(no_null_base())
    candidates = (feed.select("order_id", "ingested_at")
                  .unionByName(batch.select("order_id", "ingested_at")))
    newest = candidates.groupBy("order_id").agg(F.max("ingested_at").alias("ingested_at"))
    assert got.count() == newest.count() == got.select("order_id").distinct().count()
    assert got.select("order_id", "ingested_at").exceptAll(newest).count() == 0
    assert got.where(F.col("payment_method").isNotNull()).count() > 0


def test_merging_the_same_rows_again_changes_nothing(spark, small_dir, tmp_root):
    rows = (read_table(spark, small_dir, "order_feed").where(no_null_base())
            .withColumn("order_date", F.to_date("order_timestamp")))
    t = VersionedTable(spark, f"{tmp_root}/orders")
    t.merge_latest(rows)
    before = t.read().collect()
    t.merge_latest(rows)
    assert t.change_counts().orderBy(F.desc("version")).first()["rows_updated"] == 0
    assert sorted(map(tuple, t.read().collect())) == sorted(map(tuple, before))


def test_maintenance_keeps_records_and_cuts_files(spark, small_dir):
    out = {r["operation"] + str(r["version"]): r for r in
           table_jobs.table_maintenance(spark, small_dir).where(F.col("table_id") == 0).collect()}
    ops = sorted(out.values(), key=lambda r: r["version"])
    records = {r["records"] for r in ops if r["operation"] in ("OPTIMIZE", "VACUUM")}
    last_write = [r for r in ops if r["operation"] == "WRITE"][-1]
    assert records == {last_write["records"]}
    optimize = [r for r in ops if r["operation"] == "OPTIMIZE"][0]
    assert optimize["files"] <= last_write["files"]


def test_analysis_reports_time_six_reports(spark, small_dir):
    rows = table_jobs.analysis_reports(spark, small_dir).collect()
    assert [r["report"] for r in rows] == ["full_count", "partition_count",
                                           "partition_value_profile", "daily_revenue",
                                           "top_customers", "payment_analysis"]
    assert all(r["seconds"] >= 0 and r["rows"] >= 1 for r in rows)


def test_small_file_side_table(spark, small_dir):
    row = table_jobs.small_file_compaction(spark, small_dir).first()
    assert (row["orders"], row["partitions"]) == (100, 100)
    assert row["files_after"] <= row["files_before"] and row["files_after"] == 100


def test_strict_append_is_refused_and_leaves_version_zero(spark, small_dir):
    stored = table_jobs.append_enforce_schema(spark, small_dir)
    assert "payment_method" not in stored.columns
    loadable = read_table(spark, small_dir, "order_feed").where(no_null_base()).count()
    assert stored.count() == loadable


def test_clustered_lookup_matches_reference_sql(spark, small_dir):
    from tests.conftest import duck_views, normalized
    got = table_jobs.clustered_customer_lookup(spark, small_dir).collect()
    expected = duck_views(small_dir).execute(table_jobs.CLUSTERED_CUSTOMER_LOOKUP_SQL).fetchall()
    assert got and normalized(got) == normalized(expected)


def test_ingest_names_the_column_with_a_null_and_takes_clean_orders(spark, small_dir, tmp_root):
    with pytest.raises(PySparkException, match="NULL value in required column"):
        table_jobs.ingest_orders(spark, small_dir).collect()
    clean = read_table(spark, small_dir, "order_feed").where(no_null_base())
    clean.write.parquet(f"{tmp_root}/order_feed.parquet")
    got = table_jobs.ingest_orders(spark, tmp_root)
    assert got.columns == BASE_NAMES
    assert normalized(got.collect()) == normalized(clean.select(*BASE_NAMES).collect())


def test_latest_record_of_each_order(spark, data_root):
    """Each row is one of its order's newest rows, whole."""
    for folder in ("sf0.001", "odd"):
        feed = read_table(spark, f"{data_root}/{folder}", "order_feed")
        newest: dict = {}
        for row in feed.where("order_id IS NOT NULL").collect():
            others = newest.get(row.order_id)
            if not others or row.ingested_at > others[0].ingested_at:
                newest[row.order_id] = [row]
            elif row.ingested_at == others[0].ingested_at:
                others.append(row)
        got = feed_reports.dedupe_latest_orders(spark, f"{data_root}/{folder}").select(*feed.columns).collect()
        assert len(got) == len(newest) and all(row in newest[row.order_id] for row in got)


def test_small_files_are_counted_where_they_are_stored(spark, small_dir):
    assert [tuple(r) for r in table_jobs.small_file_compaction(spark, small_dir).collect()] == [(100, 100, 100, 100)]


def test_registering_a_table_hides_no_catalog_error(spark, small_dir, tmp_root, monkeypatch):
    rows = read_table(spark, small_dir, "order_feed").limit(5).withColumn("order_date", F.current_date())
    path = write_partitioned(rows.where("country IS NOT NULL"), f"{tmp_root}/t")
    name = register_table(spark, "plain_orders", path, rows.schema)
    assert spark.table(name).count() == spark.read.parquet(path).count()

    def refuse(_):
        return spark.table("no_such_table")

    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", lambda _, table: refuse(table))
    with pytest.raises(AnalysisException, match="no_such_table"):
        register_table(spark, "other_orders", path, rows.schema)

"""The versioned table against a plain in-memory model of its versions."""

from __future__ import annotations

import datetime as dt
import os
import urllib.parse
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.plans.versioned_table import TableError, VersionedTable, file_overlap
from orderlake.operators import table_log
from orderlake.session import many_files_a_task, scoped_conf
from tests.conftest import normalized

DDL = ("order_id string, customer_id string, country string, amount double, "
       "status string, order_date date")
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
# Made-up orders with a repeated row, a repeated key and a padded country.
ROWS = [("o1", "c1", "US", 5.0, "CREATED", D1), ("o1", "c1", "US", 5.0, "CREATED", D1),
        ("o2", "c2", "US", 600.0, "CREATED", D1), ("o3", "c3", " DE ", 15.0, "PAID", D2),
        ("o4", "c4", "IN", 120.0, "CREATED", D2), ("o5", "c5", "IN", 9.99, "CREATED", D3)]
T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _table(spark, tmp_root, rows=ROWS):
    t = VersionedTable(spark, f"{tmp_root}/orders")
    t.write(spark.createDataFrame(rows, DDL), timestamp=T0)
    return t


def _rows(df):
    return normalized(df.select("order_id", "customer_id", "country", "amount", "status",
                                "order_date").collect())


def test_versions_match_a_plain_model(spark, tmp_root):
    t = _table(spark, tmp_root)
    model = {0: list(ROWS)}
    t.update((F.col("status") == "CREATED") & (F.col("amount") > 500), {"status": F.lit("PAID")})
    model[1] = [r[:4] + (("PAID",) if r[4] == "CREATED" and r[3] > 500 else (r[4],)) + r[5:]
                for r in model[0]]
    t.delete(F.col("amount") < 10)
    model[2] = [r for r in model[1] if not r[3] < 10]
    for v, rows in model.items():
        assert _rows(t.read(v)) == normalized(rows), v
    # The delete emptied the (IN, 2024-03-03) partition: it is gone, not empty.
    parts = {(r["country"], r["order_date"]) for r in t.partition_files().collect()}
    assert ("IN", D3) not in parts and ("US", D1) in parts
    counts = {r["version"]: r.asDict() for r in t.change_counts().collect()}
    assert counts[1]["rows_updated"] == 1 and counts[2]["rows_deleted"] == 3
    assert counts[2]["rows_before"] - counts[2]["rows_after"] == 3


def test_update_only_rewrites_matching_partitions(spark, tmp_root):
    t = _table(spark, tmp_root)
    before = {(r["country"], r["order_date"]): r["path"] for r in t.live_files(0).collect()}
    t.update(F.col("order_id") == "o3", {"status": F.lit("CANCELLED")})
    after = {(r["country"], r["order_date"]): r["path"] for r in t.live_files(1).collect()}
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {(" DE ", D2), ("IN", D2)} - {("IN", D2)}


def test_update_of_partition_column_moves_the_row(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.update(F.col("order_id") == "o5", {"order_date": F.lit(D1)})
    got = {r["order_id"]: r["order_date"] for r in t.read().collect()}
    assert got["o5"] == D1 and t.read().count() == len(ROWS)
    assert ("IN", D3) not in {(r["country"], r["order_date"]) for r in t.partition_files().collect()}


def test_append_merges_or_enforces_schema(spark, tmp_root):
    t = _table(spark, tmp_root)
    wide = spark.createDataFrame([("o9", "c9", "US", 50.0, "PAID", D1, "CARD")],
                                 DDL + ", payment_method string")
    with pytest.raises(TableError, match="unknown column 'payment_method'"):
        t.append(wide)
    assert t.latest_version() == 0
    t.append(wide, merge_schema=True)
    assert t.read(1).where(F.col("order_id") == "o1").first()["payment_method"] is None
    assert "payment_method" not in t.read(0).columns
    retyped = spark.createDataFrame([("o9", "c9", "US", "50", "PAID", D1)],
                                    DDL.replace("amount double", "amount string"))
    with pytest.raises(TableError, match="amount"):
        t.append(retyped)


def test_restore_and_time_travel(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.delete(F.col("country") == "IN", timestamp=T0 + dt.timedelta(hours=1))
    t.restore(0, timestamp=T0 + dt.timedelta(hours=2))
    assert _rows(t.read()) == normalized(ROWS)
    assert t.read(1).where(F.col("country") == "IN").count() == 0
    assert t.version_at(T0 + dt.timedelta(minutes=30)) == 0
    assert t.version_at(T0 + dt.timedelta(hours=1)) == 1
    with pytest.raises(TableError):
        t.version_at(T0 - dt.timedelta(days=1))
    with pytest.raises(TableError):
        t.read(7)


def test_failed_job_is_invisible(spark, tmp_root):
    t = _table(spark, tmp_root)
    # Data written by a job that never reached its history row.
    spark.createDataFrame([("zz", "c", "US", 1.0, "PAID", D1)], DDL).write.partitionBy(
        "country", "order_date").parquet(f"{t.data_root}/commit=failed")
    assert t.latest_version() == 0 and _rows(t.read()) == normalized(ROWS)


def test_compaction_never_adds_files(spark, tmp_root):
    t = _table(spark, tmp_root)
    for i in range(3):
        t.append(spark.createDataFrame([(f"n{i}", "c", "US", 1.0 + i, "PAID", D1)], DDL))
    before = {(r["country"], r["order_date"]): r["files"] for r in t.partition_files().collect()}
    assert before[("US", D1)] == 4
    rows = _rows(t.read())
    t.compact(target_file_bytes=1 << 20)
    after = {(r["country"], r["order_date"]): r["files"] for r in t.partition_files().collect()}
    assert after[("US", D1)] == 1 and all(after[k] <= before[k] for k in before)
    assert _rows(t.read()) == rows
    assert t.history().first()["operation"] == "OPTIMIZE"


def test_zorder_files_cover_narrow_ranges(spark, tmp_root):
    rows = [(f"o{i}", f"c{i:04d}", "US", float(i), "PAID", D1) for i in range(400)]
    t = _table(spark, tmp_root, rows)
    t.zorder(["customer_id"], target_file_bytes=2000)
    ranges = (t.read().groupBy(F.input_file_name().alias("f"))
              .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] < b["lo"]
    assert t.read().count() == 400


def test_retention_deletes_only_superseded_files(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.delete(F.col("country") == "IN", timestamp=T0 + dt.timedelta(hours=1))
    dry = t.expire(retain_hours=1, now=T0 + dt.timedelta(hours=3))
    listed = dry.collect()
    assert listed and all(r["removed_version"] == 1 for r in listed)
    report = t.expire(retain_hours=1, now=T0 + dt.timedelta(hours=3), dry_run=False).collect()
    assert report and all(r["deleted"] for r in report)
    for r in report:
        assert not os.path.exists(urllib.parse.unquote(r["path"]).replace("file:", "", 1))
    assert _rows(t.read()) == normalized([r for r in ROWS if r[2] != "IN"])
    with pytest.raises(TableError, match="expired"):
        t.read(0)


def test_retention_deletes_files_that_a_restore_named_again(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.delete(F.col("amount") < 10)
    t.restore(0)
    t.delete(F.col("amount") < 10)
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=1)
    report = t.expire(retain_hours=1, now=now, dry_run=False).collect()
    assert report and all(r["deleted"] for r in report)
    assert _rows(t.read()) == normalized([r for r in ROWS if r[3] >= 10])


def test_own_log_feeds_the_log_analytics(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.delete(F.col("amount") < 10)
    stats = {r["version"]: r for r in
             table_log.version_file_stats(t.as_file_log(), t.as_commit_log()).collect()}
    assert stats[0]["records"] == 6 and stats[1]["records"] == 3
    assert stats[0]["partitions"] == 4 and stats[1]["partitions"] == 3


def test_auto_compact_and_detail(spark, tmp_root):
    t = _table(spark, tmp_root)
    for i in range(3):
        t.append(spark.createDataFrame([(f"n{i}", "c", "US", 1.0 + i, "PAID", D1)], DDL))
    assert t.auto_compact(min_files=5) is None
    v = t.auto_compact(min_files=4)
    assert v is not None and t.history().first()["operation"] == "OPTIMIZE"
    d = t.detail().first()
    assert d["partitionColumns"] == ["country", "order_date"]
    assert d["numFiles"] == t.live_files().count()


def test_counts_from_the_log_equal_data_counts(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.delete(F.col("amount") < 10)
    assert t.count_rows().first()[0] == t.read().count() == 3
    us = (F.col("country") == "US") & (F.col("order_date") == F.lit(D1))
    assert t.count_rows(partition_filter=us).first()[0] == t.read().where(us).count() == 1
    assert t.count_rows(0).first()[0] == len(ROWS)


def _scanned_rows(df) -> int:
    """Rows that the scan of a simple query handed on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_customer_lookup_skips_row_groups_by_bloom_filter(spark, tmp_root):
    """The absent customer lies between the others, so smallest and largest values don't tell."""
    orders = spark.range(150_000).select(
        F.format_string("o%d", "id").alias("order_id"), F.format_string("c%08d", F.col("id") * 2).alias("customer_id"),
        F.lit("US").alias("country"), F.lit(1.0).alias("amount"), F.lit("PAID").alias("status"),
        F.lit(D1).alias("order_date")).coalesce(1)
    for columns, scanned in ((["customer_id"], False), ([], True)):
        t = VersionedTable(spark, f"{tmp_root}/{len(columns)}", lookup_columns=columns)
        t.write(orders)
        absent = t.read().where(F.col("customer_id") == "c00000043")
        assert (_scanned_rows(absent) > 0) == scanned and absent.count() == 0
        assert t.read().where(F.col("customer_id") == "c00000044").count() == 1


def _many(spark, first: int, n: int = 400, country: str = "US"):
    # Neighbouring numbers lie in different files at first.
    return spark.createDataFrame([(f"o{i}", f"c{i * 37 % 1000:04d}", country, float(i * 53 % 1000), "PAID", D1)
                                  for i in range(first, first + n)], DDL)


def _fragmented(spark, root) -> VersionedTable:
    """Three files of mixed customers in one partition, and one file in another."""
    t = VersionedTable(spark, root)
    t.write(_many(spark, 0).unionByName(_many(spark, 0, country="DE")))
    t.append(_many(spark, 400))
    t.append(_many(spark, 800))
    return t


def test_clustering_rewrites_only_partitions_with_mixed_files(spark, tmp_root):
    t = _fragmented(spark, f"{tmp_root}/t")
    before = _rows(t.read())
    assert [(r.country, r.rows) for r in t.unclustered(["customer_id"]).collect()] == [("US", 1200)]
    version = t.zorder(["customer_id"], target_file_bytes=4000)
    written = t.live_files().where(F.col("from_version") == version)
    assert {r.country for r in written.collect()} == {"US"} and written.count() > 1
    assert _rows(t.read()) == before
    ranges = sorted(tuple(r) for r in t.read_files(written).groupBy("path").agg(
        F.min("customer_id").alias("least"), F.max("customer_id").alias("most")).drop("path").collect())
    assert all(most <= least for (_, most), (least, _) in zip(ranges, ranges[1:]))
    # All is in order now: the next run is recorded and rewrites nothing.
    version = t.zorder(["customer_id"], target_file_bytes=4000)
    assert t.live_files().where(F.col("from_version") == version).count() == 0
    # Other columns ask for another order.
    assert [r.country for r in t.unclustered(["amount"]).collect()] == ["US"]


def test_clustering_by_two_columns_narrows_both(spark, tmp_root):
    t = _fragmented(spark, f"{tmp_root}/t")
    before = _rows(t.read())
    t.zorder(["customer_id", "amount"], target_file_bytes=2000)
    assert _rows(t.read()) == before
    rows = t.read_files(t.live_files().where("country = 'US'"))
    assert rows.select("path").distinct().count() >= 4
    for column in ("customer_id", "amount"):
        assert file_overlap(rows, t.partition_by, column).first().overlap < 0.9
    version = t.zorder(["customer_id", "amount"], target_file_bytes=10**6)
    assert t.live_files().where(F.col("from_version") == version).count() == 0


def test_file_overlap_counts_pairs(spark):
    """Against a comparison of all pairs; a shared end counts, a file without values doesn't."""
    files = {"a": (1, 5), "b": (5, 7), "c": (6, 9), "d": (10, 10), "e": (None, None), "f": (0, 8)}
    rows = spark.createDataFrame([("US", path, v) for path, ends in files.items() for v in ends],
                                 "country string, path string, v int")
    known = [ends for ends in files.values() if ends[0] is not None]
    pairs = [(x, y) for i, x in enumerate(known) for y in known[:i]]
    share = sum(x[0] <= y[1] and y[0] <= x[1] for x, y in pairs) / len(pairs)
    assert [tuple(r) for r in file_overlap(rows, ["country"], "v").collect()] == [("US", share)]


def test_partition_read_leaves_other_partitions_out_before_resolving(spark, tmp_root):
    t = _table(spark, tmp_root)
    t.update(F.col("country") == "US", {"status": F.lit("SENT")})
    one = (F.col("country") == "US") & (F.col("order_date") == F.lit(D1))
    assert _rows(t.read(where=one)) == _rows(t.read().where(one)) != []
    assert t.read(0, where=F.lit(False)).count() == 0
    plan = t.live_files(where=one)._jdf.queryExecution().optimizedPlan().toString()
    window, condition = plan.index("Window"), plan.index("(country")
    assert condition > window, "the condition must lie below the window"


def test_merge_leaves_no_staged_rows(spark, tmp_root):
    """A customer erased later must not live on beside the table."""
    t = VersionedTable(spark, f"{tmp_root}/t")
    for customer in ("c1", "c2"):
        t.merge_latest(spark.createDataFrame([("o1", customer, "US", 1.0, "PAID", D1, customer)],
                                             DDL + ", ingested_at string"))
    assert t.read().first()["customer_id"] == "c2"
    assert not [f for f in Path(tmp_root).rglob("*.parquet") if "_staging" in str(f)]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_change_sequences_match_the_model(spark, tmp_root, seed):
    import random
    rnd = random.Random(seed)
    t = _table(spark, f"{tmp_root}/s{seed}")
    model = [list(ROWS)]
    for step in range(5):
        kind = rnd.choice(["update", "delete", "append", "restore"])
        current = model[-1]
        if kind == "update":
            limit = rnd.choice([10.0, 100.0, 500.0])
            t.update(F.col("amount") > limit, {"status": F.lit(f"S{step}")})
            model.append([r[:4] + ((f"S{step}",) if r[3] > limit else (r[4],)) + r[5:]
                          for r in current])
        elif kind == "delete":
            country = rnd.choice(["US", " DE ", "IN", "XX"])
            t.delete(F.col("country") == country)
            model.append([r for r in current if r[2] != country])
        elif kind == "append":
            row = (f"a{step}", "c9", rnd.choice(["US", "FR"]), float(step), "PAID",
                   rnd.choice([D1, D3]))
            t.append(spark.createDataFrame([row], DDL))
            model.append(current + [row])
        else:
            target = rnd.randrange(len(model))
            t.restore(target)
            model.append(list(model[target]))
    for v, rows in enumerate(model):
        assert _rows(t.read(v)) == normalized(rows), (seed, v)


def test_rewrite_reads_only_touched_partitions(spark, tmp_root):
    t = _table(spark, tmp_root)
    touched = spark.createDataFrame([(" DE ", D2)], "country string, order_date date")
    df = t.read(partitions=touched)
    files = {r[0] for r in df.select(F.input_file_name()).collect()}
    assert len(files) == 1 and all("order_date=2024-03-02" in f for f in files)
    assert _rows(df) == normalized([r for r in ROWS if r[2] == " DE "])


def test_clustering_spreads_small_files_over_several_writers(spark, tmp_root):
    """One partition of 600 small files: one task would write them one after the other."""
    t = VersionedTable(spark, f"{tmp_root}/t", max_file_rows=2)
    t.write(_many(spark, 0, 600))
    t.append(_many(spark, 600, 600))
    before = _rows(t.read())
    t.zorder(["customer_id"], max_overlap=0)
    writers = {Path(r.path).name.split("-")[1] for r in t.live_files().collect()}
    assert len(writers) == 3 and _rows(t.read()) == before


def test_new_files_have_no_checksum_file_beside_them(spark, tmp_root):
    t = _table(spark, tmp_root)
    assert list(Path(t.data_root).rglob("part-*.parquet")) and not list(Path(t.data_root).rglob(".part-*.crc"))


def test_only_rows_that_move_are_shuffled_by_a_change(spark, tmp_root, monkeypatch):
    t = _table(spark, tmp_root)
    plans, write = [], VersionedTable._write_shaped

    def watched(table, rows, commit):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return write(table, rows, commit)

    monkeypatch.setattr(VersionedTable, "_write_shaped", watched)
    t.update(F.col("amount") > 100, {"status": F.lit("SENT")})
    t.delete(F.col("amount") < 6)
    t.update(F.col("order_id") == "o5", {"order_date": F.lit(D1)})
    assert ["RebalancePartitions" in plan for plan in plans] == [False, False, True]
    assert t.read().count() == 4 and t.partition_files().where("files > 1").count() == 0


def test_retention_deletes_a_whole_job_in_one_call(spark, tmp_root, monkeypatch):
    from orderlake.plans import versioned_table

    t = _table(spark, tmp_root)
    t.update(F.col("amount") > 0, {"status": F.lit("SENT")})
    t.delete(F.col("country") == "IN")
    calls, delete = [], versioned_table._delete_path
    monkeypatch.setattr(versioned_table, "_delete_path",
                        lambda spark, path, recursive=False: calls.append(path) or delete(spark, path, recursive))
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=1)
    report = t.expire(retain_hours=1, now=now, dry_run=False).collect()
    assert len(report) == 6 and all(r["deleted"] for r in report)
    # All that the first job wrote, and the two days of one country that the second one did.
    assert sorted(Path(urllib.parse.unquote(c)).name.split("=")[0] for c in calls) == ["commit", "country"]
    assert _rows(t.read()) == normalized([r[:4] + ("SENT",) + r[5:] for r in ROWS if r[2] != "IN"])


def _daily_orders(spark, days=40):
    """Made-up orders, a thousand a day, from eight upstream tasks."""
    number = F.col("id").cast("string")
    return spark.range(0, 1000 * days, 1, 8).select(
        number.alias("order_id"), number.alias("customer_id"), F.lit("US").alias("country"),
        F.lit(50.0).alias("amount"), F.lit("CREATED").alias("status"),
        F.date_add(F.lit(D1), (F.col("id") % days).cast("int")).alias("order_date"))


def test_a_partition_gets_one_file_where_shuffle_partitions_exceed_the_advised_size(spark, tmp_root):
    t = VersionedTable(spark, f"{tmp_root}/orders")
    with scoped_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                             "spark.sql.shuffle.partitions": "2"}):
        t.write(_daily_orders(spark))
    files = t.partition_files().collect()
    assert len(files) == 40 and {(r["files"], r["rows"]) for r in files} == {(1, 1000)}


def test_one_task_opens_many_small_files(spark, tmp_root):
    t = VersionedTable(spark, f"{tmp_root}/orders")
    t.write(_daily_orders(spark, 200))
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        assert t.read().rdd.getNumPartitions() >= 50
        with many_files_a_task(spark):
            assert t.read().rdd.getNumPartitions() <= 20


def test_changes_open_many_small_files_in_one_task(spark, tmp_root):
    t = VersionedTable(spark, f"{tmp_root}/orders")
    t.write(_daily_orders(spark, 200))
    tracker, group = spark.sparkContext.statusTracker(), f"update {tmp_root}"
    spark.sparkContext.setJobGroup(group, "an update of every partition")
    try:
        with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
            t.update(F.col("status") == "CREATED", {"status": F.lit("PAID")})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group)
              for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 40

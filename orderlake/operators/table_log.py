"""Analytics over the commit log and file log of stored, partitioned tables.

Inputs have the shape of a table log: ``commits`` has one row per committed
version (``commit_id, table_id, table_name, version, committed_at, operation,
operation_parameters``) and ``files`` one row per file a commit added or
removed (``log_id, commit_id, table_id, version, action, path, country,
order_date, num_records, size_bytes``).  Deliveries may repeat rows, and
failed commits leave file rows whose ``commit_id`` never reached the commit
log; both are cleaned first.

A path is live at version v when its last action at a version <= v is an add.
Instead of materialising every (version, path) pair, each add becomes a live
interval ``[from_version, until_version)`` with a window over that one path's
few actions, and per-version totals come from a sweep: +1 file at the start of
an interval, -1 at its end, then a running sum over the table's versions.
Every window is keyed by a path, a partition or a table's version list, so no
task ever holds more than one small group, and nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import half_up_ratio

PART = ["country", "order_date"]


def clean_commits(commits: DataFrame) -> DataFrame:
    """One row per commit id (repeated deliveries are copies)."""
    return commits.dropDuplicates(["commit_id"])


def committed_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    """File actions of committed commits, each delivered row once."""
    ids = clean_commits(commits).select("commit_id")
    return files.dropDuplicates(["log_id"]).join(ids, "commit_id", "left_semi")


def table_versions(commits: DataFrame) -> DataFrame:
    """``table_id, version`` of every committed version."""
    return clean_commits(commits).select("table_id", "version").distinct()


def live_intervals(files: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per add: the path is live for versions in ``[from_version, until_version)``.

    ``until_version`` is the version of the path's next action, NULL when it
    is still live.
    """
    acts = (committed_files(files, commits)
            .select("table_id", "path", "version", "action", *PART, "num_records", "size_bytes")
            .dropDuplicates(["table_id", "path", "version", "action"]))
    w = Window.partitionBy("table_id", "path").orderBy("version", F.col("action").desc())
    return (acts.withColumn("until_version", F.lead("version").over(w))
            .where(F.col("action") == "add")
            .select("table_id", "path", *PART, "num_records", "size_bytes",
                    F.col("version").alias("from_version"), "until_version"))


def live_at_current(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Live files of each table's current version: those that no later version removed."""
    return live_intervals(files, commits).where(F.col("until_version").isNull())


def _deltas(intervals: DataFrame, keys: list[str]) -> DataFrame:
    start = intervals.select(*keys, F.col("from_version").alias("version"),
                             F.lit(1).alias("d_files"), F.col("size_bytes").alias("d_bytes"),
                             F.col("num_records").alias("d_records"))
    end = (intervals.where(F.col("until_version").isNotNull())
           .select(*keys, F.col("until_version").alias("version"), F.lit(-1).alias("d_files"),
                   (-F.col("size_bytes")).alias("d_bytes"), (-F.col("num_records")).alias("d_records")))
    return (start.unionByName(end).groupBy(*keys, "version")
            .agg(F.sum("d_files").alias("d_files"), F.sum("d_bytes").alias("d_bytes"),
                 F.sum("d_records").alias("d_records")))


def partition_live_stats(intervals: DataFrame) -> DataFrame:
    """Per partition and each version that changed it: live files and bytes after it."""
    keys = ["table_id", *PART]
    w = Window.partitionBy(*keys).orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return (_deltas(intervals, keys)
            .select(*keys, "version",
                    F.sum("d_files").over(w).alias("files"),
                    F.sum("d_bytes").over(w).alias("bytes")))


def version_file_stats(files: DataFrame, commits: DataFrame) -> DataFrame:
    """``table_id, version, files, size_bytes, records, partitions`` for every version."""
    intervals = live_intervals(files, commits)
    totals = _deltas(intervals, ["table_id"])
    # A partition counts while it has a live file: +1 when it gains its first
    # file, -1 when it loses its last one.
    pw = Window.partitionBy("table_id", *PART).orderBy("version")
    occupied = (partition_live_stats(intervals)
                .withColumn("occ", (F.col("files") > 0).cast("int"))
                .withColumn("d_parts", F.col("occ") - F.coalesce(F.lag("occ").over(pw), F.lit(0)))
                .groupBy("table_id", "version").agg(F.sum("d_parts").alias("d_parts")))
    w = Window.partitionBy("table_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)

    def run(c: str) -> Column:
        return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(w), F.lit(0))

    return (table_versions(commits)
            .join(totals, ["table_id", "version"], "left")
            .join(occupied, ["table_id", "version"], "left")
            .select("table_id", "version",
                    run("d_files").cast("long").alias("files"),
                    run("d_bytes").cast("long").alias("size_bytes"),
                    run("d_records").cast("long").alias("records"),
                    run("d_parts").cast("long").alias("partitions")))


def table_detail(files: DataFrame, commits: DataFrame) -> DataFrame:
    """``table_id, name, partitionColumns, numFiles, sizeInBytes`` of each current version."""
    c = clean_commits(commits)
    first = (c.where(F.col("version") == 0)
             .select("table_id", F.from_json(F.col("operation_parameters")["partitionBy"],
                                             "array<string>").alias("partitionColumns")))
    names = c.groupBy("table_id").agg(F.max_by("table_name", "version").alias("name"))
    live = (live_at_current(files, commits).groupBy("table_id")
            .agg(F.count(F.lit(1)).alias("numFiles"), F.sum("size_bytes").alias("sizeInBytes")))
    return (names.join(first, "table_id", "left").join(live, "table_id", "left")
            .select("table_id", "name", "partitionColumns",
                    F.coalesce("numFiles", F.lit(0)).cast("long").alias("numFiles"),
                    F.coalesce("sizeInBytes", F.lit(0)).cast("long").alias("sizeInBytes")))


def list_partitions(files: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per live partition of each table's current version."""
    return live_at_current(files, commits).select("table_id", *PART).distinct()


def small_file_report(files: DataFrame, commits: DataFrame) -> DataFrame:
    """``table_id, orders, partitions, avg_orders_per_partition, files`` (current version)."""
    live = (live_at_current(files, commits).groupBy("table_id")
            .agg(F.sum("num_records").alias("orders"),
                 F.count_distinct(*PART).alias("partitions"),
                 F.count(F.lit(1)).alias("files")))
    tables = clean_commits(commits).select("table_id").distinct()

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return (tables.join(live, "table_id", "left")
            .select("table_id", z("orders").alias("orders"), z("partitions").alias("partitions"),
                    half_up_ratio(z("orders"), z("partitions"), 2).alias("avg_orders_per_partition"),
                    z("files").alias("files")))


def pruning_report(files: DataFrame, commits: DataFrame, condition: Column) -> DataFrame:
    """What a partition filter selects against each whole current table."""
    sel = condition.cast("boolean")
    live = (live_at_current(files, commits).withColumn("_sel", F.coalesce(sel, F.lit(False)))
            .groupBy("table_id")
            .agg(F.count_distinct(F.when(F.col("_sel"), F.struct(*PART))).alias("selected_partitions"),
                 F.count_if("_sel").alias("selected_files"),
                 F.sum(F.when(F.col("_sel"), F.col("size_bytes"))).alias("selected_bytes"),
                 F.sum(F.when(F.col("_sel"), F.col("num_records"))).alias("selected_rows"),
                 F.count_distinct(*PART).alias("total_partitions"),
                 F.count(F.lit(1)).alias("total_files"),
                 F.sum("size_bytes").alias("total_bytes"),
                 F.sum("num_records").alias("total_rows")))
    cols = ["selected_partitions", "selected_files", "selected_bytes", "selected_rows",
            "total_partitions", "total_files", "total_bytes", "total_rows"]
    tables = clean_commits(commits).select("table_id").distinct()
    return tables.join(live, "table_id", "left").select(
        "table_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def compaction_report(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Files and bytes just before and just after every OPTIMIZE commit."""
    stats = version_file_stats(files, commits)
    before = stats.select("table_id", (F.col("version") + 1).alias("version"),
                          F.col("files").alias("files_before"),
                          F.col("size_bytes").alias("bytes_before"))
    after = stats.select("table_id", "version", F.col("files").alias("files_after"),
                         F.col("size_bytes").alias("bytes_after"))
    opt = (clean_commits(commits).where(F.col("operation") == "OPTIMIZE")
           .select("table_id", "version",
                   (F.coalesce(F.col("operation_parameters")["zOrderBy"], F.lit("[]")) != "[]")
                   .alias("zorder")))
    return (opt.join(before, ["table_id", "version"], "left")
            .join(after, ["table_id", "version"], "left")
            .select("table_id", "version", "zorder", "files_before", "bytes_before",
                    "files_after", "bytes_after"))


def expire_versions(files: DataFrame, commits: DataFrame, retain_hours: int = 168,
                    now: dt.datetime | None = None) -> DataFrame:
    """Retention dry run: files not live now whose last removal is older than the cutoff."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=retain_hours)
    c = clean_commits(commits)
    removes = (committed_files(files, commits).where(F.col("action") == "remove")
               .groupBy("table_id", "path")
               .agg(F.max_by(F.struct("version", "commit_id", "size_bytes"), "version").alias("r"))
               .select("table_id", "path", F.col("r.version").alias("removed_version"),
                       F.col("r.commit_id").alias("commit_id"), F.col("r.size_bytes").alias("size_bytes")))
    live_now = live_at_current(files, commits).select("table_id", "path")
    return (removes.join(live_now, ["table_id", "path"], "left_anti")
            .join(c.select("commit_id", F.col("committed_at").alias("removed_at")), "commit_id")
            .where(F.col("removed_at") < F.lit(cutoff))
            .select("table_id", "path", "removed_version", "removed_at", "size_bytes"))


def auto_compact_candidates(files: DataFrame, commits: DataFrame, min_files: int = 4) -> DataFrame:
    """Partitions a WRITE, UPDATE or DELETE added files to and left with >= min_files."""
    writes = (clean_commits(commits).where(F.col("operation").isin("WRITE", "UPDATE", "DELETE"))
              .select("commit_id"))
    touched = (committed_files(files, commits).where(F.col("action") == "add")
               .join(writes, "commit_id", "left_semi")
               .select("table_id", "version", *PART).distinct())
    stats = partition_live_stats(live_intervals(files, commits))
    return (touched.join(stats, ["table_id", *PART, "version"])
            .where(F.col("files") >= min_files)
            .select("table_id", "version", *PART, F.col("files").cast("long").alias("files"),
                    F.col("bytes").cast("long").alias("bytes")))


def orphan_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Files added by commits that never reached the commit log."""
    ids = clean_commits(commits).select("commit_id")
    return (files.dropDuplicates(["log_id"]).where(F.col("action") == "add")
            .join(ids, "commit_id", "left_anti")
            .groupBy("table_id", "path")
            .agg(F.min_by(F.struct("version", "commit_id", "size_bytes", "num_records"),
                          "log_id").alias("o"))
            .select("table_id", "path", "o.version", "o.commit_id", "o.size_bytes", "o.num_records"))


def version_at_time(commits: DataFrame, ts: dt.datetime) -> DataFrame:
    """Per table, the newest version committed at or before ``ts`` (inclusive)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (clean_commits(commits).where(F.col("committed_at") <= F.lit(ts))
            .groupBy("table_id")
            .agg(F.max_by(F.struct("table_name", "version", "committed_at"), "version").alias("v"))
            .select("table_id", "v.table_name", "v.version", "v.committed_at"))


def table_history(commits: DataFrame, operations: list[str] | None = None) -> DataFrame:
    """One row per version, newest first within each table."""
    c = clean_commits(commits).dropDuplicates(["table_id", "version"])
    if operations:
        c = c.where(F.col("operation").isin(list(operations)))
    return (c.select("table_id", "version", F.col("committed_at").alias("timestamp"), "operation",
                     F.col("operation_parameters").alias("operationParameters"))
            .orderBy(F.asc("table_id"), F.desc("version")))

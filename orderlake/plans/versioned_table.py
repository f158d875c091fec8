"""A partitioned Parquet order table with versions, built from ordinary Spark jobs.

Layout under the table root::

    data/commit=<id>/country=<c>/order_date=<d>/part-*.parquet   rows, one folder per job
    _files/version=<n>/commit=<id>/                               file entries of job n
    _history/version=<n>/commit=<id>/                             one history row of job n

A job writes its rows into a fresh ``data/commit=<id>`` folder, then its file
entries, then its history row.  The history row is the commit point: readers
only follow entries whose (version, commit) has a history row, so a job that
fails part-way is invisible and a retry simply writes a new commit folder.

File entries say which partitions a job changed and how:

* ``replace`` - the listed files are the partition's whole new content (an
  entry without a path empties the partition);
* ``append``  - the files are added to what the partition already holds.

An entry made at version ``a`` stays live until the next ``replace`` of its
partition.  The snapshot of version ``v`` is every entry with
``from_version <= v < until_version``; it is resolved by one small window per
partition over the entry log, and only the folders it names are read, so a
read never scans a superseded copy.  Updates and deletes rewrite only the
partitions that hold a matching row; restore is a metadata-only commit that
points at the old files again.

One writer at a time is assumed.  There is no multi-writer isolation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import urllib.parse
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import utc_date
from orderlake.operators.transforms import latest_per_key
from orderlake.session import listing_parallelism, many_files_a_task, spread_small_writes
from orderlake.sources.storage import LOOKUP_COLUMNS, bloom_filters, gathered, without_side_files

def entry_schema(partition_fields: Sequence[T.StructField]) -> T.StructType:
    """Schema of the file entries of a table with the given partition columns."""
    return T.StructType(
        [T.StructField("action", T.StringType())]
        + [T.StructField(f.name, f.dataType) for f in partition_fields]
        + [T.StructField("path", T.StringType()),
           T.StructField("num_records", T.LongType()),
           T.StructField("size_bytes", T.LongType()),
           T.StructField("version", T.LongType()),
           T.StructField("commit", T.StringType())])


HISTORY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType())),
    T.StructField("schema_json", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("retained_from", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("commit", T.StringType()),
])

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
#: Small files that one task writes when a table is clustered.
FILES_PER_WRITER = 256
#: Share of file pairs with overlapping values above which a partition is clustered anew.
MAX_OVERLAP = 0.5


class _Replacement(NamedTuple):
    """New files that replace partitions, and every partition the job touched."""
    files: DataFrame
    touched: DataFrame | None


class TableError(RuntimeError):
    """A request the table cannot satisfy (unknown version, bad schema, ...)."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _delete_path(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, recursive)


def _aware(ts) -> dt.datetime:
    """A UTC datetime from a datetime (naive means UTC) or epoch microseconds."""
    if isinstance(ts, int):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=ts)
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


class VersionedTable:
    """A versioned order table partitioned by ``partition_by`` under ``root``.

    No new file gets more than ``max_file_rows`` rows, if that is above zero.  Files
    carry a Bloom filter on each of the ``lookup_columns`` they have, by which Spark
    skips what can't hold a looked-up value.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None,
                 partition_by: Sequence[str] = ("country", "order_date"),
                 max_file_rows: int = 0, lookup_columns: Sequence[str] = LOOKUP_COLUMNS):
        self.spark = spark
        self.lookup_columns = list(lookup_columns)
        self.max_file_rows = max_file_rows
        self.root = root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]
        self.partition_by = list(partition_by)
        self.data_root = f"{self.root}/data"
        self.files_root = f"{self.root}/_files"
        self.history_root = f"{self.root}/_history"
        self._own_commits: set[str] = set()
        self._staged_commits: set[str] = set()
        self._log_cache: list | None = None

    # ------------------------------------------------------------------ log
    def _raw_history(self) -> DataFrame | None:
        if not _exists(self.spark, self.history_root):
            return None
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_root)

    def committed(self) -> DataFrame | None:
        """History rows of committed versions (``version, commit, ...``)."""
        return self._raw_history()

    def _log(self) -> list:
        """History rows of committed versions, one per version, oldest first.

        The history holds one small row per version, so it is read once and
        kept until this object commits again.
        """
        if self._log_cache is None:
            h = self._raw_history()
            rows = [] if h is None else (
                h.drop("operationParameters")
                .withColumn("timestamp", F.unix_micros("timestamp")).collect())
            self._log_cache = sorted(rows, key=lambda r: r["version"])
        return self._log_cache

    def latest_version(self) -> int | None:
        """The newest committed version, or None for a table never written."""
        log = self._log()
        return int(log[-1]["version"]) if log else None

    def _history_row(self, version: int):
        for r in self._log():
            if r["version"] == version:
                return r
        raise TableError(f"version {version} of {self.name} does not exist")

    def oldest_readable_version(self) -> int:
        """Versions below this were expired and can no longer be read."""
        return max([int(r["retained_from"] or 0) for r in self._log()] + [0])

    def _entry_schema(self, version: int | None = None,
                      schema: T.StructType | None = None) -> T.StructType:
        if schema is None:
            if version is None:
                version = self.latest_version()
            schema = self.schema_at(version)
        return entry_schema([schema[p] for p in self.partition_by])

    def schema_at(self, version: int) -> T.StructType:
        """The table schema (data then partition columns, stored order) at a version."""
        return T.StructType.fromJson(json.loads(self._history_row(version)["schema_json"]))

    def entries(self, where: Column | None = None) -> DataFrame:
        """File entries of committed versions, of partitions that meet ``where``."""
        commits = [r["commit"] for r in self._log()]
        if not commits or not _exists(self.spark, self.files_root):
            return self.spark.createDataFrame([], self._entry_schema())
        # One id per version, each a folder: the scan opens no folder of a failed job.
        found = (self.spark.read.schema(self._entry_schema()).parquet(self.files_root)
                 .where(F.col("commit").isin(commits)))
        return found if where is None else found.where(where)

    def entry_intervals(self, where: Column | None = None) -> DataFrame:
        """Entries with ``from_version`` and ``until_version`` (next replace, or NULL).

        ``where``, a condition on the partition columns, comes before any work on entries.
        """
        w = (Window.partitionBy(*self.partition_by).orderBy("version")
             .rangeBetween(1, Window.unboundedFollowing))
        nxt = F.min(F.when(F.col("action") == "replace", F.col("version"))).over(w)
        return (self.entries(where).withColumn("until_version", nxt)
                .withColumnRenamed("version", "from_version"))

    def live_files(self, version: int | None = None, where: Column | None = None) -> DataFrame:
        """Files of the snapshot at ``version`` (latest by default), of partitions that meet ``where``."""
        v = self._resolve(version)
        iv = self.entry_intervals(where)
        return iv.where((F.col("from_version") <= v)
                        & (F.col("until_version").isNull() | (F.col("until_version") > v))
                        & F.col("path").isNotNull())

    def _resolve(self, version: int | None) -> int:
        latest = self.latest_version()
        if latest is None:
            raise TableError(f"table {self.name} has no committed version")
        v = latest if version is None else int(version)
        if v < 0 or v > latest:
            raise TableError(f"version {v} of {self.name} does not exist (latest is {latest})")
        oldest = self.oldest_readable_version()
        if v < oldest:
            raise TableError(f"version {v} of {self.name} was expired; oldest readable is {oldest}")
        return v

    # ----------------------------------------------------------------- read
    def _read_folders(self, folders: list[str], schema: T.StructType,
                      with_path: bool = False) -> DataFrame:
        """Reads the given partition folders (or single files) of the data root."""
        names = [f.name for f in schema.fields] + ["path"] * with_path
        if not folders:
            return self.spark.createDataFrame(
                [], T.StructType([*schema.fields, *[T.StructField("path", T.StringType())] * with_path]))
        read_schema = T.StructType(
            [f for f in schema.fields if f.name not in self.partition_by]
            + [T.StructField("commit", T.StringType())]
            + [schema[p] for p in self.partition_by])
        with listing_parallelism(self.spark):
            df = (self.spark.read.schema(read_schema).option("basePath", self.data_root)
                  .parquet(*folders))
        if with_path:
            df = df.withColumn("path", F.col("_metadata.file_path"))
        return self._with_empty_text(df).select(*names)

    def _with_empty_text(self, files: DataFrame) -> DataFrame:
        """Gives empty text back to partition columns.

        Spark stores it in the folder of NULL, which this table never holds.
        """
        return files.withColumns({p: F.coalesce(p, F.lit("")) for p in self.partition_by
                                  if isinstance(files.schema[p].dataType, T.StringType)})

    def _folders(self, files: DataFrame) -> list[str]:
        """Distinct folders holding the given files; metadata, one per partition copy."""
        uris = files.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("d")).distinct()
        return sorted(urllib.parse.unquote(r["d"]) for r in uris.collect())

    def read(self, version: int | None = None, partitions: DataFrame | None = None,
             where: Column | None = None) -> DataFrame:
        """The table as of ``version`` (latest by default), in that version's schema.

        ``partitions`` (a DataFrame of partition keys) and ``where`` (a condition on the
        partition columns) limit the read to those partitions before any folder is
        listed; ``where`` also spares the work of finding the files of all others.
        """
        v = self._resolve(version)
        files = self.live_files(v, where)
        if partitions is not None:
            files = files.join(partitions.select(*self.partition_by).distinct(),
                               self.partition_by, "left_semi")
        return self._read_folders(self._folders(files), self.schema_at(v))

    def held_files(self, versions: Sequence[int]) -> DataFrame:
        """``version, path`` and partition of every file that each of these versions holds."""
        wanted = F.array(*[F.lit(self._resolve(v)).cast("long") for v in versions])
        until = F.col("until_version")
        return (self.entry_intervals().where(F.col("path").isNotNull())
                .withColumn("version", F.explode(F.filter(wanted, lambda v: (
                    (v >= F.col("from_version")) & (until.isNull() | (v < until))))))
                .select("version", "path", *self.partition_by))

    def read_files(self, files: DataFrame, version: int | None = None) -> DataFrame:
        """The rows of all files in the folders of ``files``, once each, with their file's ``path``."""
        return self._read_folders(self._folders(files), self.schema_at(self._resolve(version)),
                                  with_path=True)

    def added_rows(self, version: int) -> DataFrame:
        """The rows in the files that a version added; for an append, exactly its batch."""
        files = self.live_files(version).where(F.col("from_version") == version)
        return self._read_folders(self._folders(files), self.schema_at(version))

    def version_at(self, ts: dt.datetime) -> int:
        """Newest version committed at or before ``ts`` (inclusive)."""
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        found = [r["version"] for r in self._log() if _aware(r["timestamp"]) <= ts]
        if not found:
            raise TableError(f"{self.name} has no version at or before {ts.isoformat()}")
        return int(max(found))

    def read_at(self, ts: dt.datetime) -> DataFrame:
        """The table as of a time: the newest version at or before it."""
        return self.read(self.version_at(ts))

    def history(self, operations: Sequence[str] | None = None) -> DataFrame:
        """``version, timestamp, operation, operationParameters``, newest first."""
        h = self._raw_history()
        if h is None:
            raise TableError(f"table {self.name} has no history")
        if operations:
            h = h.where(F.col("operation").isin(list(operations)))
        return (h.select("version", "timestamp", "operation", "operationParameters")
                .orderBy(F.desc("version")))

    def change_counts(self) -> DataFrame:
        """``version, rows_before, rows_updated, rows_deleted, rows_after`` per version."""
        h = self._raw_history()
        return (h.select("version", "operation", "rows_before", "rows_updated", "rows_deleted",
                         "rows_after").orderBy("version"))

    def as_commit_log(self, table_id: int = 1) -> DataFrame:
        """The history in commit-log shape, for the log analytics in ``table_log``."""
        h = self._raw_history()
        return h.select(F.xxhash64("commit").alias("commit_id"), F.lit(table_id).cast("long")
                        .alias("table_id"), F.lit(self.name).alias("table_name"), "version",
                        F.col("timestamp").alias("committed_at"), "operation",
                        F.col("operationParameters").alias("operation_parameters"))

    def as_file_log(self, table_id: int = 1) -> DataFrame:
        """File entries in file-log shape: an add per entry, a remove when superseded."""
        iv = self.entry_intervals().where(F.col("path").isNotNull())
        h = self._raw_history().select(F.col("version").alias("until_version"),
                                       F.xxhash64("commit").alias("remove_commit"),
                                       F.col("timestamp").alias("remove_time"))
        add = iv.select(F.xxhash64("commit").alias("commit_id"),
                        F.col("from_version").alias("version"), F.lit("add").alias("action"),
                        "path", *self.partition_by, "num_records", "size_bytes")
        rem = (iv.where(F.col("until_version").isNotNull()).join(h, "until_version")
               .select(F.col("remove_commit").alias("commit_id"),
                       F.col("until_version").alias("version"), F.lit("remove").alias("action"),
                       "path", *self.partition_by, "num_records", "size_bytes"))
        out = add.unionByName(rem)
        return out.select(F.xxhash64("commit_id", "version", "action", "path").alias("log_id"),
                          "commit_id", F.lit(table_id).cast("long").alias("table_id"), "version",
                          "action", "path", *self.partition_by, "num_records", "size_bytes")

    # ---------------------------------------------------------------- write
    def _check_partition_keys(self, df: DataFrame) -> DataFrame:
        """Rejects NULL partition values: their folder is the one of empty text."""
        bad = F.lit(False)
        for p in self.partition_by:
            bad = bad | F.col(p).isNull()
        guard = F.when(bad, F.raise_error(F.lit(
            f"partition columns {', '.join(self.partition_by)} must not be NULL")))
        return df.where(F.coalesce(guard.cast("boolean"), F.lit(True)))

    def _write_rows(self, df: DataFrame, commit: str) -> DataFrame:
        """Writes rows into a new commit folder; returns their file entries.

        Each partition gets one writer task (several if it is too big for one), so a
        partition gets few files instead of one per upstream task.
        """
        rows = self._check_partition_keys(df)
        return self._write_shaped(gathered(rows, self.partition_by), commit)

    def _new_commit(self) -> tuple[int, str, int | None]:
        latest = self.latest_version()
        return (0 if latest is None else latest + 1), uuid.uuid4().hex, latest

    def _staged(self, rows: DataFrame, commit: str, name: str) -> DataFrame:
        """Rows that a job uses several times, kept beside the table until it commits."""
        path = f"{self.root}/_staging/commit={commit}/{name}"
        with many_files_a_task(self.spark):
            rows.write.mode("errorifexists").parquet(path)
        self._staged_commits.add(commit)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _replace_entries(self, written: DataFrame, touched: DataFrame | None) -> "_Replacement":
        """Replace entries for written files; touched partitions that received
        no file are emptied (marker entries are added at commit time)."""
        return _Replacement(written.withColumn("action", F.lit("replace")), touched)

    def _rows_after(self, latest: int | None, version: int, commit: str,
                    schema: T.StructType) -> int:
        """Rows of the new version, from the entry log alone (no data scan)."""
        new = (self.spark.read.schema(self._entry_schema(schema=schema))
               .parquet(f"{self.files_root}/version={version}/commit={commit}"))
        added = new.agg(F.sum("num_records").alias("n")).first()["n"] or 0
        if latest is None:
            return int(added)
        replaced = new.where(F.col("action") == "replace").select(*self.partition_by).distinct()
        kept = (self.live_files(latest).join(replaced, self.partition_by, "left_anti")
                .agg(F.sum("num_records").alias("n")).first()["n"] or 0)
        return int(kept + added)

    def _commit(self, version: int, commit: str, latest: int | None, operation: str,
                params: Mapping[str, str], schema: T.StructType, entries: DataFrame | None,
                updated: int | None = None, deleted: int | None = None,
                timestamp: dt.datetime | None = None, retained_from: int | None = None) -> int:
        """Writes the entries, then the history row that makes the version visible.

        File entries are written first (this runs the scan of the new files
        once); markers for emptied partitions are then derived from the
        entries just written rather than from the new files again.
        """
        touched = None
        if isinstance(entries, _Replacement):
            entries, touched = entries.files, entries.touched
        stored = T.StructType([f for f in self._entry_schema(schema=schema).fields
                               if f.name not in ("version", "commit")])
        folder = f"{self.files_root}/version={version}/commit={commit}"
        if entries is None:
            entries = self.spark.createDataFrame([], stored)
        with many_files_a_task(self.spark):
            (entries.select(*[F.col(f.name).cast(f.dataType) for f in stored.fields])
             .write.mode("errorifexists").parquet(folder))
        if touched is not None:
            present = self.spark.read.schema(stored).parquet(folder).select(*self.partition_by)
            empty = (touched.select(*self.partition_by).distinct()
                     .join(present.distinct(), self.partition_by, "left_anti")
                     .select(*[F.lit(None).cast(f.dataType).alias(f.name)
                               if f.name not in self.partition_by else F.col(f.name)
                               for f in stored.fields])
                     .withColumn("action", F.lit("replace"))
                     .withColumn("num_records", F.lit(0).cast("long"))
                     .withColumn("size_bytes", F.lit(0).cast("long")))
            empty.select(*[F.col(f.name).cast(f.dataType) for f in stored.fields]) \
                .write.mode("append").parquet(folder)
        before = self._rows_at(latest)
        after = self._rows_after(latest, version, commit, schema)
        if operation in ("UPDATE", "DELETE"):
            updated = updated or 0
            deleted = before - after if operation == "DELETE" else 0
        ts = self._next_timestamp(timestamp)
        row = (ts, operation, {k: str(v) for k, v in params.items()}, schema.json(), before,
               updated, deleted, after, retained_from)
        hist_schema = T.StructType(HISTORY_SCHEMA.fields[:-2])
        (self.spark.createDataFrame([row], hist_schema).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.history_root}/version={version}/commit={commit}"))
        if commit in self._staged_commits:
            # Written by this job; rows left here would outlive their erasure.
            _delete_path(self.spark, f"{self.root}/_staging/commit={commit}", recursive=True)
            self._staged_commits.remove(commit)
        return version

    def _next_timestamp(self, timestamp: dt.datetime | None) -> dt.datetime:
        """Commit times increase strictly, so time travel by time is unambiguous."""
        ts = _aware(timestamp or dt.datetime.now(dt.timezone.utc))
        log = self._log()
        if log:
            last = max(_aware(r["timestamp"]) for r in log)
            if ts <= last:
                ts = last + dt.timedelta(milliseconds=1)
        self._log_cache = None
        return ts

    def _rows_at(self, version: int | None) -> int:
        if version is None:
            return 0
        recorded = self._history_row(version)["rows_after"]
        if recorded is not None:
            return int(recorded)
        row = self.live_files(version).agg(F.sum("num_records").alias("n")).first()
        return int(row["n"] or 0)

    def _schema_with(self, df: DataFrame, required: Sequence[str] = ()) -> T.StructType:
        """Stored schema of ``df``: its columns in order, nullable unless required."""
        return T.StructType([T.StructField(f.name, f.dataType, f.name not in required)
                             for f in df.schema.fields])

    # ------------------------------------------------------------ operations
    def write(self, df: DataFrame, timestamp: dt.datetime | None = None,
              required: Sequence[str] = ()) -> int:
        """Creates the table, or wholly replaces its content, as a new version.

        Earlier versions stay readable; partitions the new content lacks are
        emptied in the new version.  A strict append refuses NULL in the
        ``required`` columns.
        """
        version, commit, latest = self._new_commit()
        schema = self._schema_with(df, required)
        written = self._write_rows(df.select(*[f.name for f in schema.fields]), commit)
        touched = None if latest is None else self.live_files(latest).select(*self.partition_by)
        entries = self._replace_entries(written, touched)
        params = {"mode": "Overwrite", "partitionBy": json.dumps(self.partition_by,
                                                                 separators=(",", ":"))}
        return self._commit(version, commit, latest, "WRITE", params, schema, entries,
                            timestamp=timestamp)

    def append(self, df: DataFrame, merge_schema: bool = False,
               timestamp: dt.datetime | None = None) -> int:
        """Appends rows as a new version; untouched files are not rewritten.

        Columns are matched by name.  With ``merge_schema`` new columns are
        added (nullable) and older rows read NULL in them; without it the batch
        must match the stored schema exactly (see :meth:`check_append_schema`).
        """
        latest = self.latest_version()
        if latest is None:
            return self.write(df, timestamp)
        current = self.schema_at(latest)
        if merge_schema:
            schema = merge_schemas(current, df.schema, self.partition_by)
        else:
            check_append_schema(current, df.schema)
            schema = current
        cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        rows = df.select(*cols)
        if not merge_schema:
            rows = rows.where(refuse_null([f.name for f in schema.fields if not f.nullable]))
        version, commit, latest = self._new_commit()
        written = self._write_rows(rows, commit)
        entries = written.withColumn("action", F.lit("append"))
        params = {"mode": "Append", "partitionBy": json.dumps(self.partition_by,
                                                              separators=(",", ":"))}
        return self._commit(version, commit, latest, "WRITE", params, schema, entries,
                            timestamp=timestamp)

    def _rewrite(self, operation: str, params: Mapping[str, str], matched: Column,
                 new_rows, counter: Column, moves: Sequence[Column] | None = None,
                 timestamp: dt.datetime | None = None) -> int | None:
        latest = self._resolve(None)
        current = self.read(latest)
        hit = current.where(F.coalesce(matched, F.lit(False)))
        touched = hit.select(*self.partition_by)
        if moves:
            touched = touched.unionByName(hit.select(*moves))
        version, commit, latest = self._new_commit()
        # The touched partition keys are staged once as a small table, so the
        # scan that finds them is not repeated by the read and the entries.
        touched = self._staged(touched.distinct(), commit, "touched")
        if touched.isEmpty():
            # Nothing matches: the version is still recorded, with no file
            # changes, so a sequence of jobs keeps its version numbers.
            return self._commit(version, commit, latest, operation, params,
                                self.schema_at(latest), None,
                                updated=0, deleted=0, timestamp=timestamp)
        # Read only the touched partitions' folders: a semi join against the
        # full snapshot would scan every partition (dynamic pruning does not
        # fire for an unfiltered key table), which at scale is the whole table.
        source = self.read(latest, partitions=touched)
        # Rows that stay in their partition are written by the task that reads their
        # file: no shuffle, and no partition gains a small file.  Several small files
        # of a partition stay several until it is compacted.
        changed = 0
        if operation == "UPDATE":
            # Rows are marked on the way in and counted in the stage that writes
            # them, where a repeated task counts once.
            obs = Observation(f"update_{commit[:8]}")
            out = self._check_partition_keys(new_rows(source.withColumn("_changed", counter)))
            if moves:
                out = gathered(out, self.partition_by)
            out = out.observe(obs, F.count_if("_changed").alias("changed")).drop("_changed")
            written = self._write_shaped(out, commit)
            changed = int(obs.get.get("changed", 0) or 0)
        else:
            written = self._write_shaped(new_rows(source), commit)
        return self._commit(version, commit, latest, operation, params, self.schema_at(latest),
                            self._replace_entries(written, touched), updated=changed,
                            timestamp=timestamp)

    def update(self, condition: Column, assignments: Mapping[str, Column], predicate: str = "",
               timestamp: dt.datetime | None = None) -> int | None:
        """Sets columns on rows where ``condition`` is TRUE, as a new version.

        Only partitions holding a matching row are rewritten.  The condition
        and all new values are evaluated against the old row; a NULL condition
        leaves the row alone.  Assigning a partition column (or
        ``order_timestamp``, from which ``order_date`` derives) moves the row,
        and both source and destination partitions are rewritten.  Returns the
        new version, or None when no row matches.
        """
        hit = F.coalesce(condition, F.lit(False))
        derived = dict(assignments)
        if "order_timestamp" in derived and "order_date" in self.partition_by:
            derived.setdefault("order_date", utc_date(derived["order_timestamp"]))
        moves = None
        if any(p in derived for p in self.partition_by):
            moves = [derived.get(p, F.col(p)).alias(p) for p in self.partition_by]

        def new_rows(df: DataFrame) -> DataFrame:
            return df.select(*[F.when(hit, derived[c]).otherwise(F.col(c)).alias(c)
                               if c in derived else F.col(c) for c in df.columns])

        params = {"predicate": predicate or str(condition)}
        return self._rewrite("UPDATE", params, condition, new_rows, hit, moves, timestamp)

    def delete(self, condition: Column, predicate: str = "",
               timestamp: dt.datetime | None = None) -> int | None:
        """Removes rows where ``condition`` is TRUE, as a new version.

        Partitions left without rows are emptied in the new version.
        """
        hit = F.coalesce(condition, F.lit(False))
        params = {"predicate": predicate or str(condition)}
        return self._rewrite("DELETE", params, condition, lambda df: df.where(~hit), hit,
                             None, timestamp)

    def erase(self, condition: Column, predicate: str = "") -> int:
        """Deletes rows for good: also from the files of earlier versions.

        The current version loses the rows first; then all files that it doesn't
        use expire at once, so earlier versions can't be read any more.  Like
        :meth:`expire`, it removes only files that this table object wrote and
        raises if the table has others.
        """
        own = F.col("commit").isin(sorted(self._own_commits))
        if not self.entries().where(F.col("path").isNotNull() & ~own).isEmpty():
            raise TableError(f"{self.name} has files of an earlier run; rows can't be erased from them")
        version = self.delete(condition, predicate)
        after = _aware(self._history_row(version)["timestamp"]) + dt.timedelta(milliseconds=1)
        self.expire(retain_hours=0, now=after, dry_run=False)
        return version

    def restore(self, version: int, timestamp: dt.datetime | None = None) -> int:
        """Makes an earlier version's content the newest version.

        Metadata only: the new entries point at the files of ``version``, and
        partitions that only later versions had are emptied.
        """
        target = self._resolve(version)
        latest = self._resolve(None)
        old = self.live_files(target).select(*self.partition_by, "path", "size_bytes", "num_records")
        touched = self.live_files(latest).select(*self.partition_by).unionByName(
            old.select(*self.partition_by))
        entries = self._replace_entries(old, touched)
        v, commit, latest = self._new_commit()
        return self._commit(v, commit, latest, "RESTORE", {"version": str(target)},
                            self.schema_at(target), entries, timestamp=timestamp)

    def merge_latest(self, df: DataFrame, key: str = "order_id", order_by: str = "ingested_at",
                     timestamp: dt.datetime | None = None) -> int:
        """Upserts rows by ``key``: the row with the greatest ``order_by`` wins (MERGE).

        Incoming rows are first reduced to one per key.  An incoming row
        replaces the stored row of its key only when it is strictly newer, so
        merging the same input again changes nothing.  Only partitions that
        gain or lose a row are rewritten; a row whose partition values change
        moves, and both partitions are rewritten.  New columns are added.
        """
        incoming = latest_per_key(df, key, order_by)
        latest = self.latest_version()
        if latest is None:
            return self.write(incoming, timestamp)
        # Statistics let the scan of stored keys skip what lies outside this range.
        keys = df.agg(F.min(key).alias("least"), F.max(key).alias("most")).first()
        current = self.read(latest).where(F.col(key).between(keys["least"], keys["most"]))
        schema = merge_schemas(self.schema_at(latest), incoming.schema)
        stored = current.select(F.col(key), F.col(order_by).alias("_stored_order"),
                                *[F.col(p).alias(f"_stored_{p}") for p in self.partition_by])
        winners = (incoming.join(stored, key, "left")
                   .where(F.col("_stored_order").isNull()
                          | (F.col(order_by) > F.col("_stored_order"))))
        version, commit, latest = self._new_commit()
        winners = self._staged(winners, commit, "winners")
        touched = (winners.select(*self.partition_by)
                   .unionByName(winners.where(F.col("_stored_order").isNotNull())
                                .select(*[F.col(f"_stored_{p}").alias(p)
                                          for p in self.partition_by]))
                   .distinct())
        params = {"predicate": f"target.{key} = source.{key}",
                  "matchedPredicates": f"source.{order_by} > target.{order_by}"}
        cols = [F.col(f.name).cast(f.dataType) if f.name in incoming.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        if touched.isEmpty():
            return self._commit(version, commit, latest, "MERGE", params, schema, None,
                                updated=0, deleted=0, timestamp=timestamp)
        kept = (self.read(latest, partitions=touched)
                .join(winners.select(key), key, "left_anti"))
        kept = kept.select(*[F.col(f.name) if f.name in kept.columns
                             else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in schema.fields])
        rows = kept.unionByName(winners.select(*cols))
        written = self._write_rows(rows, commit)
        entries = self._replace_entries(written, touched)
        changed = winners.where(F.col("_stored_order").isNotNull()).count()
        return self._commit(version, commit, latest, "MERGE", params, schema, entries,
                            updated=changed, deleted=0, timestamp=timestamp)

    def partition_files(self, version: int | None = None) -> DataFrame:
        """Per live partition: ``files, bytes, rows``."""
        return (self.live_files(version).groupBy(*self.partition_by)
                .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                     F.sum("num_records").alias("rows")))

    def partition_changes(self) -> DataFrame:
        """``version, <partition>, rows_before, rows_after`` for partitions a version rewrote.

        From the file entries alone.  Compaction, clustering and retention
        change no row and are left out.
        """
        changing = self._raw_history().where(~F.col("operation").isin("OPTIMIZE", "VACUUM"))
        one = (self.entries().join(changing.select("version"), "version", "left_semi")
               .groupBy("version", *self.partition_by)
               .agg(F.sum("num_records").alias("rows"),
                    F.max((F.col("action") == "replace").cast("int")).alias("replaced")))
        # A partition's rows are those of its last replacement and of the appends since.
        versions = Window.partitionBy(*self.partition_by).orderBy("version")
        since = Window.partitionBy(*self.partition_by, "replacement").orderBy("version")
        return (one.withColumn("replacement", F.sum("replaced").over(versions))
                .withColumn("rows_after", F.sum("rows").over(since))
                .withColumn("rows_before", F.lag("rows_after", 1, 0).over(versions))
                .select("version", *self.partition_by, "rows_before", "rows_after"))

    def compact(self, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
                partitions: DataFrame | None = None,
                timestamp: dt.datetime | None = None) -> int | None:
        """Merges small files within each partition, rows unchanged (OPTIMIZE).

        A partition is rewritten only when it can hold its bytes in fewer
        files: ``ceil(bytes / target)`` files instead of ``files``.  Rows are
        spread over those output files by a hash bucket, and the shuffle is
        keyed by (partition, bucket), so a large partition is written by
        several tasks and no partition ever gains files.  When nothing needs
        merging, the version is still recorded, with no file
        changes, so maintenance runs are visible in the history.
        """
        latest = self._resolve(None)
        stats = self.partition_files(latest)
        if partitions is not None:
            stats = stats.join(partitions.select(*self.partition_by).distinct(),
                               self.partition_by, "left_semi")
        out_files = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes)))
        plan = (stats.withColumn("out_files", out_files.cast("int"))
                .where((F.col("files") > 1) & (F.col("out_files") < F.col("files"))))
        params = {"predicate": "[]", "zOrderBy": "[]",
                  "targetFileBytes": str(target_file_bytes)}
        if plan.isEmpty():
            version, commit, latest = self._new_commit()
            return self._commit(version, commit, latest, "OPTIMIZE", params,
                                self.schema_at(latest), None, timestamp=timestamp)
        rows = self.read(latest, partitions=plan)
        cols = rows.columns
        sized = rows.join(plan.select(*self.partition_by, "out_files"), self.partition_by)
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("out_files"))
        shaped = (sized.withColumn("_bucket", bucket)
                  .repartition(*[F.col(p) for p in self.partition_by], F.col("_bucket"))
                  .select(*cols))
        version, commit, latest = self._new_commit()
        written = self._write_shaped(shaped, commit)
        entries = self._replace_entries(written, plan)
        return self._commit(version, commit, latest, "OPTIMIZE", params,
                            self.schema_at(latest), entries, timestamp=timestamp)

    def zorder(self, columns: Sequence[str] = ("customer_id",),
               target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES, max_overlap: float = MAX_OVERLAP,
               timestamp: dt.datetime | None = None) -> int | None:
        """Clusters rows within each partition by ``columns`` (OPTIMIZE ZORDER BY).

        Only partitions that gain from it are rewritten (see :meth:`unclustered`); the
        version is recorded all the same.  Their rows are range-partitioned on
        (partition keys, clustering key) into ``ceil(bytes / target)`` tasks, or more for
        many small files, and sorted within each, so every
        output file covers a narrow, contiguous range of the key inside one
        partition.  With several columns the key is a Z-order value that
        interleaves the bits of each column's rank bucket.  No row moves
        between partitions.
        """
        latest = self._resolve(None)
        params = {"predicate": "[]", "zOrderBy": json.dumps(list(columns), separators=(",", ":"))}
        version, commit, latest = self._new_commit()
        chosen = self._staged(self.unclustered(columns, target_file_bytes, max_overlap), commit, "unclustered")
        sizes = chosen.agg(F.sum("bytes"), F.count(F.lit(1)), F.sum("rows")).first()
        if not sizes[1]:
            return self._commit(version, commit, latest, "OPTIMIZE", params,
                                self.schema_at(latest), None, timestamp=timestamp)
        rows = self.read(latest, partitions=chosen)
        small_files = sizes[1] + (sizes[2] // self.max_file_rows if self.max_file_rows else 0)
        n = max(math.ceil(sizes[0] / target_file_bytes), math.ceil(small_files / FILES_PER_WRITER))
        cols = rows.columns
        if len(columns) == 1:
            keyed, key = rows, [F.col(columns[0])]
        else:
            keyed, key = rows.withColumn("_z", zorder_key(rows, columns, sizes[2])), [F.col("_z")]
        parts = [F.col(p) for p in self.partition_by]
        # A row hash after the key lets the range split a hot key value (one
        # customer with a large share of a partition) over several tasks.
        spread = F.xxhash64(*[F.col(c) for c in cols])
        shaped = (keyed.repartitionByRange(n, *parts, *key, spread)
                  .sortWithinPartitions(*parts, *key).select(*cols))
        written = self._write_shaped(shaped, commit)
        return self._commit(version, commit, latest, "OPTIMIZE", params, self.schema_at(latest),
                            self._replace_entries(written, chosen), timestamp=timestamp)

    def unclustered(self, columns: Sequence[str], target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
                    max_overlap: float = MAX_OVERLAP) -> DataFrame:
        """Partitions that clustering by ``columns`` would help, with their ``bytes`` and ``rows``.

        Those are partitions with a file of more than twice the target size, and
        partitions of several files of which more than ``max_overlap`` of all pairs
        overlap in their values.  Files that one column keeps apart don't overlap, so the
        columns' shares are multiplied.  What one run by these columns has left is in
        order.  If the table was last clustered by other columns, every partition of
        several files counts.
        """
        files = self.live_files()
        stats = files.groupBy(*self.partition_by).agg(
            F.count(F.lit(1)).alias("files"), F.max("size_bytes").alias("largest"),
            F.sum("size_bytes").alias("bytes"), F.sum("num_records").alias("rows"),
            F.min("from_version").alias("oldest"), F.max("from_version").alias("newest"))
        orders = {r["version"]: json.loads(r["operationParameters"].get("zOrderBy", "[]"))
                  for r in self.history(["OPTIMIZE"]).collect()}
        same = [version for version, order in orders.items() if order == list(columns)]
        in_order = (F.col("oldest") == F.col("newest")) & F.col("newest").isin(same)
        is_large, has_several = F.col("largest") > 2 * target_file_bytes, (F.col("files") > 1) & ~in_order
        if next(filter(None, orders.values()), list(columns)) != list(columns):
            chosen = stats.where(is_large | has_several)
        else:
            several = stats.where(has_several & ~is_large).select(*self.partition_by)
            rows = self.read_files(files.join(several, self.partition_by, "left_semi"))
            overlap = reduce(DataFrame.unionByName, [file_overlap(rows, self.partition_by, c) for c in columns])
            mixed = (overlap.groupBy(*self.partition_by).agg(F.product("overlap").alias("overlap"))
                     .where(F.col("overlap") > max_overlap).select(*self.partition_by, F.lit(True).alias("_mixed")))
            chosen = stats.join(mixed, self.partition_by, "left").where(is_large | F.col("_mixed"))
        return chosen.select(*self.partition_by, "bytes", "rows")

    def expire(self, retain_hours: float = 168, now: dt.datetime | None = None,
               dry_run: bool = True) -> DataFrame:
        """Retention: files superseded longer than ``retain_hours`` ago and not live.

        Age is measured from when a file stopped being live, not from when it
        was written.  A dry run only lists.  A real run is for the listed
        files that this table object wrote itself.  It first commits a VACUUM
        version recording the oldest version that stays fully readable, so
        reads below it fail instead of returning partial data, and then
        deletes; a stop in between leaves files, never a partial read.
        """
        now = now or dt.datetime.now(dt.timezone.utc)
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        cutoff = now - dt.timedelta(hours=retain_hours)
        iv = self.entry_intervals().where(F.col("path").isNotNull())
        times = self._raw_history().select(F.col("version").alias("until_version"),
                                           F.col("timestamp").alias("superseded_at"))
        per_path = (iv.groupBy("path")
                    .agg(F.max("until_version").alias("until_version"),
                         F.count_if(F.col("until_version").isNull()).alias("open"),
                         F.max("size_bytes").alias("size_bytes"),
                         # A restore names earlier files again; the first entry wrote them.
                         F.min_by("commit", "from_version").alias("commit")))
        is_expired = (F.col("open") == 0) & (F.col("superseded_at") < F.lit(cutoff))
        listed = (per_path.join(times, "until_version", "left")
                  .withColumn("expired", F.coalesce(is_expired, F.lit(False))).withColumn("target", F.col("path")))
        # A folder whose files are all expired goes in one call instead of one per file:
        # a partition's, one of several partitions, or all that a job wrote.
        for level in range(1, len(self.partition_by) + 2):
            folder = F.regexp_extract("path", rf"^(.*?)(?:/[^/]*){{{level}}}$", 1)
            listed = (listed.withColumn("folder", folder)
                      .withColumn("whole", F.min("expired").over(Window.partitionBy("folder")))
                      .withColumn("target", F.when(F.col("whole"), F.col("folder")).otherwise(F.col("target"))))
        expired = (listed.where("expired")
                   .select("path", F.col("until_version").alias("removed_version"),
                           F.col("superseded_at").alias("removed_at"), "size_bytes",
                           F.col("commit").isin(sorted(self._own_commits)).alias("own"),
                           "target"))
        if dry_run:
            return expired.drop("own", "target")

        version, commit, latest = self._new_commit()
        # The list is written down first: after the commit it would come out different.
        listed = f"{self.root}/_expired/commit={commit}"
        expired.write.mode("errorifexists").parquet(listed)
        expired = self.spark.read.schema(expired.schema).parquet(listed)
        own = expired.where("own")
        self._commit(version, commit, latest, "VACUUM",
                     {"retentionHours": str(retain_hours), "dryRun": "false"},
                     self.schema_at(latest), None, timestamp=now,
                     retained_from=own.agg(F.max("removed_version")).first()[0])
        # The driver holds one part of the list at a time, and the names it could not delete.
        kept = [row.target for row in own.select("target").distinct().toLocalIterator()
                if not _delete_path(self.spark, urllib.parse.unquote(row.target), recursive=True)]
        return (expired.withColumn("deleted", F.col("own") & ~F.col("target").isin(kept))
                .drop("own", "target"))

    def _write_shaped(self, rows: DataFrame, commit: str) -> DataFrame:
        """Writes rows already distributed by the caller into a new commit folder.

        Returns one entry per new file with its record count.
        """
        out = f"{self.data_root}/commit={commit}"
        with spread_small_writes(self.spark), many_files_a_task(self.spark):
            (rows.write.mode("errorifexists").partitionBy(*self.partition_by)
             .option("maxRecordsPerFile", self.max_file_rows)
             .options(**bloom_filters(rows, self.lookup_columns), **without_side_files(self.spark)).parquet(out))
        self._own_commits.add(commit)
        with listing_parallelism(self.spark):
            files = self.spark.read.schema(rows.select(*self.partition_by).schema).parquet(out)
        per_file = (files.select(*self.partition_by, F.col("_metadata.file_path").alias("path"),
                                 F.col("_metadata.file_size").alias("size_bytes"))
                    .groupBy(*self.partition_by, "path", "size_bytes")
                    .agg(F.count(F.lit(1)).alias("num_records")))
        return self._with_empty_text(per_file)

    def count_rows(self, version: int | None = None,
                   partition_filter: Column | None = None) -> DataFrame:
        """``total_orders`` of a version, answered from the file entries alone.

        Each entry carries its file's record count, so a full count, or a
        count restricted by a filter on the partition columns, needs no data
        file to be opened.
        """
        files = self.live_files(version, partition_filter)
        return files.agg(F.coalesce(F.sum("num_records"), F.lit(0)).cast("long")
                         .alias("total_orders"))

    def detail(self) -> DataFrame:
        """``name, location, partitionColumns, numFiles, sizeInBytes`` of the latest version."""
        live = self.live_files().agg(F.count(F.lit(1)).alias("numFiles"),
                                     F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("sizeInBytes"))
        return live.select(F.lit(self.name).alias("name"), F.lit(self.root).alias("location"),
                           F.array(*[F.lit(p) for p in self.partition_by]).alias("partitionColumns"),
                           "numFiles", "sizeInBytes")

    def auto_compact(self, min_files: int = 4,
                     target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int | None:
        """Compacts the partitions the latest write left with ``min_files`` or more files.

        Returns the OPTIMIZE version, or None when the latest version was not
        a write, update, delete or merge, or left no partition fragmented.
        """
        latest = self._resolve(None)
        if self._history_row(latest)["operation"] not in ("WRITE", "UPDATE", "DELETE", "MERGE"):
            return None
        commit = self._history_row(latest)["commit"]
        added = (self.entries().where((F.col("version") == latest) & (F.col("commit") == commit)
                                      & F.col("path").isNotNull())
                 .select(*self.partition_by).distinct())
        fragmented = (self.partition_files(latest).where(F.col("files") >= min_files)
                      .join(added, self.partition_by, "left_semi"))
        if fragmented.isEmpty():
            return None
        return self.compact(target_file_bytes, partitions=fragmented)

    def register(self, name: str | None = None, version: int | None = None) -> str:
        """Makes a snapshot queryable by name in SQL (a temporary view)."""
        view = name or self.name
        self.read(version).createOrReplaceTempView(view)
        return view


def file_overlap(rows: DataFrame, partition_by: Sequence[str], column: str) -> DataFrame:
    """Per partition the share ``overlap`` of pairs of files that have a value range in common.

    ``rows`` have their file's ``path``.  Each file opens at its smallest value and
    closes after its largest; it overlaps the files that are open when it opens.
    """
    ends = (rows.where(F.col(column).isNotNull()).groupBy(*partition_by, "path")
            .agg(F.min(column).alias("least"), F.max(column).alias("most"))
            .select(*partition_by, F.explode(F.array(
                F.struct(F.col("least").alias("value"), F.lit(1).alias("step")),
                F.struct(F.col("most").alias("value"), F.lit(-1).alias("step")))).alias("end"))
            .select(*partition_by, "end.*"))
    so_far = (Window.partitionBy(*partition_by).orderBy("value", F.desc("step"))
              .rowsBetween(Window.unboundedPreceding, 0))
    n = F.count_if(F.col("step") == 1)
    return (ends.withColumn("open", F.sum("step").over(so_far)).groupBy(*partition_by)
            .agg((F.sum(F.when(F.col("step") == 1, F.col("open") - 1)) * 2 / F.nullif(n * (n - 1), F.lit(0)))
                 .alias("overlap")))


def refuse_null(columns: Sequence[str]) -> Column:
    """True for every row; a NULL in one of the columns ends the job and names the column."""
    checks = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL value in required column {c}"))
                     .cast("boolean")).otherwise(F.lit(True)) for c in columns]
    return reduce(Column.__and__, checks, F.lit(True))


def check_append_schema(current: T.StructType, incoming: T.StructType) -> None:
    """Refuses unknown and missing columns and changed types (no schema evolution)."""
    known = {f.name: f.dataType for f in current.fields}
    for f in incoming.fields:
        if f.name not in known:
            raise TableError(f"cannot append: unknown column {f.name!r} "
                             f"(append with schema merging to add it)")
        if f.dataType != known[f.name]:
            raise TableError(f"cannot append: column {f.name!r} is "
                             f"{f.dataType.simpleString()}, table has "
                             f"{known[f.name].simpleString()}")
    missing = [name for name in known if name not in incoming.fieldNames()]
    if missing:
        raise TableError(f"cannot append: missing column {missing[0]!r}")


def merge_schemas(current: T.StructType, incoming: T.StructType,
                  partition_by: Sequence[str] = ()) -> T.StructType:
    """Current columns in order, then new ones (nullable); types may not change."""
    known = {f.name: f for f in current.fields}
    fields = list(current.fields)
    for f in incoming.fields:
        if f.name in known:
            if f.dataType != known[f.name].dataType:
                raise TableError(f"cannot merge: column {f.name!r} changes type from "
                                 f"{known[f.name].dataType.simpleString()} to "
                                 f"{f.dataType.simpleString()}")
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def zorder_key(df: DataFrame, columns: Sequence[str], rows: int, bits: int = 8,
               sample_rows: int = 4096) -> Column:
    """A Z-order value interleaving the rank buckets of several columns.

    Bucket bounds come from a sample of about ``sample_rows`` of all ``rows``,
    spread over the whole table, not from a global sort.
    """
    def rank(column: str, bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound <= F.col(column)))

    buckets = []
    n = 2 ** bits
    for c in columns:
        sample = [r[0] for r in df.select(c).where(F.col(c).isNotNull())
                  .sample(fraction=min(1.0, sample_rows / max(1, rows)), seed=1).collect()]
        sample.sort()
        bounds = sorted({sample[(i * len(sample)) // n] for i in range(1, n)}) if sample else []
        arr = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast(
            T.ArrayType(df.schema[c].dataType))
        buckets.append(rank(c, arr))
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j, b in enumerate(buckets):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(b, bit).bitwiseAND(1).cast("long"),
                                        bit * len(buckets) + j))
    return z

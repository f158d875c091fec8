"""Reports over the commit and file logs of the stored order tables.

The ``*_SQL`` constants state each result in plain SQL over ``commit_log``
and ``file_log``; the tests run them in DuckDB.  They compute liveness the
direct way (last action per path at or before a version) that the Spark jobs
replace with interval sweeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import table_log
from orderlake.session import read_table

# Shared SQL: committed commits once, their file rows once, and the snapshot of
# every committed version (last action per path at or before it).
_LOG_CTE = """
WITH c AS (SELECT * FROM commit_log QUALIFY row_number() OVER (PARTITION BY commit_id) = 1),
f AS (SELECT * FROM file_log WHERE commit_id IN (SELECT commit_id FROM c)
      QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
v AS (SELECT DISTINCT table_id, version FROM c),
cur AS (SELECT table_id, MAX(version) AS version FROM c GROUP BY table_id),
snap AS (
  SELECT v.table_id, v.version AS at_version, f.path,
         arg_max(f.action, f.version) AS last_action,
         arg_max(f.size_bytes, f.version) AS size_bytes,
         arg_max(f.num_records, f.version) AS num_records,
         arg_max(f.country, f.version) AS country,
         arg_max(f.order_date, f.version) AS order_date
  FROM v JOIN f ON f.table_id = v.table_id AND f.version <= v.version
  GROUP BY 1, 2, 3),
live AS (SELECT * FROM snap WHERE last_action = 'add'),
live_cur AS (SELECT live.* FROM live JOIN cur
             ON live.table_id = cur.table_id AND live.at_version = cur.version)
"""


def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "file_log"), read_table(spark, base_dir, "commit_log")


TABLE_DETAIL_SQL = _LOG_CTE + """
SELECT cur.table_id,
       (SELECT arg_max(table_name, version) FROM c WHERE c.table_id = cur.table_id) AS name,
       (SELECT CAST(json(operation_parameters['partitionBy']) AS VARCHAR[]) FROM c
         WHERE c.table_id = cur.table_id AND c.version = 0) AS partitionColumns,
       (SELECT COUNT(*) FROM live_cur l WHERE l.table_id = cur.table_id) AS numFiles,
       (SELECT COALESCE(SUM(size_bytes), 0) FROM live_cur l WHERE l.table_id = cur.table_id)
         AS sizeInBytes
FROM cur
"""


def table_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage facts of each stored table's current version."""
    return table_log.table_detail(*_logs(spark, base_dir))


LIST_PARTITIONS_SQL = _LOG_CTE + "SELECT DISTINCT table_id, country, order_date FROM live_cur"


def list_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live partitions of each stored table's current version."""
    return table_log.list_partitions(*_logs(spark, base_dir))


SMALL_FILE_REPORT_SQL = _LOG_CTE + """
SELECT cur.table_id, COALESCE(SUM(num_records), 0) AS orders,
       COUNT(DISTINCT (l.country, l.order_date)) AS partitions,
       CASE WHEN COUNT(DISTINCT (l.country, l.order_date)) = 0 THEN NULL ELSE
         ((CAST(SUM(num_records) AS HUGEINT) * 100 * 2 + COUNT(DISTINCT (l.country, l.order_date)))
          // (2 * COUNT(DISTINCT (l.country, l.order_date)))) / 100.0 END AS avg_orders_per_partition,
       COUNT(l.path) AS files
FROM cur LEFT JOIN live_cur l ON l.table_id = cur.table_id GROUP BY cur.table_id
"""


def small_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, partitions, average orders per partition and files per table."""
    return table_log.small_file_report(*_logs(spark, base_dir))


PRUNING_REPORT_SQL = _LOG_CTE + """
SELECT cur.table_id,
  COUNT(DISTINCT (l.country, l.order_date)) FILTER (WHERE l.country = 'US'
    AND l.order_date = DATE '2024-03-15') AS selected_partitions,
  COUNT(l.path) FILTER (WHERE l.country = 'US' AND l.order_date = DATE '2024-03-15')
    AS selected_files,
  COALESCE(SUM(l.size_bytes) FILTER (WHERE l.country = 'US'
    AND l.order_date = DATE '2024-03-15'), 0) AS selected_bytes,
  COALESCE(SUM(l.num_records) FILTER (WHERE l.country = 'US'
    AND l.order_date = DATE '2024-03-15'), 0) AS selected_rows,
  COUNT(DISTINCT (l.country, l.order_date)) AS total_partitions, COUNT(l.path) AS total_files,
  COALESCE(SUM(l.size_bytes), 0) AS total_bytes, COALESCE(SUM(l.num_records), 0) AS total_rows
FROM cur LEFT JOIN live_cur l ON l.table_id = cur.table_id GROUP BY cur.table_id
"""


def pruning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the US / 2024-03-15 partition filter selects against each table."""
    cond = (F.col("country") == "US") & (F.col("order_date") == F.lit(dt.date(2024, 3, 15)))
    return table_log.pruning_report(*_logs(spark, base_dir), cond)


VERSION_FILE_STATS_SQL = _LOG_CTE + """
SELECT v.table_id, v.version, COUNT(l.path) AS files, COALESCE(SUM(l.size_bytes), 0) AS size_bytes,
       COALESCE(SUM(l.num_records), 0) AS records,
       COUNT(DISTINCT (l.country, l.order_date)) AS partitions
FROM v LEFT JOIN live l ON l.table_id = v.table_id AND l.at_version = v.version
GROUP BY v.table_id, v.version
"""


def version_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live files, bytes, records and partitions of every committed version."""
    return table_log.version_file_stats(*_logs(spark, base_dir))


COMPACTION_REPORT_SQL = _LOG_CTE + """,
s AS (SELECT v.table_id, v.version, COUNT(l.path) AS files, COALESCE(SUM(l.size_bytes), 0) AS bytes
      FROM v LEFT JOIN live l ON l.table_id = v.table_id AND l.at_version = v.version
      GROUP BY v.table_id, v.version)
SELECT c.table_id, c.version,
       COALESCE(c.operation_parameters['zOrderBy'], '[]') <> '[]' AS zorder,
       b.files AS files_before, b.bytes AS bytes_before, a.files AS files_after, a.bytes AS bytes_after
FROM c LEFT JOIN s b ON b.table_id = c.table_id AND b.version = c.version - 1
LEFT JOIN s a ON a.table_id = c.table_id AND a.version = c.version
WHERE c.operation = 'OPTIMIZE'
"""


def compaction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """File count and bytes around every compaction commit."""
    return table_log.compaction_report(*_logs(spark, base_dir))


EXPIRE_VERSIONS_SQL = _LOG_CTE + """,
r AS (SELECT f.table_id, f.path, arg_max(f.version, f.version) AS removed_version,
             arg_max(f.commit_id, f.version) AS commit_id, arg_max(f.size_bytes, f.version) AS size_bytes
      FROM f WHERE f.action = 'remove' GROUP BY 1, 2)
SELECT r.table_id, r.path, r.removed_version, c.committed_at AS removed_at, r.size_bytes
FROM r JOIN c ON c.commit_id = r.commit_id
WHERE c.committed_at < TIMESTAMPTZ '2024-06-24 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM live_cur l WHERE l.table_id = r.table_id AND l.path = r.path)
"""


def expire_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention dry run at 2024-07-01 with 168 hours kept."""
    now = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    return table_log.expire_versions(*_logs(spark, base_dir), retain_hours=168, now=now)


AUTO_COMPACT_SQL = _LOG_CTE + """,
t AS (SELECT DISTINCT f.table_id, f.version, f.country, f.order_date FROM f JOIN c
      ON c.commit_id = f.commit_id
      WHERE f.action = 'add' AND c.operation IN ('WRITE', 'UPDATE', 'DELETE'))
SELECT t.table_id, t.version, t.country, t.order_date, COUNT(*) AS files,
       SUM(l.size_bytes) AS bytes
FROM t JOIN live l ON l.table_id = t.table_id AND l.at_version = t.version
  AND l.country = t.country AND l.order_date = t.order_date
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 4
"""


def auto_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partitions each write left with four or more live files."""
    return table_log.auto_compact_candidates(*_logs(spark, base_dir), min_files=4)


ORPHAN_FILES_SQL = """
WITH f AS (SELECT * FROM file_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
SELECT table_id, path, arg_min(version, log_id) AS version, arg_min(commit_id, log_id) AS commit_id,
       arg_min(size_bytes, log_id) AS size_bytes, arg_min(num_records, log_id) AS num_records
FROM f WHERE action = 'add' AND commit_id NOT IN (SELECT commit_id FROM commit_log)
GROUP BY table_id, path
"""


def orphan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files written by commits that failed before reaching the commit log."""
    return table_log.orphan_files(*_logs(spark, base_dir))


VERSION_AT_TIME_SQL = """
WITH c AS (SELECT * FROM commit_log QUALIFY row_number() OVER (PARTITION BY commit_id) = 1)
SELECT table_id, arg_max(table_name, version) AS table_name, MAX(version) AS version,
       arg_max(committed_at, version) AS committed_at
FROM c WHERE committed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY table_id
"""


def version_at_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The version a read as of 2024-04-01 00:00 UTC sees, per table."""
    commits = read_table(spark, base_dir, "commit_log")
    return table_log.version_at_time(commits, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))


TABLE_HISTORY_SQL = """
SELECT table_id, version, committed_at AS timestamp, operation,
       operation_parameters AS operationParameters
FROM commit_log QUALIFY row_number() OVER (PARTITION BY table_id, version) = 1
ORDER BY table_id, version DESC
"""


def table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every table's history, newest version first."""
    return table_log.table_history(read_table(spark, base_dir, "commit_log"))


MAINTENANCE_HISTORY_SQL = """
SELECT table_id, version, committed_at AS timestamp, operation,
       operation_parameters AS operationParameters
FROM commit_log WHERE operation IN ('OPTIMIZE', 'WRITE')
QUALIFY row_number() OVER (PARTITION BY table_id, version) = 1
ORDER BY table_id, version DESC
"""


def maintenance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History limited to OPTIMIZE and WRITE, newest first."""
    return table_log.table_history(read_table(spark, base_dir, "commit_log"),
                                   ["OPTIMIZE", "WRITE"])

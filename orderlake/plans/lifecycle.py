"""The order lifecycle: load, update, widen, update, delete, compact, cluster.

Each step is one version of a :class:`VersionedTable`:

=======  =========  ==================================================
version  operation  change
=======  =========  ==================================================
0        WRITE      load the base orders (rows with no NULL base value)
1        UPDATE     CREATED orders above 500 become PAID
2        UPDATE     CREATED orders below 20 become CANCELLED
3        WRITE      append the wider payment batch, widening the schema
4        UPDATE     CREATED orders from 100 to 150 become CANCELLED
5        DELETE     orders below 10 are removed
6        OPTIMIZE   small files merged within partitions
7        OPTIMIZE   rows clustered by customer_id within partitions
=======  =========  ==================================================

Order matters: the batch lands after the first two updates, so its CREATED
orders above 500 or below 20 stay CREATED.  Status tests are exact.  Rows
with a NULL base value are quarantined (kept beside the table with the first
offending column), never loaded.

A run resumes where a stopped run left off: step ``n`` is skipped when the
table already has version ``n``, and each version becomes visible only once
complete, so a rerun leaves the same versions and rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import MONEY_DECIMAL
from orderlake.plans.versioned_table import VersionedTable
from orderlake.session import is_complete, many_files_a_task, read_table, scratch_dir
from orderlake.sources.orders import (
    BASE_NAMES, PAYMENT_NAMES, loadable_orders, quarantined_orders,
)

LIFECYCLE_COLUMNS = [*BASE_NAMES, "order_date", *PAYMENT_NAMES]
VERSION0_COLUMNS = [*BASE_NAMES, "order_date"]


def _created() -> F.Column:
    return F.col("status") == "CREATED"


def status_updates() -> dict[int, tuple[F.Column, str, str]]:
    """The updates by version: which rows, their new status, and the condition in SQL."""
    amount = F.col("amount")
    return {
        1: (_created() & (amount > 500), "PAID", "(status = 'CREATED') AND (amount > 500)"),
        2: (_created() & (amount < 20), "CANCELLED", "(status = 'CREATED') AND (amount < 20)"),
        4: (_created() & amount.between(100, 150), "CANCELLED",
            "(status = 'CREATED') AND (amount >= 100) AND (amount <= 150)"),
    }


def too_small() -> F.Column:
    """The orders that version 5 removes."""
    return F.col("amount") < 10


def lifecycle_steps(feed: DataFrame, batch: DataFrame):
    """The lifecycle as (operation, action) pairs; version n is step n."""
    def update(version: int):
        condition, status, predicate = status_updates()[version]
        return lambda t: t.update(condition, {"status": F.lit(status)}, predicate)

    return [
        ("WRITE", lambda t: t.write(loadable_orders(feed))),
        ("UPDATE", update(1)),
        ("UPDATE", update(2)),
        ("WRITE", lambda t: t.append(loadable_orders(batch, extended=True), merge_schema=True)),
        ("UPDATE", update(4)),
        ("DELETE", lambda t: t.delete(too_small(), "amount < 10")),
        ("OPTIMIZE", lambda t: t.compact()),
        ("OPTIMIZE", lambda t: t.zorder(["customer_id"])),
    ]


def run_order_lifecycle(spark: SparkSession, feed: DataFrame, batch: DataFrame, root: str,
                        name: str = "orders", through: int | None = None) -> VersionedTable:
    """Runs (or resumes) the lifecycle under ``root``; returns the table.

    ``through`` stops after that version.  Quarantined rows of both inputs
    are written once to ``<root>/<name>_quarantine``, also when an earlier run
    stopped before, during or after that write.
    """
    table = VersionedTable(spark, f"{root}/{name}", name=name)
    latest = table.latest_version()
    quarantine = f"{root}/{name}_quarantine"
    if latest is None and not is_complete(spark, quarantine):
        (quarantined_orders(feed).withColumn("source", F.lit("feed"))
         .unionByName(quarantined_orders(batch).withColumn("source", F.lit("batch")),
                      allowMissingColumns=True)
         .write.mode("append").parquet(quarantine))
    done = -1 if latest is None else latest
    for version, (_, step) in enumerate(lifecycle_steps(feed, batch)):
        if through is not None and version > through:
            break
        if version > done:
            step(table)
    return table


def _lifecycle(spark: SparkSession, base_dir: str, through: int | None = None) -> VersionedTable:
    root = scratch_dir(spark, "order_lifecycle")
    return run_order_lifecycle(spark, read_table(spark, base_dir, "order_feed"),
                               read_table(spark, base_dir, "order_batch"), root, through=through)


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final order table after every lifecycle step."""
    return _lifecycle(spark, base_dir).read().select(*LIFECYCLE_COLUMNS)


def read_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 0 of the lifecycle table, read after all later changes."""
    return _lifecycle(spark, base_dir).read(0).select(*VERSION0_COLUMNS)


def version_summary(table: VersionedTable, versions) -> DataFrame:
    """Per version: operation, rows, status counts, partitions and amount total.

    Every stored file is read and summed once, however many versions hold it, and the
    sums are written down, so that files are not opened again each time the result is used.
    """
    spark = table.spark
    statuses = ["created", "paid", "cancelled"]
    held = table.held_files(versions)
    per_file = (table.read_files(held).groupBy("path")
                .agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col("status") == s.upper()).alias(s) for s in statuses],
                     F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("amount")))
    sums = scratch_dir(spark, "version_summary")
    with many_files_a_task(spark):
        per_file.write.parquet(sums)
    per_file = spark.read.schema(per_file.schema).parquet(sums)
    totals = (held.join(per_file, "path").groupBy("version")
              .agg(*[F.sum(c).alias(c) for c in ["rows", *statuses]],
                   F.count_distinct(*table.partition_by).alias("partitions"),
                   F.sum("amount").cast("double").alias("total_amount")))
    return (table.history().where(F.col("version").isin(list(versions)))
            .select("version", "operation").join(totals, "version", "left")
            .fillna(0, ["rows", *statuses, "partitions"]))


def lifecycle_version_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, status counts, partitions and amount of versions 0 to 5."""
    return version_summary(_lifecycle(spark, base_dir, through=5), range(6))


def change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, updated, deleted and after for versions 1 to 5."""
    table = _lifecycle(spark, base_dir, through=5)
    return (table.change_counts().where(F.col("version").between(1, 5))
            .select("version", "rows_before",
                    F.coalesce("rows_updated", F.lit(0)).alias("rows_updated"),
                    F.coalesce("rows_deleted", F.lit(0)).alias("rows_deleted"),
                    "rows_after"))


def compare_versions(spark: SparkSession, base_dir: str, before: int = 0, after: int = 5,
                     by: str = "status") -> DataFrame:
    """Counts per status in two versions and their difference."""
    table = _lifecycle(spark, base_dir, through=after)
    return compare_table_versions(table, before, after, by)


def compare_table_versions(table: VersionedTable, before: int, after: int,
                           by: str = "status") -> DataFrame:
    """``<by>, count_before, count_after, change`` over two versions of a table.

    Files that both versions hold are read and counted once.
    """
    held = table.held_files([before, after])
    in_files = table.read_files(held).groupBy("path", by).agg(F.count(F.lit(1)).alias("rows"))

    def rows_at(version: int) -> F.Column:
        return F.sum(F.when(F.array_contains("versions", version), F.col("rows")).otherwise(0))

    versions = held.groupBy("path").agg(F.collect_set(F.col("version").cast("int")).alias("versions"))
    return (in_files.join(versions, "path").groupBy(by)
            .agg(rows_at(before).alias("count_before"), rows_at(after).alias("count_after"))
            .where("count_before > 0 OR count_after > 0")
            .withColumn("change", F.col("count_after") - F.col("count_before")))


def restore_version(spark: SparkSession, base_dir: str, version: int = 0) -> DataFrame:
    """The lifecycle table after restoring version 0 as a new version."""
    table = _lifecycle(spark, base_dir)
    table.restore(version)
    return table.read().select(*VERSION0_COLUMNS)


CHANGE_COLUMNS = ["order_id", "order_timestamp", "customer_id", "country", "amount", "currency",
                  "order_date", "payment_method", "coupon_code"]


def order_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row that versions 1 to 5 changed, for copies that follow the table.

    Updated and deleted rows are read from the version before, and only from
    the partitions that the change rewrote.
    """
    table = _lifecycle(spark, base_dir, through=5)
    rewritten = table.partition_changes()

    def changes(rows: DataFrame, version: int, change: str, before, after) -> DataFrame:
        rows = rows.withColumns({c: F.lit(None).cast("string") for c in PAYMENT_NAMES
                                 if c not in rows.columns})
        return rows.select(F.lit(version).cast("long").alias("version"), F.lit(change).alias("change"),
                           *CHANGE_COLUMNS, before.cast("string").alias("status_before"),
                           after.cast("string").alias("status_after"))

    def previous(version: int) -> DataFrame:
        return table.read(version - 1, partitions=rewritten.where(F.col("version") == version))

    status, nothing = F.col("status"), F.lit(None)
    parts = [changes(previous(version).where(condition), version, "update", status, F.lit(new))
             for version, (condition, new, _) in status_updates().items()]
    parts += [changes(table.added_rows(3), 3, "insert", nothing, status),
              changes(previous(5).where(too_small()), 5, "delete", status, nothing)]
    return reduce(DataFrame.unionByName, parts)


def version_partition_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per version the partitions it changed, with their rows before and after."""
    return _lifecycle(spark, base_dir, through=5).partition_changes()


def customer_erasure(spark: SparkSession, base_dir: str, customer_id: str = "CUST99999999") -> DataFrame:
    """The order table after one customer's rows left it, its history and its quarantine.

    Versions that held the customer are no longer kept: reading one is an error.
    """
    root = scratch_dir(spark, "customer_erasure")
    table = run_order_lifecycle(spark, read_table(spark, base_dir, "order_feed"),
                                read_table(spark, base_dir, "order_batch"), root)
    table.erase(F.col("customer_id") == customer_id, "customer erasure")
    # The quarantine was written above, in this run.  The rows to keep are complete
    # in a second folder before the first one is replaced.
    quarantine, kept = f"{root}/{table.name}_quarantine", f"{root}/{table.name}_quarantine_kept"
    rows = spark.read.parquet(quarantine)
    rows.where(~F.col("customer_id").eqNullSafe(customer_id)).write.parquet(kept)
    spark.read.schema(rows.schema).parquet(kept).write.mode("overwrite").parquet(quarantine)
    return table.read().select(*LIFECYCLE_COLUMNS)


# The lifecycle stated in plain SQL: each version is a view over the previous one.
_NO_NULL_BASE = ("order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL"
                 " AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL"
                 " AND status IS NOT NULL")
_UTC_DATE = "CAST(timezone('UTC', order_timestamp) AS DATE)"
LIFECYCLE_VERSIONS_SQL = f"""
WITH v0 AS (
  SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
         {_UTC_DATE} AS order_date
  FROM order_feed WHERE {_NO_NULL_BASE}),
v1 AS (SELECT * REPLACE (CASE WHEN status = 'CREATED' AND amount > 500 THEN 'PAID'
                              ELSE status END AS status) FROM v0),
v2 AS (SELECT * REPLACE (CASE WHEN status = 'CREATED' AND amount < 20 THEN 'CANCELLED'
                              ELSE status END AS status) FROM v1),
v3 AS (
  SELECT *, CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS coupon_code FROM v2
  UNION ALL
  SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
         {_UTC_DATE} AS order_date, payment_method, coupon_code
  FROM order_batch WHERE {_NO_NULL_BASE}),
v4 AS (SELECT * REPLACE (CASE WHEN status = 'CREATED' AND amount BETWEEN 100 AND 150
                              THEN 'CANCELLED' ELSE status END AS status) FROM v3),
v5 AS (SELECT * FROM v4 WHERE NOT (amount < 10)),
versions AS (
  SELECT 0 AS version, 'WRITE' AS operation, order_id, status, amount, country, order_date FROM v0
  UNION ALL SELECT 1, 'UPDATE', order_id, status, amount, country, order_date FROM v1
  UNION ALL SELECT 2, 'UPDATE', order_id, status, amount, country, order_date FROM v2
  UNION ALL SELECT 3, 'WRITE', order_id, status, amount, country, order_date FROM v3
  UNION ALL SELECT 4, 'UPDATE', order_id, status, amount, country, order_date FROM v4
  UNION ALL SELECT 5, 'DELETE', order_id, status, amount, country, order_date FROM v5)
"""

ORDER_LIFECYCLE_SQL = LIFECYCLE_VERSIONS_SQL + "SELECT * FROM v5"

CUSTOMER_ERASURE_SQL = ORDER_LIFECYCLE_SQL + " WHERE customer_id <> 'CUST99999999'"

READ_VERSION_SQL = LIFECYCLE_VERSIONS_SQL + "SELECT * FROM v0"

RESTORE_VERSION_SQL = READ_VERSION_SQL

LIFECYCLE_VERSION_SUMMARY_SQL = LIFECYCLE_VERSIONS_SQL + """
SELECT version, operation, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE status = 'CREATED') AS created,
       COUNT(*) FILTER (WHERE status = 'PAID') AS paid,
       COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       COUNT(DISTINCT (country, order_date)) AS partitions,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM versions GROUP BY version, operation
"""

CHANGE_COUNTS_SQL = LIFECYCLE_VERSIONS_SQL + """,
n AS (SELECT version, COUNT(*) AS rows FROM versions GROUP BY version),
upd AS (
  SELECT 1 AS version, COUNT(*) AS changed FROM v0 WHERE status = 'CREATED' AND amount > 500
  UNION ALL SELECT 2, COUNT(*) FROM v1 WHERE status = 'CREATED' AND amount < 20
  UNION ALL SELECT 3, 0
  UNION ALL SELECT 4, COUNT(*) FROM v3 WHERE status = 'CREATED' AND amount BETWEEN 100 AND 150
  UNION ALL SELECT 5, 0)
SELECT a.version, b.rows AS rows_before, upd.changed AS rows_updated,
       CASE WHEN a.version = 5 THEN b.rows - a.rows ELSE 0 END AS rows_deleted,
       a.rows AS rows_after
FROM n a JOIN n b ON b.version = a.version - 1 JOIN upd ON upd.version = a.version
"""

COMPARE_VERSIONS_SQL = LIFECYCLE_VERSIONS_SQL + """
SELECT status, COUNT(*) FILTER (WHERE version = 0) AS count_before,
       COUNT(*) FILTER (WHERE version = 5) AS count_after,
       COUNT(*) FILTER (WHERE version = 5) - COUNT(*) FILTER (WHERE version = 0) AS change
FROM versions WHERE version IN (0, 5) GROUP BY status
"""

_CHANGED = """SELECT {0} AS version, '{1}' AS change, order_id, order_timestamp, customer_id, country,
       amount, currency, order_date, {2}, {3} AS status_before, {4} AS status_after FROM {5}"""
_NO_PAYMENT = "CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS coupon_code"
_PAYMENT = "payment_method, coupon_code"
_CHANGES_SQL = LIFECYCLE_VERSIONS_SQL + ", changes AS (" + " UNION ALL ".join([
    _CHANGED.format(1, "update", _NO_PAYMENT, "status", "'PAID'",
                    "v0 WHERE status = 'CREATED' AND amount > 500"),
    _CHANGED.format(2, "update", _NO_PAYMENT, "status", "'CANCELLED'",
                    "v1 WHERE status = 'CREATED' AND amount < 20"),
    _CHANGED.format(3, "insert", _PAYMENT, "NULL", "status",
                    f"(SELECT *, {_UTC_DATE} AS order_date FROM order_batch WHERE {_NO_NULL_BASE})"),
    _CHANGED.format(4, "update", _PAYMENT, "status", "'CANCELLED'",
                    "v3 WHERE status = 'CREATED' AND amount BETWEEN 100 AND 150"),
    _CHANGED.format(5, "delete", _PAYMENT, "status", "NULL", "v4 WHERE amount < 10")]) + ")"

ORDER_CHANGE_FEED_SQL = _CHANGES_SQL + "SELECT * FROM changes"

VERSION_PARTITION_CHANGES_SQL = _CHANGES_SQL + """,
n AS (SELECT version, country, order_date, COUNT(*) AS rows FROM versions GROUP BY ALL),
changed AS (SELECT version, country, order_date FROM changes
            UNION SELECT 0, country, order_date FROM v0)
SELECT c.version, c.country, c.order_date, COALESCE(b.rows, 0) AS rows_before,
       COALESCE(a.rows, 0) AS rows_after
FROM changed c
LEFT JOIN n a ON a.version = c.version AND a.country = c.country AND a.order_date = c.order_date
LEFT JOIN n b ON b.version = c.version - 1 AND b.country = c.country AND b.order_date = c.order_date
"""

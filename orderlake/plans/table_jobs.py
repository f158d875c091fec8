"""Table jobs over the raw orders: create, append, change, maintain, load.

Each job stores its tables in a fresh folder under the session's shared
folder (``spark.checkpoint.dir``), runs, and returns the stored table read
back, so what is returned is what a later reader would see.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality, reports, table_log
from orderlake.functions.rules import no_null_base
from orderlake.operators.transforms import with_order_date
from orderlake.plans.lifecycle import VERSION0_COLUMNS
from orderlake.plans.versioned_table import TableError, VersionedTable
from orderlake.session import read_table, scratch_dir
from orderlake.sources.generate import (
    generate_extended_orders as _gen_extended, generate_orders as _gen_orders,
    generate_small_file_orders as _gen_small, like_schema,
)
from orderlake.sources.orders import (
    BASE_NAMES, PAYMENT_NAMES, ingest_orders as _ingest, loadable_orders, quarantined_orders,
)
from orderlake.sources.storage import register_table, write_partitioned


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed")


def _base_table(spark: SparkSession, base_dir: str, purpose: str) -> VersionedTable:
    """A new versioned order table whose version 0 holds the loadable feed rows."""
    root = scratch_dir(spark, purpose)
    table = VersionedTable(spark, f"{root}/orders", name="orders")
    feed = _feed(spark, base_dir)
    quarantined_orders(feed).write.mode("errorifexists").parquet(f"{root}/quarantine")
    table.write(loadable_orders(feed), required=BASE_NAMES)
    return table


def write_order_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the loadable feed partitioned by country and day, registers it, reads it by name."""
    table = _base_table(spark, base_dir, "write_order_table")
    view = table.register(f"order_table_{uuid.uuid4().hex[:8]}")
    return spark.table(view).select(*VERSION0_COLUMNS)


def append_merge_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1: the feed plus the wider batch, schema widened."""
    table = _base_table(spark, base_dir, "append_merge_schema")
    batch = loadable_orders(read_table(spark, base_dir, "order_batch"), extended=True)
    table.append(batch, merge_schema=True)
    return table.read().select(*VERSION0_COLUMNS, *PAYMENT_NAMES)


def append_enforce_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """An append without schema evolution is refused; the table stays at version 0."""
    table = _base_table(spark, base_dir, "append_enforce_schema")
    batch = loadable_orders(read_table(spark, base_dir, "order_batch"), extended=True)
    try:
        table.append(batch, merge_schema=False)
    except TableError:
        pass
    return table.read().select(*VERSION0_COLUMNS)


def pay_large_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1: CREATED orders above 500 become PAID (UPDATE)."""
    table = _base_table(spark, base_dir, "pay_large_orders")
    table.update((F.col("status") == "CREATED") & (F.col("amount") > 500),
                 {"status": F.lit("PAID")}, "(status = 'CREATED') AND (amount > 500)")
    return table.read().select(*VERSION0_COLUMNS)


def delete_small_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version 1: orders below 10 removed (DELETE)."""
    table = _base_table(spark, base_dir, "delete_small_orders")
    table.delete(F.col("amount") < 10, "amount < 10")
    return table.read().select(*VERSION0_COLUMNS)


def compact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed after compaction to 128 MiB files (OPTIMIZE)."""
    table = _base_table(spark, base_dir, "compact_orders")
    table.compact(128 * 1024 * 1024)
    return table.read().select(*VERSION0_COLUMNS)


def zorder_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feed after clustering by customer_id (OPTIMIZE ZORDER BY)."""
    table = _base_table(spark, base_dir, "zorder_orders")
    table.zorder(["customer_id"])
    return table.read().select(*VERSION0_COLUMNS)


def small_file_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The small-file side table: orders, partitions, files before and after compaction."""
    template = _feed(spark, base_dir)
    rows = with_order_date(like_schema(_gen_small(spark, 100), template))
    root = scratch_dir(spark, "small_file_compaction")
    table = VersionedTable(spark, f"{root}/small_file_orders", name="small_file_orders")
    first = table.write(rows)
    table.compact()

    def stored(version: int) -> DataFrame:
        """The version's rows by file, found by listing the folders rather than in the table's log."""
        return (table.read_files(table.live_files(version))
                .groupBy("path", "country", "order_date").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("after", F.lit(version != first)))

    after = F.col("after")
    return stored(first).unionByName(stored(table.latest_version())).agg(
        F.sum(F.when(after, F.col("rows"))).alias("orders"),
        F.count_distinct(F.when(after, F.struct("country", "order_date"))).alias("partitions"),
        F.count_if(~after).alias("files_before"), F.count_if(after).alias("files_after"))


RUNNER_COUNTRY_REPORT_SQL = """
SELECT country, COUNT(*) AS orders,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM order_feed
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
GROUP BY country ORDER BY total_revenue DESC, country LIMIT 5
"""


def runner_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the loadable feed as a named partitioned table, then ranks countries by SQL."""
    root = scratch_dir(spark, "runner_country_report")
    rows = loadable_orders(_feed(spark, base_dir))
    path = write_partitioned(rows, f"{root}/orders")
    name = register_table(spark, f"runner_orders_{uuid.uuid4().hex[:8]}", path, rows.schema)
    return spark.sql(f"""
        SELECT country, COUNT(*) AS orders,
               CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
        FROM {name} GROUP BY country
        ORDER BY total_revenue DESC, country LIMIT 5""")


QUALITY_GATED_LOAD_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date
FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND amount IS NOT NULL AND amount BETWEEN 0.01 AND 10000
  AND (status IS NULL OR status IN ('CREATED', 'PAID', 'CANCELLED'))
  AND country IN ('US', 'IN', 'UK', 'DE', 'FR', 'JP', 'CA', 'AU', 'BR', 'SG')
  AND order_timestamp IS NOT NULL
"""


def quality_gated_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads rows breaking no quality rule; quarantines the rest with their rules."""
    root = scratch_dir(spark, "quality_gated_load")
    tagged = quality.tag_broken_rules(_feed(spark, base_dir)).withColumn(
        "broken_rules", F.when(F.col("order_timestamp").isNull(),
                               F.array_append("broken_rules", F.lit("order_timestamp_required")))
        .otherwise(F.col("broken_rules")))
    tagged.where(F.size("broken_rules") > 0).write.mode("errorifexists").parquet(
        f"{root}/quarantine")
    clean = with_order_date(tagged.where(F.size("broken_rules") == 0).select(*BASE_NAMES))
    table = VersionedTable(spark, f"{root}/orders", name="orders")
    table.write(clean)
    return table.read().select(*VERSION0_COLUMNS)


UPSERT_COLUMNS = [*BASE_NAMES, *PAYMENT_NAMES, "order_date", "ingested_at"]


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order: the feed, then the batch merged in, latest arrival winning."""
    root = scratch_dir(spark, "order_upsert")
    table = VersionedTable(spark, f"{root}/orders", name="orders")

    table.merge_latest(_with_arrival(_feed(spark, base_dir), False))
    table.merge_latest(_with_arrival(read_table(spark, base_dir, "order_batch"), True))
    return table.read().select(*UPSERT_COLUMNS)


def _with_arrival(df: DataFrame, extended: bool) -> DataFrame:
    """Loadable rows (typed, with order_date) keeping their ``ingested_at``."""
    cols = BASE_NAMES + (PAYMENT_NAMES if extended else [])
    return with_order_date(df.where(no_null_base()).select(*cols, "ingested_at"))


def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed in the seven-column schema; fails naming a NULL base column."""
    return _ingest(_feed(spark, base_dir))


def generate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """50,000 seeded base orders in the feed's column types."""
    return like_schema(_gen_orders(spark, 50000, "2024-01-01", 1, 0), _feed(spark, base_dir))


def generate_extended_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """5,000 seeded batch orders in the batch's column types."""
    template = read_table(spark, base_dir, "order_batch")
    return like_schema(_gen_extended(spark, 5000, "2024-05-01", 100001, 0), template)


def generate_small_file_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 fixed small-file orders in the feed's column types."""
    return like_schema(_gen_small(spark, 100), _feed(spark, base_dir))


def analysis_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six reports over the stored orders and payment batch, each with its run time.

    The orders are stored partitioned by country and day first, so the
    one-partition count and the date-range report read only their folders.
    Each report's (small) result is computed once and timed; the output is
    one row per report: its name, result rows and seconds.
    """
    table = _base_table(spark, base_dir, "analysis_reports")
    stored = table.read()
    batch = read_table(spark, base_dir, "order_batch")
    jobs = [
        ("full_count", reports.order_count(stored)),
        ("partition_count", reports.partition_order_count(stored, "US", "2024-03-15")),
        ("partition_value_profile", reports.partition_value_profile(stored)),
        ("daily_revenue", reports.daily_revenue(stored, "2024-03-01", "2024-03-31")),
        ("top_customers", reports.top_customers(stored, 5, 10)),
        ("payment_analysis", reports.payment_analysis(batch)),
    ]
    timings = []
    for name, report in jobs:
        # A count would let the optimizer drop the report's sums and sort.
        start = time.perf_counter()
        report.write.format("noop").mode("overwrite").save()
        seconds = time.perf_counter() - start
        timings.append((name, report.count(), round(seconds, 3)))
    return spark.createDataFrame(timings, "report string, rows long, seconds double")


def _arrival_batches(spark: SparkSession, feed: DataFrame, folder: str) -> list[DataFrame]:
    """The loadable feed split by the month rows landed in, in landing order.

    The feed is written once to ``folder``, by month, so each batch reads only its
    own rows.  Only the list of months (a handful of values) reaches the driver.
    """
    month = F.year("ingested_at") * 100 + F.month("ingested_at")
    feed = feed.withColumn("landed", month)
    feed.write.partitionBy("landed").parquet(folder)
    stored = spark.read.schema(feed.schema).parquet(folder)
    months = sorted(r["landed"] for r in stored.select("landed").distinct().collect())
    return [loadable_orders(stored.where(F.col("landed") == m)) for m in months]


def table_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled maintenance: automatic compaction, then retention, on a stored order table.

    The feed is stored the way it lands, one append per month of arrival, so
    late orders leave their day partitions with several files.  Partitions a
    write left with two or more files are compacted, and retention then
    deletes the files superseded before the run.  The output is the table's
    own log analysed like any stored table's: per version, the operation and
    the live files, bytes, records and partitions; records never change
    across compaction or retention.  The same plan over the logged tables
    (commit and file logs) is reported beside it as dry-run rows.
    """
    root = scratch_dir(spark, "table_maintenance")
    table = VersionedTable(spark, f"{root}/orders", name="orders")
    feed = _feed(spark, base_dir)
    for i, batch in enumerate(_arrival_batches(spark, feed, f"{root}/landed")):
        if i == 0:
            table.write(batch)
        else:
            table.append(batch)
    commits, files = table.as_commit_log(0), table.as_file_log(0)
    fragmented = table_log.auto_compact_candidates(files, commits, min_files=2)
    latest = table.latest_version()
    current = (table.partition_files(latest).where(F.col("files") >= 2)
               .join(fragmented.select("country", "order_date").distinct(),
                     ["country", "order_date"], "left_semi"))
    table.compact(partitions=current)
    commits_now = table.as_commit_log(0)
    last_micros = commits_now.agg(F.max(F.unix_micros("committed_at"))).first()[0]
    run_at = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
              + dt.timedelta(microseconds=last_micros + 1_000_000))
    table.expire(retain_hours=0, now=run_at, dry_run=False)
    commits, files = table.as_commit_log(0), table.as_file_log(0)
    own = (table_log.version_file_stats(files, commits)
           .join(commits.select("version", "operation"), "version"))
    logged_commits = read_table(spark, base_dir, "commit_log")
    logged_files = read_table(spark, base_dir, "file_log")
    now_micros = logged_commits.agg(F.max(F.unix_micros("committed_at"))).first()[0]
    now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=now_micros)
    planned = (table_log.expire_versions(logged_files, logged_commits, 168, now)
               .groupBy("table_id")
               .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("size_bytes"))
               .select("table_id", F.lit(None).cast("long").alias("version"),
                       F.lit("VACUUM DRY RUN").alias("operation"), "files",
                       F.col("size_bytes").cast("long").alias("size_bytes"),
                       F.lit(None).cast("long").alias("records"),
                       F.lit(None).cast("long").alias("partitions")))
    return (own.select("table_id", "version", "operation", "files", "size_bytes", "records",
                       "partitions")
            .unionByName(planned))


# Reference SQL for the table jobs: what each stored table must read back as.
_LOADABLE_FEED_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date
FROM order_feed
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
"""
WRITE_ORDER_TABLE_SQL = _LOADABLE_FEED_SQL
COMPACT_ORDERS_SQL = _LOADABLE_FEED_SQL
ZORDER_ORDERS_SQL = _LOADABLE_FEED_SQL
APPEND_ENFORCE_SCHEMA_SQL = _LOADABLE_FEED_SQL

APPEND_MERGE_SCHEMA_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS payment_method, CAST(NULL AS VARCHAR) AS coupon_code
FROM ({_LOADABLE_FEED_SQL})
UNION ALL
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CAST(timezone('UTC', order_timestamp) AS DATE), payment_method, coupon_code
FROM order_batch
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
"""

PAY_LARGE_ORDERS_SQL = f"""
SELECT * REPLACE (CASE WHEN status = 'CREATED' AND amount > 500 THEN 'PAID' ELSE status END
                  AS status)
FROM ({_LOADABLE_FEED_SQL})
"""

DELETE_SMALL_ORDERS_SQL = f"SELECT * FROM ({_LOADABLE_FEED_SQL}) WHERE NOT (amount < 10)"

GENERATE_SMALL_FILE_ORDERS_SQL = """
SELECT 'SMALL' || lpad(CAST(i AS VARCHAR), 3, '0') AS order_id,
       TIMESTAMPTZ '2024-06-01 00:00:00+00' + i * INTERVAL 1 HOUR AS order_timestamp,
       'CUST' || lpad(CAST(i AS VARCHAR), 6, '0') AS customer_id,
       'XX' || lpad(CAST(i % 50 AS VARCHAR), 2, '0') AS country,
       50.0 AS amount, 'USD' AS currency, 'CREATED' AS status
FROM range(100) t(i)
"""

SMALL_FILE_COMPACTION_SQL = """
SELECT 100 AS orders, 100 AS partitions, 100 AS files_before, 100 AS files_after
"""


CLUSTERED_CUSTOMER_LOOKUP_SQL = """
SELECT order_id, order_timestamp, country, amount, status
FROM order_feed
WHERE customer_id = 'CUST99999999'
  AND order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
"""


def clustered_customer_lookup(spark: SparkSession, base_dir: str,
                              customer: str = "CUST99999999") -> DataFrame:
    """One customer's stored orders, read from the table clustered by customer_id.

    Spark skips row groups by their smallest and largest customer and by their Bloom filter.
    """
    table = _base_table(spark, base_dir, "clustered_customer_lookup")
    table.zorder(["customer_id"])
    return (table.read().where(F.col("customer_id") == customer)
            .select("order_id", "order_timestamp", "country", "amount", "status"))

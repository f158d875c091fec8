"""Streaming order jobs: ingest, running reports, current state, watermarked counts.

Sinks and why each one replays safely:

* row sinks (ingest, quarantine) use the Parquet file sink, whose own log
  makes each micro-batch's files visible exactly once;
* running aggregates are stateful streaming aggregations in ``update`` mode;
  ``foreachBatch`` appends each batch's changed groups, tagged with the batch
  id, and readers keep the newest batch's row per group.  A replayed batch
  writes identical rows again, which changes nothing;
* the current-state table is upserted with a MERGE per batch, which is
  idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import utc_date
from orderlake.functions.money import MONEY_DECIMAL
from orderlake.functions.rules import RULE_NAMES, broken_rules, no_null_base
from orderlake.operators.transforms import with_order_date
from orderlake.plans.versioned_table import VersionedTable
from orderlake.session import scratch_dir
from orderlake.sources.orders import BASE_NAMES

FEED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def order_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                 max_files_per_trigger: int | None = None,
                 schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """Order rows landing as Parquet files in ``folder``.

    ``file_pattern`` (a glob on file names) selects which landed files belong
    to the stream; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order feed read as a stream, landed as one file or as a folder of part files.

    The pattern matches just that name; a stream takes a pattern for either
    form, but a plain path only for a folder.
    """
    return order_stream(spark, f"{base_dir.rstrip('/')}/order_feed.parque[t]")


def drain(writer, checkpoint: str) -> None:
    """Runs a stream until everything landed so far is processed, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# -------------------------------------------------------------- update log sink
def _append_updates(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def read_updates(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value of each group from an update log: the newest batch's row."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), "_batch").alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run_update_aggregate(spark: SparkSession, aggregated: DataFrame, root: str) -> None:
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(_append_updates(f"{root}/updates")))
    drain(writer, f"{root}/checkpoint")


# ------------------------------------------------------------------ the jobs
def daily_revenue_stream(stream: DataFrame) -> DataFrame:
    """Running orders and exact revenue per (UTC order date, country); late rows update their day."""
    rows = with_order_date(stream.where(F.col("order_timestamp").isNotNull()))
    return (rows.groupBy("order_date", "country")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("revenue_exact")))


def run_daily_revenue(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Drains the stream into the running report under ``root``; returns the report."""
    _run_update_aggregate(spark, daily_revenue_stream(stream), root)
    schema = T.StructType([T.StructField("order_date", T.DateType()),
                           T.StructField("country", T.StringType()),
                           T.StructField("orders", T.LongType()),
                           T.StructField("revenue_exact", T.DecimalType(28, 2))])
    return (read_updates(spark, f"{root}/updates", ["order_date", "country"], schema)
            .select("order_date", "country", "orders",
                    F.col("revenue_exact").cast("double").alias("revenue")))


STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date, country, COUNT(*) AS orders,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_feed WHERE order_timestamp IS NOT NULL GROUP BY 1, 2
"""


def stream_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per day and country, kept up to date as the feed lands."""
    root = scratch_dir(spark, "stream_daily_revenue")
    return run_daily_revenue(spark, feed_stream(spark, base_dir), root)


def rule_counts_stream(stream: DataFrame) -> DataFrame:
    """Running count of rows breaking each rule."""
    return (stream.select(F.explode(broken_rules()).alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("broken_rows")))


def run_quality_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Quarantines breaking rows as they land and keeps running counts per rule."""
    tagged = stream.withColumn("broken_rules", broken_rules())
    drain(tagged.where(F.size("broken_rules") > 0).writeStream.format("parquet")
          .option("path", f"{root}/quarantine"), f"{root}/quarantine_checkpoint")
    _run_update_aggregate(spark, rule_counts_stream(stream), root)
    schema = T.StructType([T.StructField("rule", T.StringType()),
                           T.StructField("broken_rows", T.LongType())])
    counts = read_updates(spark, f"{root}/updates", ["rule"], schema)
    rules = spark.createDataFrame([(r,) for r in RULE_NAMES], "rule string")
    return (rules.join(counts, "rule", "left")
            .select("rule", F.coalesce("broken_rows", F.lit(0)).cast("long").alias("broken_rows")))


def stream_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each quality rule, counted continuously as the feed lands."""
    root = scratch_dir(spark, "stream_quality_counts")
    return run_quality_counts(spark, feed_stream(spark, base_dir), root)


def run_order_ingest(spark: SparkSession, stream: DataFrame, root: str,
                     writers: int = 2) -> DataFrame:
    """Appends loadable rows to a table partitioned by country and day; quarantines the rest.

    Rows are dealt by partition first, so that a micro-batch adds at most
    ``writers`` files to each.
    """
    loadable = (with_order_date(stream.where(no_null_base()).select(*BASE_NAMES))
                .repartition("country", "order_date", F.pmod(F.xxhash64("order_id"), F.lit(writers))))
    drain(loadable.writeStream.format("parquet").partitionBy("country", "order_date")
          .option("path", f"{root}/orders"), f"{root}/orders_checkpoint")
    drain(stream.where(~no_null_base()).writeStream.format("parquet")
          .option("path", f"{root}/quarantine"), f"{root}/quarantine_checkpoint")
    schema = T.StructType([f for f in FEED_SCHEMA.fields if f.name in BASE_NAMES]
                          + [T.StructField("order_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{root}/orders").select(*BASE_NAMES, "order_date")


STREAM_ORDER_INGEST_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency, status,
       CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date
FROM order_feed
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND country IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND status IS NOT NULL
"""


def stream_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The partitioned order table filled continuously from the landing feed."""
    root = scratch_dir(spark, "stream_order_ingest")
    return run_order_ingest(spark, feed_stream(spark, base_dir), root)


def run_latest_status(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Upserts each micro-batch into a current-state table keyed by order_id.

    The state table is partitioned by the order's UTC day (``unknown`` for a
    row without a time), so a batch of re-sent recent orders rewrites only
    the recent days it touches.  Rows may lack the country that would
    otherwise place them, which is why the day alone is the partition key.
    """
    table = VersionedTable(spark, f"{root}/current", name="order_state",
                           partition_by=("order_day",))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format(utc_date("order_timestamp"), "yyyy-MM-dd"),
                         F.lit("unknown"))
        rows = batch.where(F.col("order_id").isNotNull()).withColumn("order_day", day)
        if not rows.isEmpty():
            table.merge_latest(rows, "order_id", "ingested_at")

    drain(stream.writeStream.foreachBatch(upsert), f"{root}/checkpoint")
    if table.latest_version() is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return table.read().select(*FEED_COLUMNS)


def stream_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order, upserted as re-sent orders land."""
    root = scratch_dir(spark, "stream_latest_status")
    return run_latest_status(spark, feed_stream(spark, base_dir), root)


def dated_ahead() -> Column:
    """Whether an order's time lies over a day after its arrival, which no clock skew explains."""
    return F.col("order_timestamp") > F.col("ingested_at") + F.expr("INTERVAL 1 DAY")


def watermarked_daily_counts(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Orders per UTC day with an event-time watermark: rows later than ``delay``
    behind the newest order time seen are dropped, and a day is emitted once
    the watermark passes its end.  Rows dated ahead of their arrival are left
    out, as one of them would make all later rows late."""
    return (stream.where(F.col("order_timestamp").isNotNull() & ~dated_ahead())
            .withWatermark("order_timestamp", delay)
            .groupBy(F.window("order_timestamp", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(utc_date(F.col("day.start")).alias("order_date"), "orders"))


def run_watermarked_counts(spark: SparkSession, stream: DataFrame, root: str,
                           delay: str = "2 days") -> DataFrame:
    """The daily counts; rows dated ahead of their arrival are kept in ``<root>/dated_ahead``."""
    drain(stream.where(dated_ahead()).writeStream.format("parquet")
          .option("path", f"{root}/dated_ahead"), f"{root}/dated_ahead_checkpoint")
    drain(watermarked_daily_counts(stream, delay).writeStream.outputMode("append")
          .format("parquet").option("path", f"{root}/daily_counts"), f"{root}/checkpoint")
    return spark.read.schema("order_date date, orders long").parquet(f"{root}/daily_counts")


def stream_watermarked_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per day from the landing feed, with a two-day event-time watermark."""
    root = scratch_dir(spark, "stream_watermarked_daily_counts")
    return run_watermarked_counts(spark, feed_stream(spark, base_dir),
                                  root)

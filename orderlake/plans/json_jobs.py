"""Jobs over the raw JSON order drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.transforms import with_order_date
from orderlake.plans.versioned_table import VersionedTable
from orderlake.session import read_table, scratch_dir
from orderlake.sources import json_drops

JSON_QUARANTINE_REPORT_SQL = """
WITH d AS (
  SELECT drop_id, file_name, body,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text
  FROM order_drops)
SELECT drop_id, file_name,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN NOT json_valid(text) THEN 'invalid_json'
            WHEN json_type(text) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(text) = 0 THEN 'empty'
            ELSE 'parsed' END AS outcome,
       CASE WHEN body IS NOT NULL AND json_valid(text) AND json_type(text) = 'ARRAY'
            THEN json_array_length(text) ELSE 0 END AS orders
FROM d
"""


def json_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw JSON file: whether it parsed and how many orders it held."""
    return json_drops.quarantine_report(read_table(spark, base_dir, "order_drops"))


JSON_COLUMNS = ["drop_id", "order_id", "order_timestamp", "customer_id", "country", "amount",
                "currency", "status", "payment_method", "coupon_code", "order_date"]


def json_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parses every drop, quarantines unreadable files, stores the orders partitioned.

    The typed rows are staged once in the job's folder, so the bodies are not
    parsed again for each place the rows go.
    """
    drops = read_table(spark, base_dir, "order_drops")
    root = scratch_dir(spark, "json_order_ingest")
    (json_drops.quarantine_report(drops)
     .where(F.col("outcome").isin("null_body", "invalid_json", "not_array"))
     .select("drop_id", "file_name", F.col("outcome").alias("reason"))
     .write.mode("errorifexists").parquet(f"{root}/quarantine"))
    rows = with_order_date(json_drops.order_rows(drops)).select(*JSON_COLUMNS)
    rows.write.mode("errorifexists").parquet(f"{root}/_parsed")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/_parsed")
    # Rows without a country or a readable time have no partition; they are
    # kept beside the table instead of being dropped.
    placed = F.col("country").isNotNull() & F.col("order_date").isNotNull()
    rows.where(~placed).write.mode("errorifexists").parquet(f"{root}/unplaced")
    table = VersionedTable(spark, f"{root}/orders", name="json_orders")
    table.write(rows.where(placed))
    stored = table.read().select(*JSON_COLUMNS)
    unplaced = spark.read.schema(rows.schema).parquet(f"{root}/unplaced")
    return stored.unionByName(unplaced)


JSON_ORDER_INGEST_SQL = """
WITH d AS (
  SELECT drop_id,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text
  FROM order_drops WHERE body IS NOT NULL),
o AS (
  SELECT drop_id, unnest(from_json(text, '["JSON"]')) AS o
  FROM d WHERE json_valid(text) AND json_type(text) = 'ARRAY'),
t AS (
  SELECT drop_id, json_extract_string(o, '$.order_id') AS order_id,
         TRY_CAST(json_extract_string(o, '$.order_timestamp') AS TIMESTAMPTZ) AS order_timestamp,
         json_extract_string(o, '$.customer_id') AS customer_id,
         json_extract_string(o, '$.country') AS country,
         TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE) AS amount,
         json_extract_string(o, '$.currency') AS currency,
         json_extract_string(o, '$.status') AS status,
         json_extract_string(o, '$.payment_method') AS payment_method,
         json_extract_string(o, '$.coupon_code') AS coupon_code
  FROM o)
SELECT *, CAST(timezone('UTC', order_timestamp) AS DATE) AS order_date FROM t
"""

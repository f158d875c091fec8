"""Jobs over the orders of all channels: the feed, the later batch and partner JSON files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.rules import BASE_COLUMNS, CURRENCY_BY_COUNTRY, broken_rules
from orderlake.operators.transforms import latest_per_key, with_order_date
from orderlake.plans.versioned_table import VersionedTable
from orderlake.session import read_table, scratch_dir
from orderlake.sources import json_drops
from orderlake.sources.orders import BASE_NAMES, PAYMENT_NAMES, ingest_orders

CODES = ["country", "currency", "status", *PAYMENT_NAMES]
UNIFIED_COLUMNS = [*BASE_NAMES, *PAYMENT_NAMES, "order_date", "channel", "arrived_at"]


def repair_codes(orders: DataFrame) -> DataFrame:
    """Codes without outer spaces, in upper case, empty ones NULL; a missing currency is the country's."""
    def clean(code: str) -> Column:
        return F.nullif(F.upper(F.trim(code)), F.lit(""))

    currencies = F.create_map(*[F.lit(x) for pair in CURRENCY_BY_COUNTRY.items() for x in pair])
    return (orders.withColumns({code: clean(code) for code in CODES})
            .withColumn("country", F.when(F.col("country") == "GB", "UK").otherwise(F.col("country")))
            .withColumn("currency", F.coalesce("currency", currencies[F.col("country")])))


def invalid_reasons() -> Column:
    """Names of the quality rules that an order breaks, and of further fields that it lacks."""
    return F.array_union(broken_rules(), F.array_compact(F.array(*[
        F.when(F.col(name).isNull(), F.lit(f"{name}_required")) for name, _ in BASE_COLUMNS])))


def all_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the three channels with ``channel`` and ``arrived_at``."""
    feed, batch = (read_table(spark, base_dir, name).withColumnRenamed("ingested_at", "arrived_at")
                   for name in ("order_feed", "order_batch"))
    drops = json_drops.order_rows(read_table(spark, base_dir, "order_drops"), carry=("received_at",))
    channels = {"feed": feed, "batch": batch,
                "drops": drops.withColumnRenamed("received_at", "arrived_at")}
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [rows.withColumn("channel", F.lit(name)) for name, rows in channels.items()])


def unified_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order over all channels, with repaired codes.

    Unreadable files and orders that stay invalid are kept beside the table,
    with the reason.
    """
    root = scratch_dir(spark, "unified_orders")
    files = json_drops.quarantine_report(read_table(spark, base_dir, "order_drops"))
    (files.where(F.col("outcome").isin("null_body", "invalid_json", "not_array"))
     .write.parquet(f"{root}/quarantine/files"))
    orders = repair_codes(all_channels(spark, base_dir)).withColumn("reasons", invalid_reasons())
    orders.where(F.size("reasons") > 0).write.parquet(f"{root}/quarantine/orders")
    valid = orders.where(F.size("reasons") == 0).drop("reasons")
    table = VersionedTable(spark, f"{root}/orders", name="unified_orders")
    table.write(with_order_date(latest_per_key(valid, "order_id", "arrived_at")).select(*UNIFIED_COLUMNS))
    return table.read()


UNIFIED_ORDER_ARRIVALS_SQL = """
WITH d AS (
  SELECT received_at, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text
  FROM order_drops WHERE body IS NOT NULL),
o AS (SELECT received_at, unnest(from_json(text, '["JSON"]')) AS o
      FROM d WHERE json_valid(text) AND json_type(text) = 'ARRAY'),
c AS (
  SELECT order_id, order_timestamp, customer_id, country, amount, currency, status, ingested_at AS arrived_at
  FROM order_feed
  UNION ALL
  SELECT order_id, order_timestamp, customer_id, country, amount, currency, status, ingested_at
  FROM order_batch
  UNION ALL
  SELECT json_extract_string(o, '$.order_id'),
         TRY_CAST(json_extract_string(o, '$.order_timestamp') AS TIMESTAMPTZ),
         json_extract_string(o, '$.customer_id'), json_extract_string(o, '$.country'),
         TRY_CAST(json_extract_string(o, '$.amount') AS DOUBLE), json_extract_string(o, '$.currency'),
         json_extract_string(o, '$.status'), received_at
  FROM o)
SELECT order_id, MAX(arrived_at) AS arrived_at FROM c
WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
  AND amount BETWEEN 0.01 AND 10000
  AND upper(trim(country, ' ')) IN ('US', 'IN', 'UK', 'GB', 'DE', 'FR', 'JP', 'CA', 'AU', 'BR', 'SG')
  AND upper(trim(status, ' ')) IN ('CREATED', 'PAID', 'CANCELLED')
GROUP BY order_id
"""


def strict_drop_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads each partner file whole or not at all; says per file why it was refused."""
    root = scratch_dir(spark, "strict_drop_load")
    checked = json_drops.with_refusal_reasons(read_table(spark, base_dir, "order_drops"))
    checked = checked.withColumn("accepted", F.size("reasons") == 0)
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.schema(checked.schema).parquet(f"{root}/checked")
    checked.where(~F.col("accepted")).write.parquet(f"{root}/refused")
    orders = ingest_orders(json_drops.order_rows(checked.where("accepted").drop("orders")), extended=True)
    table = VersionedTable(spark, f"{root}/orders", name="partner_orders")
    table.write(with_order_date(orders), required=BASE_NAMES)
    return checked.select("drop_id", "accepted", "reasons",
                          F.when(F.col("accepted"), F.col("orders")).otherwise(0).alias("orders"))

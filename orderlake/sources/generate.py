"""Seeded order generators that give the same rows at any parallelism.

Each value is drawn from the first 32 bits of ``md5("<seed>:<column>:<id>")``,
a pure function of the row id, so the output does not depend on how
``spark.range`` is split into partitions (``rand(seed)`` does).  Rows are
produced on the executors; nothing is built on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.rules import (
    COUPON_CODES, CURRENCY_BY_COUNTRY, KNOWN_COUNTRIES, KNOWN_STATUSES, PAYMENT_METHODS,
)

# The five countries of the later, wider batch.
BATCH_COUNTRIES = ["US", "IN", "UK", "DE", "FR"]


def _draw(seed: int, column: str) -> Column:
    """A uniform 32-bit integer per row, from the seed, column name and row id."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _uniform_int(seed: int, column: str, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]``, both ends included."""
    return F.pmod(_draw(seed, column), F.lit(high - low + 1)) + F.lit(low)


def _pick(seed: int, column: str, values: list) -> Column:
    """Uniform choice from a list, which may hold None."""
    arr = F.array(*[F.lit(v).cast("string") for v in values])
    return F.element_at(arr, _uniform_int(seed, column, 1, len(values)).cast("int"))


def _ts(start) -> Column:
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    if isinstance(start, dt.date) and not isinstance(start, dt.datetime):
        start = dt.datetime.combine(start, dt.time())
    return F.timestamp_micros(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))


def _currency(country: Column) -> Column:
    pairs = []
    for c, cur in CURRENCY_BY_COUNTRY.items():
        pairs += [F.lit(c), F.lit(cur)]
    return F.element_at(F.create_map(*pairs), country)


def _order_id(first_id: int) -> Column:
    return F.format_string("ORD%08d", F.col("id") + F.lit(first_id))


def generate_orders(spark: SparkSession, count: int = 50000, start="2024-01-01",
                    first_id: int = 1, seed: int = 0, customers: int = 10000,
                    min_cents: int = 500, max_cents: int = 100000,
                    days: int = 120, num_partitions: int | None = None) -> DataFrame:
    """Base orders: ids ``ORD`` + 8 digits from ``first_id``, uniform draws.

    Time is ``start`` plus 0..``days`` days, 0..23 hours and 0..59 minutes.
    """
    base = spark.range(0, count, 1, num_partitions)
    offset_minutes = (_uniform_int(seed, "day", 0, days) * 1440
                      + _uniform_int(seed, "hour", 0, 23) * 60
                      + _uniform_int(seed, "minute", 0, 59))
    country = _pick(seed, "country", KNOWN_COUNTRIES)
    return (base.select(
        _order_id(first_id).alias("order_id"),
        F.timestamp_micros(F.unix_micros(_ts(start)) + offset_minutes * 60_000_000)
        .alias("order_timestamp"),
        F.format_string("CUST%06d", _uniform_int(seed, "customer", 1, customers))
        .alias("customer_id"),
        country.alias("country"),
        (_uniform_int(seed, "amount", min_cents, max_cents).cast("double") / 100).alias("amount"),
        _pick(seed, "status", KNOWN_STATUSES).alias("status"))
        .withColumn("currency", _currency(F.col("country")))
        .select("order_id", "order_timestamp", "customer_id", "country", "amount",
                "currency", "status"))


def generate_extended_orders(spark: SparkSession, count: int = 5000, start="2024-05-01",
                             first_id: int = 100001, seed: int = 0, customers: int = 10000,
                             min_cents: int = 1000, max_cents: int = 80000, days: int = 30,
                             null_coupon_share: int = 3,
                             num_partitions: int | None = None) -> DataFrame:
    """The wider batch: midnight times over ``days + 1`` days, payment and coupon.

    ``null_coupon_share`` is how many of the slots in the coupon draw are NULL
    next to the three codes: 3 gives NULL half the time.
    """
    base = spark.range(0, count, 1, num_partitions)
    coupons = COUPON_CODES + [None] * null_coupon_share
    return (base.select(
        _order_id(first_id).alias("order_id"),
        F.timestamp_micros(F.unix_micros(_ts(start))
                           + _uniform_int(seed, "day", 0, days) * 86_400_000_000)
        .alias("order_timestamp"),
        F.format_string("CUST%06d", _uniform_int(seed, "customer", 1, customers))
        .alias("customer_id"),
        _pick(seed, "country", BATCH_COUNTRIES).alias("country"),
        (_uniform_int(seed, "amount", min_cents, max_cents).cast("double") / 100).alias("amount"),
        _pick(seed, "status", ["CREATED", "PAID"]).alias("status"),
        _pick(seed, "payment_method", PAYMENT_METHODS).alias("payment_method"),
        _pick(seed, "coupon_code", coupons).alias("coupon_code"))
        .withColumn("currency", _currency(F.col("country")))
        .select("order_id", "order_timestamp", "customer_id", "country", "amount",
                "currency", "status", "payment_method", "coupon_code"))


def generate_small_file_orders(spark: SparkSession, count: int = 100) -> DataFrame:
    """Fixed over-partitioned orders: one per hour over 50 made-up countries."""
    i = F.col("id")
    return spark.range(0, count).select(
        F.format_string("SMALL%03d", i).alias("order_id"),
        F.timestamp_micros(F.unix_micros(_ts("2024-06-01")) + i * 3_600_000_000)
        .alias("order_timestamp"),
        F.format_string("CUST%06d", i).alias("customer_id"),
        F.format_string("XX%02d", F.pmod(i, F.lit(50))).alias("country"),
        F.lit(50.0).alias("amount"),
        F.lit("USD").alias("currency"),
        F.lit("CREATED").alias("status"))


def like_schema(df: DataFrame, template: DataFrame) -> DataFrame:
    """Casts generated columns to the names and types of ``template``'s columns."""
    types = {f.name: f.dataType for f in template.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])

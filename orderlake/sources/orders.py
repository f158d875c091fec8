"""The order schemas and the typed, guarded ingest of raw orders.

Base orders have seven required columns; the wider batch adds two nullable
payment columns.  Columns are matched by name, never by position, so a batch
whose columns come in another order loads the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.rules import BASE_COLUMNS, PAYMENT_COLUMNS, no_null_base
from orderlake.operators.transforms import with_order_date
from orderlake.session import read_table

_TYPES = {"string": T.StringType(), "timestamp": T.TimestampType(),
          "double": T.DoubleType(), "date": T.DateType(), "long": T.LongType()}

BASE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], False) for n, t in BASE_COLUMNS])
EXTENDED_SCHEMA = T.StructType(list(BASE_SCHEMA.fields)
                               + [T.StructField(n, _TYPES[t], True) for n, t in PAYMENT_COLUMNS])
BASE_NAMES = [n for n, _ in BASE_COLUMNS]
PAYMENT_NAMES = [n for n, _ in PAYMENT_COLUMNS]
STORED_NAMES = BASE_NAMES + ["order_date"]
PARTITION_COLUMNS = ("country", "order_date")


def read_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders as they landed (base columns plus ``ingested_at``)."""
    return read_table(spark, base_dir, "order_feed")


def read_order_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later, wider batch with payment method and coupon."""
    return read_table(spark, base_dir, "order_batch")


def first_null_base_column() -> Column:
    """Name of the first base column that is NULL in the row, else NULL."""
    return F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in BASE_NAMES])


def ingest_orders(df: DataFrame, extended: bool = False) -> DataFrame:
    """Gives input the 7- (or 9-) column order schema; a NULL base value is an error.

    The guard is a filter that raises on the first offending row, naming the
    column, so it holds whatever columns a caller later selects; nothing
    downstream (a write, a collect) can complete past it.
    """
    names = BASE_NAMES + (PAYMENT_NAMES if extended else [])
    types = dict(BASE_COLUMNS + PAYMENT_COLUMNS)
    missing = [n for n in names if n not in df.columns and n in BASE_NAMES]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    typed = df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(types[n]).alias(n)
                        for n in names])
    bad = first_null_base_column()
    guard = F.when(bad.isNotNull(),
                   F.raise_error(F.concat(F.lit("NULL value in required column "), bad)))
    return typed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def loadable_orders(df: DataFrame, extended: bool = False) -> DataFrame:
    """Rows with no NULL base column, typed, with ``order_date`` (UTC).

    This is the load side of a quarantine split; :func:`quarantined_orders`
    is the other side.
    """
    names = BASE_NAMES + (PAYMENT_NAMES if extended else [])
    types = dict(BASE_COLUMNS + PAYMENT_COLUMNS)
    typed = df.where(no_null_base()).select(
        *[(F.col(n) if n in df.columns else F.lit(None)).cast(types[n]).alias(n) for n in names])
    out = with_order_date(typed)
    return out.select(*STORED_NAMES, *(PAYMENT_NAMES if extended else []))


def quarantined_orders(df: DataFrame) -> DataFrame:
    """Rows with a NULL base column, tagged with the first such column."""
    return df.where(~no_null_base()).withColumn("reason", F.concat(
        F.lit("null "), first_null_base_column()))

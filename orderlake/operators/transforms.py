"""Row-level transforms: order dates, status rules, amount filter, latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date


def with_order_date(df: DataFrame) -> DataFrame:
    """Adds ``order_date`` as the UTC date of ``order_timestamp``."""
    return df.withColumn("order_date", utc_date("order_timestamp"))


def apply_status_rules(df: DataFrame, pay_above: float = 500, cancel_below: float = 20) -> DataFrame:
    """CREATED becomes PAID above ``pay_above``, CANCELLED below ``cancel_below``.

    The first matching rule wins; a NULL amount or status leaves the row as it
    is, and only the exact value CREATED matches.
    """
    created = F.col("status") == "CREATED"
    status = (F.when(created & (F.col("amount") > pay_above), F.lit("PAID"))
              .when(created & (F.col("amount") < cancel_below), F.lit("CANCELLED"))
              .otherwise(F.col("status")))
    return df.withColumn("status", status)


def filter_min_amount(df: DataFrame, minimum: float = 10) -> DataFrame:
    """Keeps rows with ``amount >= minimum``; NULL amounts are dropped."""
    return df.where(F.col("amount") >= minimum)


def latest_per_key(df: DataFrame, key: str = "order_id", order: str = "ingested_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order``.

    A hash aggregate with ``max_by`` over a struct of the whole row, not a
    window: partial aggregation collapses repeats before the shuffle and no
    task ever sorts or holds one key's whole group, so a hot key costs no
    more than any other.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    latest = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_row")))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)

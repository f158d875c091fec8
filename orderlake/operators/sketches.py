"""Approximate distinct counts with mergeable HyperLogLog sketches.

``hll_sketch_agg`` builds a sketch per group on each task and merges them
after the shuffle, so the shuffle carries one small sketch per group and task
instead of every distinct customer id.  Sketches stay exact while a group has
few distinct values (they keep a list of hashes before switching to
registers), which is what small groups need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.reports import with_utc_order_date

# log2 of the register count; 14 gives a relative standard error near 0.8%.
DEFAULT_LG_K = 14


def _estimate(column: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketched(column), lg_k)).cast("double")


def _sketched(column: str):
    """The value with a prefix, as sketches skip empty strings."""
    return F.concat(F.lit("="), F.col(column))


def approx_distinct_customers(df: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``country, orders, customers_estimate`` per exact country value."""
    return df.groupBy("country").agg(F.count(F.lit(1)).alias("orders"),
                                     _estimate("customer_id", lg_k).alias("customers_estimate"))


def approx_daily_customers(df: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``order_date, orders, customers_estimate`` per UTC order date."""
    df = with_utc_order_date(df.where(F.col("order_timestamp").isNotNull()))
    return df.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"),
                                        _estimate("customer_id", lg_k).alias("customers_estimate"))

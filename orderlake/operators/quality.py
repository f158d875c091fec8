"""Data-quality checks over raw order rows.

All checks of a profile run in one aggregate, so the input is scanned once.
Distinct ids are counted over ``struct(order_id)`` so that a NULL id counts
as one value, as the duplicate rule requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.rules import RULE_NAMES, broken_rules

REQUIRED_FIELDS = ("order_id", "customer_id", "country", "amount")


def _null_count_cols(columns: Sequence[str]):
    return [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns]


def null_counts(df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """``<column>_nulls`` for each column; 0 when there is none (or no row)."""
    return df.agg(*_null_count_cols(columns)).select(
        *[F.coalesce(F.col(f"{c}_nulls"), F.lit(0)).alias(f"{c}_nulls") for c in columns])


def amount_range(df: DataFrame) -> DataFrame:
    """``min_amount, max_amount`` over non-NULL amounts."""
    return df.agg(F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


def _duplicates(key: str):
    return (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("duplicate_orders")


def duplicate_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """``duplicate_orders``: rows minus distinct keys, NULL counted as one key."""
    return df.agg(_duplicates(key))


def quality_profile(df: DataFrame) -> DataFrame:
    """Null counts, amount range, duplicate ids and record count in one pass."""
    return df.agg(*_null_count_cols(REQUIRED_FIELDS),
                  F.min("amount").alias("min_amount"),
                  F.max("amount").alias("max_amount"),
                  _duplicates("order_id"),
                  F.count(F.lit(1)).alias("total_records"))


def tag_broken_rules(df: DataFrame, column: str = "broken_rules") -> DataFrame:
    """Adds the array of rules each row breaks (empty when it breaks none)."""
    return df.withColumn(column, broken_rules())


def rule_break_counts(tagged: DataFrame, column: str = "broken_rules") -> DataFrame:
    """``rule, broken_rows`` for every declared rule, 0 when nothing breaks it.

    One aggregate with a conditional count per rule, then ``stack`` turns the
    single row into one row per rule; no join or explode of the orders.
    """
    counts = tagged.agg(*[F.count_if(F.array_contains(column, name)).alias(name)
                          for name in RULE_NAMES])
    pairs = ", ".join(f"'{name}', `{name}`" for name in RULE_NAMES)
    return counts.selectExpr(f"stack({len(RULE_NAMES)}, {pairs}) AS (rule, broken_rows)")


def check_quality_rules(df: DataFrame) -> DataFrame:
    """Rows breaking each declared quality rule."""
    return rule_break_counts(tag_broken_rules(df))


def split_by_quality(df: DataFrame, column: str = "broken_rules") -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with the names of the rules they break)."""
    tagged = tag_broken_rules(df, column)
    clean = tagged.where(F.size(column) == 0).drop(column)
    quarantined = tagged.where(F.size(column) > 0)
    return clean, quarantined

"""Exact money rounding and the quality checks on hand-made dirty orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions.money import finish_money, half_up_ratio, money_parts
from orderlake.functions.dates import hours_between_half_up, utc_date
from orderlake.operators import quality, reports

ORDER_DDL = ("order_id string, order_timestamp timestamp, customer_id string, country string, "
             "amount double, currency string, status string, ingested_at timestamp")
T0 = dt.datetime(2024, 3, 15, 10, 0, tzinfo=dt.timezone.utc)


def test_average_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", -0.01), ("b", -0.02),
                                ("c", 1.005), ("d", None)], "k string, amount double")
    out = {r["k"]: (r["total"], r["mean"]) for r in
           df.groupBy("k").agg(*money_parts()).select("k", *finish_money()).collect()}
    assert out["a"] == (0.03, 0.02)      # 1.5 cents rounds up
    assert out["b"] == (-0.03, -0.02)    # and away from zero when negative
    assert out["c"] == (1.01, 1.01)      # stored with two decimals
    assert out["d"] == (None, None)


def test_half_up_ratio_is_exact_for_large_counts(spark):
    n = 10_000_001
    df = spark.createDataFrame([(2 * n - 1, 2 * n)], "num long, den long")
    # (2n-1)/(2n) = 0.99999995 -> 1.0 at one decimal; never a double artefact
    assert df.select(half_up_ratio(F.col("num"), F.col("den"), 1)).first()[0] == 1.0


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 15, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc),)],
                               "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [r[0] for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2024, 3, 15), dt.date(1969, 12, 31)]


def test_delay_hours_round_half_up(spark):
    df = spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=18)),
                                (T0, T0 - dt.timedelta(seconds=18))], "a timestamp, b timestamp")
    got = [r[0] for r in df.select(hours_between_half_up("b", "a")).collect()]
    assert got == [0.01, -0.01]   # 18 s = 0.005 h


def _dirty(spark):
    # Made-up dirty orders: repeated and NULL ids, out-of-range amounts, bad codes.
    rows = [("A", T0, "C1", "US", 0.01, "USD", "PAID", T0),
            ("A", T0, "C1", "US", 10000.00, "USD", "PAID", T0),
            (None, T0, "C2", "IN", 0.00, "INR", "CREATED", T0),
            (None, T0, None, "GB", 10000.01, "GBP", "CREATED", T0),
            ("B", T0, "C3", None, None, "EUR", "SHIPPED", T0)]
    return spark.createDataFrame(rows, ORDER_DDL)


def test_quality_profile_on_dirty_rows(spark):
    row = quality.quality_profile(_dirty(spark)).first().asDict()
    assert row == {"order_id_nulls": 2, "customer_id_nulls": 1, "country_nulls": 1,
                   "amount_nulls": 1, "min_amount": 0.0, "max_amount": 10000.01,
                   "duplicate_orders": 2, "total_records": 5}


def test_rule_breaks_on_dirty_rows(spark):
    got = {r["rule"]: r["broken_rows"] for r in quality.check_quality_rules(_dirty(spark)).collect()}
    assert got == {"order_id_required": 2, "customer_id_required": 1, "country_required": 1,
                   "amount_required": 1, "amount_range": 2, "status_valid": 1,
                   "country_valid": 1}


def test_empty_input_gives_zero_counts(spark):
    empty = spark.createDataFrame([], ORDER_DDL)
    assert quality.null_counts(empty).first().asDict() == {
        "order_id_nulls": 0, "customer_id_nulls": 0, "country_nulls": 0, "amount_nulls": 0}
    assert reports.country_revenue(empty).first().asDict() == {
        "order_count": 0, "total_revenue": None}


def test_split_by_quality_keeps_every_row(spark):
    clean, quarantined = quality.split_by_quality(_dirty(spark))
    assert clean.count() + quarantined.count() == 5
    assert {r["order_id"] for r in clean.collect()} == {"A"}

"""Order reports: counts, revenue, distributions and top-k lists.

Grouping keys are compared exactly as stored (``'US'``, ``'us'`` and ``' US '``
are three groups) and NULL is a group of its own.  Money is summed exactly and
rounded half away from zero to the cent (see :mod:`orderlake.functions.money`).
Revenue adds amounts in different currencies as they are, like the source
reports do; :func:`revenue_by_currency` keeps currencies apart.

Ties in every ordered report are broken by the group or row key, ascending, so
results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import micros_to_hours_half_up, utc_date
from orderlake.functions.money import finish_money, half_up_ratio, money_parts


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def with_utc_order_date(df: DataFrame) -> DataFrame:
    """Adds ``order_date`` (UTC date of ``order_timestamp``) unless it is there."""
    if "order_date" in df.columns:
        return df
    return df.withColumn("order_date", utc_date("order_timestamp"))


def _in_days(df: DataFrame, start, end) -> Column:
    """Whether an order is from the days ``start`` to ``end``, both included, in UTC.

    Stored tables prune folders by ``order_date``; in raw orders the bounds on
    ``order_timestamp`` reach the scan.
    """
    start, end = _day(start), _day(end)
    days = F.col("order_date").between(F.lit(start), F.lit(end))
    if "order_timestamp" not in df.columns:
        return days
    midnight = dt.time(tzinfo=dt.timezone.utc)
    return (days & (F.col("order_timestamp") >= F.lit(dt.datetime.combine(start, midnight)))
            & (F.col("order_timestamp") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), midnight))))


def order_count(df: DataFrame) -> DataFrame:
    """``total_orders``: every row, repeats and rows with NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("total_orders"))


def partition_order_count(df: DataFrame, country: str = "US",
                          day="2024-03-15") -> DataFrame:
    """``order_count`` of one (country, day) partition; 0 when it is empty.

    On a table stored by country and order_date both predicates become
    partition filters, so only that one folder is read.
    """
    df = with_utc_order_date(df)
    return (df.where((F.col("country") == country) & _in_days(df, day, day))
            .agg(F.count(F.lit(1)).alias("order_count")))


def country_revenue(df: DataFrame, country: str = "US") -> DataFrame:
    """``order_count, total_revenue`` of one country; (0, NULL) when it has no row."""
    return (df.where(F.col("country") == country)
            .agg(F.count(F.lit(1)).alias("order_count"), *money_parts())
            .select("order_count", *finish_money(total="total_revenue", mean=None)))


def country_summary(df: DataFrame, countries: Sequence[str] = ("US", "IN", "UK")) -> DataFrame:
    """``country, orders, avg_order_value, total_revenue`` for listed countries."""
    return (df.where(F.col("country").isin(list(countries)))
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("orders"), *money_parts())
            .select("country", "orders",
                    *finish_money(total="total_revenue", mean="avg_order_value"))
            .select("country", "orders", "avg_order_value", "total_revenue")
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("country")))


def partition_distribution(df: DataFrame, with_average: bool = False) -> DataFrame:
    """``country, date_partitions, total_orders`` (and ``avg_order_value``)."""
    df = with_utc_order_date(df)
    aggs = [F.count_distinct("order_date").alias("date_partitions"),
            F.count(F.lit(1)).alias("total_orders")]
    cols = ["country", "date_partitions", "total_orders"]
    if with_average:
        aggs += money_parts()
    out = df.groupBy("country").agg(*aggs)
    if with_average:
        out = out.select(*cols, *finish_money(total=None, mean="avg_order_value"))
    return out.orderBy(F.desc("total_orders"), F.asc_nulls_first("country"))


def partition_value_profile(df: DataFrame) -> DataFrame:
    """:func:`partition_distribution` plus ``avg_order_value``."""
    return partition_distribution(df, with_average=True)


def status_distribution(df: DataFrame) -> DataFrame:
    """``status, count`` by count descending."""
    return (df.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("status")))


def status_revenue(df: DataFrame) -> DataFrame:
    """``status, count, revenue`` by count descending."""
    return (df.groupBy("status").agg(F.count(F.lit(1)).alias("count"), *money_parts())
            .select("status", "count", *finish_money(total="revenue", mean=None))
            .orderBy(F.desc("count"), F.asc_nulls_first("status")))


def status_share(df: DataFrame) -> DataFrame:
    """``status, count, percentage`` (of all rows, half-up to one decimal).

    The grand total is a window over the already-aggregated groups (one row
    per status), so it needs no second pass over the orders.
    """
    counts = df.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .select("status", "count",
                    half_up_ratio(F.col("count") * 100, F.col("_total"), 1).alias("percentage"))
            .orderBy(F.desc("count"), F.asc_nulls_first("status")))


def cancelled_count(df: DataFrame) -> DataFrame:
    """``cancelled_orders``: all rows whose status is exactly CANCELLED."""
    return df.agg(F.count_if(F.col("status") == "CANCELLED").alias("cancelled_orders"))


def min_amount(df: DataFrame) -> DataFrame:
    """``min_amount`` over non-NULL amounts."""
    return df.agg(F.min("amount").alias("min_amount"))


def payment_distribution(df: DataFrame) -> DataFrame:
    """``payment_method, count`` for non-NULL methods, by count descending."""
    return (df.where(F.col("payment_method").isNotNull())
            .groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("payment_method")))


def payment_analysis(df: DataFrame) -> DataFrame:
    """``payment_method, transactions, avg_transaction_value, total_volume``."""
    return (df.where(F.col("payment_method").isNotNull())
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("transactions"), *money_parts())
            .select("payment_method", "transactions",
                    *finish_money(total="total_volume", mean="avg_transaction_value"))
            .select("payment_method", "transactions", "avg_transaction_value", "total_volume")
            .orderBy(F.desc_nulls_last("total_volume"), F.asc("payment_method")))


def daily_revenue(df: DataFrame, start="2024-03-01", end="2024-03-31") -> DataFrame:
    """``order_date, country, orders, revenue`` over an inclusive date range.

    The range is a predicate on ``order_date`` itself so that a stored table
    prunes to the folders of those days.
    """
    df = with_utc_order_date(df)
    return (df.where(_in_days(df, start, end))
            .groupBy("order_date", "country")
            .agg(F.count(F.lit(1)).alias("orders"), *money_parts())
            .select("order_date", "country", "orders", *finish_money(total="revenue", mean=None))
            .orderBy(F.asc("order_date"), F.desc_nulls_last("revenue"),
                     F.asc_nulls_first("country")))


def business_summary(df: DataFrame) -> DataFrame:
    """``total_orders, countries, customers, total_revenue, avg_order_value``."""
    return (df.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.count_distinct("country").alias("countries"),
                   F.count_distinct("customer_id").alias("customers"),
                   *money_parts())
            .select("total_orders", "countries", "customers",
                    *finish_money(total="total_revenue", mean="avg_order_value")))


def revenue_by_currency(df: DataFrame) -> DataFrame:
    """``country, currency, orders, revenue``: never adds two currencies."""
    return (df.groupBy("country", "currency")
            .agg(F.count(F.lit(1)).alias("orders"), *money_parts())
            .select("country", "currency", "orders", *finish_money(total="revenue", mean=None)))


def customer_summary(df: DataFrame) -> DataFrame:
    """Per non-NULL customer: order count, spend, average and last order date."""
    return _customer_groups(df.where(F.col("customer_id").isNotNull()))


def _customer_groups(df: DataFrame) -> DataFrame:
    df = with_utc_order_date(df)
    return (df.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"), *money_parts(),
                 F.max("order_date").alias("last_order_date"))
            .select("customer_id", "order_count",
                    *finish_money(total="total_spent", mean="avg_order_value"),
                    "last_order_date"))


def top_customers(df: DataFrame, more_than: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders among customers with more than ``more_than`` orders."""
    return (_customer_groups(df).where(F.col("order_count") > more_than)
            .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("customer_id"))
            .limit(k))


def late_order_report(df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per (order_date, country): orders, late arrivals and the longest delay.

    A row is late when ``ingested_at`` is more than ``late_after_hours`` after
    ``order_timestamp``.  The delay is aggregated as integer microseconds and
    rounded once, at the end.
    """
    df = with_utc_order_date(df.where(F.col("order_timestamp").isNotNull()))
    delay = F.unix_micros("ingested_at") - F.unix_micros("order_timestamp")
    limit = late_after_hours * 3_600_000_000
    return (df.groupBy("order_date", "country")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delay > limit).alias("late_orders"),
                 F.max(delay).alias("_max_delay"))
            .select("order_date", "country", "orders", "late_orders",
                    micros_to_hours_half_up(F.col("_max_delay")).alias("max_delay_hours")))


def customer_orders(df: DataFrame, customer: str = "CUST99999999") -> DataFrame:
    """All orders of one customer, matched exactly; pushed down to the scan."""
    return (df.where(F.col("customer_id") == customer)
            .select("order_id", "order_timestamp", "country", "amount", "status"))


def top_orders(df: DataFrame, country: str = "US", day="2024-03-15", k: int = 10) -> DataFrame:
    """The ``k`` largest orders of one (country, day) partition."""
    df = with_utc_order_date(df)
    return (df.where((F.col("country") == country)
                     & _in_days(df, day, day)
                     & F.col("amount").isNotNull())
            .orderBy(F.desc("amount"), F.asc_nulls_last("order_id"))
            .limit(k)
            .select("order_id", "customer_id", "amount", "status"))


def top_payment_coupons(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (payment_method, coupon_code) pairs."""
    return (df.where(F.col("payment_method").isNotNull())
            .groupBy("payment_method", "coupon_code").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("payment_method"), F.asc_nulls_first("coupon_code"))
            .limit(k))


def top_countries(df: DataFrame, k: int = 5, with_average: bool = True) -> DataFrame:
    """The ``k`` countries with the most revenue."""
    out = (df.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), *money_parts())
           .select("country", "orders",
                   *finish_money(total="total_revenue",
                                 mean="avg_order_value" if with_average else None)))
    cols = ["country", "orders"] + (["avg_order_value"] if with_average else []) + ["total_revenue"]
    return (out.select(*cols)
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("country"))
            .limit(k))


def preview(df: DataFrame, n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by order id (then arrival time), a repeatable sample."""
    order = [F.asc("order_id")] + ([F.asc("ingested_at")] if "ingested_at" in df.columns else [])
    out = df.where(F.col("order_id").isNotNull()).orderBy(*order).limit(n)
    return out.select(*(columns or df.columns))


def customer_cohorts(df: DataFrame) -> DataFrame:
    """``cohort_month, months_since, cohort_customers, active_customers, retention``.

    A customer's cohort is the UTC month of their first order.  Customers shuffle
    once, each with its set of months, however many orders they have.
    """
    day = utc_date("order_timestamp")
    month = F.year(day) * 12 + F.month(day) - 1
    customers = (df.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
                 .groupBy("customer_id").agg(F.collect_set(month).alias("months"))
                 .withColumn("first", F.array_min("months")))
    active = (customers.select("first", F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).cast("long").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # All customers of a cohort ordered in its first month.
    size = F.max("active_customers").over(Window.partitionBy("first"))
    return active.withColumn("cohort_customers", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1))
        .alias("cohort_month"),
        "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))

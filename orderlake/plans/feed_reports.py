"""Reports over the raw order feed and payment batch.

Each job reads only the columns it needs (the Parquet scan is pruned) and runs
one aggregate.  The ``*_SQL`` constants state the same results in plain SQL
over tables named like the inputs; the test suite runs them in DuckDB and
compares.  Money in SQL uses the same exact rules: sums as DECIMAL(18,2),
averages rounded half away from zero with integer division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import quality, reports, sketches, transforms
from orderlake.sources.orders import read_order_batch, read_order_feed

# SQL pieces: UTC date, exact money sum, half-up average in cents.
_DATE = "CAST(timezone('UTC', order_timestamp) AS DATE)"
_SUM = "CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE)"
_AVG = ("CASE WHEN COUNT(amount) = 0 THEN NULL ELSE "
        "SIGN(SUM(CAST(amount AS DECIMAL(18,2)))) * "
        "((CAST(ABS(SUM(CAST(amount AS DECIMAL(18,2)))) * 100 AS HUGEINT) * 2 + COUNT(amount))"
        " // (2 * COUNT(amount))) / 100.0 END")


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_order_feed(spark, base_dir)


def _batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_order_batch(spark, base_dir)


ORDER_COUNT_SQL = "SELECT COUNT(*) AS total_orders FROM order_feed"


def order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of orders landed."""
    return reports.order_count(_feed(spark, base_dir))


PARTITION_ORDER_COUNT_SQL = f"""
SELECT COUNT(*) AS order_count FROM order_feed
WHERE country = 'US' AND {_DATE} = DATE '2024-03-15'
"""


def partition_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in US on 2024-03-15."""
    return reports.partition_order_count(_feed(spark, base_dir), "US", "2024-03-15")


COUNTRY_REVENUE_SQL = f"""
SELECT COUNT(*) AS order_count, {_SUM} AS total_revenue
FROM order_feed WHERE country = 'US'
"""


def country_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue of US."""
    return reports.country_revenue(_feed(spark, base_dir), "US")


COUNTRY_SUMMARY_SQL = f"""
SELECT country, COUNT(*) AS orders, {_AVG} AS avg_order_value, {_SUM} AS total_revenue
FROM order_feed WHERE country IN ('US', 'IN', 'UK')
GROUP BY country ORDER BY total_revenue DESC NULLS LAST, country
"""


def country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, average and revenue of US, IN and UK, by revenue."""
    return reports.country_summary(_feed(spark, base_dir), ("US", "IN", "UK"))


PARTITION_DISTRIBUTION_SQL = f"""
SELECT country, COUNT(DISTINCT {_DATE}) AS date_partitions, COUNT(*) AS total_orders
FROM order_feed GROUP BY country ORDER BY total_orders DESC, country NULLS FIRST
"""


def partition_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day partitions and orders per country."""
    return reports.partition_distribution(_feed(spark, base_dir))


PARTITION_VALUE_PROFILE_SQL = f"""
SELECT country, COUNT(DISTINCT {_DATE}) AS date_partitions, COUNT(*) AS total_orders,
       {_AVG} AS avg_order_value
FROM order_feed GROUP BY country ORDER BY total_orders DESC, country NULLS FIRST
"""


def partition_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day partitions, orders and average order value per country."""
    return reports.partition_value_profile(_feed(spark, base_dir))


STATUS_DISTRIBUTION_SQL = """
SELECT status, COUNT(*) AS count FROM order_feed
GROUP BY status ORDER BY count DESC, status NULLS FIRST
"""


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status."""
    return reports.status_distribution(_feed(spark, base_dir))


STATUS_REVENUE_SQL = f"""
SELECT status, COUNT(*) AS count, {_SUM} AS revenue FROM order_feed
GROUP BY status ORDER BY count DESC, status NULLS FIRST
"""


def status_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per status."""
    return reports.status_revenue(_feed(spark, base_dir))


STATUS_SHARE_SQL = """
WITH c AS (SELECT status, COUNT(*) AS count FROM order_feed GROUP BY status),
     t AS (SELECT SUM(count) AS total FROM c)
SELECT status, count,
       ((CAST(count AS HUGEINT) * 1000 * 2 + total) // (2 * total)) / 10.0 AS percentage
FROM c, t ORDER BY count DESC, status NULLS FIRST
"""


def status_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage share per status."""
    return reports.status_share(_feed(spark, base_dir))


CANCELLED_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders FROM order_feed
"""


def cancelled_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status is exactly CANCELLED."""
    return reports.cancelled_count(_feed(spark, base_dir))


MIN_AMOUNT_SQL = "SELECT MIN(amount) AS min_amount FROM order_feed"


def min_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest amount."""
    return reports.min_amount(_feed(spark, base_dir))


PAYMENT_DISTRIBUTION_SQL = """
SELECT payment_method, COUNT(*) AS count FROM order_batch
WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY count DESC, payment_method
"""


def payment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per payment method in the payment batch."""
    return reports.payment_distribution(_batch(spark, base_dir))


PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_method, COUNT(*) AS transactions, {_AVG} AS avg_transaction_value,
       {_SUM} AS total_volume
FROM order_batch WHERE payment_method IS NOT NULL
GROUP BY payment_method ORDER BY total_volume DESC NULLS LAST, payment_method
"""


def payment_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, average and volume per payment method."""
    return reports.payment_analysis(_batch(spark, base_dir))


DAILY_REVENUE_SQL = f"""
SELECT {_DATE} AS order_date, country, COUNT(*) AS orders, {_SUM} AS revenue
FROM order_feed
WHERE order_timestamp IS NOT NULL AND {_DATE} BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY 1, 2 ORDER BY order_date, revenue DESC NULLS LAST, country NULLS FIRST
"""


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per day and country in March 2024."""
    return reports.daily_revenue(_feed(spark, base_dir), "2024-03-01", "2024-03-31")


BUSINESS_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total_orders, COUNT(DISTINCT country) AS countries,
       COUNT(DISTINCT customer_id) AS customers, {_SUM} AS total_revenue,
       {_AVG} AS avg_order_value
FROM order_feed
"""


def business_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row business summary."""
    return reports.business_summary(_feed(spark, base_dir))


REVENUE_BY_CURRENCY_SQL = f"""
SELECT country, currency, COUNT(*) AS orders, {_SUM} AS revenue
FROM order_feed GROUP BY country, currency
"""


def revenue_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per (country, currency)."""
    return reports.revenue_by_currency(_feed(spark, base_dir))


CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, COUNT(*) AS order_count, {_SUM} AS total_spent,
       {_AVG} AS avg_order_value, MAX({_DATE}) AS last_order_date
FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count, spend, average and last order date of every customer."""
    return reports.customer_summary(_feed(spark, base_dir))


LATE_ORDER_REPORT_SQL = f"""
WITH d AS (
  SELECT {_DATE} AS order_date, country,
         epoch_us(ingested_at) - epoch_us(order_timestamp) AS delay
  FROM order_feed WHERE order_timestamp IS NOT NULL)
SELECT order_date, country, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE delay > 86400000000) AS late_orders,
       SIGN(MAX(delay)) * ((CAST(ABS(MAX(delay)) AS HUGEINT) * 2 + 36000000) // 72000000) / 100.0
         AS max_delay_hours
FROM d GROUP BY order_date, country
"""


def late_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that landed more than a day late, per day and country."""
    return reports.late_order_report(_feed(spark, base_dir))


CUSTOMER_ORDERS_SQL = """
SELECT order_id, order_timestamp, country, amount, status
FROM order_feed WHERE customer_id = 'CUST99999999'
"""


def customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders of the busiest customer, CUST99999999."""
    return reports.customer_orders(_feed(spark, base_dir), "CUST99999999")


TOP_ORDERS_SQL = f"""
SELECT order_id, customer_id, amount, status FROM order_feed
WHERE country = 'US' AND {_DATE} = DATE '2024-03-15' AND amount IS NOT NULL
ORDER BY amount DESC, order_id NULLS LAST LIMIT 10
"""


def top_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest US orders of 2024-03-15."""
    return reports.top_orders(_feed(spark, base_dir), "US", "2024-03-15", 10)


TOP_PAYMENT_COUPONS_SQL = """
SELECT payment_method, coupon_code, COUNT(*) AS count FROM order_batch
WHERE payment_method IS NOT NULL GROUP BY payment_method, coupon_code
ORDER BY count DESC, payment_method, coupon_code NULLS FIRST LIMIT 10
"""


def top_payment_coupons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent payment method and coupon pairs."""
    return reports.top_payment_coupons(_batch(spark, base_dir), 10)


TOP_COUNTRIES_SQL = f"""
SELECT country, COUNT(*) AS orders, {_AVG} AS avg_order_value, {_SUM} AS total_revenue
FROM order_feed GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country NULLS FIRST LIMIT 5
"""


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five countries with the most revenue."""
    return reports.top_countries(_feed(spark, base_dir), 5)


TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, COUNT(*) AS order_count, {_SUM} AS total_spent,
       {_AVG} AS avg_order_value, MAX({_DATE}) AS last_order_date
FROM order_feed GROUP BY customer_id HAVING COUNT(*) > 5
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST LIMIT 10
"""


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten biggest spenders among customers with more than five orders."""
    return reports.top_customers(_feed(spark, base_dir), 5, 10)


PREVIEW_SQL = """
SELECT * FROM order_feed WHERE order_id IS NOT NULL
ORDER BY order_id, ingested_at LIMIT 5
"""


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five orders by order id."""
    return reports.preview(_feed(spark, base_dir), 5)


NULL_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id_nulls,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id_nulls,
       COUNT(*) FILTER (WHERE country IS NULL) AS country_nulls,
       COUNT(*) FILTER (WHERE amount IS NULL) AS amount_nulls
FROM order_feed
"""


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the four required fields."""
    return quality.null_counts(_feed(spark, base_dir))


AMOUNT_RANGE_SQL = "SELECT MIN(amount) AS min_amount, MAX(amount) AS max_amount FROM order_feed"


def amount_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest and largest amount."""
    return quality.amount_range(_feed(spark, base_dir))


DUPLICATE_COUNT_SQL = """
SELECT COUNT(*) - (COUNT(DISTINCT order_id) + MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))
       AS duplicate_orders
FROM order_feed
"""


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an order id already seen (NULL is one id)."""
    return quality.duplicate_count(_feed(spark, base_dir))


QUALITY_PROFILE_SQL = """
SELECT COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id_nulls,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id_nulls,
       COUNT(*) FILTER (WHERE country IS NULL) AS country_nulls,
       COUNT(*) FILTER (WHERE amount IS NULL) AS amount_nulls,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       COUNT(*) - (COUNT(DISTINCT order_id) + MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))
         AS duplicate_orders,
       COUNT(*) AS total_records
FROM order_feed
"""


def quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality profile of the feed."""
    return quality.quality_profile(_feed(spark, base_dir))


CHECK_QUALITY_RULES_SQL = """
SELECT * FROM (
  SELECT 'order_id_required' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS broken_rows FROM order_feed
  UNION ALL SELECT 'customer_id_required', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
  UNION ALL SELECT 'country_required', COUNT(*) FILTER (WHERE country IS NULL) FROM order_feed
  UNION ALL SELECT 'amount_required', COUNT(*) FILTER (WHERE amount IS NULL) FROM order_feed
  UNION ALL SELECT 'amount_range', COUNT(*) FILTER (WHERE amount < 0.01 OR amount > 10000) FROM order_feed
  UNION ALL SELECT 'status_valid',
    COUNT(*) FILTER (WHERE status NOT IN ('CREATED', 'PAID', 'CANCELLED')) FROM order_feed
  UNION ALL SELECT 'country_valid', COUNT(*) FILTER (WHERE country NOT IN
    ('US', 'IN', 'UK', 'DE', 'FR', 'JP', 'CA', 'AU', 'BR', 'SG')) FROM order_feed)
"""


def check_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each declared quality rule."""
    return quality.check_quality_rules(_feed(spark, base_dir))


STATUS_RULES_VIEW_SQL = """
SELECT order_id, order_timestamp, customer_id, country, amount, currency,
       CASE WHEN status = 'CREATED' AND amount > 500 THEN 'PAID'
            WHEN status = 'CREATED' AND amount < 20 THEN 'CANCELLED'
            ELSE status END AS status,
       ingested_at
FROM order_feed
"""


def status_rules_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with the status rules applied as a view."""
    return transforms.apply_status_rules(_feed(spark, base_dir))


FILTER_MIN_AMOUNT_SQL = "SELECT * FROM order_feed WHERE amount >= 10"


def filter_min_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of at least 10."""
    return transforms.filter_min_amount(_feed(spark, base_dir), 10)


def dedupe_latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently landed record of each order id."""
    return transforms.latest_per_key(_feed(spark, base_dir), "order_id", "ingested_at")


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per country."""
    return sketches.approx_distinct_customers(_feed(spark, base_dir))


def approx_daily_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return sketches.approx_daily_customers(_feed(spark, base_dir))


CUSTOMER_COHORTS_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_timestamp)) AS DATE) AS month
  FROM (SELECT customer_id, order_timestamp FROM order_feed
        UNION ALL SELECT customer_id, order_timestamp FROM order_batch)
  WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM f GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_customers,
       COUNT(*) AS active_customers, COUNT(*) / cohort_customers AS retention
FROM o JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
"""


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of first order, the customers who ordered in each later month."""
    columns = ["customer_id", "order_timestamp"]
    return reports.customer_cohorts(_feed(spark, base_dir).select(*columns).unionByName(
        read_order_batch(spark, base_dir).select(*columns)))

"""Customer analytics: profiles, RFM scores, retention, visits and channels."""

from pyspark.sql import DataFrame, SparkSession

from brewline.plans.sql_terms import (
    HAS_CUSTOMER,
    DECIMAL_REVENUE,
    TOTAL_REVENUE,
    WEEK_START,
)
from brewline.reports import customers
from brewline.sources.dataset import served_orders


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per customer: spend, first and last order, favourite drink and home store."""
    return customers.customer_summary(served_orders(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS orders, count(DISTINCT order_ts::DATE) AS active_days,
       count(DISTINCT store_id) AS stores, {TOTAL_REVENUE}, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
       (SELECT drink FROM served_orders o WHERE o.customer_id = c.customer_id AND drink IS NOT NULL
        GROUP BY drink ORDER BY count(*) DESC, drink LIMIT 1) AS favourite_drink,
       (SELECT store_id FROM served_orders o WHERE o.customer_id = c.customer_id
        GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1) AS home_store
FROM served_orders c WHERE {HAS_CUSTOMER} GROUP BY customer_id"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(served_orders(spark, data_dir))


CUSTOMER_RFM_SCORES_SQL = f"""
WITH totals AS (
    SELECT customer_id, ((SELECT max(order_ts)::DATE FROM served_orders) - max(order_ts)::DATE)::INT AS recency_days,
           count(*) AS orders, coalesce(sum({DECIMAL_REVENUE}), 0)::DOUBLE AS spend
    FROM served_orders WHERE {HAS_CUSTOMER} GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM totals"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first order."""
    return customers.cohort_retention(served_orders(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, {WEEK_START} AS week FROM served_orders WHERE {HAS_CUSTOMER}),
cohorts AS (
    SELECT customer_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY customer_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) GROUP BY cohort_week, weeks_since, cohort_size"""


def customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize single-drink orders into visits, with revenue and days since the previous visit."""
    return customers.customer_visits(served_orders(spark, data_dir))


CUSTOMER_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(order_ts >= lag(order_ts) OVER (PARTITION BY customer_id, store_id ORDER BY order_ts)
                       + INTERVAL 30 MINUTE, true) AS opens
    FROM served_orders WHERE {HAS_CUSTOMER}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id, store_id ORDER BY order_ts) AS visit_number
    FROM marked),
visits AS (
    SELECT customer_id, store_id, visit_number, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
           count(*) AS orders, {TOTAL_REVENUE}
    FROM numbered GROUP BY ALL)
SELECT *, (first_ts::DATE - lag(first_ts::DATE) OVER (PARTITION BY customer_id, store_id ORDER BY visit_number))::INT
       AS days_since_previous
FROM visits"""


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between channels (point of sale and apps) across each customer's consecutive orders."""
    return customers.channel_switching(served_orders(spark, data_dir))


CHANNEL_SWITCHING_SQL = f"""
WITH steps AS (
    SELECT customer_id, lag(system) OVER (PARTITION BY customer_id ORDER BY order_ts, system) AS from_system,
           system AS to_system
    FROM served_orders WHERE {HAS_CUSTOMER} AND system IS NOT NULL)
SELECT from_system, to_system, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_system) AS share
FROM steps WHERE from_system IS NOT NULL GROUP BY from_system, to_system"""


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-day, 7-day and 28-day active customers and new customers for every date."""
    return customers.active_customers(served_orders(spark, data_dir))


ACTIVE_CUSTOMERS_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY))::DATE AS order_date
    FROM served_orders),
seen AS (
    SELECT DISTINCT customer_id, order_ts::DATE AS seen_on,
           min(order_ts::DATE) OVER (PARTITION BY customer_id) AS joined
    FROM served_orders WHERE {HAS_CUSTOMER})
SELECT order_date, count(DISTINCT customer_id) FILTER (seen_on = order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (seen_on > order_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       count(DISTINCT customer_id) FILTER (joined = order_date) AS new_customers
FROM calendar LEFT JOIN seen ON seen_on BETWEEN order_date - 27 AND order_date GROUP BY order_date"""

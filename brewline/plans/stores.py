"""Store time series and network analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from brewline.plans.sql_terms import (
    HAS_CUSTOMER,
    HAS_KNOWN_CUSTOMER,
    DECIMAL_REVENUE,
    WEEK_START,
)
from brewline.reports import network, stores
from brewline.sources.dataset import served_orders

# Daily order count and revenue per store, zero-filled between its first and last order dates.
_STORE_CALENDAR_CTE = f"""calendar AS (
    SELECT store_id, order_date, count(order_ts) AS orders, coalesce(sum({DECIMAL_REVENUE}), 0) AS takings
    FROM (SELECT store_id, unnest(generate_series(min(order_ts)::DATE, max(order_ts)::DATE, INTERVAL 1 DAY))::DATE
                 AS order_date FROM served_orders GROUP BY store_id)
    LEFT JOIN (SELECT *, order_ts::DATE AS order_date FROM served_orders) USING (store_id, order_date)
    GROUP BY ALL)"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales sheet of every store."""
    return stores.daily_revenue(served_orders(spark, data_dir))


DAILY_REVENUE_SQL = f"""
SELECT store_id, order_ts::DATE AS order_date, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS cups,
       count(DISTINCT customer_id) FILTER ({HAS_CUSTOMER}) AS customers,
       coalesce(sum({DECIMAL_REVENUE}) FILTER (revenue > 0), 0)::DOUBLE AS gross_revenue,
       coalesce(-sum({DECIMAL_REVENUE}) FILTER (revenue < 0), 0)::DOUBLE AS refunded,
       coalesce(sum({DECIMAL_REVENUE}), 0)::DOUBLE AS net_revenue, avg(revenue) FILTER (revenue > 0) AS avg_order_value
FROM served_orders GROUP BY ALL"""


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily store revenue with running total, 7-day moving average and week-over-week change."""
    return stores.store_revenue_trend(served_orders(spark, data_dir))


STORE_REVENUE_TREND_SQL = f"""
WITH {_STORE_CALENDAR_CTE}
SELECT store_id, order_date, takings::DOUBLE AS revenue, (sum(takings) OVER days)::DOUBLE AS running_revenue,
       (avg(takings) OVER (days ROWS 6 PRECEDING))::DOUBLE AS avg_7d,
       (takings - lag(takings, 7) OVER days)::DOUBLE AS change_7d
FROM calendar WINDOW days AS (PARTITION BY store_id ORDER BY order_date)"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and peak order counts by store, weekday and hour for staff planning."""
    return stores.weekday_hour_demand(served_orders(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {_STORE_CALENDAR_CTE},
weekdays AS (SELECT store_id, isodow(order_date)::INT AS weekday, count(*) AS dates FROM calendar GROUP BY ALL),
hours AS (
    SELECT store_id, order_ts::DATE, isodow(order_ts)::INT AS weekday, hour(order_ts)::INT AS hour_of_day, count(*) AS n
    FROM served_orders GROUP BY ALL)
SELECT store_id, weekday, hour_of_day, sum(n)::BIGINT AS orders, sum(n) / max(dates) AS avg_orders, max(n) AS max_orders
FROM hours JOIN weekdays USING (store_id, weekday) GROUP BY ALL"""


def store_rush_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute sliding window with the most orders for each store."""
    return stores.store_rush_window(served_orders(spark, data_dir))


STORE_RUSH_WINDOW_SQL = """
WITH windows AS (
    SELECT store_id, order_ts AS window_start, count(*) OVER ahead AS orders,
           coalesce(sum(quantity) OVER ahead, 0)::BIGINT AS cups
    FROM served_orders
    WINDOW ahead AS (
        PARTITION BY store_id ORDER BY epoch_us(order_ts) RANGE BETWEEN CURRENT ROW AND 899999999 FOLLOWING))
SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY orders DESC, window_start) = 1"""


def channel_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's weekly order counts by sales channel and the share placed through the apps."""
    return stores.channel_mix_by_store(served_orders(spark, data_dir))


CHANNEL_MIX_BY_STORE_SQL = f"""
WITH mix AS (
    SELECT store_id, {WEEK_START} AS week_start, count(*) AS orders,
           count(*) FILTER (system SIMILAR TO ' *[Pp][Oo][Ss] *') AS pos_orders,
           count(*) FILTER (system SIMILAR TO ' *[Aa][Nn][Dd][Rr][Oo][Ii][Dd] *') AS android_orders,
           count(*) FILTER (system SIMILAR TO ' *[Ii][Oo][Ss] *') AS ios_orders
    FROM served_orders GROUP BY ALL)
SELECT * EXCLUDE (orders), orders - pos_orders - android_orders - ios_orders AS other_orders,
       (android_orders + ios_orders) / orders AS app_share
FROM mix"""


def weekly_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue within each week."""
    return stores.weekly_store_ranking(served_orders(spark, data_dir))


WEEKLY_STORE_RANKING_SQL = f"""
WITH weekly AS (
    SELECT {WEEK_START} AS week_start, store_id, coalesce(sum({DECIMAL_REVENUE}), 0) AS takings FROM served_orders GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY takings DESC)::INT AS place FROM weekly)
SELECT w.week_start, w.store_id, w.takings::DOUBLE AS revenue, w.place, p.place AS previous_place,
       CASE WHEN p.takings > 0 THEN (w.takings - p.takings)::DOUBLE / p.takings END AS growth
FROM ranked w LEFT JOIN ranked p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7"""


def store_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 12 hours between a store's orders, which indicate closures or POS outages."""
    return stores.store_silent_periods(served_orders(spark, data_dir))


STORE_SILENT_PERIODS_SQL = """
WITH gaps AS (
    SELECT store_id, lag(order_ts) OVER (PARTITION BY store_id ORDER BY order_ts) AS silent_from,
           order_ts AS silent_until
    FROM served_orders)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM gaps WHERE silent_until > silent_from + INTERVAL 12 HOUR"""


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a store's order count is a z-score outlier against its previous four weeks."""
    return stores.daily_order_anomalies(served_orders(spark, data_dir))


DAILY_ORDER_ANOMALIES_SQL = f"""
WITH {_STORE_CALENDAR_CTE},
judged AS (
    SELECT store_id, order_date, orders,
           avg(orders) OVER past AS baseline_mean, stddev_samp(orders) OVER past AS baseline_sd
    FROM calendar WINDOW past AS (PARTITION BY store_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 28 AND min(orders) OVER past < max(orders) OVER past)
SELECT *, (orders - baseline_mean) / baseline_sd AS z_score FROM judged WHERE abs(z_score) > 3"""


def store_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into trade areas: connected components of stores linked by shared regular customers."""
    return network.store_trade_areas(served_orders(spark, data_dir))


STORE_TRADE_AREAS_SQL = f"""
WITH RECURSIVE regulars AS (
    SELECT customer_id, store_id FROM served_orders WHERE {HAS_KNOWN_CUSTOMER}
    GROUP BY ALL HAVING count(DISTINCT order_ts::DATE) >= 3),
links AS (
    SELECT a.store_id, b.store_id AS neighbour FROM regulars a JOIN regulars b USING (customer_id)
    WHERE a.store_id <> b.store_id GROUP BY ALL HAVING count(*) >= 2),
reach AS (
    SELECT store_id, store_id AS reached FROM served_orders
    UNION SELECT r.store_id, l.neighbour FROM reach r JOIN links l ON l.store_id = r.reached)
SELECT store_id, min(reached) AS area_id, count(*) AS area_stores,
       (SELECT count(*) FROM links l WHERE l.store_id = r.store_id) AS linked_stores
FROM reach r GROUP BY store_id"""


def store_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by customer inflow from other stores."""
    return network.store_flow_rank(served_orders(spark, data_dir))

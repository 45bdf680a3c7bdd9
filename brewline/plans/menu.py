"""Menu analytics: pricing, refunds and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from brewline.plans.sql_terms import HAS_KNOWN_CUSTOMER
from brewline.reports import baskets, pricing
from brewline.sources.dataset import served_orders

# Distinct (basket, drink) pairs and the total basket count.
_BASKETS_CTE = f"""lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, order_ts::DATE) AS basket, drink
    FROM served_orders WHERE {HAS_KNOWN_CUSTOMER} AND drink IS NOT NULL),
all_baskets AS (SELECT count(DISTINCT basket) FROM lines)"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped prices that pass the quality filter but are far from the median for their store and drink."""
    return pricing.price_outliers(served_orders(spark, data_dir))


PRICE_OUTLIERS_SQL = """
SELECT order_id, store_id, drink, order_ts, price, median(price) OVER (PARTITION BY store_id, drink) AS median_price
FROM served_orders WHERE drink IS NOT NULL AND price > 0
QUALIFY price > 4 * median_price OR price < median_price / 4"""


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each store's menu price history from its orders."""
    return pricing.menu_price_history(served_orders(spark, data_dir))


MENU_PRICE_HISTORY_SQL = """
WITH daily AS (
    SELECT store_id, drink, order_ts::DATE AS sold_on, price FROM served_orders WHERE drink IS NOT NULL AND price > 0
    GROUP BY store_id, drink, sold_on, price
    QUALIFY row_number() OVER (PARTITION BY store_id, drink, sold_on ORDER BY count(*) DESC, price) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, drink ORDER BY sold_on)
              - row_number() OVER (PARTITION BY store_id, drink, price ORDER BY sold_on) AS island
    FROM daily)
SELECT store_id, drink, min(sold_on) AS valid_from,
       lead(min(sold_on)) OVER (PARTITION BY store_id, drink ORDER BY min(sold_on)) AS valid_until,
       price, count(*) AS days_seen
FROM islands GROUP BY store_id, drink, price, island"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each drink."""
    return pricing.price_elasticity(served_orders(spark, data_dir))


PRICE_ELASTICITY_SQL = """
SELECT drink, count(*) AS orders, regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept, corr(ln(quantity), ln(price)) ** 2 AS r_squared
FROM served_orders WHERE drink IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY drink HAVING count(*) >= 30 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the latest eligible sale, keeping unmatched refunds so they can be identified."""
    return pricing.refund_matching(served_orders(spark, data_dir))


REFUND_MATCHING_SQL = """
SELECT r.order_id, r.store_id, r.order_ts, r.revenue, sale_order_id, sale_ts
FROM (SELECT * FROM served_orders WHERE quantity < 0) r
LEFT JOIN LATERAL (
    SELECT s.order_id AS sale_order_id, s.order_ts AS sale_ts FROM served_orders s
    WHERE s.quantity > 0 AND s.store_id = r.store_id AND s.drink = r.drink AND s.customer_id = r.customer_id
      AND s.order_ts BETWEEN r.order_ts - INTERVAL 7 DAY AND r.order_ts
    ORDER BY s.order_ts DESC, s.order_id DESC LIMIT 1) ON true"""


def drink_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of drinks bought together."""
    return baskets.drink_pair_affinity(served_orders(spark, data_dir))


DRINK_PAIR_AFFINITY_SQL = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY drink) AS holding FROM lines)
SELECT a.drink, b.drink AS other_drink, count(*) AS baskets, count(*) / a.holding AS confidence,
       count(*) / a.holding / (b.holding / (FROM all_baskets)) AS lift
FROM counted a JOIN counted b USING (basket) WHERE a.drink <> b.drink
GROUP BY a.drink, b.drink, a.holding, b.holding HAVING count(*) >= 2"""


def frequent_drink_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of drinks with enough support to be sold as a bundle."""
    return baskets.frequent_drink_sets(served_orders(spark, data_dir))


FREQUENT_DRINK_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
subsets AS (
    SELECT basket, [drink] AS items FROM lines
    UNION ALL SELECT basket, list_append(items, drink) FROM subsets JOIN lines USING (basket) WHERE drink > items[-1])
SELECT list_aggregate(items, 'string_agg', '|') AS drinks, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / (FROM all_baskets) AS support
FROM subsets WHERE len(items) > 1 GROUP BY items HAVING count(*) >= 2 AND count(*) * 2000 >= (FROM all_baskets)"""

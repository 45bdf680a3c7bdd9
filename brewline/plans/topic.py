"""Query plans for validating and publishing submissions and for auditing topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from brewline.jobs import audits, publishing
from brewline.operators import contract
from brewline.plans.sql_terms import (
    MESSAGES_CTE,
    SUBSCRIPTIONS_CTE,
    parse_timestamp_sql,
)
from brewline.reports import health
from brewline.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA
from brewline.sources.dataset import read_table
from brewline.sources.workspace import work_folder

# One row per submission and order field, with the field's JSON type and text value.
_SUBMITTED_FIELDS_CTE = rf"""objects AS (
    SELECT submission_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{') THEN payload END AS object
    FROM order_submissions),
fields AS (
    SELECT *, replace(json_type(object, '$.' || field), 'UBIGINT', 'BIGINT') AS kind, object ->> field AS text
    FROM (SELECT *, unnest({ORDER_SCHEMA.names}) AS field, unnest(range({len(ORDER_SCHEMA)})) AS position FROM objects))"""


def publish_orders(
    spark: SparkSession, data_dir: str, key: str = "order_id"
) -> DataFrame:
    """Publish valid submissions as keyed Avro messages, save the rejects, and return the published messages."""
    work_dir = work_folder(spark, "publish")
    publishing.publish_orders(
        read_table(spark, data_dir, "order_submissions"),
        f"{work_dir}/topic",
        f"{work_dir}/rejects",
        key,
    )
    published = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work_dir}/topic")
    return published.select(
        col("key").cast("string").alias("message_key"),
        F.hex("value").alias("value_hex"),
    )


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split submissions into valid orders and rejects, and return each one's validity and rejection reasons."""
    work_dir = work_folder(spark, "validation")
    valid_dir = f"{work_dir}/valid"
    rejects_dir = f"{work_dir}/rejects"
    publishing.validate_submissions(
        read_table(spark, data_dir, "order_submissions"), valid_dir, rejects_dir
    )
    results = spark.read.schema("submission_id BIGINT, reasons STRING").parquet(
        valid_dir, rejects_dir
    )
    return results.select(
        "submission_id", isnull("reasons").alias("is_valid"), "reasons"
    ).fillna({"reasons": ""})


ENFORCE_CONTRACT_SQL = f"""
WITH {_SUBMITTED_FIELDS_CTE},
faults AS (
    SELECT *, CASE WHEN text IS NULL THEN ':missing'
        WHEN NOT CASE field WHEN 'quantity' THEN kind = 'BIGINT' AND TRY_CAST(text AS INT) IS NOT NULL
                            WHEN 'price' THEN kind IN ('BIGINT', 'DOUBLE') ELSE kind = 'VARCHAR' END
        THEN ':mistyped' END AS fault
    FROM fields),
verdicts AS (
    SELECT submission_id, CASE WHEN object IS NULL THEN 'malformed'
        ELSE coalesce(string_agg(field || fault, ',' ORDER BY position), '') END AS reasons
    FROM faults GROUP BY submission_id, object)
SELECT submission_id, reasons = '' AS is_valid, reasons FROM verdicts"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract submission fields by name, without a schema, and cast them to their serving types."""
    return contract.extract_fields(
        read_table(spark, data_dir, "order_submissions").drop("received_at")
    )


EXTRACT_FIELDS_SQL = f"""
WITH {_SUBMITTED_FIELDS_CTE},
typed AS (
    SELECT *, CASE WHEN kind IN ('VARCHAR', 'BIGINT') THEN text END AS as_text,
           CASE WHEN as_text SIMILAR TO '-?[0-9]+' THEN TRY_CAST(text AS INT) END AS as_int,
           CASE WHEN kind = 'DOUBLE' OR as_text SIMILAR TO '-?[0-9]+([.][0-9]+)?' THEN text::DOUBLE END AS as_double,
           {parse_timestamp_sql("as_text")} AS as_time
    FROM fields)
SELECT submission_id, max(as_text) FILTER (field = 'order_id') AS order_id,
       max(as_text) FILTER (field = 'store_id') AS store_id, max(as_text) FILTER (field = 'system') AS system,
       max(as_text) FILTER (field = 'drink') AS drink, max(as_int) FILTER (field = 'quantity') AS quantity,
       max(as_double) FILTER (field = 'price') AS price, max(as_text) FILTER (field = 'customer_id') AS customer_id,
       max(as_time) FILTER (field = 'timestamp') AS order_ts
FROM typed GROUP BY submission_id"""


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be decoded and return them with their failure reasons."""
    messages = read_table(spark, data_dir, "order_messages")
    dead_letters = audits.quarantine_dead_letters(
        messages, work_folder(spark, "dead-letters")
    )
    return dead_letters.select(
        "topic_partition", "message_offset", "reason", "schema_id", "size_bytes"
    )


MESSAGE_DEAD_LETTERS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic_partition, message_offset, reason, schema_id, octet_length(value)::INT AS size_bytes
FROM inspected WHERE reason IS NOT NULL"""


def reconcile_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the raw zone to count orders that the sink lost or duplicated."""
    messages = read_table(spark, data_dir, "order_messages")
    raw_orders = read_table(spark, data_dir, "raw_orders")
    return audits.reconcile_topic_to_raw(
        messages, raw_orders, work_folder(spark, "delivery-faults")
    )


RECONCILE_TOPIC_TO_RAW_SQL = f"""
WITH {MESSAGES_CTE},
sent AS (SELECT order_id, count(*) AS sent, min(arrived_at) AS sent_at FROM decoded GROUP BY ALL),
landed AS (
    SELECT order_id, count(*) AS landed, min(arrived_at) AS landed_at FROM raw_orders WHERE order_id IS NOT NULL
    GROUP BY ALL)
SELECT least(sent_at, landed_at)::DATE AS first_date,
       CASE WHEN sent IS NULL THEN 'raw_only' WHEN landed IS NULL THEN 'not_landed' WHEN landed = sent THEN 'matched'
            WHEN landed < sent THEN 'too_few' ELSE 'too_many' END AS status,
       count(*) AS order_ids, coalesce(sum(sent), 0)::BIGINT AS messages, coalesce(sum(landed), 0)::BIGINT AS raw_rows
FROM sent FULL JOIN landed USING (order_id) GROUP BY ALL"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag for each consumer group and topic partition."""
    messages = read_table(spark, data_dir, "order_messages")
    commits = read_table(spark, data_dir, "consumer_commits")
    return health.consumer_lag(messages, commits)


CONSUMER_LAG_SQL = f"""
WITH {SUBSCRIPTIONS_CTE}
SELECT group_id, topic_partition, next_offset, max(message_offset) AS last_offset,
       count(*) FILTER (coalesce(message_offset >= next_offset, true)) AS pending,
       min(arrived_at) FILTER (coalesce(message_offset >= next_offset, true)) AS oldest_pending_at
FROM subscriptions JOIN order_messages USING (topic_partition) GROUP BY group_id, topic_partition, next_offset"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offset rewinds, which cause duplicate deliveries, per consumer group and partition."""
    return health.commit_rewinds(read_table(spark, data_dir, "consumer_commits"))


COMMIT_REWINDS_SQL = """
WITH steps AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic_partition ORDER BY committed_at, next_offset)
              - next_offset AS distance
    FROM consumer_commits)
SELECT group_id, topic_partition, count(*) AS rewinds, sum(distance)::BIGINT AS offsets_rewound,
       max(distance) AS longest_rewind
FROM steps WHERE distance > 0 GROUP BY ALL"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across the topic's partitions and the most frequent key in each."""
    return health.topic_partition_load(read_table(spark, data_dir, "order_messages"))


TOPIC_PARTITION_LOAD_SQL = """
WITH top_keys AS (
    SELECT topic_partition, nullif(try(decode(key)), '') AS top_key, count(*) AS hits
    FROM order_messages WHERE top_key IS NOT NULL GROUP BY topic_partition, top_key
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY hits DESC, top_key) = 1)
SELECT topic_partition, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       top_key, hits / count(*) AS top_key_share, count(*) / avg(count(*)) OVER () AS load
FROM order_messages LEFT JOIN top_keys USING (topic_partition) GROUP BY topic_partition, top_key, hits"""


def wire_size_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily size in bytes of the Avro messages with their JSON equivalents."""
    return health.wire_size_savings(read_table(spark, data_dir, "order_messages"))

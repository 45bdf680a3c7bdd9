"""DuckDB SQL expressions and CTEs shared by the query definitions."""

from brewline.schemas import DOUBLE, INT, ORDER_SCHEMA, SERVED_ORDER_SCHEMA

ORDER_FIELDS = ", ".join(ORDER_SCHEMA.names)
SERVED_COLUMNS = ", ".join(SERVED_ORDER_SCHEMA.names)
CURATED_COLUMNS = f"{SERVED_COLUMNS} AS timestamp, order_date, order_hour"

DECIMAL_REVENUE = "revenue::DECIMAL(18, 2)"
TOTAL_REVENUE = f"sum({DECIMAL_REVENUE})::DOUBLE AS total_revenue"
WEEK_START = "date_trunc('week', order_ts)::DATE"
HAS_CUSTOMER = "customer_id <> ''"
HAS_KNOWN_CUSTOMER = "customer_id NOT IN ('', 'customer_0')"
ARRIVAL_PARTITION_COLUMNS = """strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month,
       strftime(arrived_at, '%d') AS day, strftime(arrived_at, '%H') AS hour"""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO timestamp string, ignoring any UTC offset. Invalid input yields null."""
    time_regex = r"[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d({time_regex})? *') AND trim({expr}) >= '0001'
        THEN TRY_CAST(left(regexp_replace(trim({expr}), '(Z|[+-]\d\d:\d\d)$', ''), 26) AS TIMESTAMP) END"""


REVENUE = "round((quantity * price)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def build_curated_cte(source_table: str) -> str:
    """Build the ``curated`` CTE: orders that pass the quality filter, with all derived columns."""
    return f"""curated AS (
    SELECT *, {REVENUE} AS revenue, strftime(order_ts, '%Y-%m-%d') AS order_date, strftime(order_ts, '%H') AS order_hour
    FROM (SELECT *, {parse_timestamp_sql("timestamp")} AS order_ts FROM {source_table})
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND price >= 0 AND order_ts IS NOT NULL)"""


CURATED_CTE = build_curated_cte("raw_orders")

# Deduplicate by order ID, keeping the latest version.
CURRENT_ORDERS_CTE = f"""{CURATED_CTE}, current_orders AS (
    SELECT {SERVED_COLUMNS}, count(*) OVER (PARTITION BY order_id) AS copies FROM curated
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY arrived_at DESC, order_ts DESC, quantity DESC NULLS LAST, price DESC, store_id DESC,
                 system DESC NULLS LAST, drink DESC NULLS LAST, customer_id DESC NULLS LAST) = 1)"""

# Split raw files into records, expose valid JSON objects as ``object``, and parse those that match the order schema.
RECORDS_CTE = rf"""texts AS (
    SELECT path, modified_at, unnest(CASE
        WHEN NOT regexp_matches(content, '^\s*\[')
            THEN list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '\S'))
        WHEN json_valid(content) THEN json_extract_string(content, '$[*]')
        ELSE [content] END) AS record
    FROM raw_files WHERE ends_with(path, '.json')),
objects AS (
    SELECT *, CASE WHEN json_valid(record) AND regexp_matches(record, '^\s*\{{') THEN record END AS object FROM texts),
judged AS (
    SELECT path, CASE WHEN coalesce(json_type(object, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND (coalesce(json_type(object, '$.quantity'), 'NULL') = 'NULL'
             OR json_type(object, '$.quantity') LIKE '%BIGINT' AND TRY_CAST(object ->> 'quantity' AS INT) IS NOT NULL)
        THEN object END AS sound
    FROM objects),
records AS (
    SELECT path, {", ".join(f"(sound ->> '{f.name}')::{f.dataType.simpleString()} AS {f.name}" for f in ORDER_SCHEMA)},
           sound IS NULL AS is_corrupt
    FROM judged)"""

CURATED_FILES_CTE = f"{RECORDS_CTE}, {build_curated_cte('records')}"


def _decode_avro_sql() -> str:
    """Build nested SELECTs that each decode the next Avro field from ``rest``, the remaining hex-encoded bytes."""
    query = "SELECT *, hex(value)[11:] AS rest FROM order_messages"
    for field in ORDER_SCHEMA:
        is_double = field.dataType == DOUBLE
        pattern, base = (
            ("^.{16}", 256) if is_double else ("^([89A-F].){0,9}[0-7].", 128)
        )
        query = f"""SELECT *, nullif(regexp_extract(rest, '{pattern}'), '') AS head,
            list_sum(list_transform(regexp_extract_all(head, '..'),
                lambda byte, i: ('0x' || byte)::INT % {base} * ({base} ** (i - 1))::HUGEINT)) AS bits FROM ({query})"""
        length_expr = "length(head)"
        if is_double:
            value_expr = """(1 - 2 * (bits >> 63)) * (bits % (1::HUGEINT << 52) + (sign((bits >> 52) % 2048)::HUGEINT << 52))
                * 2 ** (greatest((bits >> 52) % 2048, 1) - 1075)"""
        elif field.dataType == INT:
            value_expr = "TRY_CAST(CASE WHEN bits % 2 = 0 THEN bits // 2 ELSE -(bits + 1) // 2 END AS INT)"
        else:
            length_expr = "CASE WHEN bits % 2 = 0 AND length(head) + bits <= length(rest) THEN (length(head) + bits)::INT END"
            value_expr = f"try(decode(unhex(rest[length(head) + 1:{length_expr}])))"
        query = f"""SELECT * EXCLUDE (head, bits) REPLACE (rest[{length_expr} + 1:] AS rest), {value_expr} AS {field.name}
            FROM ({query})"""
    return query


# Tag each invalid message with a rejection reason and decode the valid messages into orders.
MESSAGES_CTE = f"""inspected AS (
    SELECT *, nullif(try(decode(key)), '') AS message_key,
        CASE WHEN octet_length(value) >= 5 AND starts_with(hex(value), '00')
            THEN ((('0x' || hex(value)[3:10])::BIGINT + 2147483648) % 4294967296 - 2147483648)::INT END AS schema_id,
        CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
             WHEN schema_id IS NULL THEN 'bad_header'
             WHEN schema_id <> 1 THEN 'unknown_schema'
             WHEN {" OR ".join(f"{name} IS NULL" for name in ORDER_SCHEMA.names)} THEN 'bad_body' END AS reason
    FROM ({_decode_avro_sql()})),
decoded AS (SELECT * FROM inspected WHERE reason IS NULL)"""

CURATED_MESSAGES_CTE = f"{MESSAGES_CTE}, {build_curated_cte('decoded')}"

# One row per consumer group and topic partition, with the latest committed offset, if any.
SUBSCRIPTIONS_CTE = """subscriptions AS (
    SELECT group_id, topic_partition, (
        SELECT next_offset FROM consumer_commits c
        WHERE c.group_id = s.group_id AND c.topic_partition = s.topic_partition
        ORDER BY committed_at DESC, next_offset DESC LIMIT 1) AS next_offset
    FROM (SELECT topic_partition, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id
          FROM (SELECT DISTINCT topic_partition FROM order_messages)) s)"""

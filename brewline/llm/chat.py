"""Format conversations as training text with a loss mask, using only native Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into one message,
separated by ``<|im_sep|>`` so that each can be parsed back. Text is escaped to prevent marker injection: an extra
backslash is inserted wherever ``<`` and ``|`` are separated by zero or more backslashes. Roles are percent-encoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from brewline.operators.joins import prepare_lookup_table
from brewline.operators.ranking import running_total
from brewline.sources.workspace import materialize, release_materialized

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 128
) -> DataFrame:
    """Build the ``text`` and ``loss_spans`` for each ``part`` of each conversation from its (turn, role, text) rows.

    A part holds at most ``turns_per_part`` turns, regardless of their numbering, so no task collects an unbounded
    conversation. Concatenating the texts in ``part`` order gives the same result for any part size. ``is_whole``
    marks single-part conversations. A span gives the zero-based ``start`` and the ``length``, in code points, of the
    text of a ``trained_role`` turn.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are preserved. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    Other columns are ignored.
    """
    position = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized_turns = turns.select(
        struct(
            "conv_id", _integer_divide(position, turns_per_part).alias("range")
        ).alias("key"),
        position.alias("place"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    keyed_turns = _assign_parts(normalized_turns, turns_per_part)
    grouped_turns = keyed_turns.groupBy("key").agg(
        sort_array(collect_list(struct("place", "role", "text"))).alias("turns")
    )
    parts = grouped_turns.join(_part_boundaries(keyed_turns), "key").withColumn(
        "messages", _merge_turns(col("turns"))
    )
    segments = col("segments")
    return parts.withColumn(
        "segments", _build_segments(col("messages"), trained_role)
    ).select(
        "key.*",
        "is_whole",
        array_join(segments["text"], "").alias("text"),
        _loss_spans(segments).alias("loss_spans"),
    )


def join_parts(parts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per conversation, concatenating the given text columns in part order.

    Use this when a consumer needs each conversation as a single value. Only multipart conversations are shuffled.
    """
    sorted_parts = sort_array(collect_list(struct("part", *columns)))
    concat_aggs = (array_join(sorted_parts[name], "").alias(name) for name in columns)
    multipart_df = parts.filter("NOT is_whole").groupBy("conv_id").agg(*concat_aggs)
    return (
        parts.filter("is_whole").select("conv_id", *columns).unionByName(multipart_df)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_message(header_and_body: Column) -> Column:
        role = url_decode(header_and_body[0]).alias("role")
        texts = _split_on_marker(header_and_body[1], SEPARATOR)
        return transform(
            texts, lambda escaped: struct(role, unescape(escaped).alias("text"))
        )

    messages = F.filter(
        _split_on_marker(replace(text, lit(END)), START), lambda _, index: index > 0
    )
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    turns = transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(turns, "")


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain the start of a marker."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Key turns by ``conv_id`` and ``part``, where a part is a ``range`` of turn numbers and a ``piece`` of it.

    A range can only exceed ``part_size`` through duplicate or null turn numbers. Its turns are then split using a
    distributed running count.
    """

    def with_part_key(df: DataFrame, piece: Column) -> DataFrame:
        part = struct("key.range", piece.cast("long").alias("piece"))
        return df.select(
            struct("key.conv_id", part.alias("part")).alias("key"),
            "place",
            "role",
            "text",
        )

    oversized_keys = (
        turns.groupBy("key").count().filter(col("count") > part_size).select("key")
    )
    if oversized_keys.isEmpty():
        return with_part_key(turns, lit(0))
    oversized_keys = prepare_lookup_table(oversized_keys)
    # Materialize the tie-breaker IDs for duplicate rows so they stay stable across task retries.
    helper_columns = {"tie": monotonically_increasing_id(), "one": lit(1)}
    oversized_df = materialize(
        turns.join(oversized_keys, "key", "left_semi").withColumns(helper_columns)
    )
    numbered_df = running_total(oversized_df, [*turns.columns, "tie"], "one", "number")
    release_materialized(oversized_df)
    remaining_df = with_part_key(turns.join(oversized_keys, "key", "left_anti"), lit(0))
    return remaining_df.unionByName(
        with_part_key(numbered_df, _integer_divide(col("number"), part_size))
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _part_boundaries(turns: DataFrame) -> DataFrame:
    """Flag, for each part, whether a message continues from the previous part or into the next."""
    turn = struct("place", "role")
    boundary_roles = turns.groupBy("key").agg(
        F.min(turn)["role"].alias("first"), F.max(turn)["role"].alias("last")
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    previous_role = lag("last").over(window)
    next_role = lead("first").over(window)
    return boundary_roles.select(
        "key",
        previous_role.eqNullSafe(col("first")).alias("runs_in"),
        next_role.eqNullSafe(col("last")).alias("runs_on"),
        (previous_role.isNull() & next_role.isNull()).alias("is_whole"),
    )


def _merge_turns(turns: Column) -> Column:
    """Merge sorted turns into messages, each with a role and the escaped texts of its consecutive turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        is_same_role = last_message["role"].eqNullSafe(turn["role"])
        text = array(escape(turn["text"]))
        texts = when(is_same_role, concat(last_message["texts"], text)).otherwise(text)
        completed_messages = F.slice(
            messages, 1, size(messages) - is_same_role.cast("int")
        )
        return concat(
            completed_messages,
            array(struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _build_segments(messages: Column, trained_role: str) -> Column:
    """Build a part's text segments in order, flagging those the model is trained on."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("is_trained"))

    def format_message(message: Column, message_index: Column) -> Column:
        header = concat(lit(START), url_encode(message["role"]), lit("\n"))
        is_continuation = (message_index == 0) & col("runs_in")
        is_unfinished = (message_index == size(messages) - 1) & col("runs_on")

        def format_turn(text: Column, turn_index: Column) -> Column:
            prefix = when(is_continuation | (turn_index > 0), SEPARATOR).otherwise(
                header
            )
            return array(
                make_segment(prefix),
                make_segment(text, message["role"] == trained_role),
            )

        suffix = make_segment(when(is_unfinished, "").otherwise(END))
        return concat(flatten(transform(message["texts"], format_turn)), array(suffix))

    return flatten(transform(messages, format_message))


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(state: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = array(struct(state["at"].alias("start"), length.alias("length")))
        spans = when(segment["is_trained"], concat(state["spans"], span)).otherwise(
            state["spans"]
        )
        return struct((state["at"] + length).alias("at"), spans.alias("spans"))

    initial_state = struct(lit(0).alias("at"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(
        segments, initial_state, accumulate_spans, lambda state: state["spans"]
    )


def _split_on_marker(text: Column, marker: str) -> Column:
    return split(text, rf"\Q{marker}\E")

"""Expressions for message keys, directory names and customer IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    try_validate_utf8,
    xxhash64,
)

# Placeholder customer ID that point-of-sale terminals use for guests without an account.
WALK_IN_ACCOUNT = "customer_0"

_FOLDER_LABEL_LENGTH = 48


def message_key(text: Column) -> Column:
    """Encode a string as a UTF-8 message key."""
    return text.cast("binary")


def key_text(key: Column) -> Column:
    """Decode a message key to a string. Return null if it is null, empty or invalid UTF-8."""
    return nullif(try_validate_utf8(key.cast("string")), lit(""))


def folder_key(value: Column) -> Column:
    """Build a filesystem-safe directory name from a readable label and a hash of the full value.

    Raw values are not always safe directory names: empty strings are read back as null, long values exceed
    the filename length limit, and some filesystems ignore case or leading and trailing spaces.
    """
    text = value.cast("string")
    # Java matches \W with one table lookup, while the equivalent [^A-Za-z0-9_] takes a chain of calls per character.
    label = substring(regexp_replace(text, r"\W", "_"), 1, _FOLDER_LABEL_LENGTH)
    return concat_ws("-", label, lower(F.hex(xxhash64(text))))


def has_customer() -> Column:
    """Return whether an order has a non-empty customer ID, including the walk-in account."""
    return col("customer_id") != ""


def has_known_customer() -> Column:
    """Return whether an order has a non-empty customer ID other than the walk-in account."""
    return has_customer() & (col("customer_id") != WALK_IN_ACCOUNT)

"""Item co-occurrence, such as drinks in the same basket or stores that share regular customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from brewline.sources.workspace import materialize

_ITEMS_PER_TILE = 256


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``item < other`` that co-occur in at least two groups, with the ``shared`` group count.

    ``memberships`` has one row per ``group`` and ``item``. Its ``copies`` column is the number of identical
    groups that the group represents, so duplicates are processed only once.

    A naive self-join is quadratic in group size, even for a huge group that yields no result. Prefix filtering
    (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this without losing pairs: each item is excluded from its
    largest single-copy group, since a pair that co-occurs twice also does so in a smaller group. A lookup then
    adds back the excluded co-occurrence. Remaining large groups are salted to spread them across tasks.
    """
    memberships = materialize(memberships.select("group", "item", "copies"))
    group_sizes = (
        memberships.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    with_sizes = materialize(memberships.join(materialize(group_sizes), "group"))
    largest_groups = materialize(
        with_sizes.groupBy("item").agg(
            F.max(when(col("copies") == 1, struct("size", "group"))).alias("largest")
        )
    )

    prefixes = with_sizes.join(largest_groups, "item").filter(
        ~col("largest.group").eqNullSafe(col("group"))
    )
    num_salts = ceil(col("size") / _ITEMS_PER_TILE)
    left = prefixes.select(
        "group",
        "copies",
        "item",
        "largest",
        pmod(xxhash64("item"), num_salts).alias("tile"),
    )
    right = prefixes.select(
        "group",
        col("item").alias("other"),
        col("largest").alias("other_largest"),
        explode(sequence(lit(0), num_salts - 1)).alias("tile"),
    )
    candidate_pairs = (
        left.join(right, ["group", "tile"])
        .filter(col("item") < col("other"))
        .groupBy("item", "other", "largest", "other_largest")
        .agg(F.sum("copies").alias("shared"))
    )

    # Only the smaller of the two excluded groups can contain both items.
    excluded_group = least("largest", "other_largest")
    lookup_item = when(
        excluded_group.eqNullSafe(col("largest")), col("other")
    ).otherwise(col("item"))
    membership_lookup = with_sizes.select(
        "group", col("item").alias("guest"), lit(1).alias("missed")
    )
    return (
        candidate_pairs.withColumns(
            {"group": excluded_group["group"], "guest": lookup_item}
        )
        .join(membership_lookup, ["group", "guest"], "left")
        .select(
            "item", "other", (col("shared") + nvl("missed", lit(0))).alias("shared")
        )
        .filter("shared >= 2")
    )

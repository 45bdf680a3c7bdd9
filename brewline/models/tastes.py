"""Taste segmentation and drink recommendations for known customers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from brewline.functions.keys import has_known_customer
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.ranking import running_total
from brewline.schemas import build_schema
from brewline.sources.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Initial clustering gives the most common drinks a dimension each and hashes the rest into as many extra buckets,
# because MLlib holds dense centroids in every task. The segments are then refined over all drinks using joins.
_OWN_AXES = 512

# Refinement stops when at most this fraction of customers is reassigned, or after this many iterations.
_SETTLED_SHARE = 0.002
_MAX_STEPS = 30

_LEAST_TASKS = 8
_CUSTOMERS_PER_TASK = 250_000


def customer_taste_segments(orders: DataFrame, segments: int = 6) -> DataFrame:
    """Return each customer's segment and the Euclidean distance from their drink shares to its centroid.

    Centroids and distances are exact over all drinks. Drinks a customer never ordered contribute the remainder
    of the centroid's squared norm, so only the drinks they did order are joined.
    """
    counts = materialize(
        _filter_known_customer_and_drink(orders).groupBy("customer_id", "drink").count()
    )
    assignments = _cluster_customers(counts, segments, starts=3)
    shares = _join_customer_segments(counts, assignments).withColumn(
        "share", col("count") / col("orders")
    )

    # Sizes and squared norms have one row per segment, so they are safe to broadcast.
    sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    totals = shares.groupBy("segment", "drink").agg(F.sum("share").alias("share"))
    mean = (col("share") / col("size")).alias("mean")
    centroids = prepare_lookup_table(
        totals.join(broadcast(sizes), "segment").select("segment", "drink", mean)
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("all_squares")
    )

    squared_distance = col("own_errors") + greatest(
        col("all_squares") - col("own_squares"), lit(0.0)
    )
    return (
        shares.join(centroids, ["segment", "drink"])
        .groupBy("customer_id", "orders", "segment")
        .agg(
            F.sum((col("share") - col("mean")) ** 2).alias("own_errors"),
            F.sum(col("mean") ** 2).alias("own_squares"),
        )
        .join(broadcast(squared_norms), "segment")
        .select(
            "customer_id", "orders", "segment", sqrt(squared_distance).alias("distance")
        )
    )


def drink_recommendations(
    orders: DataFrame, as_of: str, places: int = 3, circles: int = 12
) -> DataFrame:
    """Recommend the most popular untried drinks in each customer's segment, flagging those they later ordered.

    Training uses only rows before ``as_of``. All drinks are ranked once in each of the ``circles`` segments. For
    a customer who has tried n drinks, the best untried ones are within the top n + ``places``, so the candidate
    set is complete and grows only linearly with the input.
    """
    is_past = col("order_ts") < lit(as_of).cast("timestamp_ntz")
    history = materialize(
        _filter_known_customer_and_drink(orders)
        .groupBy("customer_id", "drink")
        .agg(count_if(is_past).alias("count"), bool_or(~is_past).alias("is_hit"))
    )
    past_counts = history.filter(col("count") > 0)
    assignments = _cluster_customers(past_counts, circles, starts=1)

    rank_window = Window.partitionBy("customer_id").orderBy("rank")
    return (
        assignments.withColumn(
            "rank", explode(sequence(lit(1), (col("drinks") + places).cast("int")))
        )
        .join(
            prepare_lookup_table(
                _rank_drinks_by_segment(past_counts, assignments, circles)
            ),
            ["segment", "rank"],
        )
        .join(history.hint("merge"), ["customer_id", "drink"], "left")
        .filter(nvl("count", lit(0)) == 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "customer_id", "place", "drink", nvl("is_hit", lit(False)).alias("is_hit")
        )
    )


def _filter_known_customer_and_drink(orders: DataFrame) -> DataFrame:
    return orders.filter(has_known_customer() & col("drink").isNotNull())


def _join_customer_segments(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join each customer's segment and totals onto the customer-drink counts.

    Both sides grow with the number of customers, and their files compress so well that Spark would underestimate
    their size and broadcast them. The hint forces a sort-merge join instead.
    """
    return counts.join(assignments.hint("merge"), "customer_id")


def _rank_drinks_by_segment(
    counts: DataFrame, assignments: DataFrame, segments: int
) -> DataFrame:
    """Rank all drinks within each segment by customer count, breaking ties by chain-wide customer count.

    Every segment lists every drink, so the ranks can be derived from a single distributed running count.
    """
    negated_count = -count("*")
    by_segment = (
        _join_customer_segments(counts, assignments)
        .groupBy("segment", "drink")
        .agg(negated_count.alias("own"))
    )
    overall, metrics = materialize_with_metrics(
        counts.groupBy("drink").agg(negated_count.alias("all")), drinks=count("*")
    )
    popularity = overall.withColumn(
        "segment", explode(lit(list(range(segments))))
    ).withColumn("one", lit(1))
    popularity = materialize(
        popularity.join(by_segment, ["segment", "drink"], "left").fillna({"own": 0})
    )
    ranked = running_total(
        popularity, ["segment", "own", "all", "drink"], "one", "before"
    )
    return ranked.select(
        "segment",
        "drink",
        (col("before") % lit(max(metrics["drinks"], 1)) + 1).alias("rank"),
    )


def _cluster_customers(counts: DataFrame, segments: int, starts: int) -> DataFrame:
    """Run k-means over all drinks and return each customer's ``segment`` with their ``orders`` and ``drinks`` counts."""
    assignments = _initialize_segments(counts, segments, starts)
    for _ in range(_MAX_STEPS):
        previous = assignments
        moved_share = avg(col("has_moved").cast("int"))
        assignments, metrics = materialize_with_metrics(
            _assign_to_nearest_centroid(counts, assignments), moved=moved_share
        )
        release_materialized(previous)
        if (metrics["moved"] or 0) <= _SETTLED_SHARE:
            break
    return assignments.drop("has_moved")


def _assign_to_nearest_centroid(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Run one iteration of Lloyd's algorithm on customer-drink rows, without building dense vectors."""
    sizes = dict(assignments.groupBy("segment").count().collect())
    if len(sizes) < 2:
        return assignments.withColumn("has_moved", lit(False))
    segment = col("segment")
    share = col("count") / col("orders")
    shares = _join_customer_segments(counts, assignments)
    mean_exprs = (
        F.sum(when(segment == s, share).otherwise(0) / size).alias(f"mean{s}")
        for s, size in sizes.items()
    )
    centroids = prepare_lookup_table(shares.groupBy("drink").agg(*mean_exprs))
    squared_norms = centroids.agg(*(F.sum(col(f"mean{s}") ** 2) for s in sizes)).first()

    # The customer's squared norm is constant across centroids, so it is omitted. Ties keep the current segment.
    candidates = [
        struct(
            (squared_norm - 2 * F.sum(share * col(f"mean{s}"))).alias("far"),
            segment != s,
            lit(s).alias("to"),
        )
        for s, squared_norm in zip(sizes, squared_norms, strict=True)
    ]
    customer_cols = ["customer_id", "orders", "drinks"]
    nearest = col("nearest")
    updated = (
        shares.join(centroids, "drink")
        .groupBy(*customer_cols, "segment")
        .agg(least(*candidates)["to"].alias("nearest"))
    )
    return updated.select(
        *customer_cols,
        nearest.alias("segment"),
        (nearest != segment).alias("has_moved"),
    )


def _initialize_segments(counts: DataFrame, segments: int, starts: int) -> DataFrame:
    """Assign initial segments from the best of ``starts`` runs, as k-means can converge to a poor local optimum."""
    features_differ = F.min(xxhash64("features")) < F.max(xxhash64("features"))
    profiles, metrics = materialize_with_metrics(
        _build_feature_vectors(counts), customers=count("*"), differ=features_differ
    )
    if not metrics["differ"]:
        return profiles.select(
            "customer_id", "orders", "drinks", lit(0).alias("segment")
        )
    # K-means samples initial centroids by row position, so fix the partitioning and sort order for reproducibility.
    num_partitions = max(_LEAST_TASKS, metrics["customers"] // _CUSTOMERS_PER_TASK)
    training = (
        profiles.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .select("features")
    )
    with cached(training):
        kmeans = KMeans(k=segments, tol=1e-3, predictionCol="segment")
        models = [kmeans.setSeed(seed).fit(training) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(
        best_model.transform(profiles).select(
            "customer_id", "orders", "drinks", "segment"
        )
    )


def _build_feature_vectors(counts: DataFrame) -> DataFrame:
    """Encode each customer's share of orders per drink dimension as the sparse vector ``features``."""
    top_drinks = (
        counts.groupBy("drink").count().orderBy(desc("count"), "drink").limit(_OWN_AXES)
    )
    vocabulary = top_drinks.agg(
        sort_array(collect_list("drink")).alias("drinks")
    ).select(posexplode("drinks").alias("axis", "drink"))
    feature_index = coalesce("axis", _OWN_AXES + pmod(F.hash("drink"), lit(_OWN_AXES)))
    shares = transform("cells.orders", lambda orders: orders / col("orders"))
    return (
        counts.join(prepare_lookup_table(vocabulary), "drink", "left")
        .groupBy("customer_id", feature_index.alias("axis"))
        .agg(F.sum("count").alias("orders"), count("*").alias("drinks"))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("drinks").alias("drinks"),
            sort_array(collect_list(struct("axis", "orders"))).alias("cells"),
        )
        .select(
            "customer_id",
            "orders",
            "drinks",
            _sparse_vector(col("cells.axis"), shares).alias("features"),
        )
    )


def _sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in function for it, and this avoids a Python UDF."""
    udt_struct = struct(
        lit(0).alias("type"),
        lit(2 * _OWN_AXES).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(udt_struct.alias("vector"))), build_schema(vector=VectorUDT())
    )["vector"]

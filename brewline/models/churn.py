"""How likely each known customer is to stay away."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from brewline.functions.keys import has_known_customer
from brewline.sources.workspace import materialize_with_metrics

_REGULARIZATION = 0.01


def customer_churn_scores(
    orders: DataFrame, as_of: str, horizon_days: int = 14
) -> DataFrame:
    """Each customer seen before a date, with the probability of no order in the days from then, and the outcome.

    A logistic regression learns from the customers as they stood at two earlier dates, whose outcomes were
    complete by ``as_of``. Neither a feature nor a training label depends on a later row.
    """
    is_training = col("days_back") > 0
    snapshots, counts = materialize_with_metrics(
        _build_snapshots(
            orders, as_of, horizon_days, days_back=(0, horizon_days, horizon_days + 7)
        ),
        examples=count_if(is_training),
        churned=count_if(is_training & col("churned")),
    )
    if 0 < counts["churned"] < counts["examples"]:
        probability = _fit_churn_model(snapshots.filter(is_training))
    else:
        # Without both outcomes there is nothing to tell apart, and all get the smoothed base rate.
        probability = lit((counts["churned"] + 1) / (counts["examples"] + 2))
    current = snapshots.filter(~is_training)
    return current.select(
        "customer_id", "past_orders", "churned", probability.alias("churn_probability")
    )


def _fit_churn_model(training: DataFrame) -> Column:
    """The fitted model as a plain expression over a snapshot, so that scoring stays in generated code."""
    features = _feature_columns()
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(examples)
    log_odds = sum(
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-log_odds - model.intercept))


def _build_snapshots(
    orders: DataFrame, as_of: str, horizon_days: int, days_back: tuple[int, ...]
) -> DataFrame:
    """Each customer's past, and whether they then stayed away, as seen from some days before a date."""
    age = col("age")
    is_past = age > 0
    return (
        orders.filter(has_known_customer())
        .groupBy(
            "customer_id",
            datediff(lit(as_of).cast("date"), col("order_ts").cast("date")).alias(
                "age"
            ),
        )
        .count()
        .withColumn("days_back", explode(lit(list(days_back))))
        .withColumn("age", age - col("days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            F.sum(when(is_past, col("count"))).alias("past_orders"),
            count_if(is_past).alias("active_days"),
            F.min(when(is_past, age)).alias("days_since_last"),
            F.max(when(is_past, age)).alias("days_since_first"),
            F.sum(when(is_past, exp(-age / 7))).alias("weekly_pace"),
            F.sum(when(is_past, exp(-age / 28))).alias("monthly_pace"),
            (~bool_or(~is_past & (age > -horizon_days))).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    """Recency, tenure, frequency, and the visits that the customer's usual pace would have brought since the last."""
    usual_pace = col("active_days") / (
        col("days_since_first") - col("days_since_last") + 14
    )
    measures = [
        "days_since_last",
        "days_since_first",
        "active_days",
        "past_orders",
        "weekly_pace",
        "monthly_pace",
    ]
    return [
        log1p(measure) for measure in [*measures, usual_pace * col("days_since_last")]
    ]

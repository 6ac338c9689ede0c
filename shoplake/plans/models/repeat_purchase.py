"""Predict which buyers will buy again."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize


def _build_labelled_buyers(
    daily_sales: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Aggregate each buyer's history before ``cutoff`` and label repurchases within ``horizon``."""
    day = F.col("day")
    days_ago = F.when(day < cutoff, F.datediff(F.lit(cutoff), day))
    return (
        daily_sales.filter(day < cutoff + horizon)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(day < cutoff, F.col("count"))).alias("earlier_sales"),
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count(days_ago).alias("active_days"),
            F.bool_or(day >= cutoff).alias("bought_again"),
        )
        .filter(F.col("active_days") > 0)
    )


def _with_features(buyers: DataFrame) -> DataFrame:
    purchase_rate = (F.col("active_days") + 1) / (F.col("tenure_days") + 14)
    features = F.array(
        F.sqrt("recency_days"),
        F.log(purchase_rate),
        F.log1p(F.col("recency_days") * purchase_rate),
    )
    return buyers.withColumn("features", array_to_vector(features))


def repeat_purchase_chances(
    sales: DataFrame, cutoff: date, horizon: timedelta = timedelta(weeks=4)
) -> DataFrame:
    """Predict each existing buyer's ``probability`` of buying within ``horizon`` of ``cutoff``.

    A logistic regression is trained on a snapshot taken one horizon earlier, whose labels are known
    by the cutoff. The features are recency, purchase frequency and the expected number of purchases
    since the last one. Sales from the cutoff onwards only populate ``bought_again``, for evaluating
    the prediction.
    """
    daily_sales = materialize(
        with_event_time(sales, "user_id").groupBy("user_id", "day").count()
    )
    training_set = materialize(
        _build_labelled_buyers(daily_sales, cutoff - horizon, horizon)
    )
    buyers = _build_labelled_buyers(daily_sales, cutoff, horizon)

    total_count, positive_count = training_set.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < total_count:
        labelled = _with_features(training_set).withColumn(
            "label", F.col("bought_again").cast("int")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
        buyers = model.transform(_with_features(buyers))
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((positive_count + 1) / (total_count + 2))
    return buyers.select(
        "user_id",
        "earlier_sales",
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )

"""Customer segmentation by purchase frequency, activity span and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans.common import with_event_time
from shoplake.sources.scratch import materialize

_FEATURE_COLUMNS = ("sale_count", "span_days", "recency_days")


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers by k-means on their standardised log sale count, span and recency.

    The raw features are small integers, so many users share a feature vector. The model is fitted
    on the distinct vectors weighted by user count, which is the same problem on far fewer rows.
    """
    buyers = materialize(
        with_event_time(sales, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.datediff(F.max("day"), F.min("day")).alias("span_days"),
            F.unix_date(F.max("day")).alias("last_day"),
        )
    )
    features = [F.log("sale_count"), F.col("span_days"), F.col("last_day")]
    latest_day, *feature_stats = buyers.agg(
        F.max("last_day"), *[F.array(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    buyers = buyers.withColumn("recency_days", (latest_day or 0) - F.col("last_day"))
    if latest_day is None:
        return buyers.select("user_id", *_FEATURE_COLUMNS, F.lit(0).alias("segment"))

    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    vector = array_to_vector(F.array(*scaled_features))
    points = buyers.groupBy("sale_count", "span_days", "last_day").count()
    points = materialize(points.sortWithinPartitions(*points.columns)).withColumn(
        "features", vector
    )
    # Only the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    predictions = k_means.fit(points).transform(buyers.withColumn("features", vector))
    return predictions.select("user_id", *_FEATURE_COLUMNS, "segment")

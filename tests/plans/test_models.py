"""Evaluate each model on held-out sales against a simple baseline."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.plans.expected_sql import event_time_subquery
from shoplake.plans.models import queries
from shoplake.plans.models.forecast import forecast_demand
from shoplake.plans.models.recommendations import recommend
from shoplake.plans.models.repeat_purchase import repeat_purchase_chances
from shoplake.plans.models.segments import segment_customers
from shoplake.schemas import SALES
from shoplake.sources import scratch
from tests.support import assert_same_rows, max_partition_row_count, collect_rows, table

BUYERS = event_time_subquery("warehouse_sales", "user_id")


def test_segments_have_lower_inertia_than_single_feature_quintiles(sample_shop):
    segments = sample_shop.run(queries.customer_segments)
    sample_shop.assert_matches(
        segments.drop("segment"),
        f"""
        SELECT user_id, count(*) AS sale_count, max(day) - min(day) AS span_days,
               max(max(day)) OVER () - max(day) AS recency_days
        FROM {BUYERS} GROUP BY user_id
        """,
    )
    counts, spans, recencies, labels = np.array(
        [row[1:] for row in sorted(collect_rows(segments))]
    ).T
    points = np.column_stack([np.log(counts), spans, recencies])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(clusters):
        return sum(
            ((points[cluster] - points[cluster].mean(axis=0)) ** 2).sum()
            for cluster in clusters
        )

    assert set(labels) == set(range(5))
    clusters = [labels == label for label in range(5)]
    distances = [
        ((points - points[cluster].mean(axis=0)) ** 2).sum(axis=1)
        for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == labels).mean() >= 0.9
    for feature in points.T:
        assert compute_inertia(clusters) < compute_inertia(
            np.array_split(np.argsort(feature, kind="stable"), 5)
        )


def test_distinct_purchase_patterns_map_to_distinct_segments(spark):
    patterns = {
        "gone": ["01"],
        "new": ["12"],
        "back": ["01", "12"],
        "binge": ["06"] * 30,
    }
    patterns["regular"] = [f"{month:02}" for month in range(1, 13)] * 3
    rows = [
        (f"{pattern} {day}", f"2024-{month}-0{day}T10:00:00")
        for pattern, months in patterns.items()
        for day in range(1, 8)
        for month in months
    ]
    rows += [(None, "2030-01-01T00:00:00"), ("nobody 1", "n/a")]
    segments = segment_customers(
        table(spark, rows, user_id="string", timestamp="string")
    )
    assignments = {(row.user_id.split()[0], row.segment) for row in segments.collect()}
    assert sorted(pattern for pattern, _ in assignments) == sorted(patterns)
    assert sorted(segment for _, segment in assignments) == list(range(5))


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [date(2024, 3, 4) + timedelta(days=n) for n in range(49)]
    rows = [("Brush", 1_000 * (day.weekday() + 1), f"{day} 09:00:00") for day in days]
    rows += [("Brush", None, "2024-04-07 09:00:00"), (None, 5, "2024-04-07 09:00:00")]
    sales = table(spark, rows, product="string", quantity="bigint", timestamp="string")
    forecast = forecast_demand(sales, date(2024, 4, 8)).collect()
    assert len(forecast) == 14
    assert all(
        row.forecast_units == pytest.approx(row.actual_units, rel=0.01)
        for row in forecast
    )


def get_user_baskets(shop, date_filter):
    sales = event_time_subquery("warehouse_sales", "user_id", "product")
    rows = shop.sql(
        f"SELECT user_id, list(product) FROM {sales} WHERE {date_filter} GROUP BY 1"
    )
    return {user: set(products) for user, products in rows}


def get_recommendations(shop):
    recs = defaultdict(list)
    for row in (
        shop.run(queries.product_recommendations).orderBy("offer_rank").collect()
    ):
        recs[row.user_id].append(row)
    return recs


def test_recommends_up_to_five_unpurchased_products_per_user(odd_shop):
    baskets = get_user_baskets(odd_shop, "day < '2024-04-01'")
    recs = get_recommendations(odd_shop)
    catalog = set().union(*baskets.values())
    assert recs.keys() <= baskets.keys()
    for user, products in baskets.items():
        unpurchased = catalog - products
        recommended = {row.product for row in recs[user]}
        assert recommended <= unpurchased and len(recommended) == min(
            5, len(unpurchased)
        )
        assert [row.offer_rank for row in recs[user]] == list(
            range(1, len(recommended) + 1)
        )
        scores = [row.score for row in recs[user]]
        assert scores == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(sample_shop):
    train_baskets = get_user_baskets(sample_shop, "day < '2024-04-01'")
    holdout_baskets = get_user_baskets(sample_shop, "day >= '2024-04-01'")
    recs = get_recommendations(sample_shop)
    buyer_counts = Counter(
        product for products in train_baskets.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def count_hits(recommender):
        return sum(
            bool(holdout_baskets.get(user, set()) & set(recommender(user)[:5]))
            for user in train_baskets
        )

    model_hits = count_hits(lambda user: [row.product for row in recs[user]])
    assert model_hits >= 1.2 * count_hits(
        lambda user: [p for p in best_sellers if p not in train_baskets[user]]
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_user_partitions_are_sized_by_candidate_count(
    spark, task_rows, monkeypatch, broadcast
):
    session = spark.newSession()
    if not broadcast:
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Two categories of twelve products; every product pair within a category has one buyer.
    categories = [[f"{prefix}{n:02}" for n in range(12)] for prefix in "ab"]
    unpurchased = {
        pair: {*category} - {*pair}
        for category in categories
        for pair in combinations(category, 2)
    }
    rows = [
        ("+".join(pair), product, "2024-01-01T00:00:00")
        for pair in unpurchased
        for product in pair
    ]
    sales = table(session, rows, user_id="string", product="string", timestamp="string")
    recs = recommend(sales, date(2024, 4, 1))

    candidates_per_user = 2 * 12 + 7
    assert max_partition_row_count(recs) / 5 * candidates_per_user <= 2 * task_rows
    expected = [
        ("+".join(pair), rank, product, 1 / 11)
        for pair, products in unpurchased.items()
        for rank, product in enumerate(sorted(products)[:5], 1)
    ]
    assert_same_rows(recs, expected)


def test_repeat_purchase_model_matches_recency_baseline_auc_and_is_calibrated(
    sample_shop,
):
    predictions = sample_shop.run(queries.repeat_purchase_model)
    sample_shop.assert_matches(
        predictions.drop("probability"),
        f"""
        SELECT user_id, count(*) FILTER (day < '2024-03-25') AS earlier_sales,
               DATE '2024-03-25' - max(day) FILTER (day < '2024-03-25') AS recency_days,
               bool_or(day BETWEEN '2024-03-25' AND '2024-04-21') AS bought_again
        FROM {BUYERS} GROUP BY user_id HAVING earlier_sales > 0
        """,
    )
    recency, labels, probabilities = np.array(
        [row[2:] for row in collect_rows(predictions)], dtype=float
    ).T

    def compute_auc(scores):
        return (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1
        ) / 2

    assert compute_auc(probabilities) >= compute_auc(-recency) - 0.03
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)


def test_forecast_outperforms_four_week_mean_baseline(large_shop):
    sales = event_time_subquery("warehouse_sales", "product", "quantity")
    forecast = large_shop.run(queries.demand_forecast)
    large_shop.assert_matches(
        forecast.drop("forecast_units"),
        f"""
        SELECT product, DATE '2024-04-08' + ahead::INT AS sale_date,
               coalesce(sum(quantity) FILTER (day - DATE '2024-04-08' = ahead), 0) AS actual_units
        FROM {sales}, range(14) AS horizon(ahead)
        GROUP BY product, ahead HAVING min(day) < '2024-04-08'
        """,
    )
    lookback_filter = "day BETWEEN '2024-03-11' AND '2024-04-07'"
    daily_means_sql = f"SELECT product, sum(quantity) / 28 FROM {sales} WHERE {lookback_filter} GROUP BY 1"
    means = dict(large_shop.sql(daily_means_sql))
    rows = forecast.collect()
    abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert abs_error <= 0.95 * sum(
        abs(means.get(row.product, 0) - row.actual_units) for row in rows
    )
    assert min(row.forecast_units for row in rows) >= 0


@pytest.mark.parametrize("model", [recommend, repeat_purchase_chances, forecast_demand])
def test_sales_after_cutoff_do_not_leak_into_predictions(odd_shop, model):
    sales = odd_shop.table("warehouse_sales")
    cutoff = date(2024, 3, 25)
    pre_cutoff_predictions, full_data_predictions = (
        model(input_df, cutoff).drop("bought_again", "actual_units")
        for input_df in (sales.filter(F.col("timestamp") < cutoff.isoformat()), sales)
    )
    assert not pre_cutoff_predictions.isEmpty()
    assert_same_rows(full_data_predictions, collect_rows(pre_cutoff_predictions))


@pytest.mark.parametrize("buyers", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, buyers):
    returned_sale = ("s", "u", 1.0, "Brush", -1, "2024-01-01T00:00:00")
    sales = table(spark, [returned_sale] * buyers, **SALES.fields)
    cutoff = date(2024, 3, 25)
    assert len(segment_customers(sales).collect()) == buyers
    assert len(repeat_purchase_chances(sales, cutoff).collect()) == buyers
    assert (
        collect_rows(forecast_demand(sales, cutoff).select("forecast_units"))
        == [(0,)] * 14 * buyers
    )

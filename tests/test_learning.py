"""Evaluate ML models on held-out outcomes and against simple baselines."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    create_df,
)
from tillhouse.analytics.sql import RFM_SCORES
from tillhouse.dataset import AS_OF
from tillhouse.learning import queries
from tillhouse.learning.forecasts import CHURN, HORIZON, LOG_SPEND, ForecastModel
from tillhouse.learning.jobs import (
    SEGMENT_MODEL_NAME,
    backtest,
    forecast_next_horizon,
    segment_customers,
)
from tillhouse.learning.registry import ModelRegistry
from tillhouse.learning.segments import SegmentModel, fit_segments
from tillhouse.models.sql import MODEL_CTES

PROFILE_COLUMNS = "customer_id, recency_days, frequency, monetary"


def build_outcomes_sql(cutoff: str, columns: str = "*") -> str:
    return f"""{MODEL_CTES}
    SELECT {columns} FROM (
        SELECT customer_id, (min(age) FILTER (age > 0))::INT AS recency_days,
               (recency_days > 30)::INT + (recency_days > 90)::INT AS band,
               (sum(order_amount) FILTER (age > 0))::DECIMAL(20, 2) AS past_spend,
               coalesce(sum(order_amount) FILTER (age BETWEEN -89 AND 0), 0)::DECIMAL(20, 2) AS actual_spend,
               actual_spend = 0 AS churned
        FROM (SELECT *, DATE '{cutoff}' - order_date AS age FROM stg_orders) GROUP BY customer_id HAVING max(age) > 0
    ) ORDER BY customer_id"""


@pytest.fixture(scope="module")
def orders(sample):
    return sample.store("stg_orders")


def spread(features, labels) -> float:
    return sum(
        (
            (features[labels == label] - features[labels == label].mean(axis=0)) ** 2
        ).sum()
        for label in set(labels)
    )


def test_segments_are_compact_persisted_and_independent_of_row_order(
    sample, orders, warehouse
):
    segmented_df = segment_customers(warehouse, orders, AS_OF)
    scores_pdf = (
        connect_duckdb(sample.folder)
        .sql(RFM_SCORES)
        .df()
        .merge(segmented_df.select("customer_id", "segment").toPandas())
    )
    features = np.log1p(
        scores_pdf[["recency_days", "frequency", "monetary"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = scores_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert spread(features, segments) <= 0.8 * spread(
        features, scores_pdf.m_score.to_numpy()
    )

    loaded_model = ModelRegistry(warehouse, SEGMENT_MODEL_NAME).load(SegmentModel)
    assert_same_rows(loaded_model.assign(segmented_df.drop("segment")), segmented_df)
    assert fit_segments(segmented_df.repartition(5, "monetary")) == loaded_model


@pytest.mark.parametrize("different", [1, 2])
def test_assigns_one_segment_per_distinct_point_when_fewer_than_k(spark, different):
    rows = [
        (customer_id, 3, 1 + customer_id % different, 10) for customer_id in range(8)
    ]
    profiles_df = create_df(
        spark, rows, "customer_id long, recency_days int, frequency long, monetary long"
    )
    segmented_df = (
        fit_segments(profiles_df)
        .assign(profiles_df)
        .select("frequency", "segment")
        .distinct()
    )
    assert_same_rows(segmented_df, [(1 + index, index) for index in range(different)])


@pytest.mark.parametrize(
    "task, label, prediction",
    [
        (CHURN, "churned::INT", "churn_probability"),
        (LOG_SPEND, "ln(1 + actual_spend)", "log1p(predicted_spend)"),
    ],
    ids=["churn", "spend"],
)
def test_forecast_beats_baseline_without_data_leakage(
    sample, orders, warehouse, task, label, prediction
):
    conn = connect_duckdb(sample.folder)
    train_pdf, test_pdf = (
        conn.sql(build_outcomes_sql(day, f"band, {label} AS y")).df()
        for day in ("2025-07-05", "2025-10-03")
    )
    baseline_error = (
        (test_pdf.band.map(train_pdf.groupby("band").y.mean()) - test_pdf.y) ** 2
    ).mean()
    predictions = sorted(
        backtest(warehouse, task, orders, AS_OF)
        .selectExpr("customer_id", prediction)
        .collect()
    )
    model_error = ((np.array(predictions)[:, 1] - test_pdf.y) ** 2).mean()
    assert model_error <= baseline_error

    registry = ModelRegistry(warehouse, task.name)
    assert registry.load(ForecastModel).weights
    expected_metrics = {
        "customers": len(test_pdf),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert registry.evaluation() == pytest.approx(expected_metrics)

    cutoff = AS_OF - HORIZON
    point_in_time_df = forecast_next_horizon(
        warehouse, task, orders.where(col("order_date") < cutoff), cutoff
    )
    assert_same_rows(
        point_in_time_df.selectExpr("customer_id", prediction), predictions
    )


@pytest.mark.parametrize(
    "order_ages",
    [([100], [100]), ([200], [200]), ([200, 100], [200, 100]), ([200], [200, 100])],
    ids=[
        "nobody to learn from",
        "all left",
        "all stayed",
        "same past with another outcome",
    ],
)
def test_forecasts_handle_degenerate_training_data(spark, warehouse, order_ages):
    rows = [
        (customer_id, AS_OF - timedelta(age), 10)
        for customer_id, ages in enumerate(order_ages)
        for age in ages
    ]
    history_df = create_df(
        spark, rows, "customer_id long, order_date date, order_amount long"
    )
    assert (
        backtest(warehouse, CHURN, history_df, AS_OF)
        .where("churn_probability BETWEEN 0 AND 1")
        .count()
        == 2
    )
    assert (
        backtest(warehouse, LOG_SPEND, history_df, AS_OF)
        .where("predicted_spend BETWEEN 0 AND 10.01")
        .count()
        == 2
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_every_buyer_is_scored_with_correct_features_and_labels(spark, request, data):
    data_dir = request.getfixturevalue(data).folder
    churn_df = queries.customer_churn_scores(spark, data_dir).where(
        "churn_probability BETWEEN 0 AND 1"
    )
    spend_df = queries.customer_value_forecast(spark, data_dir).where(
        "predicted_spend BETWEEN 0 AND 1e30"
    )
    for scored_df in (
        churn_df.drop("churn_probability"),
        spend_df.drop("predicted_spend"),
    ):
        assert_matches_sql(
            scored_df,
            build_outcomes_sql("2025-10-03", ", ".join(scored_df.columns)),
            data_dir,
        )
    segmented_df = queries.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(
        segmented_df.drop("segment"),
        f"SELECT {PROFILE_COLUMNS} FROM ({RFM_SCORES})",
        data_dir,
    )

"""Churn and spend forecasts for the 90 days starting at a cutoff date.

The model for a cutoff is trained on the same task one horizon earlier, so its labels are complete by the
cutoff. No data dated on or after the cutoff can leak into the model or its features.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from tillhouse.functions.money import MONEY_TOTAL_TYPE
from tillhouse.functions.statuses import customer_status
from tillhouse.rules import ACTIVE_DAYS, AT_RISK_DAYS

HORIZON = timedelta(days=90)

# SQL feature expressions over ``build_buyer_history`` columns. Log transforms keep large accounts from dominating.
FEATURES = {
    "recency": "log1p(recency_days)",
    "is_active": f"double(recency_days <= {ACTIVE_DAYS})",
    "is_engaged": f"double(recency_days <= {AT_RISK_DAYS})",
    "tenure": "log1p(tenure_days)",
    "orders": "log1p(orders)",
    "orders_last_quarter": "log1p(orders_last_quarter)",
    "orders_last_year": "log1p(orders_last_year)",
    "order_value": "log1p(double(past_spend) / orders)",
}
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class PredictionTask:
    """A task's label (SQL over ``build_buyer_history``), GLM family, and output expression over ``prediction``."""

    name: str
    label: str
    family: str
    reported: str


CHURN = PredictionTask(
    "customer_churn", "double(churned)", "binomial", "prediction AS churn_probability"
)
LOG_SPEND = PredictionTask(
    "customer_value",
    "log1p(actual_spend)",
    "gaussian",
    "expm1(prediction) AS predicted_spend",
)


@dataclass(frozen=True)
class ForecastModel:
    """A linear model and the baseline it is evaluated against: the mean training label per customer status.

    A model without weights always predicts the overall training mean.
    """

    family: str
    intercept: float
    weights: dict[str, float]
    overall_mean: float
    status_means: dict[str, float]

    def prediction(self) -> Column:
        if not self.weights:
            return lit(self.overall_mean)
        score = expr(
            " + ".join(
                f"{weight}D * {FEATURES[name]}" for name, weight in self.weights.items()
            )
        )
        score += self.intercept
        return (
            1 / (1 + exp(-score))
            if self.family == "binomial"
            else greatest(score, lit(0.0))
        )

    def baseline(self) -> Column:
        status = customer_status(col("recency_days"))
        status_cases = [
            when(status == name, mean) for name, mean in self.status_means.items()
        ]
        return coalesce(*status_cases, lit(self.overall_mean))


def build_buyer_history(orders: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Aggregate order history and next-horizon outcomes per ``cutoff`` and customer who ordered before it."""
    past_filter = "FILTER (WHERE age > 0)"
    horizon_filter = "FILTER (WHERE age <= 0)"
    return (
        orders.withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("age", datediff("cutoff", "order_date"))
        .filter(col("age") > -HORIZON.days)
        .groupBy("cutoff", "customer_id")
        .agg(
            expr(f"min(age) {past_filter} AS recency_days"),
            expr("max(age) AS tenure_days"),
            expr(f"count(*) {past_filter} AS orders"),
            expr("count_if(age BETWEEN 1 AND 90) AS orders_last_quarter"),
            expr("count_if(age BETWEEN 1 AND 365) AS orders_last_year"),
            expr(f"sum(order_amount) {past_filter} AS past_spend"),
            expr(
                f"CAST(coalesce(sum(order_amount) {horizon_filter}, 0) AS {MONEY_TOTAL_TYPE}) AS actual_spend"
            ),
            expr(f"count(*) {horizon_filter} = 0 AS churned"),
        )
        .filter("orders > 0")
    )


def train(task: PredictionTask, history: DataFrame) -> ForecastModel:
    """Fit a model on one cutoff's history. ``history`` is scanned on every iteration, so it should be materialized."""
    labelled = history.withColumn("label", expr(task.label))
    status_stats = (
        labelled.groupBy(customer_status(col("recency_days")).alias("status"))
        .agg(
            *map(
                expr,
                [
                    "count(*) AS buyers",
                    "sum(label) AS total",
                    "min(label) AS least",
                    "max(label) AS most",
                ],
            )
        )
        .collect()
    )
    status_means = {row.status: row.total / row.buyers for row in status_stats}
    overall_mean = sum(row.total for row in status_stats) / max(
        1, sum(row.buyers for row in status_stats)
    )
    if len({label for row in status_stats for label in (row.least, row.most)}) < 2:
        return ForecastModel(task.family, 0.0, {}, overall_mean, status_means)

    training_df = labelled.select(
        "label", array_to_vector(array(*map(expr, FEATURES.values()))).alias("features")
    )
    model = GeneralizedLinearRegression(
        family=task.family, regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(training_df)
    weights = dict(zip(FEATURES, map(float, model.coefficients)))
    return ForecastModel(
        task.family, model.intercept, weights, overall_mean, status_means
    )


def evaluate(
    task: PredictionTask, model: ForecastModel, history: DataFrame
) -> dict[str, float | None]:
    """Return the customer count and the mean squared errors of the model and its baseline on holdout data."""
    label = expr(task.label)
    metrics = history.agg(
        count("*").alias("customers"),
        avg(F.pow(model.prediction() - label, 2)).alias("model_error"),
        avg(F.pow(model.baseline() - label, 2)).alias("baseline_error"),
    )
    return metrics.first().asDict()

"""Segmentation and forecast queries that train from scratch on a directory of exported raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import AS_OF, Dataset
from tillhouse.learning.forecasts import CHURN, LOG_SPEND
from tillhouse.learning.jobs import backtest, segment_customers
from tillhouse.storage.warehouse import Warehouse


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments, clustered on recency, frequency and monetary value.

    The scaling parameters and centroids are saved so that later runs can assign customers to the same segments.
    """
    return segment_customers(
        Warehouse.temporary(spark), Dataset(spark, data_dir).table("stg_orders"), AS_OF
    )


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted probability of placing no order in the last 90 days, and the actual outcome.

    The model is trained on the preceding 90 days, so the comparison measures out-of-sample performance.
    """
    scored = backtest(
        Warehouse.temporary(spark),
        CHURN,
        Dataset(spark, data_dir).table("stg_orders"),
        AS_OF,
    )
    return scored.select("customer_id", "recency_days", "churned", "churn_probability")


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted and actual spend for the last 90 days.

    The model is trained on the preceding 90 days and saved along with its error and the baseline's error.
    """
    scored = backtest(
        Warehouse.temporary(spark),
        LOG_SPEND,
        Dataset(spark, data_dir).table("stg_orders"),
        AS_OF,
    )
    return scored.select("customer_id", "past_spend", "actual_spend", "predicted_spend")

"""Training jobs that fit a model on the staged orders, save it to the registry, and return the scored customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.analytics.customers import build_rfm_profiles
from tillhouse.learning.forecasts import (
    HORIZON,
    ForecastModel,
    PredictionTask,
    build_buyer_history,
    evaluate,
    train,
)
from tillhouse.learning.registry import ModelRegistry
from tillhouse.learning.segments import fit_segments
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

SEGMENT_MODEL_NAME = "customer_segments"


def segment_customers(
    warehouse: Warehouse, orders: DataFrame, as_of: date
) -> DataFrame:
    """Fit and save the segment model, and return each buyer's RFM profile with their ``segment``."""
    profiles = materialize(build_rfm_profiles(orders, as_of))
    model = fit_segments(profiles)
    ModelRegistry(warehouse, SEGMENT_MODEL_NAME).save(model)
    return model.assign(profiles)


def backtest(
    warehouse: Warehouse, task: PredictionTask, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return each buyer's history, outcome and prediction for the last horizon that is complete at ``as_of``.

    The model is saved along with its error and the baseline's error on that horizon.
    """
    model, holdout_df = _train_for_cutoff(task, orders, as_of - HORIZON)
    ModelRegistry(warehouse, task.name).save(model, evaluate(task, model, holdout_df))
    return _score_buyers(task, model, holdout_df)


def forecast_next_horizon(
    warehouse: Warehouse, task: PredictionTask, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return each buyer's history and prediction for the horizon that starts at ``as_of``, and save the model."""
    model, buyers = _train_for_cutoff(task, orders, as_of)
    ModelRegistry(warehouse, task.name).save(model)
    return _score_buyers(task, model, buyers.drop("actual_spend", "churned"))


def _train_for_cutoff(
    task: PredictionTask, orders: DataFrame, cutoff: date
) -> tuple[ForecastModel, DataFrame]:
    """Train on the history one horizon before the cutoff, and return the model and the history at the cutoff."""
    history = materialize(build_buyer_history(orders, [cutoff - HORIZON, cutoff]))
    return train(task, history.filter(col("cutoff") < cutoff)), history.filter(
        col("cutoff") == cutoff
    )


def _score_buyers(
    task: PredictionTask, model: ForecastModel, buyers: DataFrame
) -> DataFrame:
    return buyers.withColumn("prediction", model.prediction()).selectExpr(
        *buyers.columns, task.reported
    )

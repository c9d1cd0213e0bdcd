"""Measure the impact of a run's settings relative to the defaults."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.statuses import customer_status
from tillhouse.operators.frames import explode_records, record, union_all
from tillhouse.quality.amounts import build_range_checks
from tillhouse.rules import DEFAULT_SETTINGS, Settings


def settings_impact(
    settings: Settings,
    changes: DataFrame,
    customer_summary: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Count records by subject, outcome under the default settings and outcome under ``settings``.

    The subjects are the initial extract of ``changes``, the customer status in ``customer_summary``, and each range
    check on ``orders``.
    """

    def build_extract_outcomes(run_settings: Settings) -> dict[str, Column]:
        is_extracted = col("_updated_at") > timestamp_ntz_literal(
            run_settings.first_checkpoint
        )
        return {"extract": when(is_extracted, "taken").otherwise("skipped")}

    def build_status_outcomes(run_settings: Settings) -> dict[str, Column]:
        return {
            "customer_status": customer_status(
                col("days_since_last_order"), run_settings
            )
        }

    def build_range_outcomes(run_settings: Settings) -> dict[str, Column]:
        return {
            name: coalesce(check["side"], lit("ok"))
            for name, check in build_range_checks(run_settings).items()
        }

    def compare_outcomes(
        df: DataFrame, build_outcomes: Callable[[Settings], dict[str, Column]]
    ) -> DataFrame:
        default_outcomes = build_outcomes(DEFAULT_SETTINGS)
        given_outcomes = build_outcomes(settings)
        outcome_pairs = (
            record(
                subject=subject,
                default_outcome=default_outcomes[subject],
                given_outcome=given_outcomes[subject],
            )
            for subject in default_outcomes
        )
        return df.select(explode_records(outcome_pairs))

    outcomes_df = union_all(
        [
            compare_outcomes(changes, build_extract_outcomes),
            compare_outcomes(customer_summary, build_status_outcomes),
            compare_outcomes(orders, build_range_outcomes),
        ]
    )
    return outcomes_df.groupBy(*outcomes_df.columns).agg(count("*").alias("row_count"))

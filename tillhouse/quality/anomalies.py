"""Detect anomalies in daily order volume against a rolling baseline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.money import zero_if_null


def detect_volume_anomalies(
    orders: DataFrame, as_of: date, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Compare each day's order count with the preceding ``baseline_days`` and flag outliers by z-score.

    Covers every day from the first order through the day before ``as_of``. Days without orders count as zero so that
    outages are detected. The comparison uses exact integer arithmetic, so rounding errors never flag a count that is
    exactly at the threshold.
    """
    daily_counts_df = (
        orders.filter(col("order_date") < as_of).groupBy("order_date").count()
    )
    first_day_df = daily_counts_df.agg(F.min("order_date").alias("first_day"))
    date_spine_df = first_day_df.select(
        explode_date_range(col("first_day"), lit(as_of - timedelta(days=1))).alias(
            "order_date"
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    baseline_window = Window.orderBy("order_date").rowsBetween(-baseline_days, -1)
    order_count = col("order_count").cast("decimal(14)")
    n = baseline_days
    return (
        date_spine_df.join(daily_counts_df, "order_date", "left")
        .withColumn("order_count", zero_if_null("count"))
        .withColumn(
            "total",
            when(
                count("*").over(baseline_window) == n,
                F.sum(order_count).over(baseline_window),
            ),
        )
        .withColumn(
            "spread",
            n * F.sum(order_count * order_count).over(baseline_window)
            - col("total") * col("total"),
        )
        .withColumn("excess", n * order_count - col("total"))
        .selectExpr(
            "order_date",
            "order_count",
            f"double(total) / {n} AS baseline_mean",
            f"sqrt(double(spread) / {n * (n - 1)}) AS baseline_stddev",
            f"""CASE WHEN excess * excess * {n - 1} > spread * {n * z_threshold**2}
                THEN IF(excess > 0, 'high', 'low') ELSE 'none' END AS anomaly""",
        )
    )

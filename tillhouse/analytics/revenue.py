"""Revenue reports over the order fact table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    struct,
    trunc,
    year,
)

from tillhouse.functions.money import MONEY_TOTAL_TYPE, sum_money, safe_divide
from tillhouse.operators.frames import explode_records, record

# The relative rank error of each group's quantile estimates is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_revenue(order_fact: DataFrame, as_of: date) -> DataFrame:
    """Compute revenue by country and month before ``as_of``, with prior periods, year to date and monthly share."""
    monthly_totals = (
        order_fact.filter(col("order_date") < as_of)
        .groupBy("customer_country", trunc("order_date", "month").alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            sum_money("total_order_value").alias("revenue"),
        )
    )
    month_window = Window.partitionBy("customer_country").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("customer_country", year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            "previous_month_revenue": F.max("revenue").over(
                month_window.rangeBetween(-1, -1)
            ),
            "previous_year_revenue": F.max("revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
            "year_to_date_revenue": F.sum("revenue")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE),
            "month_share": safe_divide(
                "revenue", "sum(revenue) OVER (PARTITION BY month_start)"
            ),
        }
    )


def order_value_quantiles(order_fact: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per country and year."""
    quantiles = percentile_approx(
        "total_order_value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        order_fact.filter("order_date IS NOT NULL AND total_order_value IS NOT NULL")
        .groupBy(col("customer_country").alias("country"), "order_year")
        .agg(count("*").alias("order_count"), quantiles.alias("at"))
        .selectExpr(
            "country",
            "order_year",
            "order_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def compute_restatement(
    reported: DataFrame, restated: DataFrame, before: date
) -> DataFrame:
    """Reconcile revenue between two snapshots of the order fact table, by month and country.

    Only orders dated earlier than ``before`` are included, and null values count as zero. An order is ``added`` or
    ``removed`` if it is in only one snapshot, ``moved_out`` and ``moved_in`` if its month or country changed, and
    otherwise ``revalued``.
    """

    def select_bookings(order_fact: DataFrame, alias: str) -> DataFrame:
        group_key = struct(
            trunc("order_date", "month").alias("month_start"), "customer_country"
        )
        booking = record(cell=group_key, value=coalesce("total_order_value", lit(0)))
        return order_fact.filter(col("order_date") < before).select(
            "order_id", booking.alias(alias)
        )

    joined = select_bookings(reported, "old").join(
        select_bookings(restated, "new"), "order_id", "full"
    )
    bookings = joined.select(
        explode_records(
            record(is_restated=side == "new", own=col(side), other=col(other_side))
            for side, other_side in (("old", "new"), ("new", "old"))
        )
    )
    measures = {
        "reported_revenue": "IF(NOT is_restated, own.value, 0)",
        "added": "IF(is_restated AND other IS NULL, own.value, 0)",
        "removed": "IF(NOT is_restated AND other IS NULL, own.value, 0)",
        "moved_in": "IF(is_restated AND own.cell != other.cell, own.value, 0)",
        "moved_out": "IF(NOT is_restated AND own.cell != other.cell, own.value, 0)",
        "revalued": "IF(is_restated AND own.cell = other.cell, own.value - other.value, 0)",
        "restated_revenue": "IF(is_restated, own.value, 0)",
    }
    change_count = "count_if(NOT own.cell <=> other.cell OR is_restated AND own.value != other.value) AS changed_orders"
    grouped = bookings.filter("own IS NOT NULL").groupBy(
        "own.cell.month_start", "own.cell.customer_country"
    )
    return grouped.agg(
        *(sum_money(F.expr(expr)).alias(name) for name, expr in measures.items()),
        F.expr(change_count)
    )

"""Customer reports. Each aggregates orders per customer first, so a high-volume account becomes a single row."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, date_add, datediff, lit, trunc

from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    sum_money,
    zero_if_null,
    safe_divide,
)
from tillhouse.functions.statuses import customer_status
from tillhouse.operators.ranks import medians, values_at_ranks
from tillhouse.operators.sketches import distinct_sketch
from tillhouse.rules import ACTIVE_DAYS, AT_RISK_DAYS
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5
# Integer sort expression for each score. A higher value means a better customer.
SCORE_SORT_EXPRS = {
    "r_score": "bigint(-recency_days)",
    "f_score": "frequency",
    "m_score": "bigint(monetary * 100)",
}


def summarize_by_status(summary: DataFrame) -> DataFrame:
    """Aggregate customer counts, repeat buyers and spend by country and status (Active, At Risk, Inactive)."""
    group_cols = ["country", "customer_status"]
    customers = materialize(summary.select(*group_cols, "total_orders", "total_spent"))
    totals = customers.groupBy(*group_cols).agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(total_orders >= 1) AS buyers"),
        F.expr("count_if(total_orders >= 2) AS repeat_buyers"),
        F.expr("sum(total_orders) AS total_orders"),
        sum_money("total_spent").alias("total_spent"),
    )
    median_spend = medians(customers, group_cols, "total_spent").withColumnRenamed(
        "median", "median_spent"
    )
    share = safe_divide("customers", "sum(customers) OVER (PARTITION BY country)")
    return totals.join(median_spend, group_cols).withColumn("country_share", share)


def build_rfm_profiles(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer with an order on or before ``as_of``."""
    return (
        orders.filter(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum("order_amount").alias("monetary"),
        )
    )


def score_rfm(profiles: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5: one plus the number of full quintiles of customers that rank strictly lower.

    At least k quintiles rank lower if and only if the customer's value exceeds the k-th quintile cutoff, so twelve
    exact cutoffs determine all scores without ranking individual customers.
    """
    profiles = materialize(profiles)
    sort_values = profiles.selectExpr(
        *(f"{sort_expr} AS {score}" for score, sort_expr in SCORE_SORT_EXPRS.items())
    )
    sort_values = sort_values.unpivot([], list(SCORE_SORT_EXPRS), "score", "merit")

    def get_quintile_ranks(row_count: Column) -> list[Column]:
        return [
            ceil(row_count * level / SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
        ]

    cutoffs = values_at_ranks(
        sort_values, ["score"], "merit", get_quintile_ranks
    ).collect()
    score_exprs = {
        score: " + ".join(
            [
                "1",
                *(
                    f"int({sort_expr} > {row.merit})"
                    for row in cutoffs
                    if row.score == score
                ),
            ]
        )
        for score, sort_expr in SCORE_SORT_EXPRS.items()
    }
    return profiles.selectExpr(
        "*", *(f"{expr} AS {score}" for score, expr in score_exprs.items())
    )


def compute_cohort_values(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention and cumulative spend per customer by first-purchase cohort, before ``as_of``."""
    monthly_totals = (
        orders.filter(col("order_date") < as_of)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("order_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active"), F.sum("spend").alias("spend"))
    )
    last_month = (as_of - timedelta(days=1)).replace(day=1)
    # Explode each cohort's first month into a zero-valued row per later month, to fill in months without orders.
    cohort_age = f"int(months_between(DATE '{last_month}', cohort_month))"
    gap_filled = monthly_totals.selectExpr(
        "*", f"explode(sequence(0, IF(months_since = 0, {cohort_age}, 0))) AS later"
    )
    cumulative_window = "OVER (PARTITION BY cohort_month ORDER BY months_since)"
    return (
        gap_filled.groupBy(
            "cohort_month", F.expr("months_since + later AS months_since")
        )
        .agg(
            F.expr("sum(IF(later = 0, active, 0)) AS active_customers"),
            F.expr(
                f"CAST(sum(IF(later = 0, spend, 0)) AS {MONEY_TOTAL_TYPE}) AS spend"
            ),
        )
        .withColumn(
            "cohort_size", F.expr(f"first(active_customers) {cumulative_window}")
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "spend",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            safe_divide(f"sum(spend) {cumulative_window}", "cohort_size").alias(
                "lifetime_value"
            ),
        )
    )


def status_transitions(
    customers: DataFrame, orders: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Count customers by previous and current status at each of the last ``months`` month starts up to ``as_of``."""
    end_month = as_of.year * 12 + as_of.month - 1
    month_starts = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - months, end_month + 1)
    ]
    last_orders = orders.groupBy("customer_id").agg(
        *(
            F.expr(
                f"max(IF(order_date <= DATE '{day}', order_date, NULL)) AS last_{day:%Y%m%d}"
            )
            for day in month_starts
        )
    )
    recency = {
        day: f"datediff(DATE '{day}', last_{day:%Y%m%d})" for day in month_starts
    }
    stack_args = ", ".join(
        f"DATE '{day}', {recency[prev]}, {recency[day]}"
        for prev, day in pairwise(month_starts)
    )
    return (
        customers.join(last_orders, "customer_id", "left")
        .selectExpr(
            f"stack({len(month_starts) - 1}, {stack_args}) AS (as_of, idle_before, idle_now)"
        )
        .groupBy(
            "as_of",
            customer_status(col("idle_before")).alias("from_status"),
            customer_status(col("idle_now")).alias("to_status"),
        )
        .agg(count("*").alias("customers"))
    )


def estimate_active_customers(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate daily counts of Active customers and of engaged (Active or At Risk) customers.

    Orders are aggregated into one HyperLogLog sketch per day, and the sliding windows are unions of those sketches.
    """
    daily_sketches = (
        orders.filter(
            col("order_date").between(
                start_date - timedelta(days=AT_RISK_DAYS), end_date
            )
        )
        .groupBy("order_date")
        .agg(distinct_sketch("customer_id").alias("buyers"))
    )
    estimates = (
        daily_sketches.selectExpr("*", f"explode(sequence(0, {AT_RISK_DAYS})) AS age")
        .withColumn("as_of", date_add("order_date", "age"))
        .filter(col("as_of").between(start_date, end_date))
        .groupBy("as_of")
        .agg(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(IF(age <= {ACTIVE_DAYS}, buyers, NULL), true)) AS active"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS engaged"),
        )
    )
    dates = orders.sparkSession.range(1).select(
        explode_date_range(lit(start_date), lit(end_date)).alias("as_of")
    )
    return dates.join(estimates, "as_of", "left").select(
        "as_of",
        zero_if_null("active").alias("active_estimate"),
        zero_if_null("engaged").alias("engaged_estimate"),
    )

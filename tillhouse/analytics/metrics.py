"""Declarative metrics over the order fact table, by time grain and dimension."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, grouping, when

from tillhouse.functions.dates import period_start
from tillhouse.operators.frames import explode_records, record


@dataclass(frozen=True)
class Metric:
    """A metric definition with its supported time grains and dimensions.

    ``sums`` are additive per-order SQL expressions, and ``figures`` are output expressions over their totals.
    ``value`` is the SQL aggregate used by ``query_metric``. A non-additive metric, such as a distinct count, has
    ``value`` but no ``sums`` or ``figures``.
    """

    value: str
    grains: tuple[str, ...]
    dimensions: tuple[str, ...] = ()
    sums: dict[str, str] = field(default_factory=dict)
    figures: dict[str, str] = field(default_factory=dict)


class UndeclaredError(ValueError):
    """Raised when a request uses an undeclared metric, grain or dimension. ``kind`` identifies which of the three."""

    def __init__(self, kind: str, name: str, allowed_values: Sequence[str]):
        super().__init__(
            f"the {kind} {name!r} is not declared; choose from {list(allowed_values)}"
        )
        self.kind = kind


TOTAL_REVENUE = Metric(
    value="sum(total_order_value)",
    sums={"value": "total_order_value"},
    figures={"total_revenue": "CAST(value AS decimal(20,2))"},
    grains=("day", "week", "month", "quarter", "year"),
    dimensions=("customer_country", "order_year", "order_month"),
)
ORDER_COUNT = Metric(
    value="count(*)",
    sums={"orders": "1", "completed": "is_completed_flag"},
    figures={"order_count": "orders", "completed_count": "completed"},
    grains=("day", "week", "month"),
)
AVG_ORDER_VALUE = Metric(
    value="try_divide(double(sum(total_order_value)), count(total_order_value))",
    sums={
        "value": "total_order_value",
        "valued": "IF(total_order_value IS NULL, 0, 1)",
    },
    figures={
        "valued_orders": "valued",
        "avg_order_value": "try_divide(double(value), valued)",
    },
    grains=("day", "month", "year"),
)
METRICS = {
    "total_revenue": TOTAL_REVENUE,
    "order_count": ORDER_COUNT,
    "avg_order_value": AVG_ORDER_VALUE,
}


def query_metric(
    order_fact: DataFrame,
    name: str,
    grain: str,
    dimensions: Sequence[str] = (),
    metrics: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Compute one metric as ``metric_value`` by ``period_start`` and the given dimensions, skipping undated orders."""
    if name not in metrics:
        raise UndeclaredError("metric", name, list(metrics))
    metric = metrics[name]
    if grain not in metric.grains:
        raise UndeclaredError("grain", grain, metric.grains)
    for dimension in dimensions:
        if dimension not in metric.dimensions:
            raise UndeclaredError("dimension", dimension, metric.dimensions)
    period = period_start("order_date", grain).alias("period_start")
    value = F.expr(metric.value).cast("double").alias("metric_value")
    return (
        order_fact.filter("order_date IS NOT NULL")
        .groupBy(period, *dimensions)
        .agg(value)
    )


def compute_metric(metric: Metric, order_fact: DataFrame) -> DataFrame:
    """Compute the metric for every ``grain``, period and subset of its ``dimensions``, skipping undated orders.

    The fact table is aggregated once, by day. All grains and subsets are rolled up from that small result.
    """
    daily_totals = (
        order_fact.filter("order_date IS NOT NULL")
        .groupBy("order_date", *metric.dimensions)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric.sums.items()))
    )
    grains = explode_records(
        record(grain=g, period_start=period_start("order_date", g))
        for g in metric.grains
    )
    period_cols = ["grain", "period_start"]
    subsets = [
        subset
        for size in range(len(metric.dimensions) + 1)
        for subset in combinations(metric.dimensions, size)
    ]
    subset_name = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in metric.dimensions)
    )
    totals = (
        daily_totals.select("*", grains)
        .groupingSets(
            [[*period_cols, *subset] for subset in subsets],
            *period_cols,
            *metric.dimensions,
        )
        .agg(
            subset_name.alias("dimensions"),
            *(F.sum(name).alias(name) for name in metric.sums),
        )
    )
    key_cols = (
        ["grain", "dimensions", "period_start", *metric.dimensions]
        if metric.dimensions
        else period_cols
    )
    return totals.selectExpr(
        *key_cols, *(f"{expr} AS {name}" for name, expr in metric.figures.items())
    )

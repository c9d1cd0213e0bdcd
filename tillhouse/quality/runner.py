"""Run a data quality suite and persist its failing rows, results and pass/fail status."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.functions.money import zero_if_null
from tillhouse.functions.statuses import severity
from tillhouse.operators.frames import create_inline_table, union_labelled
from tillhouse.quality.checks import Check, find_failing_rows
from tillhouse.quality.suites import SUITES
from tillhouse.session import run_in_parallel
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckOutcome:
    """The stored results and pass/fail status of a suite or quality gate."""

    results: DataFrame
    passed: bool


def record_outcome(
    warehouse: Warehouse,
    job: str,
    results: DataFrame,
    failure_predicate: str,
    run_time: datetime,
) -> CheckOutcome:
    """Write results to ``quality/<job>`` and record the job as failed if any row matches ``failure_predicate``."""
    stored_results = warehouse.table("quality", job).replace(results).read()
    passed = stored_results.filter(failure_predicate).isEmpty()
    warehouse.record(job, run_time, passed)
    if not passed:
        log.info("%s failed; the results are in quality_%s", job, job)
    return CheckOutcome(stored_results, passed)


def get_failures_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the table of rows that failed the latest checks on ``table_name``, partitioned by ``check_name``."""
    return warehouse.table(
        "failures", table_name, partition_by={"check_name": "check_name"}
    )


def store_failures(
    warehouse: Warehouse,
    table_name: str,
    checks: Sequence[Check],
    read: Callable[[str], DataFrame],
    as_of: date,
) -> Table:
    """Overwrite all of a table's stored failures, so checks that now pass leave no stale rows."""
    failing_rows = find_failing_rows(
        read(table_name), checks, read, as_of, warehouse.settings
    )
    return get_failures_table(warehouse, table_name).replace(failing_rows)


def run_suite(
    warehouse: Warehouse,
    suite: str,
    read: Callable[[str], DataFrame],
    run_time: datetime,
) -> CheckOutcome:
    """Run a suite's checks on tables loaded by name with ``read``. The suite fails if any check has status 'error'.

    Failures are counted from the stored failing rows to avoid reading the input tables twice.
    """
    tables = SUITES[suite]

    def run_checks(name: str) -> DataFrame:
        failures = store_failures(
            warehouse, name, tables[name], read, run_time.date()
        ).read()
        return failures.select(
            "check_name", _duplicate_value(tables[name]).alias("repeated_value")
        )

    failure_counts = (
        union_labelled(
            "table_name",
            dict(zip(tables, run_in_parallel(warehouse.spark, run_checks, tables))),
        )
        .groupBy("table_name", "check_name")
        .agg(
            expr(
                "count_if(repeated_value IS NULL) + count(DISTINCT repeated_value) AS failures"
            )
        )
    )
    check_definitions = create_inline_table(
        warehouse.spark,
        [
            (name, check.name, check.column, check.test, check.error_above)
            for name in tables
            for check in tables[name]
        ],
        ["table_name", "check_name", "column_name", "test", "error_above"],
    )
    results = (
        check_definitions.join(failure_counts, ["table_name", "check_name"], "left")
        .withColumn("failures", zero_if_null("failures"))
        .withColumn("status", severity(col("failures"), col("error_above")))
        .select("table_name", "column_name", "test", "failures", "status")
    )
    return record_outcome(
        warehouse, f"{suite}_tests", results, "status = 'error'", run_time
    )


def _duplicate_value(checks: Sequence[Check]) -> Column:
    """Return the duplicated value for rows that fail a uniqueness check, or null for any other failure."""
    values = [
        when(col("check_name") == check.name, col(check.column))
        for check in checks
        if check.test == "unique"
    ]
    return coalesce(*(value.cast("string") for value in [*values, lit(None)]))

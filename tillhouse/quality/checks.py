"""Define column-level data quality checks and find the rows that fail them. Only ``not_null`` fails on nulls."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull

from tillhouse.functions.text import first_matching_label, matching_labels
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.rules import DEFAULT_SETTINGS, ERROR_THRESHOLD, Settings
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. ``rule`` is a SQL predicate that must not be false for any row. It may
    contain placeholders for ``{as_of}`` and for run settings, such as ``{max_discount_rate}``.
    """

    column: str
    test: str
    rule: str | None = None
    parent: str | None = None
    error_above: int = ERROR_THRESHOLD

    @property
    def name(self) -> str:
        return f"{self.test}_{self.column}"

    def rule_for(self, as_of: date, settings: Settings) -> str:
        substitutions = {"as_of": f"DATE '{as_of}'", **vars(settings)}
        return re.sub(
            r"\{(\w+)}",
            lambda match: str(substitutions.get(match[1], match[0])),
            self.rule,
        )


def not_null(*columns: str) -> list[Check]:
    return [Check(column, "not_null", f"{column} IS NOT NULL") for column in columns]


def unique(*columns: str) -> list[Check]:
    """Build a separate uniqueness check for each column. Each duplicated value counts as one failure."""
    return [Check(column, "unique") for column in columns]


def accepted_values(column: str, values: Sequence[str | int]) -> Check:
    return Check(
        column, "accepted_values", f"{column} IN ({', '.join(map(repr, values))})"
    )


def relationships(
    column: str, parent_table: str, error_above: int = ERROR_THRESHOLD
) -> Check:
    """Build a referential integrity check against the parent table's column of the same name."""
    return Check(column, "relationships", parent=parent_table, error_above=error_above)


def expression(
    column: str, condition: str, error_above: int = ERROR_THRESHOLD
) -> Check:
    """Build a check that the column satisfies a SQL condition such as ``"> 0"``."""
    return Check(column, "expression", f"{column} {condition}", error_above=error_above)


def find_failing_rows(
    df: DataFrame,
    checks: Sequence[Check],
    read_table: Callable[[str], DataFrame],
    as_of: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each row once per failed check, tagged with ``check_name``. ``read_table`` loads parent tables by name.

    Uniqueness and relationship checks first find their violating values using only the tested column. The values
    are materialized to give Spark size statistics. As long as they are small enough to broadcast, the full rows are
    scanned once and never shuffled.
    """
    failure_conditions = {
        check.name: ~expr(check.rule_for(as_of, settings))
        for check in checks
        if check.rule
    }
    cross_row_checks = [check for check in checks if not check.rule]
    flagged_df = df
    if cross_row_checks:
        violations_df = materialize(
            union_all(
                (
                    _find_violating_values(df, check, read_table)
                    for check in cross_row_checks
                ),
                pad=True,
            )
        )
        for check in cross_row_checks:
            values_df = violations_df.filter(isnotnull(check.name)).selectExpr(
                f"{check.name} AS {check.column}", check.name
            )
            flagged_df = lookup(flagged_df, values_df, check.column)
            failure_conditions[check.name] = isnotnull(check.name)
    failures_df = flagged_df.filter(
        first_matching_label(failure_conditions).isNotNull()
    )
    return failures_df.select(
        *df.columns, explode(matching_labels(failure_conditions)).alias("check_name")
    )


def _find_violating_values(
    df: DataFrame, check: Check, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the distinct duplicated or orphaned values in a column named after the check."""
    values_df = df.filter(isnotnull(check.column)).groupBy(check.column).count()
    if check.parent:
        values_df = values_df.join(
            read_table(check.parent).select(check.column).distinct(),
            check.column,
            "anti",
        )
    else:
        values_df = values_df.filter("count > 1")
    return values_df.select(col(check.column).alias(check.name))

"""Date and time expressions. None of them depends on the session's time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    to_date,
    transform,
    trunc,
    unix_date,
    unix_micros,
)

from tillhouse.rules import LATE_ARRIVAL_THRESHOLD

EPOCH = datetime(1970, 1, 1)
MIN_EPOCH_DAY = -(2**31)


def utc_now() -> datetime:
    """Return the current time as timezone-naive UTC, matching the tables' timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``F.lit`` would apply the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate ``date_col`` to the start of its day, week, month, quarter or year. Weeks start on Monday."""
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if either is null."""
    return explode(
        transform(
            sequence(lit(0), datediff(end, start)), lambda days: date_add(start, days)
        )
    )


def to_epoch_day(date_col: Column | str) -> Column:
    """Convert a date to days since the epoch. Null maps to a sentinel that sorts before all other dates."""
    return coalesce(unix_date(date_col), lit(MIN_EPOCH_DAY))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def to_instant(timestamp_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ column to TIMESTAMP, as required by watermarks and time windows."""
    return timestamp_seconds(
        seconds_between(timestamp_ntz_literal(EPOCH), col(timestamp_col))
    )


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(EPOCH) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def is_late_arrival() -> Column:
    """Check whether a change record's ingestion lag exceeds the late-arrival threshold."""
    return col("_loaded_at") - col("_updated_at") > lit(LATE_ARRIVAL_THRESHOLD)

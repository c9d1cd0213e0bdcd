"""Column expressions for normalizing contact details and assigning conditional labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lower,
    regexp_replace,
    trim,
    when,
)


def clean_email(email: Column | str) -> Column:
    """Lowercase an email address and trim surrounding spaces. Tabs and line breaks are preserved."""
    return lower(trim(email))


def clean_phone(phone: Column | str) -> Column:
    """Remove all characters except ASCII digits and plus signs."""
    return regexp_replace(phone, "[^0-9+]", "")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )

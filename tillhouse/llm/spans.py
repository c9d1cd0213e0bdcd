"""Text span helpers. A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

_UTF32_BE_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the order of ``kinds``, then by end."""

    def with_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"], rank.alias("rank"), span["end"], span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share one placeholder."""

    def redact(utf32_bytes: Column) -> Column:
        def build_segment(span: Column, previous_end: Column) -> Column:
            """Return the text since the previous span plus this span's placeholder. A final null span adds the tail."""
            gap_length = coalesce(span["start"], length(text)) - previous_end
            gap_bytes = concat(
                lit(_UTF32_BE_BOM),
                substring(utf32_bytes, 4 * previous_end + 1, 4 * gap_length),
            )
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                gap_length >= 0, concat_ws("", decode(gap_bytes, "UTF-32"), placeholder)
            )

        # With the ends sorted independently, a span overlaps an earlier one iff it starts before the previous end.
        return array_join(
            zip_with(spans, array_prepend(sort_array(spans["end"]), 0), build_segment),
            "",
        )

    # UTF-32 is fixed-width, so an offset can be located without scanning the preceding characters.
    return when(
        size(spans) > 0, transform(array(encode(text, "UTF-32")), redact)[0]
    ).otherwise(text)

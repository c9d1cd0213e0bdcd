"""Regex-based generation of candidate PII spans, and feature extraction for each candidate.

Patterns are possessive and never restart inside a character run, so long texts match in linear time without deep
recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARACTERS = 24


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]++", "")


def is_card_number(value: Column) -> Column:
    """Check whether the value has 12 to 19 digits and passes the Luhn check."""
    doubled_digits = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(extract_digits(value)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled_digits[digit]).otherwise(digit),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


def has_byte_parts(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex whose leftmost, non-overlapping matches are candidates. Matches that satisfy ``certain`` skip scoring."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", has_byte_parts
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
    # Obfuscated email addresses, e.g. "name [at] host [dot] org".
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
    ),
    # IPv6 addresses. Also matches times of day and MAC addresses.
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])"
    ),
    # Card numbers that are adjacent to other digits or contain a typo.
    CandidateGenerator(
        "card",
        r"(?<![0-9])[3-6][0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    # Phone numbers without a country code. Also matches dates, amounts and serial numbers.
    CandidateGenerator(
        "phone", r"(?<![\w+(])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,}+"
    ),
    CandidateGenerator(
        "ssn", r"(?<![0-9-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9-])"
    ),
    CandidateGenerator(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+(?![A-Za-z0-9])",
    ),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
# Every generator requires one of these characters, so texts without any are filtered out in a single scan.
CANDIDATE_PREFILTER_PATTERN = r"[0-9@:(\[]"

# Regex features, matched against the value, its preceding context and its following context respectively.
FORMATS = {
    "date": r"^([0-9]{4}([./-])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\3[0-9]{4})\b",
    "thousands": r"^[1-9][0-9]{0,2}([ .][0-9]{3})++$",
    "area_code": r"^\([0-9]+\)",
    "three_three_four": r"^[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}$",
    "leading_zero": "^[(]?0",
    "elided_zeros": "::",
}
CUES_BEFORE = {
    "phone_cue": r"(?i)\b(phone|tel|call|mobile|cell|fax|dial|reach|contact)",
    "card_cue": r"(?i)\b(card|visa|mastercard|amex|credit|debit)",
    "identity_cue": r"(?i)\b(ssn|social security|taxpayer)",
    "bank_cue": r"(?i)\b(iban|account|bank|transfer)",
    "impersonal_cue": r"(?i)\b(order|invoice|isbn|sku|part|serial|ticket|tracking|version|build|total|ref)\b",
    "attached_before": r"[#$€£/=-]\z",
}
CUES_AFTER = {
    "unit": r"(?i)^ ?(%|(km|kg|ms|bytes|usd|eur|units|people)\b)",
    "attached_after": r"^[:/_-]?\w",
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return all candidate spans for a DataFrame of ``key`` and ``text``. Each key must map to a single text.

    Output columns are ``key``, ``generator``, ``kind``, ``start``, ``end``, ``value``, the ``before`` and ``after``
    context, and the ``certain`` flag. Offsets are computed as a running sum of match and gap lengths.
    """

    def extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        def build_match_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all("text", lit(generator.pattern), 0),
                lambda value, index: struct(
                    lit(generator_id).alias("generator"),
                    index.alias("index"),
                    value.alias("value"),
                    (length(gaps[index]) + length(value)).alias("advance"),
                    right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                    left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        matched_splits = F.filter(
            array(split("text", generator.pattern)), lambda gaps: size(gaps) > 1
        )
        return flatten(transform(matched_splits, build_match_structs))

    matches = concat(
        *(
            extract_matches(generator_id, generator)
            for generator_id, generator in enumerate(GENERATORS)
        )
    )
    candidates = texts.filter(col("text").rlike(CANDIDATE_PREFILTER_PATTERN)).select(
        "key", inline_outer(matches)
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "generator").orderBy("index"))
        .cast("int")
    )
    certainty_checks = (
        when(col("generator") == generator_id, generator.certain(col("value")))
        for generator_id, generator in enumerate(GENERATORS)
    )
    span_columns = {
        "kind": lit([generator.kind for generator in GENERATORS])[col("generator")],
        "start": end - length("value"),
        "end": end,
        "certain": coalesce(*certainty_checks),
    }
    return (
        candidates.filter("value IS NOT NULL")
        .distinct()
        .withColumns(span_columns)
        .drop("index", "advance")
    )


def features() -> dict[str, Column]:
    """Return integer feature columns for a candidate's format and context, keyed by name."""
    value = col("value")

    def count_chars(char_class: str) -> Column:
        return length(value) - length(regexp_replace(value, f"[{char_class}]++", ""))

    feature_columns = {
        **{
            f"from_generator_{i}": col("generator") == i for i in range(len(GENERATORS))
        },
        "length": length(value),
        "digits": count_chars("0-9"),
        "letters": count_chars("A-Za-z"),
        "spaces": count_chars(" "),
        "dashes": count_chars("-"),
        "dots": count_chars("."),
        "colons": count_chars(":"),
        "last_group": length(regexp_extract(reverse(value), r"^\w*", 0)),
        "passes_luhn": is_card_number(value),
        **{name: value.rlike(pattern) for name, pattern in FORMATS.items()},
        **{name: col("before").rlike(pattern) for name, pattern in CUES_BEFORE.items()},
        **{name: col("after").rlike(pattern) for name, pattern in CUES_AFTER.items()},
    }
    return {name: feature.cast("int") for name, feature in feature_columns.items()}

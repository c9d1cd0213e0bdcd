"""Synthetic PII training data for users without labelled data. Values are random, in common formats, and not real.

In a template, ``#`` is a digit, ``N`` a digit from 2 to 9, ``H`` a hexadecimal digit and ``?`` a lowercase letter.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    from_json,
    lit,
    shiftright,
    size,
    split,
    substring,
    transform,
    try_mod,
    xxhash64,
)

PLACEHOLDERS = {
    "#": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}

# Templates for the text before a value.
NEUTRAL_PREFIXES = ["", "???? ??? ", "??? ?????? ?? ", "?????, ", "????: ", "?????.\n"]
PHONE_PREFIXES = [
    "Phone: ",
    "Tel. ",
    "call me on ",
    "my mobile is ",
    "fax ",
    "reach us at ",
    "Contact: ",
    "cell ",
]
CARD_PREFIXES = [
    "card number ",
    "Visa ",
    "my credit card is ",
    "Card: ",
    "debit card no. ",
]
SSN_PREFIXES = ["SSN ", "SSN: ", "social security number ", "taxpayer id "]
BANK_PREFIXES = ["IBAN ", "IBAN: ", "transfer it to ", "bank account "]
NON_PII_PREFIXES = [
    "order ",
    "Invoice no. ",
    "part ",
    "serial ",
    "ticket ",
    "tracking ",
    "ref: ",
    "SKU ",
    "???/",
    "??=",
]

# Templates for the text after a value.
PROSE_SUFFIXES = ["", ".", ", ???? ???", " ?? ?????", ".\n???? ??"]
UNIT_SUFFIXES = [" km", " bytes", " USD", " EUR", " units", " people"]
EXPIRY_SUFFIXES = ["", " 0#/2#"]

DATE_TEMPLATES = [
    "20##-0#-1#",
    "0#/1#/20##",
    "1#.0#.19##",
    "20##-0#-2# 1#:3#:0#",
    "19##-20##",
    "0#:4#:5#",
]
AMOUNT_TEMPLATES = [
    "N ### ###",
    "N## ### ###",
    "N.###.###",
    "N#####.##",
    "N.########",
    "0.#######",
]
CODE_TEMPLATES = [
    "978-#-###-#####-#",
    "N#.#.N###.###",
    "N##.N##.N##.N##",
    "HH:HH:HH:HH:HH:HH",
    32 * "H",
]
NUMBER_SEQUENCE_TEMPLATES = [
    "# # # # # # # #",
    "N# N# N# N# N#",
    "#### #### #### ####",
    "4" + 15 * "#",
    "+N#.##",
    "N##-N###",
]

# Each spec is (PII kind or None for negative examples, value templates, prefixes, suffixes).
EXAMPLE_SPECS = [
    (
        "email",
        [
            "????? [at] ?????? [dot] ???",
            "???.????(at)?????.??",
            "??## (at) ????(dot)??",
        ],
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        PROSE_SUFFIXES,
    ),
    (
        "ip",
        [
            "2HHH:HHHH:HH:HHHH:H:HHHH:HHH:HHHH",
            "2HHH:HHH::HHHH:H",
            "fe80::HHHH:HHH:HHHH:HHHH",
        ],
        NEUTRAL_PREFIXES,
        PROSE_SUFFIXES,
    ),
    (
        "card",
        [
            "4### #### #### ####",
            "5###-####-####-####",
            "4###############",
            "37## ###### #####",
        ],
        CARD_PREFIXES,
        EXPIRY_SUFFIXES,
    ),
    (
        "phone",
        ["(N##) N##-####", "N##-N##-####", "N##.N##.####", "(0##) #### ####"],
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        PROSE_SUFFIXES,
    ),
    (
        "phone",
        ["0N ## ## ## ##", "0N# #### ####", "0N### ######", "0N#/#######"],
        NEUTRAL_PREFIXES + PHONE_PREFIXES,
        PROSE_SUFFIXES,
    ),
    (
        "phone",
        ["N#########", "0N#########", "N##-####", "N## ### ###", "N## ### ####"],
        PHONE_PREFIXES,
        PROSE_SUFFIXES,
    ),
    ("ssn", ["###-##-####"], NEUTRAL_PREFIXES + SSN_PREFIXES, PROSE_SUFFIXES),
    ("ssn", ["### ## ####", "#########"], SSN_PREFIXES, PROSE_SUFFIXES),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB## WEST #### #### #### ##", "FR" + 25 * "#"],
        NEUTRAL_PREFIXES + BANK_PREFIXES,
        PROSE_SUFFIXES,
    ),
    ("iban", ["BE## #### #### ####", "AT" + 18 * "#"], BANK_PREFIXES, PROSE_SUFFIXES),
    (None, DATE_TEMPLATES, NEUTRAL_PREFIXES + PHONE_PREFIXES, PROSE_SUFFIXES),
    (None, AMOUNT_TEMPLATES, [*NEUTRAL_PREFIXES, "$"], UNIT_SUFFIXES + PROSE_SUFFIXES),
    (
        None,
        [length * "#" for length in range(2, 25)],
        NEUTRAL_PREFIXES + NON_PII_PREFIXES,
        [*PROSE_SUFFIXES, *UNIT_SUFFIXES, "???"],
    ),
    (
        None,
        ["N##-N##-####", "###-##-####", "####-####-####-####", "AB##CDEF####"],
        NON_PII_PREFIXES,
        PROSE_SUFFIXES,
    ),
    (None, CODE_TEMPLATES, NEUTRAL_PREFIXES + NON_PII_PREFIXES, PROSE_SUFFIXES),
    (None, NUMBER_SEQUENCE_TEMPLATES, NEUTRAL_PREFIXES, PROSE_SUFFIXES),
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate rows of synthetic ``text`` with their ground-truth PII ``spans``."""

    def random_int(*salts: Column | str) -> Column:
        return F.abs(shiftright(xxhash64(lit(seed), "id", *map(lit, salts)), 1))

    def render_template(field: str) -> Column:
        def fill_placeholder(character: Column, index: Column) -> Column:
            placeholders = from_json(
                lit(json.dumps(PLACEHOLDERS)), "map<string, string>"
            )
            choices = coalesce(placeholders[character], character)
            return substring(
                choices, try_mod(random_int(field, index), F.length(choices)) + 1, 1
            )

        templates = col("case")[field]
        return array_join(
            transform(
                split(templates[random_int(field) % size(templates)], ""),
                fill_placeholder,
            ),
            "",
        ).alias(field)

    specs_json = json.dumps(
        [
            dict(zip(("kind", "value", "before", "after"), spec))
            for spec in EXAMPLE_SPECS
        ]
    )
    schema = "array<struct<kind string, value array<string>, before array<string>, after array<string>>>"
    spec = from_json(lit(specs_json), schema)[col("id") % len(EXAMPLE_SPECS)]
    specs = spark.range(n_examples, numPartitions=2).withColumn("case", spec)
    span_sql = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return specs.select(
        "case.kind", *map(render_template, ("before", "value", "after"))
    ).selectExpr(
        "before || value || after AS text",
        f"filter(array({span_sql}), span -> span.kind IS NOT NULL) AS spans",
    )

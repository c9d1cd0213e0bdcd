"""Scan documents for credentials.

Three regex rules detect the obvious cases. In addition, every long sequence of token characters is a *candidate*,
scored by the likelihood ratio of its format between the best credential automaton and the best non-secret automaton.
Shorter sequences are also candidates, down to the length of the shortest credential in the training data.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import cycle

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.ordering import bounded_sample
from tillhouse.llm.runtime import ship_library, stored
from tillhouse.llm.secrets.automata import Automaton, infer_automaton, shape_of
from tillhouse.llm.secrets.examples import NON_SECRET_FAMILY, generate_seed_examples
from tillhouse.llm.spans import sort_spans

# Regex detection rules. A match counts only if its last group has at least ``MIN_SECRET_LENGTH`` characters.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_LENGTH = 6
# Candidates at least this long can match any family; shorter ones only match families with equally short examples.
MIN_LONG_TOKEN_LENGTH = 20
LEARNED_KIND = "format"
KINDS = (*RULES, LEARNED_KIND)
# Longer values are scored but excluded from training. Fitting a family's automaton requires ``MIN_EXAMPLES`` examples.
MAX_EXAMPLE_LENGTH = 256
MIN_EXAMPLES = 20

_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, family string, log_odds double>>"
)


@dataclass(frozen=True)
class FormatModel:
    """A format classifier with one automaton per credential family and per non-secret family.

    ``shortest`` maps each family that has short examples to its minimum unpadded length.
    """

    automata: dict[str, Automaton]
    shortest: dict[str, int] = field(default_factory=dict)

    def score(self, value: str) -> tuple[str | None, float]:
        """Return the most likely credential family, if any, and its log odds against the best non-secret family."""
        shape = shape_of(value)
        length = _unpadded_length(value)
        automata = (
            self.automata
            if length >= MIN_LONG_TOKEN_LENGTH
            else self.automata | _fit_non_secret_prefix_automata()
        )
        log_likelihoods = {
            name: automaton.log_likelihood(shape)
            for name, automaton in automata.items()
            if _is_non_secret(name)
            or length >= self.shortest.get(name, MIN_LONG_TOKEN_LENGTH)
        }
        non_secret_score = max(
            log_likelihoods.pop(name)
            for name in list(log_likelihoods)
            if _is_non_secret(name)
        )
        if not log_likelihoods:
            return None, -math.inf
        family = max(log_likelihoods, key=log_likelihoods.get)
        return family, log_likelihoods[family] - non_secret_score


def label_by_rules(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Label each long candidate ``value`` with a ``family``: the rule that matches it exactly, or else ``ordinary``.

    Short values that match a rule are also labelled. Other short candidates are not labelled as non-secret, because
    the seed examples cannot identify which of them are credentials that the rules missed.
    """
    ship_library(documents.sparkSession)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            labels = {
                (row, candidate.span()): (NON_SECRET_FAMILY, candidate[0])
                for row, candidate in _find_matches(
                    texts, _candidate_pattern(MIN_LONG_TOKEN_LENGTH)
                )
            }
            for kind, row, match in _find_rule_matches(texts):
                location, value = (row, match.span(match.lastindex)), match[
                    match.lastindex
                ].rstrip(".")
                if (
                    location in labels
                    or _unpadded_length(value) < MIN_LONG_TOKEN_LENGTH
                ):
                    labels[location] = kind, value
            if labels:
                families, values = zip(
                    *(labels[location] for location in sorted(labels))
                )
                yield pa.record_batch({"family": families, "value": values})

    return documents.select(col(text_col).cast("string")).mapInArrow(
        label_batches, "family string, value string"
    )


def fit_formats(
    labelled: DataFrame | None = None, max_examples: int = 5000
) -> FormatModel:
    """Fit automata to the seed examples and at most ``max_examples`` distinct rows of ``family`` and ``value``.

    Rows are dropped if they contain a null or their value is not a sequence of at least ``MIN_SECRET_LENGTH`` token
    characters. Values labelled non-secret that the seed model scores as credentials are dropped as likely mislabelled.
    """
    seed_shapes, seed_model = _fit_seed_model()
    if labelled is None:
        return seed_model
    is_candidate = col("value").rlike(rf"\A{_candidate_pattern(2)}\z")
    is_valid = is_candidate & F.length("value").between(
        MIN_SECRET_LENGTH, MAX_EXAMPLE_LENGTH
    )
    examples = stored(
        labelled.select("family", "value").dropna().where(is_valid).distinct()
    )
    shapes = {}
    for family, value in bounded_sample(
        examples, ["value", "family"], max_examples
    ).collect():
        if not _is_non_secret(family) or seed_model.score(value)[1] < 0:
            shapes.setdefault(family, Counter())[shape_of(value)] += 1
    shapes = {
        family: counts + seed_shapes.get(family, Counter())
        for family, counts in sorted(shapes.items())
    }
    automata = {
        family: infer_automaton(counts)
        for family, counts in shapes.items()
        if counts.total() >= MIN_EXAMPLES
    }
    min_lengths = {
        family: min(map(_unpadded_length, shapes[family]))
        for family in automata
        if not _is_non_secret(family)
    }
    shortest = {
        family: length
        for family, length in min_lengths.items()
        if length < MIN_LONG_TOKEN_LENGTH
    }
    return FormatModel(seed_model.automata | automata, shortest)


def with_secrets(
    documents: DataFrame,
    model: FormatModel,
    min_log_odds: float = 7,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column of spans sorted by position. Spans of kind ``format`` include a family and log odds.

    All leftmost, non-overlapping matches of each rule are kept. A candidate is added if it scores at least
    ``min_log_odds``, unless a rule matches exactly the same span. Null or empty text has no spans, duplicate rows each
    get their own spans, and an existing ``secrets`` column is replaced. No shuffle is needed.
    """
    ship_library(documents.sparkSession)
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    candidate_pattern = _candidate_pattern(
        min(model.shortest.values(), default=MIN_LONG_TOKEN_LENGTH)
    )

    @arrow_udf(_SPANS_SCHEMA)
    def find_secrets(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        rule_spans = set()
        for kind, row, match in _find_rule_matches(texts):
            spans[row].append((kind, *match.span(), None, None))
            rule_spans.add((row, match.span()))
        cached_score = lru_cache(maxsize=2**16)(
            model.score
        )  # Short candidates are mostly words, so shapes repeat.
        for row, match in _find_matches(texts, candidate_pattern):
            family, log_odds = cached_score(shape_of(match[0]))
            if log_odds >= min_log_odds and (row, match.span()) not in rule_spans:
                spans[row].append((LEARNED_KIND, *match.span(), family, log_odds))
        return pa.array(spans, spans_type)

    return documents.withColumn(
        "secrets", sort_spans(find_secrets(col(text_col).cast("string")), KINDS)
    )


@cache
def _fit_seed_model() -> tuple[dict[str, Counter], FormatModel]:
    shapes = {
        family: Counter(map(shape_of, values))
        for family, values in generate_seed_examples().items()
    }
    return shapes, FormatModel(
        {family: infer_automaton(counts) for family, counts in shapes.items()}
    )


@cache
def _fit_non_secret_prefix_automata() -> dict[str, Automaton]:
    """Fit automata to prefixes of the non-secret seed examples, so short length alone does not imply a credential."""
    lengths = range(MIN_SECRET_LENGTH, MIN_LONG_TOKEN_LENGTH)
    return {
        f"{family}/short": infer_automaton(
            Counter(
                shape[:end] for shape, end in zip(counts.elements(), cycle(lengths))
            )
        )
        for family, counts in _fit_seed_model()[0].items()
        if _is_non_secret(family)
    }


def _candidate_pattern(min_length: int) -> str:
    """Build a regex for ``min_length`` or more token characters, with optional ``=`` padding and no trailing dot."""
    return rf"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{{{min_length - 2},}}[A-Za-z0-9+/_-]={{0,2}})"


def _unpadded_length(value: str) -> int:
    return len(value.rstrip("="))


def _is_non_secret(family: str) -> bool:
    return family.partition("/")[0] == NON_SECRET_FAMILY


def _find_rule_matches(texts: pa.Array) -> Iterator[tuple[str, int, re.Match]]:
    for kind, pattern in RULES.items():
        for row, match in _find_matches(texts, pattern):
            if len(match[match.lastindex]) >= MIN_SECRET_LENGTH:
                yield kind, row, match


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs. Arrow's much faster regex engine prefilters rows, then ``re`` locates matches."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match

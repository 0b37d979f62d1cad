"""Detect credentials in text using only built-in DataFrame functions, without a shuffle.

Regex rules match secrets with known formats. In addition, every long token goes through the
statistical tests in ``randomness``, which detect keys of any format by their lack of structure.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    concat,
    length,
    lit,
    regexp_extract,
    transform,
)

from starloom.llm.arrays import bind_once, find_match_spans, make_struct
from starloom.llm.randomness import (
    SYMBOL,
    select_discoveries,
    false_discovery_probability,
)
from starloom.llm.rows import text_or_empty


class SecretRule(NamedTuple):
    """A rule that reports ``pattern`` matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
)
RANDOM_KIND = "random"


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    false_discovery_rate: float = 0.05,
    min_token_length: int = 20,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding in ``text``.

    A finding spans either a rule's full match or a token of kind ``RANDOM_KIND``.
    ``false_discovery_rate`` is the expected fraction of a document's random-token findings that are
    ordinary text. Offsets are zero-based code points, with the end exclusive. Findings of different
    kinds may overlap; they are sorted by start, then by rule order, with random tokens last. Null
    or empty text has no findings.
    """
    kinds = lit([*(rule.kind for rule in rules), RANDOM_KIND])

    def tag_spans(kind_idx: int, spans: Column) -> Column:
        return transform(
            spans,
            lambda span: make_struct(
                start=span.start, place=lit(kind_idx), end=span.end
            ),
        )

    def find_secrets(text: Column) -> Column:
        spans = [_rule_spans(text, rule) for rule in rules]
        spans.append(
            _random_spans(text, false_discovery_rate, max(min_token_length, 2))
        )
        sorted_spans = array_sort(
            concat(*(tag_spans(*indexed_spans) for indexed_spans in enumerate(spans)))
        )
        return transform(
            sorted_spans,
            lambda span: make_struct(
                kind=kinds[span.place], start=span.start, end=span.end
            ),
        )

    return documents.withColumn("secrets", bind_once(text_or_empty(), find_secrets))


def _rule_spans(text: Column, rule: SecretRule) -> Column:
    def meets_min_length(span: Column) -> Column:
        captured = (
            regexp_extract(span.text, rule.pattern, rule.group)
            if rule.group
            else span.text
        )
        return length(captured) >= rule.min_length

    return F.filter(find_match_spans(text, rule.pattern), meets_min_length)


def _random_spans(text: Column, max_fdr: float, min_length: int) -> Column:
    def score_span(span: Column) -> Column:
        return make_struct(
            chance=false_discovery_probability(span.text),
            start=span.start,
            end=span.end,
        )

    return select_discoveries(
        transform(find_match_spans(text, f"{SYMBOL}{{{min_length},}}"), score_span),
        max_fdr,
    )

"""Array expressions that run in near-linear time in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may re-evaluate it in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array using a stride-doubling scan.

    Appending to an accumulator in a fold would copy the array for every element.
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(values))))
        strides = transform(steps, lambda step: F.pow(2.0, step).cast("int"))
        return aggregate(strides, values, scan_step)

    return bind_once(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``text``.

    Offsets are zero-based, measured in code points and end-exclusive. They are derived from the
    cumulative lengths of the matches and the gaps between them, only for texts with a match.
    """

    def build_span(match: Column, end: Column) -> Column:
        return make_struct(start=end - length(match), end=end, text=match)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_sums(lengths), build_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans)

"""String matching, code lookup and normalization helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_distinct,
    create_map,
    lit,
    nullif,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "n/a"


def match_key(column: Column | str) -> Column:
    """Normalize a string key so that comparisons ignore case and trailing spaces."""
    return upper(rtrim(column))


def decode_codes(
    code: Column | str, labels: Mapping[str, str], default: Column | str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces, or return ``default``."""
    map_entries = [
        lit(text) for key, label in labels.items() for text in (key.upper(), label)
    ]
    label = try_element_at(create_map(*map_entries), upper(trim(code)))
    return coalesce(label, lit(default))


def normalize_synonyms(
    column: Column | str,
    synonyms: Mapping[str, Sequence[str]],
    default: Column | str = UNKNOWN,
) -> Column:
    """Map each listed synonym to its canonical label, and any other value to ``default``."""
    labels = {
        variant: label for label, variants in synonyms.items() for variant in variants
    }
    return decode_codes(column, labels, default)


def normalize_aliases(
    column: Column | str, aliases: Mapping[str, Sequence[str]]
) -> Column:
    """Map aliases to canonical names and blanks or nulls to ``UNKNOWN``. Trim all other values."""
    fallback = coalesce(trim(column), lit(UNKNOWN))
    return normalize_synonyms(column, {**aliases, UNKNOWN: [""]}, default=fallback)


def split_composite_key(key: Column | str, prefix_length: int) -> tuple[Column, Column]:
    """Split ``AA-BB-rest`` into the normalized prefix ``AA_BB`` and the suffix ``rest``."""
    prefix = replace(substring(key, 1, prefix_length), lit("-"), lit("_"))
    return prefix, substr(key, lit(prefix_length + 2))


def strip_prefix(key: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, ignoring case."""
    has_prefix = upper(substring(key, 1, len(prefix))) == prefix.upper()
    return substr(key, when(has_prefix, len(prefix) + 1).otherwise(1))


def remove_hyphens(key: Column | str) -> Column:
    """Remove every hyphen."""
    return replace(key, lit("-"))


def coalesce_known(*columns: Column | str) -> Column:
    """Return the first value, in priority order, that is not null or unknown, else ``UNKNOWN``."""
    unknown = lit(UNKNOWN)
    return coalesce(*[nullif(column, unknown) for column in columns], unknown)


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def count_distinct_keys(column: Column | str) -> Column:
    """Count the distinct non-null string keys after normalization."""
    return count_distinct(match_key(column))

"""Data quality checks. Each returns the violating rows, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    rtrim,
    struct,
    trim,
    when,
)

from starloom.functions.dates import is_after_any, parse_int_date
from starloom.functions.measures import has_invalid_measures
from starloom.functions.text import match_key
from starloom.operators.joins import lookup_all, union_all
from starloom.operators.ordering import add_row_numbers


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``pk_count``."""
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    counts = df.groupBy(*keys).agg(count("*").alias("pk_count"))
    return counts.filter(f"pk_count > 1 OR {has_null_key}")


def find_duplicate_text_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum raw value of each duplicate key, ignoring case and trailing spaces."""
    groups = df.groupBy(match_key(key).alias("_key"))
    counts = groups.agg(F.min(key).alias(key), count("*").alias("row_count"))
    return counts.filter("row_count > 1").drop("_key")


def find_padded_values(df: DataFrame, column: str, trailing: bool = False) -> DataFrame:
    """Return rows where ``column`` has leading spaces or, with ``trailing``, spaces at either end.

    Trailing spaces are allowed by default because key matching ignores them.
    """
    value = col(column) if trailing else rtrim(column)
    return df.filter(value != trim(column))


def find_negative_or_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return df.filter(isnull(column) | (col(column) < 0))


def find_out_of_sequence(df: DataFrame, first_col: str, *later_cols: str) -> DataFrame:
    """Return rows where any of ``later_cols`` is earlier than ``first_col``. Nulls are ignored."""
    return df.filter(is_after_any(first_col, *later_cols))


def find_invalid_int_dates(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per invalid yyyyMMdd integer date, with the reason. Nulls are ignored."""

    def validate_date(column: str) -> Column:
        value = col(column)
        reason = (
            when(value <= 0, "not_positive")
            .when(~value.between(10_000_000, 99_999_999), "length")
            .when(value.isNotNull() & parse_int_date(column).isNull(), "no_such_day")
        )
        return struct(lit(column), nullifzero(value), reason)

    results = df.select(*keep, inline(array(*map(validate_date, columns))))
    return results.toDF(*keep, "column_name", "raw_value", "reason").filter(
        "reason IS NOT NULL"
    )


def find_invalid_measures(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return the distinct invalid combinations of measures, numbered in ascending order."""
    measures = [amount_col, quantity_col, price_col]
    combinations = (
        df.filter(has_invalid_measures(*measures)).select(*measures).distinct()
    )
    return add_row_numbers(combinations, measures, "sort_position")


def find_join_fanout(
    left_df: DataFrame, key: str, joins: Sequence[tuple[DataFrame, str]]
) -> DataFrame:
    """Return rows that would fan out in left joins on a text key, with the resulting ``row_count``.

    The fan-out is computed from per-key counts, so the duplicated rows are never materialized.
    """
    count_cols = [f"_matches_{i}" for i in range(len(joins))]
    counts = [
        (right_df.groupBy(match_key(right_key)).count().toDF("_key", count_col), "_key")
        for (right_df, right_key), count_col in zip(joins, count_cols)
    ]
    fanout = " * ".join(f"coalesce({count_col}, 1)" for count_col in count_cols)
    joined = lookup_all(left_df.withColumn("_key", match_key(key)), counts)
    return joined.select(*left_df.columns, expr(f"{fanout} AS row_count")).filter(
        "row_count > 1"
    )


def compute_key_coverage(
    key_name: str, sources: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Return per-source row counts for every text key found in any source."""
    keys = union_all(
        df.select(match_key(key).alias(key_name), lit(True).alias(source))
        for source, (df, key) in sources.items()
    )
    counts = [count(source).alias(source) for source in sources]
    return keys.filter(isnotnull(key_name)).groupBy(key_name).agg(*counts)

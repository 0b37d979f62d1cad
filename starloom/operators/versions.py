"""Versioned records: deduplication, validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    isnull,
    last,
    lead,
    struct,
    year,
)

from starloom.operators.joins import lookup, union_all
from starloom.operators.ordering import Columns, add_lead_value
from starloom.operators.sizing import materialize_if_shuffled
from starloom.sources.scratch import materialize


def latest_first_order(
    df: DataFrame, keys: Sequence[str], date: str
) -> list[Column | str]:
    """Return the sort order for a key's records: ``date`` descending, nulls last.

    The remaining columns break ties, so the result does not depend on the physical row order.
    """
    return [
        desc_nulls_last(date),
        *(name for name in df.columns if name not in (*keys, date)),
    ]


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str
) -> DataFrame:
    """Keep the first ``limit`` rows per key according to ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies this window group limit both before and after the shuffle, so each task
    shuffles at most ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {limit}")


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Return the latest record for each key. Records with a null key are dropped."""
    return first_per_key(
        df.dropna(subset=list(keys)), keys, latest_first_order(df, keys, date)
    )


def build_validity_intervals(
    df: DataFrame, keys: Columns, start: str, end: str
) -> DataFrame:
    """Set ``end`` to the day before the ``start`` of the key's next version, or null for the last.

    Ties on ``start`` are broken by the remaining columns.
    """
    order_by = [start, *(name for name in df.columns if name != start)]
    with_next_start = add_lead_value(df, keys, order_by, start, "_next_start")
    return with_next_start.withColumn(end, expr("_next_start - INTERVAL 1 DAY")).drop(
        "_next_start"
    )


def filter_current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the current versions, whose ``end`` is null."""
    return df.filter(isnull(end))


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date: str,
    start: str,
    preference: Columns,
) -> DataFrame:
    """Join each row to the version of its ``key`` with the latest ``start`` on or before its ``date``.

    ``preference`` breaks ties between versions that start on the same day. No rows are dropped or
    duplicated. The join is on key and year, so a row is compared with at most 366 versions however
    long the history is. A version is only replicated to later years in which ``df`` has its key.
    """
    # Deduplicate to one version per key and day, so the number of days bounds the window size.
    daily_versions = first_per_key(
        versions.dropna(subset=[key, start]), [key, start], preference
    )
    next_start = lead(start).over(Window.partitionBy(key).orderBy(start))
    intervals = daily_versions.withColumn("_until", next_start)
    with_year = materialize_if_shuffled(df.withColumn("_year", year(date)))
    required_years = with_year.select(key, "_year").dropna().distinct()
    versions_by_year = materialize(
        _bucket_versions_by_year(intervals, required_years, key, start)
    )
    in_interval = expr(
        f"`{start}` <= `{date}` AND (_until IS NULL OR `{date}` < _until)"
    )
    return lookup(with_year, versions_by_year, [key, "_year"], in_interval).drop(
        "_year", "_until"
    )


def _bucket_versions_by_year(
    intervals: DataFrame, required_years: DataFrame, key: str, start: str
) -> DataFrame:
    """Assign each version to its start year and forward-fill the latest one into each required year."""
    version = struct(*(name for name in intervals.columns if name != key)).alias(
        "_version"
    )
    by_start_year = intervals.select(key, year(start).alias("_year"), version)
    window = Window.partitionBy(key).orderBy(
        "_year", col("_version")[start].asc_nulls_first()
    )
    latest_version = last("_version", ignorenulls=True).over(window)
    forward_filled = union_all([by_start_year, required_years]).withColumn(
        "_version", latest_version
    )
    return forward_filled.filter("_version IS NOT NULL").select(
        key, "_year", "_version.*"
    )

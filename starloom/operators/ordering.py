"""Row numbers, running totals and lead values without sorting a large table or group in one task.

Spark processes each window partition in a single task. When that would be too large, the rows
are range-partitioned and sorted instead. Each partition is processed independently, and a summary
with one row per partition supplies the values needed from the others.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.sizing import fits_broadcast, find_hot_keys
from starloom.sources.scratch import materialize

Columns = Sequence[Column | str]

_GROUP = "_group"
_BLOCK = "_block"
_SLOT = "_slot"
_TIE = "_tie"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: Columns, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers, ordered by ``order_by``."""
    partitioned = _range_partition_rows(df, order_by)
    (partition_offset,) = _get_partition_offsets(partitioned, [lit(1)])
    return partitioned.select(
        (partition_offset + F.expr(f"{_SLOT} + {start}")).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, order_by: Columns, within: Columns = (), **values: Column
) -> DataFrame:
    """Add a running total, including the current row, for each named integer expression.

    Totals reset for each ``within`` group. Nulls count as 0, and a running total of
    the constant 1 is a row number.
    """
    value_exprs = {name: zeroifnull(value) for name, value in values.items()}
    if within and not _has_skewed_group(df, within):
        window = Window.partitionBy(*within).orderBy(*order_by)
        source, offsets = df, [lit(0)] * len(value_exprs)
    elif within:
        window = Window.partitionBy(_GROUP, _BLOCK).orderBy(_SLOT)
        preceding_window = _group_partitions_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_sums = [
            zeroifnull(F.sum(F.sum(expr)).over(preceding_window))
            for expr in value_exprs.values()
        ]
        source, offsets = _split_groups_by_partition(df, within, order_by, prefix_sums)
    else:
        window = Window.partitionBy(_BLOCK).orderBy(_SLOT)
        source = _range_partition_rows(df, order_by)
        offsets = _get_partition_offsets(source, list(value_exprs.values()))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [
        (offset + F.sum(expr).over(running_window)).alias(name)
        for (name, expr), offset in zip(value_exprs.items(), offsets)
    ]
    return source.select(*df.columns, *totals)


def add_lead_value(
    df: DataFrame, within: Columns, order_by: Columns, input_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the next row's ``input_col``, or null for the last row of a group."""
    if not _has_skewed_group(df, within):
        return df.withColumn(
            output_col,
            lead(input_col).over(Window.partitionBy(*within).orderBy(*order_by)),
        )
    next_partition_first = lead(min_by(input_col, _SLOT)).over(
        _group_partitions_window()
    )
    partitioned, (boundary_value,) = _split_groups_by_partition(
        df, within, order_by, [next_partition_first]
    )
    window = Window.partitionBy(_GROUP, _BLOCK).orderBy(_SLOT)
    is_last_in_partition = lead(_SLOT).over(window).isNull()
    lead_value = when(is_last_in_partition, boundary_value).otherwise(
        lead(input_col).over(window)
    )
    return partitioned.select(*df.columns, lead_value.alias(output_col))


def _has_skewed_group(df: DataFrame, within: Columns) -> bool:
    return not fits_broadcast(df) and bool(find_hot_keys(df, xxhash64(*within)))


def _range_partition_rows(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's partition id and position within it.

    A tiebreaker lets equal rows be split across partitions. It is assigned after a local sort,
    so it is deterministic across task retries. The result is materialized because Spark
    resamples the range boundaries each time it evaluates the plan.
    """
    with_tiebreaker = df.sortWithinPartitions(
        *order_by, xxhash64(*df.columns)
    ).withColumn(_TIE, monotonically_increasing_id())
    partitioned = (
        with_tiebreaker.repartitionByRange(*order_by, _TIE)
        .sortWithinPartitions(*order_by)
        .drop(_TIE)
    )
    return materialize(
        partitioned.selectExpr(
            "*",
            f"spark_partition_id() AS {_BLOCK}",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS {_SLOT}",
        )
    )


def _get_partition_offsets(
    partitioned: DataFrame, exprs: Sequence[Column]
) -> list[Column]:
    """Return each expression's sum over all preceding partitions. Collects one row per partition."""
    summary = (
        partitioned.groupBy(_BLOCK).agg(*[F.sum(expr) for expr in exprs]).collect()
    )
    sums = {partition: partition_sums for partition, *partition_sums in summary}

    def build_offset_expr(index: int) -> Column:
        totals = (
            sums[partition][index] if partition in sums else 0
            for partition in range(max(sums, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in itertools.accumulate(totals, initial=0)
        )
        return F.expr(f"array({offsets})[{_BLOCK}]")

    return [build_offset_expr(index) for index in range(len(exprs))]


def _split_groups_by_partition(
    df: DataFrame, within: Columns, order_by: Columns, agg_exprs: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Range-partition the groups and join each row to the aggregates for its group and partition."""
    partitioned = _range_partition_rows(df, [*within, *order_by]).withColumn(
        _GROUP, struct(*within)
    )
    agg_cols = [f"_carried_{index}" for index in range(len(agg_exprs))]
    aggregates = (
        partitioned.groupBy(_GROUP, _BLOCK)
        .agg(*agg_exprs)
        .toDF(_GROUP, _BLOCK, *agg_cols)
    )
    return partitioned.join(aggregates, [_GROUP, _BLOCK]), [
        col(name) for name in agg_cols
    ]


def _group_partitions_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_BLOCK)

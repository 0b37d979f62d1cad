"""Size estimates and skew checks for choosing an execution strategy. They never affect results."""

import math
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, when

from starloom.session import with_isolated_session, get_shuffle_partitions
from starloom.sources.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.starloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# A key outside the top 1,000 holds under 0.1% of the rows, which adaptive execution can balance.
_MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a group at the size limit.
_PROBE_ROWS = 200
# In a hash table, rows take about 20 times their on-disk or shuffle size.
_TASK_BYTES = 8 << 20
_MAX_TASKS = 20_000
_UNKNOWN_SIZE = (1 << 63) - 1
_OPEN_FILES = 32
# More scans than this would cost more than the shuffle they avoid.
_MAX_DIRECT_PASSES = 3
_SHUFFLE_NODE_PATTERN = re.compile(r"^[ :+-]*(Aggregate|Join|Window)\b", re.MULTILINE)
_SCAN_NODE_PATTERN = re.compile(
    r"[ +-]*((Project|Filter|Generate) .*|Relation .* parquet)"
)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, a pessimistic bound after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a single key's rows are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame if its plan needs a shuffle, so that it is cheap to read twice."""
    if fits_broadcast(rows):
        return rows
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return materialize(rows) if _SHUFFLE_NODE_PATTERN.search(plan) else rows


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Bind a large DataFrame to a session with concurrent output file writers enabled.

    Without them, each task first sorts (and spills) all of its rows by output partition. A task
    still falls back to sorting its remaining rows once it reaches the open file limit.
    """
    if fits_broadcast(rows):
        return rows
    return with_isolated_session(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES)}
    )


def plan_direct_write_partitions(
    rows: DataFrame, partition_expr: Column
) -> list[list[str]]:
    """Return the output partitions large enough for each task to write a file without a shuffle.

    Partitions are batched to fit a task's open file limit. Each batch takes one pass over ``rows``,
    so the result is empty unless the plan is a deterministic file scan.
    """
    if fits_broadcast(rows):
        return []
    plan = rows._jdf.queryExecution().optimizedPlan()
    plan_nodes = plan.toString().splitlines()
    if not plan.deterministic() or not all(
        map(_SCAN_NODE_PATTERN.fullmatch, plan_nodes)
    ):
        return []
    sizes = find_hot_keys(rows, partition_expr)
    min_rows = rows.rdd.getNumPartitions() * get_max_group_rows(rows.sparkSession) / 2
    large_partitions = [
        partition
        for partition, size in sizes.items()
        if partition is not None and size >= min_rows
    ]
    selected = sorted(large_partitions, key=sizes.get, reverse=True)[
        : _MAX_DIRECT_PASSES * (_OPEN_FILES - 1)
    ]
    # Stay below the open file limit, since a task falls back to sorting as soon as it reaches it.
    num_passes = math.ceil(len(selected) / (_OPEN_FILES - 1))
    return [selected[offset::num_passes] for offset in range(num_passes)]


def compute_with_scaled_shuffle(aggregated: DataFrame) -> DataFrame:
    """Compute an aggregation with many intermediate groups, such as exact distinct counts.

    The shuffle partition count scales with the input file size to keep the data per task bounded.
    """
    settings = get_scaled_shuffle_settings(aggregated)
    return materialize(aggregated, settings) if settings else aggregated


def get_scaled_shuffle_settings(rows: DataFrame) -> dict[str, str]:
    """Return shuffle settings scaled to the input file size, or an empty dict if one task suffices."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    num_tasks = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / _TASK_BYTES
    )
    if num_tasks <= 1:
        return {}
    num_partitions = max(
        min(num_tasks, _MAX_TASKS), get_shuffle_partitions(rows.sparkSession)
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
    }


def find_hot_keys(rows: DataFrame, key: Column | str) -> dict[Any, float]:
    """Return estimated row counts for the most frequent ``key`` values exceeding ``get_max_group_rows``."""
    return hot_keys_of_each(rows, [key])[0]


def hot_keys_of_each(
    rows: DataFrame, keys: Sequence[Column | str]
) -> list[dict[Any, float]]:
    """Return the ``find_hot_keys`` result for each of ``keys`` in a single pass over ``rows``."""
    max_group_rows = get_max_group_rows(rows.sparkSession)
    sample_fraction = min(1.0, _PROBE_ROWS / max_group_rows)
    key_cols = [f"key_{index}" for index in range(len(keys))]
    sample = rows.select(*keys).toDF(*key_cols).sample(sample_fraction, seed=0)
    exploded = sample.withColumn("place", explode(lit(list(range(len(keys))))))
    key_exprs = [
        when(col("place") == index, col(name)) for index, name in enumerate(key_cols)
    ]
    key_counts = exploded.groupBy("place", *key_exprs).count()
    hot_key_counts = key_counts.filter(
        col("count") > max_group_rows * sample_fraction
    ).orderBy(desc("count"))
    hot_keys = [{} for _ in keys]
    for index, *values, count in hot_key_counts.take(_MAX_HOT_KEYS * len(keys)):
        hot_keys[index][values[index]] = count / sample_fraction
    return hot_keys

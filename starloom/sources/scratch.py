"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.session import with_isolated_session
from starloom.sources.filesystem import FileSystem, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    return f"{_working_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder in this context so long-running jobs do not accumulate files.

    Data materialized within the context is deleted on exit, so results must be written elsewhere.
    """
    parent = _working_folder(spark)
    with FileSystem(spark.sparkContext, parent).temporary_folder(parent) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _working_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _application_folder(
        spark.sparkContext, get_checkpoint_folder(spark)
    )


@functools.cache
def _application_folder(context: SparkContext, parent: str) -> str:
    return FileSystem(context, parent).make_temporary_folder(parent)


def materialize(
    rows: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read them back.

    This truncates the lineage like a checkpoint, but still allows column pruning and gives accurate
    size statistics, so Spark can decide whether to broadcast the result in a join.
    ``settings`` apply only to this computation.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    write_parquet(
        with_isolated_session(rows, settings) if settings else rows,
        path,
        compression=None,
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate named aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get

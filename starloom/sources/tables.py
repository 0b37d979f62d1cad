"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job loses
the table, and a job cannot read the table that it overwrites. Here new rows always go to a new
folder, and a small version file then lists the folders that make up the table. Writes never
overwrite or delete committed data, so readers of an earlier version are unaffected.

Only one application may write to a table at a time.
"""

import itertools
import json
import math
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from starloom.operators.joins import union_all
from starloom.operators.sizing import (
    plan_direct_write_partitions,
    with_concurrent_writers,
)
from starloom.session import run_in_parallel
from starloom.sources.filesystem import FileSystem, StorageUsage, write_parquet

# The progress entry that identifies a table's key index, if it has one.
KEY_INDEX = "key_index"
TARGET_FILE_BYTES = 128 << 20

_COMPACTION_BATCH_SIZE = 16
_PARTITION = "part"
_UNPARTITIONED = "all"
_commit_locks: dict[str, threading.Lock] = {}


class TextTooLongError(ValueError):
    """An entire write was rejected. ``column`` is the leftmost column over the text limit."""

    def __init__(
        self, table: str, column: str, limit: int, long_rows: int, rows_offered: int
    ):
        super().__init__(
            f"Column {column} of {table} takes at most {limit} characters;"
            f" {long_rows} of {rows_offered} rows hold longer text"
        )
        self.column = column
        self.long_rows = long_rows
        self.rows_offered = rows_offered


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a table."""

    schema: StructType
    folders: dict[str, str] = field(default_factory=dict)
    row_count: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table. Version 0 means the table does not exist yet.

    ``progress`` maps each writer's name to its last committed position, such as a batch ID.
    It is committed atomically with the data, so a writer can skip work it has already applied.
    ``text_limit``, if set, is the maximum number of characters allowed in a string column.
    """

    number: int = 0
    schema: StructType | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    text_limit: int | None = None

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        names = self.folders if partitions is None else partitions
        return [path for name in names for path in self.folders.get(name, [])]


class Table:
    """A versioned Parquet table stored under ``path``.

    ``partition_by`` maps each row to a short, plain partition value, such as its month. Partitions
    can be read and overwritten independently. With ``gather``, rows are shuffled by partition
    before writing, producing fewer, evenly sized files. The shuffle is not needed for a handful
    of partitions, or for partitions that fill a file in every task. ``on_commit`` is called with
    each new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        gather: bool = True,
        on_commit: Callable[[TableVersion], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.gather = gather
        self._on_commit = on_commit
        self._files = FileSystem(spark.sparkContext, path)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the current version, or the version with the given number."""
        if number is None:
            number = self._latest_number()
        if number == 0:
            return TableVersion()
        metadata = json.loads(self._files.read_text(self._version_file(number)))
        schema = StructType.fromJson(metadata["schema"])
        limit = metadata.get("text_limit")
        return TableVersion(
            number, schema, metadata["folders"], metadata["progress"], limit
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the current or given version, optionally limited to the given partitions."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = version.paths(partitions)
        schema = schema or version.schema
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self) -> bool:
        return self.version().number > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(StagedWrite(schema))

    def attach(self, path: str, schema: StructType) -> None:
        """Replace the table's contents with existing Parquet data, without copying it."""
        self.commit(StagedWrite(schema, {_UNPARTITIONED: path}))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.commit(self.stage(df), partitions, progress)

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        self.commit(self.stage(df), (), progress)

    def usage(self) -> dict[str, StorageUsage]:
        """Return the data file count and total size of each partition."""
        return {
            name: self._files.usage(paths)
            for name, paths in self.version().folders.items()
        }

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each partition that has more files than it needs at ``target_bytes`` per file.

        Partitions are committed in batches, so an interrupted compaction keeps its completed work.
        """
        version = self.version()
        suffix = f"-packed-{target_bytes}"
        # Compaction shrinks a partition; the folder suffix stops it from qualifying again.
        files_per_partition = {
            name: target_files
            for name, (file_count, size) in self.usage().items()
            if file_count > (target_files := math.ceil(size / target_bytes))
            and not all(path.endswith(suffix) for path in version.paths([name]))
        }

        def compact_partition(name: str) -> str:
            folder = self._files.new_data_folder(self.path, suffix)
            # Use the file schema to preserve extra columns that are not in the table schema.
            df = self.spark.read.parquet(*version.paths([name]), mergeSchema=True)
            write_parquet(df.repartition(files_per_partition[name]), folder)
            return folder

        for names in itertools.batched(files_per_partition, _COMPACTION_BATCH_SIZE):
            folders = run_in_parallel(
                self.spark, *(partial(compact_partition, name) for name in names)
            )
            self.commit(StagedWrite(version.schema, dict(zip(names, folders))), names)
        if version.progress.get(KEY_INDEX):
            self.commit(StagedWrite(version.schema), (), {KEY_INDEX: 0})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            str(name) for (name,) in df.select(self.partition_by).distinct().collect()
        ]

    def changed_partitions(self, since: int) -> list[str]:
        """Return the partitions that were added, rewritten or emptied after version ``since``."""
        previous = self.version(since).folders
        current = self.version().folders
        return sorted(
            name
            for name in previous | current
            if previous.get(name) != current.get(name)
        )

    def stage(self, df: DataFrame, existing_df: DataFrame | None = None) -> StagedWrite:
        """Write ``df`` to a new folder without committing it.

        ``existing_df`` holds additional rows read directly from the table's own files. They are
        already grouped by partition, so they are not shuffled again. The text limit is validated
        in the same pass; see ``TextTooLongError``.
        """
        new_df, df = df, df if existing_df is None else existing_df.unionByName(df)
        folder = self._files.new_data_folder(self.path)
        observation = Observation()
        version = self.version()
        metric_exprs = [expr("count(*) AS row_count")]
        checked_columns = text_columns(version.schema) if version.text_limit else []
        if checked_columns := [name for name in checked_columns if name in df.columns]:
            overlong_index = first_overlong_column_index(
                checked_columns, version.text_limit
            )
            metric_exprs += [
                count(overlong_index).alias("long_rows"),
                F.min(overlong_index).alias("place"),
            ]
        if self.partition_by is None:
            write_parquet(df.observe(observation, *metric_exprs), folder)
            folders = {_UNPARTITIONED: folder}
        else:
            partitioned_df = new_df.withColumn(_PARTITION, self.partition_by)
            if self.gather:
                partitioned_df = _repartition_for_write(partitioned_df)
            if existing_df is not None:
                partitioned_df = existing_df.withColumn(
                    _PARTITION, self.partition_by
                ).unionByName(partitioned_df)
            observed_df = with_concurrent_writers(partitioned_df).observe(
                observation, *metric_exprs
            )
            folders = self._write_partitions(observed_df, folder)
        metrics = observation.get
        row_count = metrics["row_count"]
        if overlong_count := metrics.get("long_rows"):
            self._files.remove_own_folders(self.path, [folder])
            column = checked_columns[metrics["place"]]
            raise TextTooLongError(
                self.path, column, version.text_limit, overlong_count, row_count
            )
        return StagedWrite(df.schema, folders if row_count else {}, row_count)

    def stage_split(
        self,
        df: DataFrame,
        route: Column,
        schemas: Mapping[str, StructType],
        partition: str = _UNPARTITIONED,
    ) -> dict[str, StagedWrite]:
        """Stage rows for several target tables in a single pass.

        ``route`` maps each row to a key of ``schemas``, and that schema defines which columns
        the target table has.
        """
        observation = Observation()
        count_exprs = [
            expr(f"count_if({_PARTITION} = '{name}') AS `{name}`") for name in schemas
        ]
        routed_df = with_concurrent_writers(df.withColumn(_PARTITION, route)).observe(
            observation, *count_exprs
        )
        folders = self._write_partitions(
            routed_df, self._files.new_data_folder(self.path)
        )
        row_counts = observation.get
        return {
            name: StagedWrite(
                schema,
                {partition: folders[name]} if name in folders else {},
                row_counts[name],
            )
            for name, schema in schemas.items()
        }

    def commit(
        self,
        staged: StagedWrite,
        replacing: Collection[str] | None = None,
        progress: Mapping[str, int] | None = None,
        text_limit: int | None = None,
    ) -> TableVersion:
        """Atomically add the staged data and drop the partitions listed in ``replacing``.

        If ``replacing`` is None, this is a full overwrite that discards all earlier rows and
        progress. Once set, ``text_limit`` applies to all later writes.
        """
        with _commit_locks.setdefault(self.path, threading.Lock()):
            current = self.version()
            base = TableVersion() if replacing is None else current
            folders = {
                name: paths
                for name, paths in base.folders.items()
                if name not in replacing
            }
            for name, folder in staged.folders.items():
                folders[name] = [*folders.get(name, []), folder]
            merged_progress = {**base.progress, **(progress or {})}
            metadata = {
                "schema": staged.schema.jsonValue(),
                "folders": folders,
                "progress": merged_progress,
            }
            metadata["text_limit"] = limit = text_limit or current.text_limit
            self._files.write_text(
                self._version_file(current.number + 1), json.dumps(metadata)
            )
            version = TableVersion(
                current.number + 1, staged.schema, folders, merged_progress, limit
            )
            if self._on_commit:
                self._on_commit(version)
            return version

    def index_folder(self, progress: Mapping[str, int]) -> str:
        """Return the key index path for the version with the given progress."""
        return f"{self.path}/data-keys-{progress.get(KEY_INDEX)}"

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search; version numbers are contiguous."""
        number, step = 0, 1
        while step:
            found = self._files.exists(self._version_file(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        return number

    def _write_partitions(self, df: DataFrame, folder: str) -> dict[str, str]:
        write_parquet(df, folder, _PARTITION)
        partition_paths = self._files.matches(f"{folder}/{_PARTITION}=*")
        return {path.rpartition("=")[2]: path for path in partition_paths}

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance the partitions that would otherwise be written as small files."""
    partition_col = F.col(_PARTITION).cast("string")
    groups = plan_direct_write_partitions(df, partition_col)
    direct_write_dfs = [df.where(partition_col.isin(group)) for group in groups]
    if groups:
        df = df.where(
            partition_col.isNull() | ~partition_col.isin(*itertools.chain(*groups))
        )
    return union_all([*direct_write_dfs, df.hint("rebalance", _PARTITION)])


def text_columns(schema: StructType) -> list[str]:
    return [col.name for col in schema if col.dataType == StringType()]


def first_overlong_column_index(columns: Sequence[str], limit: int) -> Column:
    """Return the index in ``columns`` of a row's first value over ``limit`` code points, or null."""
    when_clauses = [
        f"WHEN length(`{name}`) > {limit} THEN {index}"
        for index, name in enumerate(columns)
    ]
    return expr(f"CASE {' '.join(when_clauses)} END")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    null_exprs = [
        f"CAST(NULL AS {col.dataType.simpleString()}) AS `{col.name}`" for col in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def conform_to_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Map ``df`` by position to the schema's columns, or to ``columns`` with the rest left null."""
    columns = columns or schema.names
    if len(df.columns) != len(columns) or not set(columns) <= set(schema.names):
        raise ValueError(
            f"Cannot store {df.columns} as {columns} of {schema.simpleString()}"
        )
    return df.toDF(*columns).to(schema)

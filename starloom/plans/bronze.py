"""Ingest extract files into bronze tables without cleansing. Malformed lines are quarantined."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.plans.audit import BadFileError, MissingFileError, LoadRun, CommitFn
from starloom.schemas import TEXT, build_schema
from starloom.session import memoize
from starloom.sources.extracts import (
    ACCEPTED,
    HEADER,
    REJECTED,
    Delivery,
    list_files_excluding,
    parse_lines,
    read_lines,
    list_table_files,
    list_unmatched_files,
)
from starloom.sources.tables import StagedWrite, Table
from starloom.sources.warehouse import Warehouse

DEFAULT_MAX_REJECTS = 10

REJECTS_SCHEMA = build_schema(
    source_table=TEXT, file_name=TEXT, line_text=TEXT, reason=TEXT, column_name=TEXT
)
HEADERS_SCHEMA = build_schema(source_table=TEXT, file_name=TEXT, line_text=TEXT)


def rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected lines and reasons from each source table's latest load."""
    return warehouse.table("ops", "rejects")


def headers_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the header line of every file loaded into bronze."""
    return warehouse.table("ops", "headers")


def load_bronze(
    warehouse: Warehouse,
    source: str | Delivery,
    max_rejects: int | None = DEFAULT_MAX_REJECTS,
    separator: str = ",",
    run: LoadRun | None = None,
) -> LoadRun:
    """Fully refresh the six bronze tables from the files under ``source``, CRM then ERP.

    Raises ``LoadError`` at the first table that has a file with more than ``max_rejects``
    rejected lines; None disables the limit. A table with no files is truncated, so the load
    fails before changing anything if any file cannot be matched to a table.
    """
    get_unmatched_files = memoize(lambda: list_unmatched_files(warehouse.spark, source))

    def stage_table(table: str) -> CommitFn:
        if get_unmatched_files():
            raise _unmatched_files_error(get_unmatched_files())
        return prepare_table(warehouse, source, table, max_rejects, separator)

    run = run or LoadRun(warehouse)
    run.load_layer(
        "bronze", {table: partial(stage_table, table) for table in schemas.TABLES}
    )
    return run


def load_delivery(
    warehouse: Warehouse,
    folder: str,
    paths: Mapping[str, str],
    max_rejects: int | None = DEFAULT_MAX_REJECTS,
    run: LoadRun | None = None,
) -> LoadRun:
    """Fully refresh the bronze tables in ``paths``, each from its own file, folder or pattern.

    Unlike ``load_bronze``, this never truncates a table whose files are missing. It raises
    ``LoadError`` before changing anything if a file in ``folder`` matches no path, and otherwise
    at the first table whose path matches no files. That table and later ones are left unchanged.
    """
    if not paths or not paths.keys() <= set(schemas.TABLES):
        raise ValueError(
            f"Give paths for tables among {schemas.TABLES}, not for {list(paths)}"
        )
    run = run or LoadRun(warehouse)
    delivery = Delivery(folder, paths)
    tables = [table for table in schemas.TABLES if table in paths]
    files_by_table = {
        table: list_table_files(warehouse.spark, delivery, table) for table in tables
    }
    if unmatched_files := list_files_excluding(
        warehouse.spark, folder, files_by_table.values()
    ):
        run.refuse("bronze", tables, _unmatched_files_error(unmatched_files))

    def stage_table(table: str) -> CommitFn:
        if not files_by_table[table]:
            raise MissingFileError(paths[table], f"matches no file in {folder}")
        return prepare_table(warehouse, delivery, table, max_rejects)

    run.load_layer("bronze", {table: partial(stage_table, table) for table in tables})
    return run


def prepare_table(
    warehouse: Warehouse,
    source: str | Delivery,
    table: str,
    max_rejects: int | None = DEFAULT_MAX_REJECTS,
    separator: str = ",",
) -> CommitFn:
    """Stage one bronze table from its source files and return a function that commits it.

    That function commits the rejects even if they exceed the limit, so they can be inspected.
    """
    staged = stage_lines(
        warehouse, table, read_lines(warehouse.spark, source, table), separator
    )

    def commit() -> int:
        rejects = rejects_table(warehouse)
        rejects.commit(staged[REJECTED], replacing=[table])
        if max_rejects is not None and staged[REJECTED].row_count > max_rejects:
            _enforce_reject_limit(rejects.read([table]), max_rejects)
        headers_table(warehouse).commit(staged[HEADER], replacing=[table])
        return warehouse.switch("bronze", table, staged[ACCEPTED])

    return commit


def stage_lines(
    warehouse: Warehouse, table: str, lines_df: DataFrame, separator: str = ","
) -> dict[str, StagedWrite]:
    """Parse a table's lines and stage accepted rows, rejects and headers in one pass."""
    schema = schemas.BRONZE[table]
    parsed_df = parse_lines(lines_df, schema, separator).withColumn(
        "source_table", lit(table)
    )
    output_schemas = {
        ACCEPTED: schema,
        REJECTED: REJECTS_SCHEMA,
        HEADER: HEADERS_SCHEMA,
    }
    return warehouse.table("bronze", table).stage_split(
        parsed_df, col("outcome"), output_schemas, table
    )


def read_with_origin(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a bronze table including the source ``file_path`` stored with each row."""
    schema = StructType([*schemas.BRONZE[table], *build_schema(file_path=TEXT)])
    return warehouse.table("bronze", table).read(schema=schema)


def _unmatched_files_error(files: list[str]) -> BadFileError:
    return BadFileError(files[0], f"is one of {len(files)} files that no table claims")


def _enforce_reject_limit(rejects_df: DataFrame, limit: int) -> None:
    over_limit_df = rejects_df.groupBy("file_name").count().filter(col("count") > limit)
    for file_name, count in over_limit_df.orderBy("file_name").take(1):
        raise BadFileError(
            file_name, f"has {count} bad lines, more than the {limit} allowed"
        )

"""Discover, parse and write delimited extract files.

Unless a ``Delivery`` overrides its path, a table is read from the source subfolder with the same
name. If there is no such subfolder, it is read from files prefixed with the table name. A large
extract may be a ``file_name=<name>`` folder of part files, each with its own header line.

The format is deliberately simple. The first line is a header and is not interpreted, blank lines
are skipped, quotes are literal characters, fields map to columns by position, empty fields are null
and whitespace is preserved. Spark's CSV reader is more permissive and does not report why it
rejects a line, so files are read as text and the fields are parsed with Column expressions.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, StructField, StructType

from starloom import schemas
from starloom.operators.sizing import estimate_size_bytes
from starloom.sources.filesystem import FileSystem, create_file_stream_reader

ACCEPTED = "accepted"
REJECTED = "rejected"
HEADER = "header"

LINES_PER_PART = 1_000_000
# Up to this input size, shuffling to find header lines is cheaper than starting Python workers.
MAX_SHUFFLED_BYTES = 64 << 20

# Required text format for each data type. Range validation is left to the cast.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


class Delivery(NamedTuple):
    """A folder of extract files.

    ``paths`` overrides the source of individual tables with a file, folder or glob, which is
    absolute or relative to ``folder`` and must exist. Files that match no table are an error
    unless ``ignore_others`` is set.
    """

    folder: str
    paths: Mapping[str, str] = {}
    ignore_others: bool = False

    @classmethod
    def of(cls, source: "str | Delivery") -> "Delivery":
        return source if isinstance(source, cls) else cls(source)


def list_unmatched_files(spark: SparkSession, source: str | Delivery) -> list[str]:
    """List non-hidden files that match no table, such as misnamed extracts."""
    folder, paths, ignore_others = Delivery.of(source)
    if unknown_tables := paths.keys() - set(schemas.TABLES):
        raise ValueError(f"There is no table {min(unknown_tables)!r}")
    entries = map(
        posixpath.basename,
        FileSystem(spark.sparkContext, folder).matches(f"{folder}/*"),
    )
    if not paths and all(name in schemas.TABLES or name[0] in "_." for name in entries):
        return []
    table_files = [
        read_lines(spark, source, table).inputFiles() for table in schemas.TABLES
    ]
    return [] if ignore_others else list_files_excluding(spark, folder, table_files)


def list_table_files(
    spark: SparkSession, source: str | Delivery, table: str
) -> list[str]:
    """Return a table's input files, or an empty list if its path matches nothing."""
    try:
        return read_lines(spark, source, table).inputFiles()
    except FileNotFoundError:
        return []


def list_files_excluding(
    spark: SparkSession, folder: str, claims: Iterable[list[str]]
) -> list[str]:
    """List non-hidden files under ``folder``, excluding those in any of the ``claims`` lists."""
    visible_files = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return sorted(set(visible_files).difference(*claims))


def read_extracts(
    spark: SparkSession,
    source: str | Delivery,
    table: str,
    separator: str = ",",
    text_limit: int | None = schemas.MAX_TEXT_LENGTH,
) -> DataFrame:
    """Read a bronze table's extract files, dropping lines that fail schema validation."""
    schema = schemas.BRONZE[table]
    parsed_df = parse_lines(
        read_lines(spark, source, table), schema, separator, text_limit
    )
    return parsed_df.filter(col("outcome") == ACCEPTED).select(*schema.names)


def read_lines(spark: SparkSession, source: str | Delivery, table: str) -> DataFrame:
    """Read each ``line`` of a table's files, with its ``file_path`` and ``split`` offset."""
    return _read_text(spark.read, spark, source, table)


def stream_lines(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files as they arrive, with the same columns as ``read_lines``."""
    return _read_text(
        create_file_stream_reader(spark, files_per_batch), spark, source, table
    )


def _read_text(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    source: str | Delivery,
    table: str,
) -> DataFrame:
    folder, paths, _ = Delivery.of(source)
    table_path = paths.get(table, table)
    table_path = (
        table_path if ":/" in table_path else posixpath.join(folder, table_path)
    )
    if FileSystem(spark.sparkContext, table_path).matches(table_path):
        text_df = reader.text(table_path, recursiveFileLookup=True)
    elif table in paths:
        raise FileNotFoundError(f"Nothing matches {table_path}, the source of {table}")
    else:
        text_df = reader.text(
            folder, recursiveFileLookup=True, pathGlobFilter=f"{table}*"
        )
    return text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start AS split", "value AS line"
    )


def _mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add ``is_header``. The text source has no line numbers, but reads each split in order."""
    if estimate_size_bytes(lines_df) <= MAX_SHUFFLED_BYTES:
        lines_df = lines_df.withColumn("position", monotonically_increasing_id())
        is_split_start = expr(
            "position = min(position) OVER (PARTITION BY file_path, split)"
        )
    else:
        is_split_start = _differs_from_previous_row(xxhash64("file_path", "split"))
    return lines_df.withColumn("is_header", is_split_start & expr("split = 0"))


def _differs_from_previous_row(number: Column) -> Column:
    """Flag the first row of each partition and rows where ``number`` differs from the previous row.

    Uses a UDF because no built-in function can compare adjacent rows without a shuffle.
    """

    @arrow_udf(BooleanType())
    def detect_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            change_mask = values != np.roll(values, 1)
            if len(values):
                change_mask[0], previous = values[0] != previous, values[-1]
            yield pa.array(change_mask)

    return detect_changes.asNondeterministic()(number)


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    separator: str = ",",
    text_limit: int | None = schemas.MAX_TEXT_LENGTH,
) -> DataFrame:
    """Parse raw lines, in their original read order, against ``schema`` and classify each one.

    Returns the schema's columns, ``file_path`` and an ``outcome`` of accepted, rejected or header.
    Rejected and header lines also have ``file_name`` and ``line_text`` set. For rejected lines,
    ``reason`` is 'field_count' if the number of fields is wrong. Otherwise it is 'too_long' or
    'bad_value' for the first invalid column, given in ``column_name``. A ``text_limit`` of None
    disables the length check.
    """
    separator_pattern = separator if separator.isalnum() else f"\\{separator}"
    filtered_df = _mark_headers(lines_df).filter("is_header OR trim(line) != ''")
    split_df = filtered_df.withColumn("fields", split("line", separator_pattern))
    typed_df = split_df.selectExpr(
        "*", *[_build_cast_sql(i, field) for i, field in enumerate(schema)]
    )
    reject_clauses = " ".join(
        _build_reject_clause(i, field, text_limit) for i, field in enumerate(schema)
    )
    error_sql = f"""
        CASE WHEN size(fields) != {len(schema)} THEN ('field_count' AS reason, NULL AS column_name)
             {reject_clauses}
        END"""
    outcome_sql = (
        f"if(is_header, '{HEADER}', if(fault IS NULL, '{ACCEPTED}', '{REJECTED}'))"
    )
    is_header_or_rejected = expr("is_header OR fault IS NOT NULL")
    return typed_df.withColumn("fault", expr(error_sql)).select(
        *schema.names,
        "file_path",
        expr(outcome_sql).alias("outcome"),
        when(is_header_or_rejected, get_extract_name("file_path")).alias("file_name"),
        when(is_header_or_rejected, col("line")).alias("line_text"),
        "fault.*",
    )


def _build_cast_sql(position: int, field: StructField) -> str:
    value_sql = f"get(fields, {position})"
    type_name = field.dataType.simpleString()
    if field.dataType == schemas.TEXT:
        return f"nullif({value_sql}, '') AS `{field.name}`"
    format_check = rf"{value_sql} RLIKE r'\A{_PATTERNS_BY_TYPE[type_name]}\z'"
    return f"if({format_check}, try_cast({value_sql} AS {type_name}), NULL) AS `{field.name}`"


def _build_reject_clause(
    position: int, field: StructField, text_limit: int | None
) -> str:
    if field.dataType == schemas.TEXT:
        if text_limit is None:
            return ""
        condition = f"length(`{field.name}`) > {text_limit}"
        reason = "too_long"
    else:
        condition = f"`{field.name}` IS NULL AND get(fields, {position}) != ''"
        reason = "bad_value"
    return (
        f"WHEN {condition} THEN ('{reason}' AS reason, '{field.name}' AS column_name)"
    )


def get_extract_name(file_path: str) -> Column:
    """Return the extract name: a part file's ``file_name`` partition value, else the base name."""
    path = _percent_decode(col(file_path))
    folder = regexp_extract(path, r"/file_name=([^/]+)/[^/]+\z", 1)
    return when(folder != "", _percent_decode(folder)).otherwise(
        substring_index(path, "/", -1)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def write_extracts(
    lines_df: DataFrame, source: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines (``schemas.EXTRACT_LINES_SCHEMA``) as files in a new source folder."""
    stage_extracts(lines_df, source, lit(0), lines_per_part)
    deliver_extracts(lines_df.sparkSession, source, 0)


def stage_extracts(
    lines_df: DataFrame,
    source: str,
    delivery: Column,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write archived lines to a staging folder that is hidden from readers of ``source``.

    ``delivery`` assigns each file the delivery number that ``deliver_extracts`` publishes it under.
    Large extracts are split into part files and written by multiple tasks. Parts without the
    extract's header start with an empty placeholder line.
    """
    partition_cols = ["source_table", "file_name", "part"]
    parts_df = lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
    placeholder_headers_df = (
        parts_df.groupBy(*partition_cols)
        .agg(expr("bool_or(line_no = 1) AS has_header"))
        .filter("NOT has_header")
        .selectExpr(*partition_cols, "1L AS line_no", "'' AS line_text")
    )
    folder = concat_ws("-", "source_table", delivery)
    (
        parts_df.unionByName(placeholder_headers_df)
        .withColumn("folder", folder)
        .repartition(*partition_cols)
        .sortWithinPartitions(
            "folder", "file_name", "part", expr("line_no != 1"), "line_no"
        )
        .select("folder", "file_name", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("folder", "file_name")
        .text(f"{source}/_incoming")
    )


def deliver_extracts(spark: SparkSession, source: str, delivery: int) -> None:
    """Move the staged files of one delivery into their tables' folders."""
    fs = FileSystem(spark.sparkContext, source)
    for table in schemas.TABLES:
        fs.make_folder(f"{source}/{table}")
        staging_path = f"{source}/_incoming/folder={table}-{delivery}"
        if fs.exists(staging_path):
            fs.rename(staging_path, f"{source}/{table}/delivery-{delivery}")

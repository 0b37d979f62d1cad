"""Data profiling: row counts, value counts and column statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, equal_null, expr, lit
from pyspark.sql.types import StructField

from starloom.operators.joins import union_all
from starloom.operators.sizing import compute_with_scaled_shuffle
from starloom.sources.tables import create_literal_df

# All columns are unpivoted into one table, with one value column (slot) per type family.
_SLOT_TYPES = {
    "number": "bigint",
    "text": "string",
    "day": "date",
    "moment": "timestamp_ntz",
}
_SLOT_BY_TYPE = {
    "int": "number",
    **{data_type: slot for slot, data_type in _SLOT_TYPES.items()},
}


def null_cells(*columns: str) -> Column:
    """Return an expression counting the nulls across ``columns`` in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def count_cells_equal_to(text: str, df: DataFrame) -> Column:
    """Return an expression counting the string columns of ``df`` that equal ``text`` in each row."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return sum(
        (equal_null(name, lit(text)).cast("int") for name in string_cols), lit(0)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column``, including null, with its ``row_count``."""
    return df.groupBy(column).agg(count("*").alias("row_count"))


def row_counts(tables: Mapping[str, DataFrame], output_col: str) -> DataFrame:
    """Return one row per ``table_name`` with its row count in ``output_col``."""
    return union_all(
        df.selectExpr(f"'{table_name}' AS table_name", f"count(*) AS `{output_col}`")
        for table_name, df in tables.items()
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, min/max, max length and padded count.

    Each table is scanned once. Equal values are partially aggregated before the shuffle, so a
    frequent value costs no more than a rare one.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(column_metadata)))
        column_metadata += [
            (index, table_name, field.name, _slot(field) == "text")
            for index, field in indexed_fields
        ]
        cells_sql = ", ".join(
            _build_cell_struct_sql(index, field) for index, field in indexed_fields
        )
        unpivoted_dfs.append(df.selectExpr(f"inline(array({cells_sql}))"))
    frequencies = union_all(unpivoted_dfs).groupBy("place", *_SLOT_TYPES).count()

    is_null_sql = " AND ".join(f"{slot} IS NULL" for slot in _SLOT_TYPES)
    statistics = frequencies.groupBy("place").agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(count) FILTER (WHERE {is_null_sql}) AS null_count"),
        expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
        expr(f"{_build_min_max_sql('min')} AS min_value"),
        expr(f"{_build_min_max_sql('max')} AS max_value"),
        expr("max(length(text)) AS max_length"),
        expr("sum(count) FILTER (WHERE text != trim(text)) AS padded_count"),
    )
    metadata_df = create_literal_df(
        frequencies.sparkSession,
        column_metadata,
        "place int, table_name string, column_name string, is_text boolean",
    )
    return (
        metadata_df.join(compute_with_scaled_shuffle(statistics), "place", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn("padded_count", expr("if(is_text, zeroifnull(padded_count), NULL)"))
        .drop("place", "is_text")
    )


def _slot(field: StructField) -> str:
    return _SLOT_BY_TYPE[field.dataType.simpleString()]


def _build_cell_struct_sql(column_index: int, field: StructField) -> str:
    values = dict.fromkeys(_SLOT_TYPES, "NULL") | {_slot(field): f"`{field.name}`"}
    slot_exprs = [
        f"CAST({value} AS {_SLOT_TYPES[slot]}) AS {slot}"
        for slot, value in values.items()
    ]
    return f"struct({column_index} AS place, {', '.join(slot_exprs)})"


def _build_min_max_sql(agg_func: str) -> str:
    truncated_timestamp = f"left(string({agg_func}(moment)), 19)"
    return f"coalesce(string({agg_func}(number)), {agg_func}(text), string({agg_func}(day)), {truncated_timestamp})"

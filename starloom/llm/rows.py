"""DataFrame helpers shared by several operators."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty(column: str = "text") -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_expr)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key(*extra_cols: str) -> Column:
    """Build a composite key that distinguishes documents even if their ids are null or duplicated."""
    return struct("doc_id", *extra_cols, xxhash64(text_or_empty()).alias("text_hash"))


def select_documents_by_key(
    documents: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Join each row of ``selected_keys`` to one document whose ``key`` matches its ``key`` column.

    The result has the document columns followed by the non-key columns of ``selected_keys``.
    Documents are deduplicated by key before their only shuffle, so duplicates do not cause skew.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    tiebreak_cols = [
        documents[f"`{column}`"] for column in documents.columns if column != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    # Match the key types exactly so the join can reuse the window's partitioning.
    deduplicated = (
        documents.withColumn(key_col, key.cast(selected_keys.schema["key"].dataType))
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
    )
    return deduplicated.join(
        selected_keys.withColumnRenamed("key", key_col), key_col
    ).drop(key_col, row_number_col)


def hash_sample(
    df: DataFrame, key: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of ``total_rows``, regardless of partitioning.

    Prefilters to about twice the sample size to keep the final sort small.
    """
    key_hash = xxhash64(key)
    return (
        df.filter(pmod(key_hash, max(total_rows, 1)) < 2 * sample_size)
        .orderBy(key_hash)
        .limit(sample_size)
    )

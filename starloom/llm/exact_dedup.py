"""Exact deduplication with skew-safe salted aggregation, using only built-in DataFrame functions.

Duplicates are aggregated in three stages: per input partition, per salt, and then globally. Every
stage groups by the digest *and* the full content, so a hash collision cannot merge different
texts. In the final stage, no task receives more than ``NUM_SALTS`` rows for the same text.

Texts are duplicates if they are identical after removing ASCII whitespace, with null treated as
empty. The row with the longest original text is kept. Ties are broken by smallest ID, nulls last.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from starloom.llm.rows import (
    WHITE_SPACE,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics

Digest = Callable[[Column], Column]

NUM_SALTS = 64


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def group_exact_duplicates(documents: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Exactly one row per group is marked ``kept``, even if the top-ranked row occurs more than once.
    Null, empty and whitespace-only texts form one group. An empty input returns an empty result.
    """
    hashed_df = _with_digest(documents, digest)
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups, metrics = materialize_with_metrics(
        _aggregate_by_content(hashed_df).withColumn(
            "content", when(has_collision, col("content"))
        ),
        collisions=count("content"),
    )
    members = materialize(
        _with_group(hashed_df, groups, bool(metrics["collisions"])).select(
            "group", "standing", monotonically_increasing_id().alias("row")
        )
    )
    first_occurrences = members.groupBy("group", "standing").agg(
        F.min("row").alias("row")
    )
    members = members.join(
        first_occurrences.selectExpr("row", "true AS first"), "row", "left"
    )
    survivors = groups.select(
        _group_key("content").alias("group"), "digest", "winner", "size"
    )
    return lookup(members, survivors, "group", unique=True).select(
        col("standing.key.doc_id").alias("doc_id"),
        col("winner.key.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("first").isNotNull() & (col("standing") == col("winner"))).alias("kept"),
        "digest",
    )


def drop_duplicate_documents(
    documents: DataFrame, digest: Digest = sha256
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, preserving all input columns."""
    survivor_keys = _aggregate_by_content(_with_digest(documents, digest)).select(
        "winner.key"
    )
    return select_documents_by_key(
        documents, document_key(), materialize(survivor_keys)
    )


def _with_digest(documents: DataFrame, digest: Digest) -> DataFrame:
    """Return each row's normalized content, digest and ``standing`` sort key (lowest is kept)."""
    content = functools.reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    sort_key = struct(
        (-length(text_or_empty())).alias("brevity"),
        col("doc_id").isNull().alias("nameless"),
        document_key().alias("key"),
    )
    df = documents.select(content.alias("content"), sort_key.alias("standing"))
    return df.withColumn("digest", digest(col("content")))


def _aggregate_by_content(hashed_df: DataFrame) -> DataFrame:
    """Return the lowest sort key (``winner``) and row count (``size``) per distinct content.

    All rows in a partition share one salt, so Spark's map-side aggregation acts as the local stage
    and emits one row per distinct content. The result does not depend on the salt assignment.
    """
    partial_aggregates = (
        hashed_df.withColumn("salt", spark_partition_id() % NUM_SALTS)
        .groupBy("digest", "salt", "content")
        .agg(F.min("standing").alias("winner"), count("*").alias("size"))
    )
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("size").alias("size"))
    )


def _with_group(
    hashed_df: DataFrame, groups: DataFrame, has_collisions: bool
) -> DataFrame:
    """Add a ``group`` key to each row. Content is compared again only for colliding digests."""
    if not has_collisions:
        return hashed_df.withColumn("group", F.hex("digest"))
    collisions = (
        groups.filter("content IS NOT NULL")
        .select(F.hex("digest").alias("group"))
        .distinct()
    )
    flagged_df = lookup(
        hashed_df.withColumn("group", F.hex("digest")),
        collisions.withColumn("shared", lit(True)),
        "group",
    )
    return flagged_df.withColumn(
        "group", _group_key(when(col("shared"), col("content")))
    )


def _group_key(colliding_content: Column | str) -> Column:
    return concat_ws(":", F.hex("digest"), colliding_content)

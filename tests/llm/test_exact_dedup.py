import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, count, count_if, length, when

from starloom.llm import exact_dedup, queries
from starloom.sql_equivalents import build_sql
from tests.llm.samples import WORD_PATTERN, documents, add_conflicting_columns
from tests.support import to_multiset, get_physical_plan


def brute_force_duplicate_groups(rows):
    """Group rows by text, ignoring ASCII whitespace, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(WORD_PATTERN.findall(row[1] or ""))].append(row)
    return groups


def colliding(content):
    return (length(content) % 2).cast("string").cast("binary")


def test_duplicate_groups_match_brute_force(spark, corpus, corpus_dir, either_path):
    expected = [
        (
            doc_id,
            rows[0][0],
            len(rows),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, rows in brute_force_duplicate_groups(corpus).items()
        for rank, (doc_id, _) in enumerate(rows)
    ]
    assert to_multiset(
        queries.exact_duplicate_groups(spark, corpus_dir)
    ) == to_multiset(expected)


def test_query_matches_sql_equivalent(spark, medium_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.sql(build_sql("exact_duplicate_groups")).fetchall()
    assert to_multiset(
        queries.exact_duplicate_groups(spark, medium_dir)
    ) == to_multiset(expected)


def test_hash_collisions_do_not_merge_different_texts(spark, corpus):
    input_df = documents(spark, corpus)
    weak_hash_df = exact_dedup.group_exact_duplicates(input_df, colliding).drop(
        "digest"
    )
    assert to_multiset(weak_hash_df) == to_multiset(
        exact_dedup.group_exact_duplicates(input_df).drop("digest")
    )


@pytest.mark.parametrize("digest", [exact_dedup.sha256, colliding])
def test_dedup_keeps_top_ranked_rows_and_preserves_columns(
    spark, at_scale, corpus, digest
):
    input_df = add_conflicting_columns(documents(spark, corpus))
    deduped_df = exact_dedup.drop_duplicate_documents(input_df, digest)
    expected = [group[0] for group in brute_force_duplicate_groups(corpus).values()]
    assert (
        deduped_df.columns == input_df.columns
        and get_physical_plan(deduped_df).count("Exchange") == 2
    )
    assert to_multiset(deduped_df) == to_multiset(
        add_conflicting_columns(documents(spark, expected))
    )


def test_handles_group_spanning_more_partitions_than_salts(spark):
    text_col = when(col("id") % 3 == 1, "a copy").otherwise(col("id").cast("string"))
    input_df = (
        spark.range(3000, numPartitions=70)
        .select("id", text_col)
        .toDF("doc_id", "text")
    )
    duplicates_df = exact_dedup.group_exact_duplicates(input_df).filter(
        "group_size > 1"
    )
    summary_df = duplicates_df.groupBy("keep_id", "group_size").agg(
        count("*"), count_if("kept")
    )
    assert to_multiset(summary_df) == to_multiset([(1, 1000, 1000, 1)])


def test_handles_empty_input(spark):
    assert exact_dedup.group_exact_duplicates(documents(spark, [])).isEmpty()
    assert exact_dedup.drop_duplicate_documents(documents(spark, [])).isEmpty()

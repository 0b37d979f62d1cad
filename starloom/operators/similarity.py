"""Fuzzy text matching by edit distance, without a full pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, levenshtein, xxhash64

from starloom.operators.joins import join_in_tiles, lookup
from starloom.operators.sizing import get_max_group_rows
from starloom.sources.scratch import materialize

LONG_TEXT_THRESHOLD = 64
# Up to this block size, comparing all pairs is cheaper than shuffling the deletion variants.
SMALL_BLOCK_THRESHOLD = 256


def find_similar_text_pairs(
    records: DataFrame, max_edits: int, equal_in: Column | str = "true"
) -> DataFrame:
    """Return id pairs, ``id_a`` < ``id_b``, that have texts within ``max_edits`` in the same block.

    ``records`` has an ``id`` and the string columns ``block`` (the blocking key) and ``text``.
    ``edits`` is the minimum Levenshtein distance between the two ids' texts. Exact matches are only
    paired in blocks satisfying ``equal_in``, to avoid repeating the work in other blocks.

    Small blocks are compared pairwise. For large blocks, the cost scales with the number of
    near matches rather than quadratically with the block size.
    """
    records = materialize(records.select("block", "text", "id").distinct())
    size_threshold = min(
        SMALL_BLOCK_THRESHOLD, get_max_group_rows(records.sparkSession)
    )
    large_block_sizes = materialize(
        records.groupBy("block").count().filter(f"count > {size_threshold}")
    )
    with_sizes = lookup(records, large_block_sizes, "block", unique=True)
    small_blocks = with_sizes.filter("count IS NULL").drop("count")
    large_blocks = materialize(with_sizes.filter("count IS NOT NULL").drop("count"))
    return (
        _match_all_pairs(small_blocks, max_edits, equal_in)
        .unionByName(_match_by_deletion_variants(large_blocks, max_edits, equal_in))
        .filter("a != b")
        .groupBy(least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"))
        .agg(F.min("edits").alias("edits"))
    )


def _match_all_pairs(
    records: DataFrame, max_edits: int, equal_in: Column | str
) -> DataFrame:
    """Compare all pairs in each block and return the matching ids ``a`` and ``b`` with their ``edits``."""
    allow_exact_match = expr(equal_in) if isinstance(equal_in, str) else equal_in
    edit_distance = levenshtein("text", "text_b", threshold=max_edits).alias("edits")
    return (
        records.join(records.toDF("block", "text_b", "b"), "block")
        .filter(
            expr("text < text_b")
            | (expr("text = text_b AND id != b") & allow_exact_match)
        )
        .select(col("id").alias("a"), "b", edit_distance)
        .filter("edits >= 0")
    )


def _match_by_deletion_variants(
    records: DataFrame, max_edits: int, equal_in: Column | str
) -> DataFrame:
    """Find the same matches as ``_match_all_pairs``, for blocks of any size.

    Two texts within k edits become equal when at most k characters are deleted from each, so
    texts are joined on these deletion variants and only the candidate pairs are compared.
    Pair generation for a very common text is distributed across many tasks.
    """
    distinct_texts = records.select("block", "text").distinct()

    signatures = materialize(
        _signatures(distinct_texts, max_edits).toDF("block", "text_a", "form")
    )
    edit_distance = levenshtein("text_a", "text_b", threshold=max_edits).alias("edits")
    similar_texts = (
        join_in_tiles(
            signatures, signatures.toDF("block", "text_b", "form"), ["block", "form"]
        )
        .filter("text_a < text_b")
        .select("block", "text_a", "text_b", edit_distance)
        .filter("edits >= 0")
        .distinct()
    )
    fuzzy_matches = join_in_tiles(
        similar_texts, records.toDF("block", "text_a", "a"), ["block", "text_a"]
    )
    exact_matches = records.filter(equal_in).selectExpr(
        "block", "text AS text_b", "0 AS edits", "id AS a"
    )
    left_matches = fuzzy_matches.drop("text_a").unionByName(exact_matches)
    pairs = join_in_tiles(
        left_matches, records.toDF("block", "text_b", "b"), ["block", "text_b"]
    )
    return pairs.select("a", "b", "edits")


def _signatures(spellings: DataFrame, deletions: int) -> DataFrame:
    """Hash every variant of each text with up to ``deletions`` characters removed.

    Very long texts would have too many variants, so they use the variant lengths as signatures.
    Texts just under the threshold get both kinds, since their matches may be on either side of it.
    """
    short_texts = spellings.filter(f"length(text) <= {LONG_TEXT_THRESHOLD}")
    variants = short_texts.selectExpr("*", "text AS form", "1 AS cut")
    for _ in range(deletions):
        # Delete left to right so each combination is generated once. Deleting past the end is a no-op.
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(form) + 1))")
        )
        variants = variants.withColumn("form", expr("overlay(form, '', cut, 1)"))
    length_signatures = spellings.filter(
        f"length(text) > {LONG_TEXT_THRESHOLD - deletions}"
    ).selectExpr("*", f"explode(sequence(length(text) - {deletions}, length(text)))")
    return (
        variants.select("block", "text", xxhash64("form"))
        .union(length_signatures)
        .distinct()
    )

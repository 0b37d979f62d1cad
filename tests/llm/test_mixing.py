import random
from collections import Counter

import pytest

from starloom.llm.mixing import mix_sources
from tests.llm.samples import EDGE_CASE_DOCUMENTS, WORD_PATTERN, add_conflicting_columns
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"


def create_uniform_sources_df(spark, **documents_per_source):
    sources = [
        name for name, count in documents_per_source.items() for _ in range(count)
    ]
    rows = [
        (i, "word " * 10, None if name == "null" else name)
        for i, name in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def summarize_usage_by_source(usage_rows):
    sampled_words, target_words = Counter(), {}
    for row in usage_rows:
        sampled_words[row.source] += row.taken
        target_words[row.source] = row.target
    return sampled_words, target_words


def test_redistributes_excess_budget_from_capped_sources(spark, either_path):
    # Z, a, b and null have weights 1, 2, 3 and 1. Of the 7,000-word budget, b is capped at 300.
    # Source a is then allocated 3,350 but is capped at 2,400, leaving 4,300 for the other two.
    input_df = create_uniform_sources_df(spark, Z=410, a=80, b=10, null=200)
    usage_rows = mix_sources(input_df, (1, 2, 3)).usage().collect()
    sampled_words, target_words = summarize_usage_by_source(usage_rows)
    assert target_words == {"Z": 2150, "a": 2400, "b": 300, None: 2150}
    assert sampled_words == target_words
    assert {row.taken for row in usage_rows if row.source is None} == {10, 20}


def test_interleaves_sources_in_proportion_to_weights(spark):
    input_df = add_conflicting_columns(
        create_uniform_sources_df(spark, a=100, b=100, unlisted=200)
    )
    mixed_df = mix_sources(input_df, {"a": 1, "b": 3}, budget_share=0.5).in_order()
    assert mixed_df.columns == input_df.columns
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == 200
    for start in range(0, 200, 4):
        assert Counter(row.source for row in mixed_rows[start : start + 4]) == {
            "a": 1,
            "b": 3,
        }
    source_b_ids = [row.doc_id for row in mixed_rows if row.source == "b"]
    assert len(set(source_b_ids[:100])) == 100 and source_b_ids[:100] != sorted(
        source_b_ids[:100]
    )
    assert source_b_ids[100:] != source_b_ids[:50]


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (100 + i, "w " * rng.randint(1, 2000), rng.choice("aaabc")) for i in range(600)
    ]
    rows += [(*row, rng.choice([None, ""])) for row in EDGE_CASE_DOCUMENTS] + [
        (0, None, "wordless")
    ]
    input_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mix = mix_sources(input_df, (1, 2, 3))
    usage_rows = mix.usage().collect()
    assert to_multiset(usage_rows) == to_multiset(
        mix_sources(input_df.repartition(5), (1, 2, 3)).usage()
    )

    expected_sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), source)
        for doc_id, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in usage_rows
    ) == to_multiset(expected_sizes)
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in usage_rows
    )
    sampled_words, target_words = summarize_usage_by_source(usage_rows)
    assert sum(target_words.values()) == pytest.approx(
        sum(size for _, size, _ in expected_sizes)
    )
    assert sampled_words.total() <= sum(target_words.values()) + 1e-6
    assert all(
        sampled_words[source] == pytest.approx(target_words[source], rel=0.15)
        for source in "abc"
    )
    assert (
        sum(len(WORD_PATTERN.findall(row.text)) for row in mix.in_order().collect())
        == sampled_words.total()
    )


def test_oversized_budget_samples_every_document_max_passes_times(spark):
    usage_df = mix_sources(
        create_uniform_sources_df(spark, a=3, b=2), [1], budget_share=9, max_passes=2
    ).usage()
    assert [row.taken for row in usage_df.collect()] == [20] * 5


def test_handles_empty_input(spark):
    mix = mix_sources(spark.createDataFrame([], SCHEMA), (1, 2, 3))
    assert mix.usage().isEmpty() and mix.in_order().isEmpty()

import random
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from starloom.llm import gray_index, queries, simhash
from tests.llm.samples import (
    WORD_PATTERN,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def all_near_pairs(codes, max_distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, near-duplicate chains and one dense cluster.

    The cluster contains about a third of all fingerprints.
    """
    rng = random.Random(seed)

    def flip_random_bits(code, num_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(450):
        codes.append(flip_random_bits(rng.choice(codes), rng.randint(1, 5)))
    codes += [flip_random_bits(codes[5], rng.randint(0, 4)) for _ in range(300)]
    return np.array(codes, np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(3, 3), (3, 4096), (4, 40), (0, 100)]
)
def test_spanning_edges_preserve_connected_components(spark, distance, block_rows):
    codes = generate_clustered_fingerprints(block_rows)
    codes_df = spark.createDataFrame([(code,) for code in codes], "code long")
    edges = gray_index.build_spanning_edges(codes_df, distance, block_rows).collect()
    assert reference_components(codes, edges) == reference_components(
        codes, all_near_pairs(set(codes), distance)
    )


def test_batched_search_finds_all_near_pairs(monkeypatch):
    monkeypatch.setattr(gray_index, "_PAIRS_AT_ONCE", 50)
    codes = np.arange(100, dtype=np.uint64)
    pairs = [
        pair
        for batch in gray_index.find_near_pairs(codes, codes, 3)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == all_near_pairs(range(100), 3)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    sorted_df = spark.range(256).orderBy(gray_index.gray_rank(col("id")))
    codes = [row.id for row in sorted_df.collect()]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(codes, codes[1:]))


def test_near_duplicate_groups_match_brute_force(
    spark, corpus, corpus_dir, either_path
):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus
    ]
    fingerprints = {code for _, code in doc_fingerprints}
    components = reference_components(fingerprints, all_near_pairs(fingerprints, 3))
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(code):
        return min(
            (i for i, c in doc_fingerprints if c in components[code] and i is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{code:016x}", get_min_doc_id(code))
        for doc_id, code in doc_fingerprints
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    expected_rows = [
        (2, text + " more"),
        (3, other_text),
        (4, None),
        (None, "nameless"),
        (3, "the same id"),
    ]
    duplicate_rows = [(7, text), (None, text.upper()), (3, other_text), (5, " ")]
    input_df = add_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    deduped_df = simhash.drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert to_multiset(deduped_df) == to_multiset(
        add_conflicting_columns(documents(spark, expected_rows))
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).isEmpty()

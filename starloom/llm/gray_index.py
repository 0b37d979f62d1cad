"""Hamming-distance similarity join on 64-bit codes, using a hierarchical Gray-order index.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Codes that are adjacent in Gray order share most of their leading bits. The
index is a tree over that order, and each node stores the bits common to all its codes as a
``mask`` and a ``pattern``. The distance between two nodes never decreases further down the tree,
so a node pair and its subtrees are pruned as soon as it exceeds the threshold.

Codes within distance d differ in at most d // 2 bits in one of their halves. The index is
therefore built twice, once with each half leading, and also prunes on that tighter bound. The
number of candidates per block then grows with the logarithm of the block count, not its cube.

Spark sorts the codes, splits them into equal-sized blocks and traverses the tree above the blocks.
Each candidate block pair (a tile) is a bounded unit of work, however skewed the codes are.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from starloom.llm.tasks import distribute_library
from starloom.operators.ordering import add_row_numbers
from starloom.sources.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 4096

_HALF = 32
_UPPER_FANOUT_BITS = 4
_PAIRS_AT_ONCE = 1 << 16

Level = tuple[np.ndarray, np.ndarray]


def build_spanning_edges(
    codes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each connected component of similar codes.

    Two codes are similar if they are within ``max_distance``. ``codes`` must have a single long
    column. Each block pair emits at most one edge per code.
    """
    distribute_library(codes.sparkSession)
    distinct_codes, metrics = materialize_with_metrics(
        codes.toDF("code").distinct(), count=F.count("*")
    )
    entries = _assign_gray_blocks(distinct_codes, metrics["count"], block_rows)
    blocks = materialize(
        entries.groupBy("turn", "node").agg(
            bit_and("code").alias("in_all"), bit_or("code").alias("in_any")
        )
    )
    block_pairs = _find_candidate_block_pairs(
        blocks, math.ceil(metrics["count"] / block_rows), max_distance
    )

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        return _build_tile_forest(tile, max_distance)

    edges = _build_tiles(entries, block_pairs, max_distance).groupBy(
        "turn", "left", "right"
    )
    edges = edges.applyInArrow(build_tile_edges, "turn int, one long, other long")
    return edges.select(
        *[_rotate_code(col(endpoint)).alias(endpoint) for endpoint in ("one", "other")]
    )


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the cyclic Gray sequence, computed as the prefix XOR of its bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _rotate_code(code: Column) -> Column:
    swapped = shiftleft(code, _HALF).bitwiseOR(shiftrightunsigned(code, _HALF))
    return when(col("turn") == 1, swapped).otherwise(code)


def _assign_gray_blocks(codes: DataFrame, count: int, block_rows: int) -> DataFrame:
    """Assign a block and a slot to each code, both unchanged and with its halves swapped."""
    rotations = codes.withColumn("turn", explode(lit([0, 1])))
    ranked = rotations.withColumn("code", _rotate_code(col("code")))
    ranked = ranked.withColumn("rank", gray_rank(col("code")))
    return add_row_numbers(ranked, ["turn", "rank"], "place", start=0).selectExpr(
        "turn",
        f"(place - turn * {count}L) div {block_rows} AS node",
        f"int((place - turn * {count}L) % {block_rows}) AS slot",
        "code",
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Traverse the tree top-down to find block pairs (``left``, ``right``) that may have matches."""

    def get_level_nodes(level: int, side: str) -> DataFrame:
        ancestor = shiftright("node", level * _UPPER_FANOUT_BITS).alias("node")
        common_bits = blocks.groupBy("turn", ancestor).agg(
            expr("~(bit_and(in_all) ^ bit_or(in_any)) AS mask"),
            bit_and("in_all").alias("pattern"),
        )
        parent = shiftright("node", _UPPER_FANOUT_BITS).alias(f"{side}_parent")
        return common_bits.select(
            "turn", parent, struct("node", "mask", "pattern").alias(side)
        )

    diff_bits = expr("(left.pattern ^ right.pattern) & left.mask & right.mask")
    is_candidate = expr("left.node <= right.node") & _is_within_distance(
        diff_bits, max_distance
    )
    top_level = max(0, (count - 1).bit_length() - 1) // _UPPER_FANOUT_BITS
    pairs = (
        get_level_nodes(top_level, "left")
        .join(get_level_nodes(top_level, "right"), "turn")
        .filter(is_candidate)
    )
    for level in reversed(range(top_level)):
        parents = pairs.selectExpr(
            "turn", "left.node AS left_parent", "right.node AS right_parent"
        )
        pairs = (
            parents.join(get_level_nodes(level, "left"), ["turn", "left_parent"])
            .join(get_level_nodes(level, "right"), ["turn", "right_parent"])
            .filter(is_candidate)
        )
    return pairs.select("turn", "left", "right")


def _build_tiles(
    entries: DataFrame, block_pairs: DataFrame, max_distance: int
) -> DataFrame:
    """Replicate each code to its block's pairs, keeping those where it may match the other block."""
    sides = block_pairs.selectExpr(
        "turn",
        "left.node AS left",
        "right.node AS right",
        """inline(array_distinct(array(
            struct(left.node, right.mask, right.pattern),
            struct(right.node, left.mask, left.pattern))))""",
    )
    replicated = entries.join(materialize(sides), ["turn", "node"])
    is_candidate = _is_within_distance(expr("(code ^ pattern) & mask"), max_distance)
    return replicated.filter(is_candidate).select(
        "turn", "left", "right", "node", "slot", "code"
    )


def _is_within_distance(diff_bits: Column, max_distance: int) -> Column:
    leading_half = shiftrightunsigned(diff_bits, _HALF)
    return (bit_count(diff_bits) <= max_distance) & (
        bit_count(leading_half) <= max_distance // 2
    )


def _build_tile_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest of the matching pairs between two blocks, or within one block."""
    tile = tile.sort_by([("node", "ascending"), ("slot", "ascending")])
    codes = tile["code"].to_numpy()
    nodes = tile["node"].to_numpy()
    split = int(np.searchsorted(nodes, nodes[-1]))
    unsigned = codes.view(np.uint64)
    roots = np.arange(len(codes))
    for left, right in find_near_pairs(
        unsigned[: split or None], unsigned[split:], max_distance
    ):
        _union_sets(roots, left, right + split)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return pa.table(
        {
            "turn": tile["turn"].take(non_roots),
            "one": codes[non_roots],
            "other": codes[roots[non_roots]],
        }
    )


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching codes in two Gray-sorted arrays, in batches of bounded size."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_tree = _build_mask_tree(left, height)
    right_tree = _build_mask_tree(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        left_masks, left_patterns = left_tree[level]
        right_masks, right_patterns = right_tree[level]
        in_bounds = (left_idx < len(left_masks)) & (right_idx < len(right_masks))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        diff_bits = left_patterns[left_idx] ^ right_patterns[right_idx]
        diff_bits &= left_masks[left_idx] & right_masks[right_idx]
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= np.bitwise_count(diff_bits >> _HALF) <= max_distance // 2
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (2 * left_idx[:, None] + (0, 0, 1, 1)).ravel()
        right_idx = (2 * right_idx[:, None] + (0, 1, 0, 1)).ravel()
        for start in range(0, len(left_idx), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            stack.append((level - 1, left_idx[batch], right_idx[batch]))


def _build_mask_tree(codes: np.ndarray, height: int) -> list[Level]:
    """Build the masks and patterns for each level of a binary tree over ``codes``, leaves first."""
    levels, and_bits, or_bits = [], codes, codes
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        first_children = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, first_children)
        or_bits = np.bitwise_or.reduceat(or_bits, first_children)
    return levels


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every element points to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed

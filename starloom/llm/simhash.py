"""Near-duplicate detection with SimHash fingerprints (Charikar 2002).

Two documents share an edge if the Hamming distance between their fingerprints is at most
``max_distance``, and each connected component is a duplicate group. Fingerprints are deduplicated
before the search.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from starloom.llm.gray_index import BLOCK_ROWS, build_spanning_edges
from starloom.llm.rows import document_key, select_documents_by_key, text_or_empty
from starloom.llm.tasks import make_batch_udf
from starloom.operators.graph import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Texts without words, including nulls, get fingerprint 0 and are matched like any other text.
    Duplicate rows are preserved, and an empty input returns an empty result.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, block_rows
    )
    return lookup(fingerprints, representatives, "fingerprint", unique=True).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    representatives = _find_group_representatives(
        _fingerprint_documents(documents, shingle_words), max_distance, block_rows
    )
    keys_to_keep = representatives.filter("leads").select(col("leader").alias("key"))
    return select_documents_by_key(documents, document_key(), keys_to_keep)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = make_batch_udf(
        documents.sparkSession,
        lambda: functools.partial(_fingerprint_batch, shingle_words),
        "long",
    )
    return materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint_udf(text_or_empty()).alias("fingerprint"),
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Map each distinct fingerprint to the key of its group's representative (``leader``).

    ``leads`` is true for the representative's own fingerprint.
    """
    sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    edges = build_spanning_edges(
        distinct.select("fingerprint"), max_distance, block_rows
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    components = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_keys = components.groupBy("root").agg(F.min("own").alias("best"))
    return materialize(
        lookup(components, min_keys, "root", unique=True).selectExpr(
            "fingerprint", "best.key AS leader", "own = best AS leads"
        )
    )

"""Compact token corpus storage using frequency-ranked ids and variable-byte encoding.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one data
byte each. A corpus folder holds three Parquet tables. They are written through Spark's commit
protocol, which works on any file system and protects against failed and retried tasks:

``ranks``
    ``rank``, ``token_id`` and ``count`` for every token id in the corpus.
``shards``
    One file per id range and one row per document, in ascending ``doc_id`` order: its ``shard``,
    the ``offset`` of its first token within the shard, ``n_tokens``, and its ``control`` and
    ``data`` bytes (see ``varbyte``). The two streams are stored separately, with no further
    compression.
``index``
    Each shard's global token offset, ``first_token``. This table is written last: without it, the
    corpus is incomplete and cannot be read.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from starloom.llm import varbyte
from starloom.llm.rows import text_or_empty
from starloom.llm.tasks import (
    BatchTransform,
    WordCache,
    make_batch_udf,
    flat_map,
    distribute_library,
    slice_batches,
)
from starloom.llm.vocabulary import (
    TextSplitter,
    encodes_by_word,
    load_tokenizer,
    read_definition,
    units,
)
from starloom.sources.scratch import scratch_path, scratch_scope

_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_SHARDS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int, offset long"
_RANKS_SCHEMA = "rank int, token_id long, count long"
_INDEX_SCHEMA = "shard int, first_token long, n_tokens long"

Batches = Iterator[pa.RecordBatch]


def write_tokens(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the corpus to a new ``folder``.

    A null or empty text produces only ``end_id``. Null ids sort last, and rows with duplicate ids
    are all written, ordered by content hash. An empty input produces an empty corpus. Each text is
    tokenized once, and only its encoded form is shuffled.
    """
    spark = documents.sparkSession
    definition = read_definition(tokenizer_file)
    vocab_size = max(end_id, *load_tokenizer(definition).get_vocab().values()) + 1
    width = np.min_scalar_type(vocab_size - 1)
    tokenize_udf = make_batch_udf(
        spark,
        lambda: functools.partial(
            _tokenize_to_bytes, _build_encoder(definition), end_id, width
        ),
        "binary",
    )
    tokenized = documents.select(
        col("doc_id").cast("long"), tokenize_udf(text_or_empty()).alias("ids")
    )
    with scratch_scope(spark):
        staging_path = scratch_path(spark, "tokens")
        tokenized.write.parquet(staging_path, compression="zstd")
        tokenized = spark.read.schema(tokenized.schema).parquet(staging_path)
        rank_of = _write_ranks(tokenized, width, vocab_size, f"{folder}/ranks")
        encoded = tokenized.mapInArrow(
            functools.partial(_encode_batches, width, rank_of), _ENCODED_SCHEMA
        )
        _sort_into_shards(encoded).write.parquet(f"{folder}/shards", compression="none")
    _write_index(spark, folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, suitable for ``numpy.frombuffer``. Reading does not require a shuffle.
    """
    distribute_library(spark)
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    first_token = {row.shard: row.first_token for row in index.collect()}
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    id_of = ranks["token_id"].to_numpy().astype("<u4")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    return shards.mapInArrow(
        functools.partial(_decode_batches, id_of, first_token),
        "doc_id long, start long, n_tokens long, ids binary",
    )


@functools.lru_cache(maxsize=1)
def _build_encoder(definition: str) -> BatchTransform:
    """Build a batch encoder that caches token ids per word when the tokenizer supports it."""
    tokenizer = load_tokenizer(definition)
    splitter = TextSplitter(tokenizer)
    model = tokenizer.model

    def encode_text(text: str) -> list[int]:
        if piece := splitter.whole(text):
            return [token.id for token in model.tokenize(piece)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(texts: list[str]) -> pa.ListArray:
        return pa.array([encode_text(text) for text in texts], pa.list_(pa.int32()))

    if not encodes_by_word(tokenizer):
        return lambda texts: encode(texts.to_pylist())
    cache = WordCache(encode)
    return lambda texts: flat_map(units(texts), cache)


def _tokenize_to_bytes(
    encode: Callable, end_id: int, width: np.dtype, texts: pa.Array
) -> pa.Array:
    id_lists = encode(texts)
    ids = id_lists.values.to_numpy().astype(width)
    offsets = id_lists.offsets.to_pylist()
    end_bytes = np.array(end_id, width).tobytes()
    spans = zip(offsets, offsets[1:])
    return pa.array(
        [ids[start:stop].tobytes() + end_bytes for start, stop in spans], pa.binary()
    )


def _write_ranks(
    tokenized: DataFrame, width: np.dtype, vocab_size: int, path: str
) -> np.ndarray:
    """Write the token frequency ranks and return an array mapping token id to rank.

    Ties go to the smaller id. Only the totals are collected, at most one row per vocabulary id.
    """

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), width)
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = totals.sort_by([("count", "descending"), ("token_id", "ascending")])
    ranks = np.arange(totals.num_rows, dtype=np.int32)
    ranked = totals.add_column(0, "rank", pa.array(ranks))
    tokenized.sparkSession.createDataFrame(ranked, _RANKS_SCHEMA).coalesce(
        1
    ).write.parquet(path)
    rank_of = np.zeros(vocab_size, "<u4")
    rank_of[totals["token_id"].to_numpy()] = ranks
    return rank_of


def _encode_batches(width: np.dtype, rank_of: np.ndarray, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        documents = [np.frombuffer(ids, width) for ids in batch["ids"].to_pylist()]
        control, data = zip(*(varbyte.pack(rank_of.take(ids)) for ids in documents))
        lengths = [len(ids) for ids in documents]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "control": control,
                "data": data,
            }
        )


def _sort_into_shards(encoded: DataFrame) -> DataFrame:
    """Range-partition and sort documents into shards.

    The last sort key, the source partition id, lets identical rows be split across shards.
    """

    def add_offsets(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            lengths = batch["n_tokens"].to_numpy()
            yield batch.append_column(
                "offset", pa.array(offset + np.cumsum(lengths) - lengths)
            )
            offset += int(lengths.sum())

    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    keyed = encoded.withColumns(
        {"content": xxhash64("data"), "origin": spark_partition_id()}
    )
    shards = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_shard_id = shards.select(*encoded.columns, spark_partition_id().alias("shard"))
    return with_shard_id.mapInArrow(add_offsets, _SHARDS_SCHEMA)


def _write_index(spark: SparkSession, folder: str) -> None:
    """Write the index from the token counts of the stored shards. Collects one row per shard."""
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).toArrow()
    sizes = sizes.sort_by("shard")
    lengths = sizes["n_tokens"].to_numpy()
    index = sizes.add_column(1, "first_token", pa.array(np.cumsum(lengths) - lengths))
    spark.createDataFrame(index, _INDEX_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/index"
    )


def _decode_batches(
    id_of: np.ndarray, first_token: dict[int, int], batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        columns = batch.to_pydict()
        ranks = map(
            varbyte.unpack, columns["control"], columns["data"], columns["n_tokens"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start": [
                    first_token[shard] + offset
                    for shard, offset in zip(columns["shard"], columns["offset"])
                ],
                "n_tokens": batch["n_tokens"],
                "ids": [id_of.take(doc_ranks).tobytes() for doc_ranks in ranks],
            }
        )

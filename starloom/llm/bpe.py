"""Byte-pair encoding (BPE) and decoding of full texts, matching the tokenizers library's output.

The normalizer and pre-tokenizer from the tokenizer file split each text into pieces, which the
``merges`` module encodes. Encoding and decoding each take a single pass with no shuffle. No
truncation or padding is applied and no special tokens are added, but special tokens already in
the text are recognized.
"""

import functools
import json
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from starloom.llm.merges import MergeTable
from starloom.llm.rows import text_or_empty, with_struct_fields
from starloom.llm.tasks import WordCache, make_batch_udf, filter_lists, flat_map
from starloom.llm.vocabulary import (
    TextSplitter,
    encodes_by_word,
    load_tokenizer,
    read_definition,
    units,
)

_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Prefix that marks a piece as an added token. All other pieces are prefixed with a space.
_ADDED_TOKEN_MARKER = "#"


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``ids`` column with the token IDs of ``text``. Null or empty text yields no tokens."""
    definition = _read_validated_definition(tokenizer_file)
    encode_udf = make_batch_udf(
        documents.sparkSession, lambda: _get_codec(definition).encode, "array<int>"
    )
    return documents.withColumn("ids", encode_udf(text_or_empty()))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Null and unknown IDs are skipped, and a null array decodes to an empty string.
    """
    definition = _read_validated_definition(tokenizer_file)
    decode_udf = make_batch_udf(
        encoded.sparkSession, lambda: _get_codec(definition).decode, "string"
    )
    return encoded.withColumn(
        "decoded", decode_udf(coalesce("ids", array()).cast("array<long>"))
    )


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and then decode in a single pass to show each text as a model would see it."""
    definition = _read_validated_definition(tokenizer_file)
    round_trip_udf = make_batch_udf(
        documents.sparkSession,
        lambda: _get_codec(definition).round_trip,
        "struct<ids: array<int>, decoded: string>",
    )
    return with_struct_fields(documents, round_trip_udf(text_or_empty()))


class _Codec:
    """Encodes and decodes Arrow batches. One instance is cached per Python worker."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        added_tokens = config.get("added_tokens") or []
        if any(
            token.get(option)
            for token in added_tokens
            for option in _ADDED_TOKEN_OPTIONS
        ) or (
            config.get("normalizer")
            and any(token.get("normalized") for token in added_tokens)
        ):
            raise ValueError(
                "Only added tokens that are matched literally are supported"
            )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        token_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_added = re.compile(f"({'|'.join(token_patterns) or '(?!)'})").split

        tokenizer = load_tokenizer(definition)
        self._cutter = TextSplitter(tokenizer)
        self._decoder = tokenizer.decoder
        id_count = max(tokenizer.get_vocab().values()) + 1
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(id_count)), pa.string()
        )
        self._known_ids = pc.indices_nonzero(self._spellings.is_valid()).cast(
            pa.int64()
        )

        self._table = MergeTable(config["model"])
        self._piece_ids = WordCache(self._encode_pieces)
        self._word_ids = (
            WordCache(self._encode_texts) if encodes_by_word(tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._word_ids is not None:
            return flat_map(units(texts), self._word_ids)
        return self._encode_texts(texts.to_pylist())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return self._spell(
            filter_lists(ids, lambda values: pc.is_in(values, self._known_ids))
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self._spell(ids)], ["ids", "decoded"])

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        tokens = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        pieces = pa.array([self._pieces(text) for text in texts], pa.list_(pa.string()))
        return flat_map(pieces, self._piece_ids)

    def _pieces(self, text: str) -> list[str]:
        if piece := self._cutter.whole(text):
            return [" " + piece]
        pieces = []
        for index, part in enumerate(self._split_added(text)):
            if index % 2:
                pieces.append(_ADDED_TOKEN_MARKER + part)
            elif part:
                pieces += [" " + piece for piece in self._cutter.pieces(part)]
        return pieces

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        bpe_ids = iter(
            self._table.encode(
                [piece[1:] for piece in pieces if piece[0] != _ADDED_TOKEN_MARKER]
            )
        )
        ids = [
            (
                [self._added[piece[1:]]]
                if piece[0] == _ADDED_TOKEN_MARKER
                else next(bpe_ids)
            )
            for piece in pieces
        ]
        return pa.array(ids, pa.list_(pa.int32()))


@functools.lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


def _read_validated_definition(tokenizer_file: str) -> str:
    """Read and validate the tokenizer file so an unsupported one fails before any job starts."""
    definition = read_definition(tokenizer_file)
    _get_codec(definition)
    return definition

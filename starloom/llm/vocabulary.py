"""Helpers for tokenizer files in the JSON format of the ``tokenizers`` library."""

import itertools
import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.rows import WHITE_SPACE
from starloom.llm.tasks import split_words

_CLOSING_PUNCTUATION = '.,;:!?)"'
# Restricted to Latin letters, which are classified the same way in all Unicode versions.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ſ]"
_WORD_THEN_PUNCTUATION = f"({_LETTER})([{_CLOSING_PUNCTUATION}])"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_definition(path: str) -> str:
    """Read the tokenizer JSON. It is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, overriding its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether a text's token ids equal the concatenated token ids of its ``units``.

    The check probes each whitespace and closing punctuation character between several word types.
    """

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = ("the", "É", "12", "?!", "'s")
    probes = itertools.product(words, WHITE_SPACE + _CLOSING_PUNCTUATION, words)
    texts = [f"{sep}{left}{sep}{right}{sep}{sep}" for left, sep, right in probes]
    texts += [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return all(
        encode(text) == [token_id for unit in text_units for token_id in encode(unit)]
        for text, text_units in zip(texts, units(pa.array(texts)).to_pylist())
    )


def units(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, separating trailing punctuation to reduce cardinality."""
    return split_words(
        pc.replace_substring_regex(texts, _WORD_THEN_PUNCTUATION, r"\1 \2")
    )


class TextSplitter:
    """Splits text into pre-tokens using a tokenizer's normalizer and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        letters = re.findall(_LETTER, "".join(map(chr, range(0x180))))
        char_map = {
            char: pieces[0] for char in letters if len(pieces := self.pieces(char)) == 1
        }
        self._letters = frozenset(char_map)
        self._spelling = str.maketrans(char_map)
        probe = "".join([*char_map, *reversed(char_map)])
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if self.pieces(probe) != [self.whole(probe)] or any(
            self.whole(t.content) for t in added_tokens
        ):
            self._letters = frozenset()

    def pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def whole(self, word: str) -> str | None:
        """Return the single pre-token of a Latin-letter word via a fast path, otherwise None.

        Always returns None if the tokenizer does not map such words character by character.
        """
        return (
            word.translate(self._spelling) if self._letters.issuperset(word) else None
        )

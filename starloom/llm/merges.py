"""Speculative byte-pair encoding (BPE) of individual words.

A token sequence is a word's encoding if and only if each token encodes to itself and each adjacent
pair is the encoding of its concatenation (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Cheap candidates from greedy longest matching can therefore be verified in
batches, and only words that fail verification fall back to pairwise merging.
"""

import heapq
import itertools
from typing import Any

import numpy as np
from numpy.typing import ArrayLike

_NO_MERGE_RANK = np.iinfo(np.int32).max
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


class MergeTable:
    """Vocabulary and ranked merges from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict[str, Any]):
        if model.get("type", "BPE") != "BPE" or any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
            )
        self._ids: dict[str, int] = model["vocab"]
        self._word_end: str = model.get("end_of_word_suffix") or ""
        self._prefixes = {
            token[:end] for token in self._ids for end in range(1, len(token) + 1)
        }
        self._size = max(self._ids.values(), default=0) + 1

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs]
        self._merge_of = {
            (a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)
        }
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._made_at, self._left, self._right = np.full((3, self._size), -1, np.int64)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        if (np.maximum(self._made_at[left], self._made_at[right]) >= ranks).any() or (
            self._made_at[merged] != ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, of tokens made before it"
            )

        keys = left * self._size + right
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE_RANK)
        self._pair_keys = np.append(np.sort(keys), self._size**2)
        self._sound = np.ones(self._size, bool)
        self._sound[merged] = self._stay_apart(left, right, ranks)
        for a, b, token in merges:
            self._sound[token] &= self._sound[a] & self._sound[b]
        for text, token in self._ids.items():
            if self._made_at[token] < 0 and len(text.removesuffix(self._word_end)) != 1:
                self._sound[token] = False

    def encode(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each word."""
        encodings = [self.propose(word) for word in words]
        for failed_idx in np.flatnonzero(~self.verify(encodings)).tolist():
            encodings[failed_idx] = self.merge(words[failed_idx])
        return encodings

    def propose(self, word: str) -> list[int]:
        """Tokenize a word left to right by greedy longest match; return an empty list on failure."""
        ids = self._ids
        prefixes = self._prefixes
        length = len(word)
        tokens, start = [], 0
        while start < length:
            end = start + 1
            while end < length and word[start : end + 1] in prefixes:
                end += 1
            if end == length:
                if (final_token := ids.get(word[start:] + self._word_end)) is not None:
                    return [*tokens, final_token]
                end -= 1
            while end > start and word[start:end] not in ids:
                end -= 1
            if end == start:
                return []
            tokens.append(ids[word[start:end]])
            start = end
        return tokens

    def verify(self, candidates: list[list[int]]) -> np.ndarray:
        """Check whether each candidate is the BPE encoding of its text, vectorized over all pairs."""
        lengths = np.fromiter(map(len, candidates), np.int64, len(candidates))
        tokens = np.fromiter(itertools.chain.from_iterable(candidates), np.int64)
        word_idx = np.repeat(np.arange(len(candidates)), lengths)
        is_valid_token = self._sound[tokens]
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_valid_token[pair_starts] &= self._stay_apart(
            tokens[pair_starts], tokens[pair_starts + 1], _NO_MERGE_RANK
        )
        is_valid = lengths > 0
        is_valid[word_idx[~is_valid_token]] = False
        return is_valid

    def merge(self, word: str) -> list[int]:
        """Compute the exact encoding by repeatedly merging the lowest-rank pair, leftmost first.

        Out-of-vocabulary characters are dropped, matching the tokenizers library.
        """
        symbols = [*word[:-1], word[-1:] + self._word_end]
        tokens = [token for token in map(self._ids.get, symbols) if token is not None]
        get_rule = self._merge_of.get
        pair_rules = map(get_rule, itertools.pairwise(tokens))
        heap = [(rule, pos) for pos, rule in enumerate(pair_rules) if rule]
        heapq.heapify(heap)
        # The sentinel is adjacent to both ends of the linked list and never merges.
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        while heap:
            rule, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rule((tokens[pos], tokens[right_pos])) is not rule:
                continue
            tokens[pos], tokens[right_pos] = rule[1], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if rule := get_rule((tokens[left], tokens[right])):
                    heapq.heappush(heap, (rule, left))
        return [token for token in tokens if token is not None]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: ArrayLike
    ) -> np.ndarray:
        """Check that no merge ranked before ``rank_limit`` crosses each token pair's boundary.

        Merges at the boundary are undone in reverse order. At each step, a merge of the two newly
        adjacent tokens would have taken precedence if it ranks before the merge just undone.
        """
        is_separate = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            keys = left * self._size + right
            slots = np.searchsorted(self._pair_keys, keys)
            crosses_boundary = (self._pair_keys[slots] == keys) & (
                self._pair_ranks[slots] < rank_limit
            )
            is_separate[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._made_at[left] > self._made_at[right]
            # Ties go to the leftmost merge, so a boundary merge precedes an equal one on its right.
            rank_limit = np.where(
                left_is_later, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_separate

"""Dense text features for the toxicity model."""

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from starloom.llm.tasks import WordCache, flat_map, split_words

# English seed lexicons. Toxic terms in other languages or domains are learned from labels. The
# seeds apply to all texts, so they exclude common words in other languages, such as German "die".
INSULTS = frozenset(
    "clown creep cretin degenerate disgusting dumb fool freak idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum stupid trash ugly vermin worthless".split()
)
PROFANITY = frozenset(
    "asshole bastard bitch bullshit crap damn fuck fucked fucker fucking piss shit".split()
)
HOSTILITY = frozenset(
    "choke despise destroy hate hurt kill murder punch strangle".split()
)
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "u ur you your youre yours yourself dein deine dich dir du euch tes toi ton tu vos votre vous "
    "tú tus usted ustedes".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LETTERS = 5
NEARBY_WORDS = 5

FEATURES = (
    "abuse_density",
    "abuse_weight",
    "insult_density",
    "profanity_density",
    "hostility_density",
    "learned_density",
    "strongest_learned",
    "second_person_density",
    "addressed_abuse",
    "address_closeness",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

_WORD_FEATURES_DTYPE = np.dtype(
    [
        (name, np.float32)
        for name in ("learned", "length", "capitals", "marks", "exclamations")
    ]
    + [
        (name, bool)
        for name in ("insult", "profane", "hostile", "you", "shouted", "obfuscated")
    ]
)
_WORD_CORE = re.compile(r"[@$]?[^\W_](?:.*[^\W_])?", re.DOTALL)
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PUNCTUATION = re.compile(r"[\W_]")
_STRIP_JOINERS_TABLE = str.maketrans("", "", "'’-")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")


def normalize_word(word: str) -> tuple[str, bool]:
    """Return the normalized lowercase word and whether it was obfuscated, as in "1d.i0oot"."""
    core = _WORD_CORE.search(word)
    original = normalized = core[0].lower() if core else ""
    if not original.isalpha():
        if not _NOT_LETTERS.sub("", original):
            return "", False
        original = original.translate(_STRIP_JOINERS_TABLE)
        normalized = _NOT_LETTERS.sub("", original.translate(LEETSPEAK_TABLE))
    if _REPEATED_CHARS.search(normalized):
        normalized = _REPEATED_CHARS.sub(r"\1", normalized)
    return normalized, normalized != original


def get_lexicon_terms(normalized: str) -> list[str]:
    """Return a word's lexicon terms: the word and, for long words, a stem to match inflections."""
    if len(normalized) > STEM_LETTERS:
        return [normalized, normalized[:STEM_LETTERS] + "-"]
    return [normalized] if normalized else []


class TermExtractor:
    """Extracts the lexicon terms from each text in a batch."""

    def __init__(self):
        self._terms = WordCache(
            lambda words: pa.array(
                [get_lexicon_terms(normalize_word(word)[0]) for word in words],
                pa.list_(pa.string()),
            )
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return flat_map(split_words(texts), self._terms)


class Featurizer:
    """Computes ``FEATURES`` for each text in a batch. A text with no words gets a zero vector."""

    def __init__(self, learned_lexicon: Mapping[str, float]):
        self._learned = learned_lexicon
        self._traits = WordCache(self._describe)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        packed = self._traits(words.values)
        word_features = np.frombuffer(
            packed.buffers()[1] or b"", _WORD_FEATURES_DTYPE, len(packed)
        )
        lengths = np.diff(words.offsets.to_numpy())
        text_ids = np.repeat(np.arange(len(texts)), lengths)

        def sum_per_text(
            values: np.ndarray, indices: np.ndarray | None = None
        ) -> np.ndarray:
            indices = np.flatnonzero(values) if indices is None else indices
            return np.bincount(text_ids[indices], values[indices], len(texts))

        def max_per_text(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            result = np.zeros(len(texts))
            np.maximum.at(result, text_ids[indices], values)
            return result

        is_seed_term = (
            word_features["insult"]
            | word_features["profane"]
            | word_features["hostile"]
        )
        abuse_scores = np.maximum(word_features["learned"], is_seed_term)
        hits = np.flatnonzero(abuse_scores)
        distances = _nearest_word_distances(
            hits, np.flatnonzero(word_features["you"]), text_ids
        )
        word_count = np.maximum(lengths, 1)
        char_count = np.maximum(
            np.bincount(text_ids, word_features["length"], len(texts)), 1
        )
        features = {
            "abuse_density": sum_per_text(abuse_scores, hits) / word_count,
            "abuse_weight": sum_per_text(abuse_scores, hits),
            "insult_density": sum_per_text(word_features["insult"], hits) / word_count,
            "profanity_density": sum_per_text(word_features["profane"], hits)
            / word_count,
            "hostility_density": sum_per_text(word_features["hostile"], hits)
            / word_count,
            "learned_density": sum_per_text(word_features["learned"], hits)
            / word_count,
            "strongest_learned": max_per_text(word_features["learned"][hits], hits),
            "second_person_density": sum_per_text(word_features["you"]) / word_count,
            "addressed_abuse": sum_per_text(
                abuse_scores, hits[distances <= NEARBY_WORDS]
            ),
            "address_closeness": max_per_text(
                abuse_scores[hits] / (1 + distances), hits
            ),
            "capital_rate": sum_per_text(word_features["capitals"]) / char_count,
            "shouted_rate": sum_per_text(word_features["shouted"]) / word_count,
            "punctuation_rate": sum_per_text(word_features["marks"]) / char_count,
            "exclamation_rate": sum_per_text(word_features["exclamations"])
            / word_count,
            "obfuscation_rate": sum_per_text(word_features["obfuscated"]) / word_count,
            "log_words": np.log1p(lengths),
        }
        matrix = np.column_stack([features[name] for name in FEATURES])
        offsets = np.arange(0, matrix.size + 1, len(FEATURES), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def _describe(self, words: list[str]) -> pa.Array:
        """Pack each word's features into a fixed-size binary record."""
        records = np.fromiter(
            map(self._traits_of, words), _WORD_FEATURES_DTYPE, len(words)
        )
        buffers = [None, pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(
            pa.binary(_WORD_FEATURES_DTYPE.itemsize), len(words), buffers
        )

    def _traits_of(self, word: str) -> tuple:
        normalized, is_obfuscated = normalize_word(word)
        return (
            max(
                [
                    self._learned.get(term, 0.0)
                    for term in get_lexicon_terms(normalized)
                ],
                default=0.0,
            ),
            len(word),
            0 if word.islower() else sum(map(str.isupper, word)),
            len(_PUNCTUATION.findall(word)),
            word.count("!") + word.count("?"),
            normalized in INSULTS,
            normalized in PROFANITY,
            normalized in HOSTILITY,
            normalized in SECOND_PERSON,
            len(normalized) > 1 and word.isupper(),
            is_obfuscated,
        )


def _nearest_word_distances(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets[np.clip([next_indices - 1, next_indices], 0, len(targets) - 1)]
    return np.where(
        text_ids[neighbours] == text_ids[positions], abs(neighbours - positions), np.inf
    ).min(0)

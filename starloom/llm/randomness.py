"""Statistical tests, as Column expressions, that separate random tokens from words, names and paths.

Each token is assigned the smallest encoding that contains all its characters, then tested against
uniform random draws from that alphabet (Knuth, The Art of Computer Programming, section 3.3.2):

- chi-squared uniformity of individual symbols and of classes (lower, upper, digit, punctuation);
- a runs test on the lower and upper halves of the alphabet;
- serial correlation of adjacent symbols.

The tests are combined into one z-score that is approximately standard normal for random tokens.
For ordinary text the score grows with the square root of the length, so passing is weak evidence
for a short token and strong evidence for a long one. The two distributions give the probability
that a token is not random, its local false discovery rate (Efron 2004). ``select_discoveries``
keeps the mean of these probabilities within a limit.
"""

import math
import re
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    cbrt,
    coalesce,
    exp,
    lit,
    position,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.arrays import bind_once, prefix_sums, total

_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase
_DIGITS = string.digits
_CHAR_CLASSES = ("a-z", "A-Z", "0-9", "+/_-")


class Encoding(NamedTuple):
    """An alphabet and the model assumptions for long tokens inferred to use it.

    ``prior`` is the fraction of those tokens that are random. ``drift`` is the z-score of the
    non-random ones divided by the square root of their length; it is low when ordinary words use
    the alphabet almost uniformly.
    """

    alphabet: str
    prior: float
    drift: float


# Ordered from smallest to largest alphabet.
ENCODINGS = {
    "decimal": Encoding(_DIGITS, 0.01, 0.4),
    "hex": Encoding(_DIGITS + "abcdef", 0.95, 0.8),
    "upper hex": Encoding(_DIGITS + "ABCDEF", 0.95, 0.8),
    "lower letters": Encoding(_LOWER, 0.001, 0.4),
    "upper letters": Encoding(_UPPER, 0.001, 0.4),
    "base32": Encoding(_UPPER + "234567", 0.7, 0.7),
    "base36": Encoding(_DIGITS + _LOWER, 0.7, 0.7),
    "upper base36": Encoding(_DIGITS + _UPPER, 0.7, 0.7),
    "letters": Encoding(_UPPER + _LOWER, 0.05, 0.8),
    "base62": Encoding(_UPPER + _LOWER + _DIGITS, 0.8, 0.8),
    "base64": Encoding(_UPPER + _LOWER + _DIGITS + "+/", 0.5, 0.9),
    "base64url": Encoding(_UPPER + _LOWER + _DIGITS + "-_", 0.5, 0.9),
    "mixed": Encoding(_UPPER + _LOWER + _DIGITS + "+/-_", 0.05, 0.9),
}
SYMBOL = "[A-Za-z0-9+/_-]"


def false_discovery_probability(token: Column) -> Column:
    """Return the probability that a token of two or more ``SYMBOL`` characters is not random."""

    def compute_posterior(encoding: Column) -> Column:
        mean_shift = encoding.drift * sqrt(F.length(token))
        log_likelihood_ratio = mean_shift * (
            mean_shift / 2 - _combined_z_score(token, encoding.alphabet)
        )
        return 1 / (1 + exp(encoding.log_odds + log_likelihood_ratio))

    return bind_once(infer_encoding(token), compute_posterior)


def select_discoveries(candidates: Column, max_fdr: float) -> Column:
    """Select the most candidates, best first, whose mean ``chance`` is at most ``max_fdr``.

    Implements the step-up procedure of Sun and Cai (2007). ``chance`` is the false discovery
    probability and must be the first struct field. Candidates with a ``chance`` of 0.5 or more are
    always rejected, even if the mean would stay within the limit.
    """

    def apply_step_up(ranked: Column) -> Column:
        within_limit = F.filter(
            prefix_sums(ranked.chance), lambda cumsum, i: cumsum <= max_fdr * (i + 1)
        )
        return when(size(ranked) > 0, F.slice(ranked, 1, size(within_limit))).otherwise(
            ranked
        )

    return bind_once(
        array_sort(F.filter(candidates, lambda candidate: candidate.chance < 0.5)),
        apply_step_up,
    )


def infer_encoding(token: Column) -> Column:
    """Return the first entry in ``ENCODINGS`` that contains all the token's characters."""
    cases = [
        when(
            ~token.rlike(f"[^{re.escape(alphabet)}]"),
            struct(
                lit(name).alias("name"),
                lit(alphabet).alias("alphabet"),
                lit(math.log(prior / (1 - prior))).alias("log_odds"),
                lit(drift).alias("drift"),
            ),
        )
        for name, (alphabet, prior, drift) in ENCODINGS.items()
    ]
    return coalesce(*cases)


def symbol_chi_squared(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared statistic against a uniform symbol distribution."""
    length = F.length(token)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(replace(token, symbol)), 2),
    )
    return total(squared_counts) * F.length(alphabet) / length - length


def runs_z_score(symbols: Column, alphabet_size: Column) -> Column:
    """Compute the runs-test z-score for low and high symbols, assuming both are equally likely."""
    transitions = _map_adjacent_pairs(
        symbols,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast("int"),
    )
    num_pairs = size(symbols) - 1
    return (2 * total(transitions) - num_pairs) / sqrt(num_pairs)


def serial_correlation_z_score(symbols: Column, alphabet_size: Column) -> Column:
    """Compute the z-score of the correlation between adjacent symbols."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = _map_adjacent_pairs(symbols, lambda a, b: (a - mean) * (b - mean))
    return total(products) / variance / sqrt(size(symbols) - 1)


def _combined_z_score(token: Column, alphabet: Column) -> Column:
    alphabet_size = F.length(alphabet)
    length = F.length(token)

    def count_chars(text: Column, char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_class_term(char_class: str) -> Column:
        expected = count_chars(alphabet, char_class) / alphabet_size * length
        return bind_once(
            expected,
            lambda e: when(e > 0, F.pow(count_chars(token, char_class) - e, 2) / e),
        )

    def combine_tests(symbols: Column, class_terms: Column) -> Column:
        z_scores = [
            _chi_squared_to_z_score(
                symbol_chi_squared(token, alphabet), alphabet_size - 1
            ),
            runs_z_score(symbols, alphabet_size),
            serial_correlation_z_score(symbols, alphabet_size),
        ]
        statistic = sum((F.pow(z_score, 2) for z_score in z_scores), total(class_terms))
        return _chi_squared_to_z_score(statistic, size(class_terms) - 1 + len(z_scores))

    symbols = transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1)
    class_terms = F.filter(
        array(*map(compute_class_term, _CHAR_CLASSES)), lambda term: term.isNotNull()
    )
    return bind_once(
        symbols,
        lambda indices: bind_once(
            class_terms, lambda terms: combine_tests(indices, terms)
        ),
    )


def _map_adjacent_pairs(symbols: Column, function) -> Column:
    num_pairs = size(symbols) - 1
    return zip_with(
        F.slice(symbols, 1, num_pairs), F.slice(symbols, 2, num_pairs), function
    )


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to an approximate z-score (Wilson and Hilferty 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)

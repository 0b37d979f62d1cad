"""All credentials in this file are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm import queries, randomness
from starloom.llm.secret_scan import RANDOM_KIND, scan_secrets
from tests.llm.samples import documents, add_conflicting_columns
from tests.support import to_multiset, get_physical_plan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
STRUCTURED_TOKENS = """
    internationalizationalism Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    getElementsByTagNameNS2 usr/local/lib/python3/site-packages com/articles/2020/how/to/bake/bread
    test_that_nothing_is_lost_again MAXIMUM_NUMBER_OF_OPEN_FILES the-quick-brown-fox-jumps-2019
    0123456789abcdef0123456789abcdef deadbeefdeadbeefdeadbeefdeadbeef aaaaaaaaaaaaaaaaaaaaaaaaaaaa
    abcdefghijklmnopqrstuvwxyz0123456789 20240101120000000000000001 0f0f0f0f0f0f0f0f0f0f0f0f
    X509CertificateChainValidator ----------------------------
""".split()


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        "token",
        "TOKEN",
        "Secret",
        "api_key",
        "apikey",
        "passwd",
        "toKen",
        "=",
        ":",
        " ",
    ]
    fragments += [
        '"',
        "'",
        "AKIA",
        "ABCDEFGH12",
        "0123456789abcdef",
        "abcd",
        "🙂",
        "é",
        "\n",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(300)]
    return [
        *texts,
        "token: secret: abcdefghij",
        "password=12345678 " * 20_000,
        "f" * 200_000,
    ]


def test_rule_findings_match_brute_force(spark, corpus, tmp_path):
    rows = [*corpus, *enumerate(generate_edge_case_texts(), 1000)]
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, expected_spans = [], []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_RULES
            )
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(kind for _, _, kind, _ in spans)
        expected_spans.append(
            ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        )
        digest = hashlib.sha256(expected_spans[-1].encode()).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))

    findings_df = queries.secret_findings(spark, str(tmp_path))
    result_rows = findings_df.collect()
    assert to_multiset(row[:5] for row in result_rows) == to_multiset(expected)
    rule_spans = [
        ",".join(s for s in row.spans.split(",") if RANDOM_KIND not in s)
        for row in result_rows
    ]
    assert Counter(rule_spans) == Counter(expected_spans)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(findings_df))


def get_flagged_tokens(spark, tokens):
    input_df = documents(
        spark, [(i, f"né {token}, and so on") for i, token in enumerate(tokens)]
    )
    return {
        row.text[finding.start : finding.end]
        for row in scan_secrets(input_df, rules=()).collect()
        for finding in row.secrets
    }


@pytest.mark.parametrize(
    "encoding", ["hex", "upper hex", "base32", "base36", "base62", "base64"]
)
def test_random_token_recall_increases_with_length(spark, encoding):
    rng = random.Random(0)
    alphabet = randomness.ENCODINGS[encoding].alphabet
    tokens = [
        "".join(rng.choices(alphabet, k=n)) for n in (20, 40, 80) for _ in range(200)
    ]
    hits_by_length = Counter(map(len, get_flagged_tokens(spark, tokens)))
    assert (
        80 < hits_by_length[20] < hits_by_length[40]
        and hits_by_length[40] >= 185
        and hits_by_length[80] >= 197
    )


def test_does_not_flag_words_identifiers_paths_or_patterns(spark, corpus):
    long_words = {
        w for _, text in corpus for w in re.findall(r"\b[A-Za-z]{20,99}\b", text or "")
    }
    assert not get_flagged_tokens(spark, [*STRUCTURED_TOKENS, *long_words])


def test_randomness_statistics_match_hand_computed_values(spark):
    token = lit("00031")
    alphabet = lit("0123")
    symbols = lit([0, 0, 0, 3, 1])
    row = (
        spark.range(1)
        .select(
            randomness.symbol_chi_squared(token, alphabet),
            randomness.runs_z_score(lit([0, 3, 1, 2, 2]), lit(4)),
            randomness.serial_correlation_z_score(symbols, lit(4)),
            randomness.infer_encoding(lit("ABC27Z")).getField("name"),
        )
        .first()
    )
    chi_squared = sum((count - 1.25) ** 2 / 1.25 for count in (3, 1, 0, 1))
    serial_z_score = (2.25 + 2.25 - 2.25 - 0.75) / 1.25 / math.sqrt(4)
    assert (
        row[:3] == pytest.approx((chi_squared, (3 - 2) / 1, serial_z_score))
        and row[3] == "base32"
    )


def test_select_discoveries_controls_false_discovery_rate(spark):
    probability_lists = [[0.3, 0.0, 0.12, 0.01], [0.06], [], [0.0] * 20 + [0.6]]
    rows = [([(p,) for p in probabilities],) for probabilities in probability_lists]
    input_df = spark.createDataFrame(rows, "found array<struct<chance: double>>")
    result_rows = input_df.select(
        randomness.select_discoveries(col("found"), 0.05).chance
    ).collect()
    assert [row[0] for row in result_rows] == [[0.0, 0.01, 0.12], [], [], [0.0] * 20]


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()

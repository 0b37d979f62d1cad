import re
import string

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.licenses import scan_licenses
from starloom.llm.templates import Automaton, tokenize_words
from tests.llm.samples import documents, add_conflicting_columns
from tests.support import to_multiset

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Each part pairs a template markup fragment with its equivalent regex over single-letter words.
PATTERN_PARTS_STRATEGY = st.recursive(
    st.sampled_from([("a", "a"), ("b", "b"), ("{x:1}", "."), ("{x:3}", ".{1,3}")]),
    lambda parts: st.lists(parts, min_size=1, max_size=3).map(
        lambda inner: (
            f"[{' '.join(m for m, _ in inner)}]",
            f"(?:{''.join(r for _, r in inner)})?",
        )
    ),
    max_leaves=5,
)


@given(st.lists(PATTERN_PARTS_STRATEGY, max_size=4), st.text("abc", max_size=10))
def test_automaton_matches_equivalent_regex(parts, text):
    automaton = Automaton(" ".join(["[b] a", *(markup for markup, _ in parts)]))
    pattern = re.compile("".join(["b?a", *(regex for _, regex in parts)]))
    expected, last_end = [], 0
    for start in range(len(text)):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if pattern.fullmatch(text, start, end)
        ]
        if max(ends, default=0) > last_end:
            last_end = max(ends)
            expected.append((start, last_end))
    assert list(automaton.matches(tokenize_words(" ".join(text).encode()))) == expected


@pytest.mark.parametrize(
    "markup", ["", "[a]", "a [b", "a ] b", "{x:2} a", "[a] {x:2} b", "a {x}"]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_license_notices_match_only_with_required_wording(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of "
    gpl = "GNU General Public License"
    expected = {
        grant + "this font, to deal in the Font without restriction": {"mit-grant"},
        grant + "this font, to deal in the Font with restriction": set(),
        grant + "to deal in the Font without restriction": set(),
        grant + "word " * 13 + "to deal in the Font without restriction": set(),
        f"{gpl} as published by\n# Some Body, either version 2": {"gpl", "gpl-2.0"},
        f"Under the {gpl}, version 3.": {"gpl", "gpl-3.0"},
        f"version 3 of the {gpl}": {"gpl"},
        "GNU Lesser General Public License": {"lgpl"},
        "LICENSED UNDER CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "Copyright 2020 Nobody. All rights reserved.": {"all-rights-reserved"},
        "submit license plates; Apache licenses; émit license": set(),
    }
    result_rows = scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    assert {
        row.text: {match.label for match in row.matches} for row in result_rows
    } == expected
    coverage = {row.text: row.coverage for row in result_rows}
    assert coverage["LICENSED UNDER CC BY-NC 4.0."] == 1
    assert coverage[f"version 3 of the {gpl}"] == 0.5


def test_license_family_mentions_match_brute_force(spark, corpus, tmp_path):
    rows = [*corpus, (20, "cc cc_BY cc by MIT\nlicense, apache~License")]
    rows.append((21, "mit license " * 20_000))
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
        mentions = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        first_start = min(starts, default=None)
        last_start = max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(mentions), first_start, last_start, labels)
        )
    result_rows = queries.license_mentions(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in result_rows) == to_multiset(expected)
    for row in result_rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()

"""Detect license names and notices in text by template matching.

A notice matches only if all its mandatory wording appears verbatim. See ``templates`` for the
markup syntax. The scan makes a single pass over each full text and needs no shuffle.
"""

import functools
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, expr, greatest, lit, struct

from starloom.llm.rows import text_or_empty, with_struct_fields
from starloom.llm.tasks import make_batch_udf
from starloom.llm.templates import Automaton, tokenize_words


class LicenseTemplate(NamedTuple):
    label: str
    markup: str


# License family names, without version or notice text.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Standard notices and opening grant clauses of specific licenses.
NOTICES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "all-rights-reserved", "[Copyright [(c)] {holder:10}] All rights reserved"
    ),
    LicenseTemplate(
        "apache-2.0",
        """[Licensed under the] Apache License, [Version] 2.0 [(the "License"); you may not use
        this {subject:2} except in compliance with the License]""",
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use [of {subject:4}] in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met""",
    ),
    LicenseTemplate("cc-by-nc", "[Licensed under] CC BY-NC [-SA] [-ND] [4.0] [3.0]"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "[Licensed under] CC BY-ND [4.0] [3.0]"),
    LicenseTemplate("cc-by-sa", "[Licensed under] CC BY-SA [4.0] [3.0]"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            f"""[under [the terms of] the] GNU General Public License [as published by
            {{publisher:6}}] [, either] version {version} [of the License]""",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this {subject:4} for any purpose
        with or without fee is hereby granted""",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit-grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        {subject:12}, to deal in {subject:3} without restriction""",
    ),
    LicenseTemplate(
        "mit-notice", "[Released] [Licensed] under [the terms of] the MIT License"
    ),
    LicenseTemplate(
        "mpl-2.0",
        "[subject to the terms of the] Mozilla Public License, [v.] [Version] 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered {subject:2} released into the public domain",
    ),
)

_RESULT_SCHEMA = "struct<n_words: long, matches: array<struct<label: string, start: long, end: long>>>"
_MATCH_TYPE = pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = FAMILY_NAMES + NOTICES
) -> DataFrame:
    """Scan each row's full ``text`` and add ``n_words``, ``matches`` and ``coverage`` columns.

    Each match has a ``label`` and zero-based word offsets ``start`` and ``end`` (exclusive).
    Matches may overlap and are sorted by start, end and label. ``coverage`` is the fraction of
    words covered by any match. Null or empty text has no words, no matches and coverage 0.
    """
    batch_fn = functools.partial(
        _scan_batch, [(label, Automaton(markup)) for label, markup in templates]
    )
    scan_udf = make_batch_udf(documents.sparkSession, lambda: batch_fn, _RESULT_SCHEMA)

    def accumulate_coverage(acc, match):
        new_words = greatest(match.end - greatest(match.start, acc.end), lit(0))
        end = greatest(match.end, acc.end)
        return struct((acc.words + new_words).alias("words"), end.alias("end"))

    covered_words = aggregate(
        "matches", expr("struct(0L AS words, 0L AS end)"), accumulate_coverage
    ).words
    scanned = with_struct_fields(documents, scan_udf(text_or_empty()))
    return scanned.withColumn("coverage", covered_words / greatest("n_words", lit(1)))


def _scan_batch(
    compiled: Sequence[tuple[str, Automaton]], texts: pa.Array
) -> pa.StructArray:
    """Scan a batch of texts, running only the automata whose mandatory words are all present."""
    mandatory_words = set().union(*(automaton.mandatory for _, automaton in compiled))
    word_counts, matches = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = tokenize_words(text)
        present_words = mandatory_words.intersection(words)
        text_matches = sorted(
            (start, end, label)
            for label, automaton in compiled
            if automaton.mandatory <= present_words
            for start, end in automaton.matches(words)
        )
        word_counts.append(len(words))
        matches.append([(label, start, end) for start, end, label in text_matches])
    columns = [
        pa.array(word_counts, pa.int64()),
        pa.array(matches, pa.list_(_MATCH_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "matches"])

import hashlib
import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from starloom.llm import bpe, queries
from starloom.llm.merges import MergeTable
from starloom.llm.vocabulary import TextSplitter, encodes_by_word, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_model(seed, word_suffix):
    """Generate a small BPE model over two letters, so that ties and overlaps are common."""
    rng = random.Random(seed)
    tokens = list(dict.fromkeys(["a", "b", "a" + word_suffix, "b" + word_suffix]))
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, range(len(tokens), 0, -1), k=2)
        if left + right not in tokens and not (
            word_suffix and left.endswith(word_suffix)
        ):
            tokens.append(left + right)
            merges.append((left, right))
    vocab = {
        token: token_id
        for token_id, token in enumerate(rng.sample(tokens, len(tokens)))
    }
    return {"vocab": vocab, "merges": merges, "end_of_word_suffix": word_suffix}


@settings(max_examples=150, deadline=None)
@given(st.integers(), st.sampled_from(["", "</w>"]))
def test_verify_accepts_candidate_iff_it_matches_reference_encoding(seed, word_suffix):
    model = random_model(seed, word_suffix)
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abc", (9, 5, 0.2), k=rng.randint(1, 9)))
        for _ in range(100)
    ]
    reference_model = models.BPE(**model)
    merge_table = MergeTable(model)
    expected = [
        [token.id for token in reference_model.tokenize(word)] for word in words
    ]
    assert [merge_table.merge(word) for word in words] == expected
    assert merge_table.encode(words) == expected
    candidates = [merge_table.propose(word) for word in words]
    assert merge_table.verify(candidates).tolist() == [
        c == e != [] for c, e in zip(candidates, expected)
    ]


def test_merges_only_words_that_fail_verification(
    tokenizer, tokenizer_file, monkeypatch
):
    merge_table = MergeTable(json.loads(Path(tokenizer_file).read_text())["model"])
    merged_words = []
    monkeypatch.setattr(merge_table, "merge", merged_words.append)
    words = generate_text(0, 200).split()
    merge_table.encode(words)
    assert merged_words == [
        word
        for word in words
        if merge_table.propose(word) != tokenizer.encode(word).ids
    ]
    assert 0 < len(merged_words) < len(words) / 2


def test_round_trip_query_matches_reference_tokenizer(
    spark, corpus, corpus_dir, tokenizer
):
    expected = []
    for doc_id, text in corpus:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_unicode_text_encoding_matches_reference_tokenizer(
    spark, tokenizer, tokenizer_file
):
    rng = random.Random(0)
    char_pool = [
        *map(chr, range(0x3100)),
        *map(chr, range(0x1F600, 0x1F650)),
        *" \n'sé.,?" * 800,
    ]
    texts = ["".join(rng.choices(char_pool, k=60)) for _ in range(1500)]
    encoded_df = bpe.encode(
        documents(spark, list(enumerate(texts))).coalesce(2), tokenizer_file
    )
    for row in encoded_df.collect():
        assert row.ids == tokenizer.encode(row.text, add_special_tokens=False).ids


def test_whole_word_splitting_matches_pre_tokenizer(tokenizer):
    rng = random.Random(0)
    splitter = TextSplitter(tokenizer)
    words = [
        "".join(map(chr, rng.choices(range(0x41, 0x180), k=4))) for _ in range(20_000)
    ]
    whole_words = [word for word in words if splitter.whole(word)]
    assert len(whole_words) > 5000 and all(
        [splitter.whole(word)] == splitter.pieces(word) for word in whole_words
    )

    camel_case_tokenizer = Tokenizer(models.BPE())
    camel_case_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex("[A-Z]"), "merged_with_next"
    )
    assert TextSplitter(camel_case_tokenizer).whole("camelCase") is None


def test_byte_level_tokenizer_round_trip_is_lossless(spark, tokenizer):
    path = tokenizer_path("byte_bpe_50k.json")
    byte_tokenizer = Tokenizer.from_file(path)
    assert encodes_by_word(tokenizer) and not encodes_by_word(byte_tokenizer)
    input_df = add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).coalesce(
        1
    )
    decoded_df = bpe.decode(bpe.encode(input_df, path), path)
    assert decoded_df.columns == input_df.columns
    for row in decoded_df.collect():
        assert (
            row.ids
            == byte_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer_file):
    input_df = spark.createDataFrame(
        [(None,), ([0, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    decoded_df = bpe.decode(input_df.coalesce(1), tokenizer_file).select("decoded")
    assert to_multiset(decoded_df) == to_multiset([("",), ("! <|endoftext|>",)])


def test_rejects_out_of_order_merges():
    model = {"vocab": {"a": 0, "aa": 1, "aaa": 2}, "merges": ["aa a", "a a"]}
    with pytest.raises(ValueError, match="made before"):
        MergeTable(model)


def test_handles_empty_input(spark, tokenizer_file):
    assert bpe.round_trip(documents(spark, []), tokenizer_file).isEmpty()

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import tasks
from tests.llm.samples import WORD_PATTERN


@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85 aé"), min_size=2))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    assert tasks.split_words(pa.array(texts)[1:]).to_pylist() == [
        *map(WORD_PATTERN.findall, texts[1:])
    ]


@given(st.lists(st.lists(st.text("abc", max_size=3))))
def test_word_cache_stays_correct_and_bounded_on_overflow(batches):
    cache = tasks.WordCache(
        lambda words: pa.array(map(str.upper, words), pa.string()), capacity=4
    )
    for words in batches:
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]
        assert len(cache) <= 4 + len(words)


def test_word_cache_computes_each_word_once():
    computed_words = []
    cache = tasks.WordCache(
        lambda words: computed_words.extend(words) or pa.array(words, pa.string())
    )
    cache(pa.array(["a", "b", "a"]))
    cache(pa.array(["b", "c"]))
    assert computed_words == ["a", "b", "c"]


def test_slice_batches_respects_byte_limit_except_for_oversized_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 100)
    texts = ["x" * 30] * 9 + ["y" * 1000, "z"]
    slices = list(tasks.slice_batches([pa.array(texts), pa.array([], pa.string())]))
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert all(
        batch_slice.nbytes <= 100 or len(batch_slice) == 1 for batch_slice in slices
    )

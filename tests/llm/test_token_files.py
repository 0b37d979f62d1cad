import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm import queries, token_files, varbyte
from tests.llm.samples import documents
from tests.support import to_multiset


def expected_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trips_with_minimal_bytes(numbers):
    control, data = varbyte.pack(np.array(numbers, np.uint32))
    assert varbyte.unpack(control, data, len(numbers)).tolist() == numbers
    assert len(data) == sum(max(1, -(-number.bit_length() // 8)) for number in numbers)


def test_varbyte_control_and_data_stream_layout():
    control, data = varbyte.pack(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control, data) == (bytes([0b11_10_01_00, 0]), bytes(range(1, 12)))
    with pytest.raises(ValueError):
        varbyte.unpack(control, data[:-1], 5)


def test_stored_tokens_match_reference_tokenizer(spark, corpus, corpus_dir, tokenizer):
    rows = sorted(
        queries.stored_tokens(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (i, np.array(expected_ids(tokenizer, text, 1), "<u4")) for i, text in corpus
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in expected
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_shards_store_frequency_ranks_in_doc_id_order(
    spark, at_scale, corpus, tokenizer, tokenizer_file, tmp_path
):
    rows, end_id = corpus[:60], 70_000
    token_files.write_tokens(
        documents(spark, rows[::-1]), str(tmp_path), tokenizer_file, end_id
    )
    expected_tokens = [
        token
        for _, text in sorted(rows)
        for token in expected_ids(tokenizer, text, end_id)
    ]

    ranks = pq.read_table(tmp_path / "ranks").sort_by("rank").to_pydict()
    expected_counts = sorted(
        Counter(expected_tokens).items(), key=lambda item: (-item[1], item[0])
    )
    assert list(zip(ranks["token_id"], ranks["count"])) == expected_counts

    shard_paths = sorted((tmp_path / "shards").glob("*.parquet"))
    assert len(shard_paths) > 1
    stored_tokens = [
        ranks["token_id"][rank]
        for path in shard_paths
        for row in pq.read_table(path).to_pylist()
        for rank in varbyte.unpack(row["control"], row["data"], row["n_tokens"])
    ]
    assert stored_tokens == expected_tokens
    for row in token_files.read_tokens(spark, str(tmp_path)).collect():
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == expected_tokens[row.start :][: row.n_tokens]
        )


def test_write_tokens_handles_empty_input_and_rejects_overwrite(
    spark, tokenizer_file, tmp_path
):
    token_files.write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, 1)
    assert token_files.read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        token_files.write_tokens(documents(spark, []), str(tmp_path), tokenizer_file, 1)

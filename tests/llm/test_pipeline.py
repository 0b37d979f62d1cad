"""All toxic text in this file is synthetic test data."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_consumes_previous_stage_output(spark, tokenizer, tmp_path):
    clean_rows = [
        (i, generate_text(i, 1500), "large" if i % 4 else "small")
        for i in range(100, 180)
    ]
    toxic_rows = [
        (i, generate_text(i, 1500) + " you idiot" * 20, "large")
        for i in range(200, 220)
    ]
    duplicate = (300, clean_rows[1][1].replace(" ", "", 1), None)
    near_duplicate = (301, clean_rows[2][1] + " an", None)
    rows = [
        *clean_rows,
        *toxic_rows,
        duplicate,
        near_duplicate,
        *((*row, "odd") for row in EDGE_CASE_DOCUMENTS),
    ]
    labels = [(row[0], int(row in toxic_rows)) for row in clean_rows + toxic_rows]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_dfs = [add_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))]
    stage_dfs[0].write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    (
        input_ids,
        non_toxic_ids,
        exact_deduped_ids,
        near_deduped_ids,
        mixed_ids,
        encoded_ids,
    ) = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert input_ids - non_toxic_ids == Counter(range(200, 220))
    assert non_toxic_ids - exact_deduped_ids == Counter([300, 1, 2, None, 7, 8])
    assert exact_deduped_ids - near_deduped_ids == Counter([301, 6])
    assert (
        mixed_ids.keys() < near_deduped_ids.keys()
        and mixed_ids[100] == 3
        and encoded_ids == mixed_ids
    )
    token_ids = stage_dfs[-1].filter("doc_id = 100").first().ids
    assert token_ids == tokenizer.encode(clean_rows[0][1], add_special_tokens=False).ids


def test_resumes_after_interruption_on_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    pipeline_dirs = str(tmp_path), f"{tmp_path}/output"
    with mock.patch("starloom.llm.mixing.mix_sources", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, *pipeline_dirs)
    with mock.patch("starloom.llm.queries.toxicity_model", side_effect=AssertionError):
        assert corpus_pipeline.run(spark, *pipeline_dirs).isEmpty()

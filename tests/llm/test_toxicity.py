"""Tests for toxicity features and scoring. All abusive text in this file is synthetic."""

import math
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from starloom.llm import queries, toxicity
from starloom.llm.toxicity_features import FEATURES, Featurizer, normalize_word
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where two invented slurs mark toxic texts, one of which has many near-duplicates."""
    clean = [generate_text(seed, 80) for seed in range(300)]
    toxic = [
        f"{generate_text(seed, 80)} {['Zorp!', 'vexly'][seed % 2]}"
        for seed in range(300, 360)
    ]
    toxic += [
        f"zorp zorp apple beach cloud daisy eagle flute grape {seed}"
        for seed in range(200)
    ]
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))]
    labels += [(None, 1), (0, None), (1, 7), (300, 0), (10**6, 1), *labels[:5]]
    return toxicity.train_toxicity(
        add_conflicting_columns(
            documents(spark, [*enumerate(clean + toxic), (2, None), (None, "x")])
        ),
        add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )


@pytest.mark.parametrize(
    ("word", "expected"),
    [
        ("Idiot!!!", ("idiot", False)),
        ("1d.i0oot", ("idiot", True)),
        ("$tup!d,", ("stupid", True)),
        ("(you're)", ("youre", False)),
        ("1337", ("", False)),
        ("###", ("", False)),
    ],
)
def test_normalize_word_reverses_and_flags_obfuscation(word, expected):
    assert normalize_word(word) == expected


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1diot, zorp!", "", "scum", "you"])
    rows = [
        dict(zip(FEATURES, row)) for row in Featurizer({"zorp": 0.5})(texts).to_pylist()
    ]
    assert rows[0] == pytest.approx(
        {
            "abuse_density": 1.5 / 5,
            "abuse_weight": 1.5,
            "insult_density": 1 / 5,
            "profanity_density": 0,
            "hostility_density": 0,
            "learned_density": 0.5 / 5,
            "strongest_learned": 0.5,
            "second_person_density": 1 / 5,
            "addressed_abuse": 1.5,
            "address_closeness": 1 / 4,
            "capital_rate": 3 / 19,
            "shouted_rate": 1 / 5,
            "punctuation_rate": 2 / 19,
            "exclamation_rate": 1 / 5,
            "obfuscation_rate": 1 / 5,
            "log_words": math.log(6),
        }
    )
    assert not any(rows[1].values())
    assert rows[2]["addressed_abuse"] == 0
    assert not any(Featurizer({})(pa.array([""]))[0].as_py())


def test_model_learns_slurs_without_overfitting_near_duplicates(spark, model):
    assert {"zorp", "vexly"} <= model.lexicon.keys()
    assert (
        len(
            {"apple", "beach", "cloud", "daisy", "eagle", "flute"}
            & model.lexicon.keys()
        )
        <= 2
    )
    clean_rows = [(seed, generate_text(seed, 80)) for seed in range(1000, 1020)]
    input_df = add_conflicting_columns(
        documents(spark, [*clean_rows, (1, generate_text(1, 80) + " Z0RP zorp")])
    )
    result_df = model.drop_toxic(input_df)
    assert result_df.columns == input_df.columns
    assert to_multiset(result_df) == to_multiset(
        add_conflicting_columns(documents(spark, clean_rows))
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_scores_every_edge_case_document(spark, model):
    scored_rows = model.score(
        add_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(
        EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    (blank_text_score,) = {
        row.score for row in scored_rows if not (row.text or "").strip()
    }
    assert blank_text_score < toxicity.THRESHOLD


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    df = documents(
        spark, [(1, generate_text(1, 80)), (2, generate_text(2, 80) + " zorp")]
    ).coalesce(1)
    model.save(spark, str(tmp_path))
    loaded_model = toxicity.ToxicityModel.load(spark, str(tmp_path))
    assert to_multiset(loaded_model.score(df)) == to_multiset(model.score(df))


def test_falls_back_to_seed_lexicons_without_labels(spark):
    prior_model = toxicity.train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert prior_model.score(documents(spark, [])).isEmpty()
    clean_rows = [
        (1, "what a fine day"),
        (2, "Die Kinder lesen die Zeitung."),
        (3, "Der Stab ist dick, und das Ass liegt oben."),
    ]
    result_df = prior_model.drop_toxic(
        documents(spark, [*clean_rows, (4, "what a m0ron")])
    )
    assert to_multiset(result_df) == to_multiset(clean_rows)


def test_training_labels_exclude_held_out_documents(spark, medium_dir):
    training_ids = [
        row.doc_id for row in queries.training_labels(spark, medium_dir).collect()
    ]
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in training_ids
    )


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall, precision, brier_score = labelled_df.agg(
        avg(when(col("toxic") == 1, col("predicted"))),
        avg(when(col("predicted") == 1, col("toxic"))),
        avg(F.pow(col("score") - col("toxic"), 2)),
    ).first()
    assert recall >= 0.9 and precision >= 0.9 and brier_score <= 0.015

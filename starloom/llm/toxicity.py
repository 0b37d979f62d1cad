"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training uses a bounded sample of labelled documents, split into folds by text hash:

1. A lexicon of toxic terms is learned from all folds, and once more with each fold held out.
2. Each example is featurized with its out-of-fold lexicon. This avoids target leakage: the trees
   learn how well the lexicon generalizes to new text, not how well it fits its training data.
3. The trees are fitted on all folds but one, which is held out to calibrate their output.

Scoring is a single pass over the full texts with no shuffle, and depends only on the text.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from starloom.llm.rows import hash_sample, text_or_empty, temp_column_name
from starloom.llm.tasks import make_batch_udf
from starloom.llm.toxicity_features import FEATURES, Featurizer, TermExtractor
from starloom.operators.joins import union_all
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

THRESHOLD = 0.3
MAX_EXAMPLES = 40_000

_NUM_FOLDS = 4
_CALIBRATION_FOLD = 0
_TERMS_PER_EXAMPLE = 3
_LEAF_EXAMPLES = 10
# Prior used in the absence of labels: a text is toxic if this fraction of its words is abusive.
_PRIOR_TOXIC_DENSITY = 0.02
# Calibration maps whole ranges to one value. Blend in the raw output at this weight to break ties.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: a weighted term lexicon, gradient-boosted trees and their calibrator."""

    lexicon: Mapping[str, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col``, the probability that a row's ``text`` is toxic.

        Every row gets a score from 0 to 1. Identical texts get identical scores, and null is
        treated as empty.
        """
        features_col = temp_column_name()
        raw_col = temp_column_name()
        calibrated_col = temp_column_name()
        featurized = documents.withColumn(
            features_col, _extract_features(documents.sparkSession, self.lexicon)
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        predictions = _with_raw_probability(
            self.trees, featurized, features_col, raw_col
        )
        scored = self.calibration.transform(predictions, params)
        score = col(calibrated_col) + _TIE_BREAK * (col(raw_col) - col(calibrated_col))
        return scored.withColumn(output_col, score).drop(
            features_col, raw_col, calibrated_col
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later jobs can score without retraining."""
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")
        fs = FileSystem(spark.sparkContext, folder)
        fs.write_text(
            f"{folder}/lexicon.json", json.dumps(self.lexicon, sort_keys=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        return cls(
            json.loads(
                FileSystem(spark.sparkContext, folder).read_text(
                    f"{folder}/lexicon.json"
                )
            ),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        score_col = temp_column_name()
        return (
            self.score(documents, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column (0 or 1), using at most ``max_examples`` labelled ids.

    Labels with a null id or any other value are ignored. An id with conflicting labels is treated
    as toxic, and an id with multiple texts uses the lexicographically greatest. If there are no
    valid labels, the model falls back to the density of words from the seed lexicons.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        examples = materialize(_sample_examples(documents, labels, max_examples))
        *out_of_fold_lexicons, lexicon = _learn_lexicons(examples)
        featurized = materialize(
            union_all(
                examples.filter(col("fold") == fold).select(
                    "example",
                    "fold",
                    "label",
                    _extract_features(spark, fold_lexicon).alias("features"),
                )
                for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
            )
        )
        is_holdout = col("fold") == _CALIBRATION_FOLD
        trees = _fit_trees(featurized.filter(~is_holdout))
        predictions = _with_raw_probability(
            trees, featurized.filter(is_holdout), "features", "raw"
        )
        endpoints = spark.range(2).selectExpr(
            "double(id) AS raw", "double(id) AS label"
        )
        calibration = IsotonicRegression(featuresCol="raw").fit(
            predictions.select("raw", "label").union(endpoints).coalesce(1)
        )
    return ToxicityModel(lexicon, trees, calibration)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled ids and return one row per distinct text. Broadcasts at most ``limit`` ids."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels, metrics = materialize_with_metrics(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("double")).alias("label")
        ),
        ids=count("*"),
    )
    sampled_labels = broadcast(
        hash_sample(doc_labels, col("doc_id"), limit, metrics["ids"])
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy(xxhash64("text").alias("example"))
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
        .withColumn("fold", pmod("example", lit(_NUM_FOLDS)))
    )


def _learn_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Return the out-of-fold lexicon for each fold, followed by the lexicon of all folds.

    A term qualifies if most of its occurrences are in toxic examples, and it appears in more than
    one of them. Its weight increases with both the fraction and the count of toxic occurrences.
    Each toxic example contributes only its highest-weighted terms. This excludes benign words in
    heavily duplicated toxic texts and bounds the lexicon size by the sample size.
    """
    terms = make_batch_udf(examples.sparkSession, TermExtractor, "array<string>")(
        col("text")
    )

    def count_per_fold(condition: Column) -> Column:
        return array(
            *[count_if(condition & (col("fold") == f)) for f in range(_NUM_FOLDS)]
        )

    def sum_out_of_fold(counts_col: str, fold: int) -> Column:
        return sum(col(counts_col)[f] for f in range(_NUM_FOLDS) if f != fold).alias(
            counts_col
        )

    is_toxic = col("label") == 1
    counts = examples.select("fold", "label", explode(terms).alias("term")).groupBy(
        "term"
    )
    counts = counts.agg(
        count_per_fold(is_toxic).alias("toxic"),
        count_per_fold(~is_toxic).alias("clean"),
    )
    out_of_fold_counts = [
        struct(
            lit(fold).alias("left_out"),
            sum_out_of_fold("toxic", fold),
            sum_out_of_fold("clean", fold),
        )
        for fold in range(_NUM_FOLDS + 1)
    ]
    candidate_terms = (
        counts.filter(sum_out_of_fold("toxic", _NUM_FOLDS) > 1)
        .select("term", inline(array(*out_of_fold_counts)))
        .filter("toxic > 1 AND toxic > clean")
        .selectExpr("term", "left_out", "pow(toxic / (toxic + clean + 3), 2) AS weight")
    )
    weight_window = Window.partitionBy("example", "left_out").orderBy(
        desc("weight"), "term"
    )
    selected_terms = (
        examples.filter(is_toxic)
        .select("example", "fold", explode(array_distinct(terms)).alias("term"))
        .join(candidate_terms, "term")
        .filter("fold != left_out")
        .withColumn("examples", count("*").over(Window.partitionBy("term", "left_out")))
        .filter("examples > 1")
        .withColumn("place", row_number().over(weight_window))
        .filter(col("place") <= _TERMS_PER_EXAMPLE)
        .select("left_out", "term", "weight")
    )
    lexicons = [{} for _ in out_of_fold_counts]
    for held_out_fold, term, weight in selected_terms.distinct().collect():
        lexicons[held_out_fold][term] = weight
    return lexicons


def _extract_features(spark: SparkSession, lexicon: Mapping[str, float]) -> Column:
    return make_batch_udf(spark, lambda: Featurizer(lexicon), "array<double>")(
        text_or_empty()
    )


def _fit_trees(featurized: DataFrame) -> GBTClassificationModel:
    """Fit the trees on the sample plus ``_LEAF_EXAMPLES`` synthetic prior examples per class.

    Rows are sorted so that training is deterministic.
    """
    label = (col("id") % 2).cast("double")
    density = label * _PRIOR_TOXIC_DENSITY
    prior_features = [
        density if name == "abuse_density" else lit(0.0) for name in FEATURES
    ]
    synthetic_ids = featurized.sparkSession.range(2 * _LEAF_EXAMPLES)
    prior_examples = synthetic_ids.select("id", label, array(*prior_features))
    training_data = featurized.select("example", "label", "features").union(
        prior_examples
    )
    training_data = training_data.coalesce(1).sortWithinPartitions("example")
    classifier = GBTClassifier(
        maxIter=20, maxDepth=3, maxBins=256, minInstancesPerNode=_LEAF_EXAMPLES, seed=0
    )
    return classifier.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )


def _with_raw_probability(
    trees: GBTClassificationModel, df: DataFrame, features_col: str, raw_col: str
) -> DataFrame:
    """Add ``raw_col``, the uncalibrated probability predicted by the trees."""
    vector_col = temp_column_name()
    params = {
        trees.featuresCol: vector_col,
        trees.probabilityCol: raw_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    scored = trees.transform(
        df.withColumn(vector_col, array_to_vector(features_col)), params
    )
    return scored.withColumn(raw_col, vector_to_array(raw_col)[1]).drop(vector_col)

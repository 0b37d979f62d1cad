"""Queries that run each operator on a full corpus table with production settings.

The corpus directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Large outputs are summarized by their size and digest, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from starloom.llm import (
    bpe,
    exact_dedup,
    licenses,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from starloom.llm.mixing import mix_sources
from starloom.llm.top_k import quantize, top_k
from starloom.llm.vocabulary import tokenizer_path
from starloom.sources.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return tokenized.select("doc_id", *round_trip_summary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the top five other quantized embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document to retain."""
    groups = exact_dedup.group_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a license family and which notices it contains."""
    family_labels = [template.label for template in licenses.FAMILY_NAMES]
    family_matches = F.filter("matches", lambda match: match.label.isin(family_labels))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.start).alias("first_word"),
        array_max(family_matches.start).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        col("coverage").alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based findings, plus all secret spans."""

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret.kind == kind)
        return size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    rule_findings = F.filter(
        "secrets", lambda secret: secret.kind != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in secret_scan.RULES],
        sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "corpus")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        documents, output_dir, tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def round_trip_summary() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    documents = read_table(spark, data_dir, "documents")
    return toxicity.train_toxicity(documents, training_labels(spark, data_dir))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. The remaining 25% is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

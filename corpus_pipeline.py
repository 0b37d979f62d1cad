"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema. Null text is treated as empty, repeated rows are treated
as duplicates, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import bpe, exact_dedup, mixing, queries, simhash
from starloom.llm.vocabulary import tokenizer_path
from starloom.session import build_session
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return exact_dedup.drop_duplicate_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the lowest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. A document appears once for each time it is sampled."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).in_order()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, the token count, and hashes of the ids and their text."""
    tokenized_df = bpe.round_trip(docs, tokenizer_path(queries.TOKENIZER))
    return tokenized_df.select("doc_id", *queries.round_trip_summary(), "source", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, each reading the previous stage's persisted output.

    Results are written to ``output_dir``, or to a scratch directory by default. Rerunning with the
    same ``output_dir`` resumes an interrupted run after its last completed stage.
    """
    output_dir = output_dir or scratch_path(spark, "pipeline")
    fs = FileSystem(spark.sparkContext, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}"
        if not fs.exists(stage_path):
            temp_path = f"{output_dir}/_{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path)
            fs.rename(temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder, which gets each stage's rows under its name"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    options = parser.parse_args()
    run(build_session(options.local), options.corpus, options.output)


if __name__ == "__main__":
    main()

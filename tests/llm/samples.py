"""Sample data and helpers shared across the operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "content cell count decoded digest features fingerprint fold group ids kept key label matches "
    "n_words part pass place position prediction probability queue rank row salt score secrets "
    "segments shard size start target _block _slot _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = "an be co de el fi go ha in ju ka lo mi no or pa qu re st tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "Two  words"),
    (6, "two words"),
    (7, "Twowords\n"),
    (8, "The same row twice, ÉCOLE and Straße 🙂 中文."),
    (8, "The same row twice, ÉCOLE and Straße 🙂 中文."),
    (9, "one id, a first text"),
    (9, "one id, a second and longer text"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "no break em\x85next\x1cfile\x00nul é ́ ΟΔΟΣ İ"),
    (2**63 - 1, "it's 2024's <|endoftext|>end<|startoftext|> <|ENDOFTEXT|> </w>"),
    (10, generate_text(0, 80_000)),
    (11, "ab" * 30_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import TOKENIZER
from starloom.llm.vocabulary import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus(small_dir) -> list[tuple]:
    """Return regular documents, a chain of near-duplicates and the edge-case documents."""
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    doc_ids = [doc_id + 100 for doc_id in table["doc_id"]]
    near_duplicates = [
        (90 - step, generate_text(7, 1000 + 15 * step)) for step in range(12)
    ]
    return [*zip(doc_ids, table["text"]), *near_duplicates, *EDGE_CASE_DOCUMENTS]


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    add_conflicting_columns(documents(spark, corpus)).coalesce(3).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)

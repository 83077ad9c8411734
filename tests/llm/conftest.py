"""Shared corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pandas as pd
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, DOCUMENTS_SCHEMA, generate_prose
from tests.support import table

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_labels(sample_corpus) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_corpus}/labels.parquet")


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("awkward_corpus")
    items = [
        (1, generate_prose(3)[:150]),
        (2, "NUL byte"),
        (None, generate_prose(201)),
        (3, None),
        (4, "?!"),
    ]
    table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, BENCHMARK_SCHEMA, items * 2).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, BENCHMARK_SCHEMA, []).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpora(sample_corpus, awkward_corpus, empty_corpus) -> dict[str, str]:
    return {"sample": sample_corpus, "awkward": awkward_corpus, "empty": empty_corpus}

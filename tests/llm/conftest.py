"""Fixtures for the corpus tests."""

import random

import pytest

from meterloom.llm.tables import SCHEMAS
from tests.llm.corpus import table


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def corpus_dir(spark, data_dir):
    """Return a function that writes the given rows as corpus tables and returns their directory."""

    def write_corpus(**tables: list[tuple]) -> str:
        for name, rows in tables.items():
            table(spark, name, rows).write.parquet(f"{data_dir}/{name}.parquet")
        return data_dir

    return write_corpus


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_path = tmp_path_factory.mktemp("empty_corpus")
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(f"{corpus_path}/{name}.parquet")
    return str(corpus_path)

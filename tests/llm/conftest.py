from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents, odd_rows
from tests.support import collect_rows
from vitrine.session import materialize
from vitrine.sources.tables import table_path


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, odd_rows(), clashing=True))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(documents(spark, []))


@pytest.fixture(scope="session")
def tiny_rows(tiny_data: str) -> list[tuple]:
    """Return the id, text, language and source of each document in the smallest sample dataset."""
    return collect_rows(
        pq.read_table(
            table_path(tiny_data, "documents"),
            columns=["doc_id", "text", "lang", "source"],
        )
    )

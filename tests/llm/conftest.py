"""Edge-case inputs that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(make_documents_df(spark, EDGE_CASE_RECORDS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.where("doc_id = 0")

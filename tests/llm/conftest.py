import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])

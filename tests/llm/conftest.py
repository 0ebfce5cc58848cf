import pytest

from . import corpus


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(corpus.rows(), corpus.SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], corpus.SCHEMA)

import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Rows as a DataFrame over three partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)

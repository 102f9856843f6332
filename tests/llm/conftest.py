import pytest

from quaymart.llm.jobs import read_table


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    """Return a function that reads a sample corpus table by name."""
    return lambda table_name: read_table(spark, sample_dir, table_name)

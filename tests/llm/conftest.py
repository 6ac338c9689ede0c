import pyarrow.parquet as pq
import pytest

from shoplake.sources import scratch
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as tuples."""

    def read_rows(table_name, *columns):
        table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        )
        return [tuple(row.values()) for row in table.to_pylist()]

    return read_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with the shuffle joins used for large lookup tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)

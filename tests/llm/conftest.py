import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plyworks.sql_specs import load_spec


@pytest.fixture(scope="session")
def table(server_logs):
    """Read a Parquet table from the data directory as a list of dictionaries."""
    return lambda name: pq.read_table(f"{server_logs}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def spec_result(server_logs):
    """Run a named SQL spec in DuckDB against the documents table."""

    def run_spec(name):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{server_logs}/documents.parquet").create_view(
                "documents"
            )
            return pa.table(connection.sql(load_spec(name)))

    return run_spec


@pytest.fixture(params=["broadcast", "merged"])
def join_style(request, settings):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "merged":
        settings(
            {
                "spark.plyworks.broadcastBytes": "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )

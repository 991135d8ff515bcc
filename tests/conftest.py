import pytest

from gutlake.session import start_session
from gutlake.sinks.tables import Destination
from tests.helpers import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that keeps multiple partitions even for tiny inputs, to mimic a cluster."""
    session = start_session(
        "gutlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows to a new warehouse and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("warehouse"), **rows)


@pytest.fixture
def destination(tmp_path) -> Destination:
    return Destination(str(tmp_path / "published data"))

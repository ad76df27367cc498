import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tailrace.query_index import discover_queries
from tailrace.session import build_session
from tailrace.sources.inputs import InputTables
from tailrace.sources.partitioned import Grain
from tailrace.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, which do not benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            # They also write thousands of small files, so skip checksum files and listing jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional-hour UTC offset exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_inputs(spark, tmp_path_factory) -> InputTables:
    inputs = InputTables(spark, str(tmp_path_factory.mktemp("awkward")))
    write_input_tables(inputs, **generate_edge_case_tables())
    return inputs


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inputs(spark, tmp_path) -> InputTables:
    """Return an empty input directory to populate with ``builders.land``."""
    return InputTables(spark, str(tmp_path / "inputs"))


@pytest.fixture
def run_query(spark, inputs):
    """Return a function that runs a query on the given table rows and returns sorted tuples."""

    def run(name: str, **tables) -> list[tuple]:
        write_input_tables(inputs, **tables)
        result = discover_queries()[name](spark, inputs.folder).toArrow()
        sorted_result = result.sort_by(
            [(column, "ascending") for column in result.column_names]
        )
        return [tuple(row.values()) for row in sorted_result.to_pylist()]

    return run


@pytest.fixture
def yearly_warehouse(spark, tmp_path):
    """Return a factory that reopens the same year-partitioned warehouse, as a new process would."""
    return lambda: Warehouse(spark, str(tmp_path / "warehouse"), Grain.YEAR)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    with ExitStack() as stack:

        def override_conf(name: str, value: str) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield override_conf

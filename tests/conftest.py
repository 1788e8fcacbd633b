import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from indexloom import IndexStore
from indexloom.session import create_session
from tests.awkward import write_edge_case_tables
from tests.helpers import LARGE_TABLE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, schemas_from=Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the query plans used for large inputs by disabling broadcast joins and partition coalescing."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> IndexStore:
    return IndexStore(spark, str(tmp_path / "store"), keep_replaced=0)

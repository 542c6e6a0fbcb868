import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from searchlake.session import build_session
from tests.hostile import generate_adversarial_tables
from tests.support import ADVERSARIAL_SPARK_CONFIG, get_data_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture(params=["sample", "hostile", "empty"])
def tables(request, spark, tmp_path) -> Iterator[str]:
    """Yield an input directory: the smallest sample, adversarial data (with adversarial config), or empty tables."""
    if request.param == "hostile":
        with settings(spark, ADVERSARIAL_SPARK_CONFIG):
            yield request.getfixturevalue("hostile_folder")
    else:
        yield (
            get_data_dir("sf0.001")
            if request.param == "sample"
            else write_tables(tmp_path / "empty")
        )


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"

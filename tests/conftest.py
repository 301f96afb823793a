import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_captures
from tests.odd_captures import generate_edge_case_captures
from tidebook.session import CHECKPOINT_SETTING, build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with a DST transition on 2025-03-09 to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the capture tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the recorded, synthetic edge-case and empty capture datasets."""
    return {
        "recorded": str(data_root / "sf0.01"),
        "odd": write_captures(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_captures()
        ),
        "empty": write_captures(tmp_path_factory.mktemp("empty")),
    }

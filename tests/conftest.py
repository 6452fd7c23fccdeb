import os
from pathlib import Path

import pytest

from salelens.session import build_session
from salelens.sources.warehouse import Warehouse
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """Path to a dataset of about 900 sales."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Path to a dataset of about 9,000 sales, enough for the models to learn the signal."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory) -> str:
    """Path to the small dataset extended with handwritten edge-case rows."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.TABLES, on_top_of=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

import pytest

from tests import made_up_export
from tests.support import sample_dir
from tillhouse.dataset import Dataset
from tillhouse.session import build_session
from tillhouse.storage import table
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC with daylight saving to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def narrow_key_ranges(monkeypatch):
    """Split even small tables into multiple partitions."""
    monkeypatch.setattr(table, "DIVIDE_ABOVE_BYTES", 0)
    monkeypatch.setattr(table, "IDS_PER_RANGE", 25)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A small edge-case export with nulls, ties, duplicates and boundary values."""
    return Dataset(spark, made_up_export.write(tmp_path_factory.mktemp("odd"), seed=1))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """An export whose tables have no rows."""
    return Dataset(
        spark, made_up_export.write_empty_export(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="session")
def sample(spark):
    """Two years of realistic data, with enough buyers for model training."""
    return Dataset(spark, sample_dir("sf0.01"))

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _session():
    import tempfile

    from changelake.session import build_local_session

    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    return build_local_session("changelake-tests", shuffle_partitions=8,
                               conf={"spark.sql.warehouse.dir": warehouse})


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = _session()
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")

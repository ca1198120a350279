import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from changelake.session import build_local_session

    shared = str(tmp_path_factory.mktemp("shared"))
    s = build_local_session("corpus-tests", cores="4", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": shared + "/warehouse"})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def small_root():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_root():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture
def make_docs(spark, tmp_path):
    """A documents table on disk from texts; returns its folder."""
    def make(texts, ids=None):
        rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
            .write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return make

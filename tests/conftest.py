import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [str(ROOT), os.environ.get("PYTHONPATH", "")] if p
)


@pytest.fixture(scope="session")
def spark():
    from rosterlink.session import build_session

    scratch = tempfile.mkdtemp(prefix="rosterlink-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        app_name="rosterlink-tests",
        extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(base)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rosterlink-case-")

sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ.setdefault("TZ", "UTC")

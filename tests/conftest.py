import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cardrecon.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, or the odd-rows copy) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="cardrecon-test-ckpt-")
    s = build_session("local[*]", 8, ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()

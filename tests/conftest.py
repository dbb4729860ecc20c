import os
import tempfile

import pytest

from retailstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they name a checkpoint folder of their own.
    scratch = tempfile.mkdtemp(prefix="retailstar-tests-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared"),
                                   "spark.driver.memory": "8g"})
    yield session
    session.stop()

import os

import pytest

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF001 = os.path.join(DATA_DIR, "sf0.01")
SF0001 = os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from parkcast.session import build_session
    # A zone with daylight saving, so any zone-dependent timestamp handling shows.
    return build_session("local[4]", extra={"spark.sql.session.timeZone": "Europe/Madrid"})

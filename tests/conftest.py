import pytest

from chatpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "chatpulse-tests", {"spark.sql.shuffle.partitions": "8",
                                                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()

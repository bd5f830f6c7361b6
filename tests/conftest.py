import contextlib

import pytest

from mainstay.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose accidental conversions of wall-clock times.
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.ui.showConsoleProgress": "false",
    }
    # Mimic a cluster: retry failed tasks once, and start workers in a directory where they cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("executor")):
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-table query plans on small tables: salt keys, disable broadcast joins and partition coalescing."""
    configure(
        {
            "spark.mainstay.smallInputBytes": "-1",
            "spark.mainstay.broadcastBytes": "-1",
            "spark.mainstay.rowsPerKey": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

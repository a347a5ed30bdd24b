"""Shared fixtures for the Spark session, data directories and topics."""

import os
from pathlib import Path

import pytest

from streakline.session import session_builder
from streakline.sources.topics import FolderTopic
from tests.awkward import generate_edge_case_tables
from tests.brute_force import read_trip_messages
from tests.support import append_messages, as_messages, write_tables

# Tests run many short queries, for which the JVM's optimizing JIT compiler only adds overhead.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset with 30,000 trips."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the sample dataset with 300,000 trips."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def state_dir(tmp_path) -> str:
    """Return a directory path for a streaming job's state."""
    return f"{tmp_path}/state"


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    """Create an empty topic."""
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.create()
    return topic


@pytest.fixture
def send(topic):
    """Return a function that appends trips to the topic at consecutive offsets starting at 0."""
    sent_trips = []

    def append_trips(*trips: tuple) -> None:
        append_messages(topic, as_messages(trips, first_offset=len(sent_trips)))
        sent_trips.extend(trips)

    return append_trips


@pytest.fixture
def sliced_topic(spark, awkward_dir, tmp_path, configure) -> FolderTopic:
    """Create a topic of edge-case messages that is read in six micro-batches."""
    topic = FolderTopic(spark, f"{tmp_path}/sliced", files_per_batch=1)
    messages = read_trip_messages(awkward_dir)
    configure("spark.sql.files.maxRecordsPerFile", str(len(messages) // 6 + 1))
    append_messages(topic, messages)
    return topic

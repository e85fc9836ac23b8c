import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import building
from tests.awkward import write_edge_case_snapshot
from tickstone.session import create_local_session
from tickstone.sources.snapshot import Snapshot
from tickstone.streaming.job import StreamJob


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fleet_dir():
    """Return the path to a small fleet snapshot. TEST_DATA_DIR is the parent of sf0.001, sf0.01 and sf0.1."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_snapshot(spark, tmp_path_factory.mktemp("awkward")).folder


@pytest.fixture
def use_settings(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def deliver(spark, tmp_path, use_settings):
    """Return a function that appends messages, (re)starts a streaming job and returns its last progress."""
    use_settings({"spark.sql.shuffle.partitions": "2"})

    def run_job(job, *messages):
        building.add_file(tmp_path / "input", "queue_messages", messages)
        query = job.start(Snapshot(spark, tmp_path / "input").stream("queue_messages"))
        query.awaitTermination()
        return query.lastProgress

    return run_job


@pytest.fixture
def one_stop(monkeypatch):
    """Inject a failure after a stateful job's second publish, then restart it. Return the published tokens."""
    original_catch_up, tokens = StreamJob.catch_up, []

    def catch_up_with_restart(job, source):
        original_publish = job.publish

        def publish_and_fail_once(results, token):
            original_publish(results, token)
            tokens.append(token)
            if len(tokens) == 2:
                raise InterruptedError("made-up stop")

        job.publish = publish_and_fail_once
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            original_catch_up(job, source)
        original_catch_up(job, source)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_restart)
    return tokens


@pytest.fixture(params=["fleet", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")

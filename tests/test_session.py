import time
from types import SimpleNamespace

import pytest

from tickstone.session import configure, materialize, shared_folder, write_concurrently


def make_fake_cluster_session(conf):
    """Return a stub SparkSession that reports a YARN master."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(9)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


def test_configure_applies_defaults_without_overriding_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    configure(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_write_concurrently_waits_for_all_writes_before_raising(spark):
    written_tables = []

    def write(table):
        if table == "bad":
            raise OSError("made-up failure")
        time.sleep(0.2)
        written_tables.append(table)

    with pytest.raises(OSError, match="made-up failure"):
        write_concurrently(spark, write, ["bad", "slow"])
    assert written_tables == ["slow"]

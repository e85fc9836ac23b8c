from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import at, make_dataframe, samples
from tests.comparing import assert_same_rows
from tickstone import schemas
from tickstone.operators.reach import TimeRanges
from tickstone.sources.files import FileSystem
from tickstone.sources.table import KeyedTable, Table

KEY_VALUE_SCHEMA = "key string, value int"


def test_append_is_idempotent_per_token(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert_same_rows(table.read(), [])
    for token, value in [("run-1", 1), ("run-1", 2), ("1", 3), (None, 4), (None, 4)]:
        table.append(make_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA), token)
    assert_same_rows(table.read(), [("a", 1), ("a", 3), ("a", 4), ("a", 4)])
    assert_same_rows(table.read("1"), [("a", 3)])


def test_rejects_token_that_is_invalid_in_directory_name(spark, tmp_path):
    with pytest.raises(ValueError, match="token"):
        Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            make_dataframe(spark, [], KEY_VALUE_SCHEMA), "../elsewhere"
        )


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_expr = F.when(F.col("id") < 99, 0).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        write(
            table,
            spark.range(100).select(
                F.lit("b").alias("key"), failing_expr.alias("value")
            ),
        )
    assert_same_rows(table.read(), [("a", 1)])


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(make_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    table.clear()
    assert_same_rows(table.read(), [])
    assert_same_rows(original_df, [("a", 1)])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.FOLD_AFTER_BATCHES = 3
    for batch_id, key in enumerate("abacaba"):
        table.upsert(
            make_dataframe(spark, [(key, -batch_id)], KEY_VALUE_SCHEMA),
            token=str(batch_id),
        )
        table.upsert(
            make_dataframe(spark, [(key, 99)], KEY_VALUE_SCHEMA), token=str(batch_id)
        )
    assert_same_rows(table.current(), [("a", -6), ("b", -5), ("c", -3)])
    assert len(table.batches()) <= 3


def test_day_partition_can_be_read_independently(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.SAMPLES, "time")
    table.replace(
        make_dataframe(
            spark,
            samples(1, (10_799.999999, 1), (10_800, 2), (-1.8e9, 3)),
            schemas.SAMPLES,
        )
    )
    (batch_dir,) = Path(table.folder).glob("utc_day=2025-06-02/*")
    assert_same_rows(spark.read.parquet(str(batch_dir)), [(1, at(10_800), 2.0)])


def test_empty_append_records_token_without_creating_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(make_dataframe(spark, [], KEY_VALUE_SCHEMA), "nothing")
    assert table.has("nothing") and not table.batches()


def test_compaction_limits_batches_per_partition_and_preserves_tokens(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.SAMPLES, "time")
    table.FOLD_AFTER_BATCHES = 3
    table.append(make_dataframe(spark, samples(1, (-1e6, -1)), schemas.SAMPLES))
    (other_day_batch,) = table.batches()
    for i in [*range(10), 0]:
        table.append(
            make_dataframe(spark, samples(1, (i, i)), schemas.SAMPLES), f"t{i}"
        )
    assert len(table.batches()) == 3 and other_day_batch in table.batches()
    assert_same_rows(table.read().select("value"), [(float(i),) for i in range(-1, 10)])


def test_retried_append_writes_partitions_missing_after_failure(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), schemas.SAMPLES, "time")
    original_publish = FileSystem.publish
    two_days_df = make_dataframe(
        spark, samples(1, (0, 1), (86_400, 2)), schemas.SAMPLES
    )

    def publish_first_day_only(fs, staging_dir, target_dir):
        if "2025-06-02" in target_dir:
            raise OSError("made-up failure")
        original_publish(fs, staging_dir, target_dir)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(FileSystem, "publish", publish_first_day_only)
        table.append(two_days_df, "both")
    for written_df in (table.append(two_days_df, "both"), table.read()):
        assert_same_rows(written_df.select("value"), [(1.0,), (2.0,)])


@pytest.mark.parametrize(
    "touched",
    [range(0, 60, 3), range(12_000)],
    ids=["scattered hours", "very many hours"],
)
def test_time_range_filter_keeps_affected_rows_and_prunes_others(spark, touched):
    def make_hourly_samples(hours):
        return make_dataframe(
            spark,
            samples(1, *((hour * 3_600, hour) for hour in hours)),
            schemas.SAMPLES,
        )

    time_ranges = TimeRanges.around(
        make_hourly_samples([*touched, 19_000]), "time", margin_seconds=3_600
    )
    retained_hours = {
        row.value
        for row in time_ranges.narrow(make_hourly_samples(range(20_000))).collect()
    }
    assert (
        {*touched, 19_001}
        <= retained_hours
        <= {*range(touched[-1] + 2), 18_999, 19_000, 19_001}
    )

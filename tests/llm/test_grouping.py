import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.building import find_components, normalize_row_order
from tickstone.llm.components import connected_components
from tickstone.llm.grouping import salted_join, with_group_totals, with_prefix_sum


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows share a hot key; the rest have unique keys and cover every salt."""
    return spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_group_totals_cover_all_rows_and_spread_hot_key_across_partitions(
    spark, scattered
):
    totals_df = with_group_totals(
        make_skewed_df(spark), "key", "id", F.count("*").alias("rows")
    )
    rows = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert normalize_row_order(
        (row.id, row.rows) for row in rows
    ) == normalize_row_order((n, 1 if n % 3 else 1000) for n in range(3000))
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 300


def test_salted_join_matches_unsalted_join(spark, scattered):
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    for how in ("inner", "left"):
        joined_df = salted_join(make_skewed_df(spark), lookup_df, "key", "id", how)
        assert normalize_row_order(joined_df.collect()) == normalize_row_order(
            make_skewed_df(spark).join(lookup_df, "key", how).collect()
        )


def test_prefix_sum_spans_range_partitions_and_includes_null_group(spark, scattered):
    rows = [(None if i % 5 == 0 else "hot", i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, number long, size long")
    expected = [
        (*row, sum(other[2] for other in rows[: row[1]] if other[0] == row[0]))
        for row in rows
    ]
    totals_df = with_prefix_sum(df, ["name"], ["number"], F.col("size"), "before")
    assert normalize_row_order(totals_df.collect()) == normalize_row_order(expected)


def test_connected_components_handles_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(60, 99))]
    edges += [(100, 101), (101, 102), (102, 100), (103, 103)]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_components(104, edges))
        if node != min(component)
    ]
    assert normalize_row_order(
        connected_components(spark.createDataFrame(edges * 2)).collect()
    ) == normalize_row_order(expected)

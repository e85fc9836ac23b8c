"""Helpers for inspecting executed Spark plans, and settings that simulate large inputs on small data."""

from tickstone.operators.selection import BROADCAST_BYTES_SETTING

MANY_TASKS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}
# Hadoop does not count the bytes of vectored reads, and would round all other reads up to 64 KB.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "1024",
}


def get_final_plan(df, capsys):
    """Execute ``df`` and return its final adaptive (AQE) plan as text."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def get_shuffle_sizes(node):
    """Yield the partition sizes in bytes for each shuffle under a node of an executed plan."""
    name = node.nodeName()
    if name == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from get_shuffle_sizes(child)


def get_max_partition_share(df):
    """Execute ``df`` and return the size of its largest shuffle partition as a fraction of its largest shuffle."""
    df.toArrow()
    shuffle_sizes = list(get_shuffle_sizes(df._jdf.queryExecution().executedPlan()))
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


def get_bytes_read(spark):
    """Return the total bytes this JVM has read from Hadoop file systems so far."""
    statistics = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)

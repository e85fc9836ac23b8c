import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to a labeled corpus of 1,000 documents with duplicates, low-quality text and secrets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the corpus texts keyed by document id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def scattered(use_settings):
    """Simulate a large input by using multiple shuffle partitions, tiny Arrow batches and no broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    use_settings(settings)

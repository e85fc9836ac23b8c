"""Incrementally sync a label index with a store's catalog."""

from __future__ import annotations

import uuid

from tickstone.operators.label_index import LabelIndex
from tickstone.sources.files import FileSystem
from tickstone.sources.store import Store


def refresh_index(store: Store, folder: str) -> LabelIndex:
    """Build any index parts missing from ``folder`` and return the index of the store's current series.

    Catalog batches are immutable, so each is indexed once into its own part. New series only require indexing their
    batch, and parts for batches replaced by maintenance are no longer read. Parts are published atomically, so
    a retry is enough to recover from a failure. The folder supports only one writer at a time.
    """
    spark, folder = store.spark, str(folder).rstrip("/")
    fs = FileSystem(spark, folder)
    batches_by_part_path = {
        f"{folder}/{batch.number:09d}-{batch.token}": batch
        for batch in store.catalog.batches()
    }
    for part_path, batch in batches_by_part_path.items():
        if not fs.exists(part_path):
            staging_path = f"{folder}/_staging/{uuid.uuid4().hex}"
            LabelIndex.build(
                spark.read.schema(store.catalog.schema).parquet(batch.folder),
                staging_path,
            )
            fs.publish(staging_path, part_path)
    return LabelIndex(spark, *batches_by_part_path)

"""Find obsolete files in a store for garbage collection.

Maintenance fully rewrites each day partition it changes, so live files hold no rows removed by deletion or retention.
Replaced files are kept because running queries may still read them. The library never deletes files itself: this job
lists the obsolete ones, and your storage tooling removes them once those queries have finished.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame

from tickstone.functions.times import epoch_us
from tickstone.session import INTERMEDIATE, shared_folder
from tickstone.sources.files import FileSystem
from tickstone.sources.store import Store

RELEASED_FILES_SCHEMA = "reason string, folder string, path string, bytes bigint"

_FILES_PER_WRITE = 100_000


def reclaim(
    store: Store, folder: str, intermediates_before: datetime | None = None
) -> DataFrame:
    """Write a manifest of obsolete files, with their ``path`` and ``bytes``, to a new ``folder`` and return it.

    Each row's ``folder`` can be deleted entirely. Its ``reason`` is ``replaced`` for an old version of a table or day
    partition, ``unfinished`` for output of an interrupted write, or ``intermediate`` for an intermediate result in the
    shared folder. Intermediates are listed only if written before ``intermediates_before``, which must precede the
    start of every running job. No job may write to the store while this runs.
    """
    spark = store.spark
    # Close open batches first: they are resolved from the folders they wrote, including replaced ones.
    store.close_batches()
    obsolete_folders = [
        *_find_unused_folders(store),
        *_find_expired_intermediates(store, intermediates_before),
    ]
    file_rows = (
        (reason, path, *file)
        for reason, path in obsolete_folders
        for file in FileSystem(spark, path).files(path)
    )
    spark.createDataFrame([], RELEASED_FILES_SCHEMA).limit(0).write.parquet(folder)
    for chunk in batched(file_rows, _FILES_PER_WRITE):
        spark.createDataFrame(chunk, RELEASED_FILES_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    return spark.read.schema(RELEASED_FILES_SCHEMA).parquet(folder)


def _find_unused_folders(store: Store) -> Iterator[tuple[str, str]]:
    for table in store.tables:
        yield from (("replaced", folder) for folder in table.replaced_folders())
        yield from (("unfinished", folder) for folder in table.staging_folders())


def _find_expired_intermediates(
    store: Store, cutoff: datetime | None
) -> Iterator[tuple[str, str]]:
    if cutoff is not None:
        shared_path = shared_folder(store.spark).rstrip("/")
        fs = FileSystem(store.spark, shared_path)
        paths = (
            f"{shared_path}/{name}"
            for name in fs.names(shared_path, f"{INTERMEDIATE}-")
        )
        yield from (
            (INTERMEDIATE, path)
            for path in paths
            if fs.modified_us(path) < epoch_us(cutoff)
        )

import hashlib
import re
from collections import defaultdict

import duckdb

from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    normalize_row_order,
)
from tickstone.llm import queries, queries_sql
from tickstone.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=nulls_last)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content.encode()
            ).digest()


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(queries_sql.EXACT_COPIES).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)


def test_handles_shared_prefixes_and_groups_spanning_batches_and_partitions(
    spark, scattered
):
    prefix = generate_text("opening", 100)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "the hot\n\n" + " " * (i % 3) + "text") for i in range(90)),
        *[(99, "the hot text")] * 12,
        (None, "the hot text"),
        *((200 + i, f"{prefix} {i % 20}") for i in range(60)),
        (300, "the hot text "),
        (301, "The hot text"),
        (302, "the\u00a0hot text"),
    ]
    assert normalize_row_order(
        find_exact_duplicates(documents(spark, rows)).drop("key").collect()
    ) == normalize_row_order(reference_exact_dedup(rows))


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.collect()
    assert set(rows) <= set(docs.collect())
    assert normalize_row_order(row[:1] for row in rows) == normalize_row_order(
        row[:1] for row in reference_exact_dedup(EDGE_CASE_ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()

import random
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    normalize_row_order,
    words,
)
from tickstone.llm import queries, queries_sql
from tickstone.llm.filter_audit import audit_filters, find_cheapest_orders
from tickstone.llm.screening import (
    compute_document_stats,
    standard_filters,
    with_label_flags,
)


def reference_filter_audit(rows, names):
    """Audit (part, failed filters, size) rows by brute force, applying the filters in every order."""
    results = []
    for part in {row[0] for row in rows}:
        part_rows, steps, shapley = (
            [row for row in rows if row[0] == part],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining, already_removed = part_rows, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                redundant = sum(name in row[1] for row in already_removed)
                remaining, already_removed = [
                    row for row in remaining if name not in row[1]
                ], already_removed + removed
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(row[1] == [name] for row in part_rows),
                )
                steps.append(
                    (
                        (part, list(order), step, name, *counts),
                        name,
                        sum(row[2] or 0 for row in removed),
                    )
                )
                shapley[name] += len(removed)
        results += [(*counts, shapley[name], loss) for counts, name, loss in steps]
    return results


def get_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    failure_flags = {
        "short": len(words(text)) < 100,
        "repetitive": 100 * len(set(words(text))) < 80 * len(words(text)),
        "shouting": 100 * sum("A" <= char <= "Z" for char in text) > 10 * len(text),
        "markup": bool(set(text) & set("#$%&*|")),
        "copy": any(
            (other[1] or "") == text and nulls_last(other[0]) < nulls_last(doc_id)
            for other in rows
        ),
    }
    return [name for name, failed in failure_flags.items() if failed]


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        expected = conn.sql(queries_sql.FILTER_INTERACTIONS).fetchall()
    assert len(expected) % 600 == 0
    assert normalize_row_order(
        queries.filter_interactions(spark, corpus_dir).collect()
    ) == normalize_row_order(expected)


@pytest.mark.parametrize("names", [["only"], ["p", "q", "never"], list("uvwxyz")])
def test_audit_matches_sequential_filtering(spark, scattered, names):
    rng = random.Random(3)
    failures_per_row = [
        [name for name in names if name != "never" and rng.random() < 0.3]
        for _ in range(120)
    ]
    rows = [
        (rng.choice(["en", "en", "", None]), failed, rng.choice([None, 7, 2**55 + 1]))
        for failed in failures_per_row
    ]
    df = spark.createDataFrame(rows, "part string, mask array<string>, weights long")
    # These predicates evaluate to null, not false, for rows that pass the filter.
    predicates = {name: F.when(F.array_contains("mask", name), True) for name in names}
    audit_df = audit_filters(
        df, predicates, F.col("part"), {"bytes lost": F.col("weights")}
    )
    expected = reference_filter_audit(
        [(part or "", failed, size) for part, failed, size in rows], names
    )
    assert normalize_row_order(audit_df.collect()) == normalize_row_order(expected)


def test_standard_filters_handle_boundary_values_and_edge_cases(spark, scattered):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(99),
        make_distinct_words(100),
        make_distinct_words(80) + " w0" * 20,
        make_distinct_words(79) + " w0" * 21,
        "Word word",
    ]
    texts += [
        "A" + "é" * 9,
        "A" + "😀" * 8,
        "ÉÉÉ",
        "a <b>",
        "a|b",
        "one ",
        *[generate_text("hot", 120)] * 30,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, "one", "a"),
        *((100 + i, text, "ab"[i % 2]) for i, text in enumerate(texts)),
    ]
    stats_df = compute_document_stats(documents(spark, rows), F.col("source"))
    audit_df = audit_filters(
        stats_df, standard_filters(), F.col("part"), {"words_lost": F.col("n_words")}
    )
    evaluated_rows = [
        (row[2] or "", get_failed_filters(row, rows), len(words(row[1])))
        for row in rows
    ]
    assert normalize_row_order(audit_df.collect()) == normalize_row_order(
        reference_filter_audit(evaluated_rows, list(standard_filters()))
    )


def test_label_join_preserves_rows_with_duplicate_or_missing_labels(spark):
    labels = [(1, 1, 0), (1, 1, 0), (2, 0, None), (2, 1, 1), (None, 1, 1), (9, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    joined_df = with_label_flags(
        spark.createDataFrame([(1,), (2,), (3,), (None,)], "doc_id long"), labels
    )
    expected = [(1, True, False), (2, True, True), (3, None, None), (None, None, None)]
    assert normalize_row_order(joined_df.collect()) == normalize_row_order(expected)


def test_audit_defaults_to_single_group(spark):
    audit_df = audit_filters(spark.range(10), {"odd": F.col("id") % 2 == 1})
    assert normalize_row_order(audit_df.collect()) == [
        ("", ["odd"], 1, "odd", 5, 5, 0, 5, 5)
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    stats_df = compute_document_stats(documents(spark, []), F.col("source"))
    assert audit_filters(stats_df, standard_filters(), F.col("part")).collect() == []
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(stats_df, {})
    with pytest.raises(ValueError, match="kept"):
        audit_filters(stats_df, standard_filters(), losses={"kept": F.lit(1)})


def test_cheapest_order_runs_expensive_filter_last(spark):
    id_col = F.col("id")
    predicates = {"costly": id_col < 90, "cheap": id_col < 50, "free": id_col >= 95}
    cheapest_df = find_cheapest_orders(
        audit_filters(spark.range(100), predicates), {"costly": 10, "cheap": 1}
    )
    assert cheapest_df.collect() == [("", ["free", "cheap", "costly"], 545, 1010)]

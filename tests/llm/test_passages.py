import re
import textwrap
from itertools import groupby

from tests.llm.building import (
    EDGE_CASE_ROWS,
    find_components,
    documents,
    replace_random_words,
    nulls_last,
    generate_text,
    find_similar_pairs,
    normalize_row_order,
    words,
)
from tickstone.llm import queries
from tickstone.llm.passages import PASSES, remove_repeated_passages

WORD = r"[^\x20\x09-\x0D]+"


def find_paragraph_spans(text, min_words):
    paragraphs, previous_is_short = [], False
    for line in re.finditer(r"^.*$", text, re.MULTILINE):
        word_spans = [
            (line.start() + word.start(), line.start() + word.end())
            for word in re.finditer(WORD, line[0])
        ]
        is_short = 0 < len(word_spans) < min_words
        paragraphs.append(
            (paragraphs.pop() if previous_is_short and is_short else []) + word_spans
        )
        previous_is_short = is_short
    return [
        (word_spans[0][0], word_spans[-1][1])
        for word_spans in paragraphs
        if len(word_spans) >= min_words
    ]


def reference_passage_dedup(rows, window_size=50):
    docs = sorted(
        {(row[0], row[1] or "") for row in rows}, key=lambda row: nulls_last(row[0])
    )
    paragraphs = [
        (doc, span)
        for doc in docs
        for span in find_paragraph_spans(doc[1], window_size)
    ]
    similar_pairs = find_similar_pairs(
        [doc[1][slice(*span)] for doc, span in paragraphs]
    )
    duplicate_spans = {doc: [] for doc in docs}
    for index, members in enumerate(find_components(len(paragraphs), similar_pairs)):
        if index != min(members):
            duplicate_spans[paragraphs[index][0]].append(paragraphs[index][1])

    first_doc_by_window, results = {}, {}
    for doc_id, text in docs:
        removed_by_pass = {name: set() for name in PASSES}
        removed_by_pass["paragraphs"].update(
            *(range(start, end) for start, end in duplicate_spans[doc_id, text])
        )
        matches = list(re.finditer(WORD, text))
        tokens = words(text)
        first_index_by_window = {}
        for i in range(len(matches) - window_size + 1):
            start, end, window_hash = (
                matches[i].start(),
                matches[i + window_size - 1].end(),
                hash(tuple(tokens[i : i + window_size])),
            )
            if not any(
                span_start <= start and end <= span_end
                for span_start, span_end in duplicate_spans[doc_id, text]
            ):
                if first_doc_by_window.setdefault(window_hash, doc_id) != doc_id:
                    removed_by_pass["windows"].update(range(start, end))
                if first_index_by_window.setdefault(window_hash, i) + window_size <= i:
                    removed_by_pass["own_windows"].update(range(start, end))
        removed_offsets = set().union(*removed_by_pass.values())
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text)), removed_offsets.__contains__
            )
            if is_removed
        ]
        passes = (
            [
                name
                for name, offsets in removed_by_pass.items()
                if offsets.intersection(run)
            ]
            for run in runs
        )
        removed_spans = [
            (run[0], run[-1] + 1, names) for run, names in zip(runs, passes)
        ]
        remaining_text = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in removed_offsets
        )
        results[doc_id, text] = doc_id, remaining_text, removed_spans
    return [results[row[0], row[1] or ""] for row in rows]


def collect_tuples(df):
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed))) for row in df.collect()
    ]


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    assert normalize_row_order(
        collect_tuples(queries.repeated_passages(spark, corpus_dir))
    ) == normalize_row_order(reference_passage_dedup(list(corpus.items())))


def test_removes_injected_duplicate_passages_and_handles_edge_cases(spark, scattered):
    paragraph = generate_text("paragraph", 120)
    passage = generate_text("passage", 50)
    too_short = generate_text("too short", 49)
    rows = [
        (100, f"{generate_text(100, 60)}\n{paragraph}\n{passage} {too_short}"),
        (101, f"😀 first\n  {replace_random_words(paragraph, 1, 2)} \nlast"),
        (102, f"{generate_text(102, 200)} {passage} {generate_text(1020, 200)}"),
        (103, passage.replace(" ", "\n")),
        (104, f"{generate_text(104, 30)} {too_short}"),
        (105, f"{generate_text(105, 55)}\n{generate_text(105, 55)}"),
        (106, f"quoted: {EDGE_CASE_ROWS[-1][1][-600:]}"),
        (110, textwrap.fill(generate_text("wrapped", 300))),
        (
            111,
            textwrap.fill(
                replace_random_words(generate_text("wrapped", 300), 1, 5), 50
            ),
        ),
        (112, f"{generate_text(112, 120)} and again {generate_text(112, 120)}"),
        (113, "la " * 400),
        (None, f"{generate_text(107, 80)} {passage}"),
        *((200 + i, f"{generate_text(i, 20)}\n{paragraph}") for i in range(30)),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_tuples(remove_repeated_passages(documents(spark, rows)))
    assert normalize_row_order(actual) == normalize_row_order(
        reference_passage_dedup(rows)
    )
    remaining_texts = {doc_id: text for doc_id, text, _ in actual}
    assert [remaining_texts[doc_id] for doc_id in range(100, 106)] == [
        rows[0][1],
        "😀 first\n   \nlast",
        f"{generate_text(102, 200)}  {generate_text(1020, 200)}",
        "",
        rows[4][1],
        f"{generate_text(105, 55)}\n",
    ]
    assert [remaining_texts[doc_id] for doc_id in (111, 112, 113)] == [
        "",
        f"{generate_text(112, 120)} and again ",
        "la " * 50 + " ",
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

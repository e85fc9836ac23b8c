"""Small test corpora, and brute-force reference implementations of logic shared by several operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row content digest size taken kept score verdict node unit start end spans cut origin draw position "
    "linked shard slot toxic owner matches used _salt _range"
).split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words; texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, "one", "b"),
    (5, "𝒳 😀 e\u0301\u00a0no\u2003break \x1c\x00 文字\r\n", "b"),
    (6, generate_text("repeated row", 70), "a"),
    (6, generate_text("repeated row", 70), "a"),
    (7, generate_text("same id", 70), "b"),
    (7, generate_text("same id, other text", 70), None),
    (None, generate_text("no id", 70), "b"),
    (-(2**63), generate_text("tie", 70), "a"),
    (2**63 - 2, generate_text("tie", 70), "a"),
    (8, "\n".join(generate_text(f"long {line}", 1000) for line in range(200)), "b"),
]


def documents(spark, rows):
    """Build a DataFrame from (id, text[, source]) rows, adding columns that collide with the operators' own."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    )
    return docs.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **{name: F.lit("mine") for name in CONFLICTING_COLUMNS},
        }
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalize_row_order(rows):
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def find_similar_pairs(texts, threshold=0.8, shingle_size=5):
    """Return all index pairs whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in map(words, texts)
    ]
    inverted_index = defaultdict(list)
    for doc_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_index)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    return [
        (a, b)
        for a, b in candidate_pairs
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= threshold
    ]


def find_components(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components

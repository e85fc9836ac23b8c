import random
import weakref
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tests.llm.building import EDGE_CASE_ROWS, documents, normalize_row_order
from tickstone.llm import encoding, queries
from tickstone.llm.encoding import Encoder, resolve_vocabulary_path
from tickstone.llm.token_counts import count_tokens

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x85\u00a0\u1680\u180e\u2003\u2028\u3000\ufeff\u0301",
    *',:;!?"()+/|_、。，〇！\u0338',
    *[
        "  ",
        "\n\n",
        "a",
        "It",
        "'s",
        "'",
        "12",
        ".",
        "<",
        "é",
        "ΑΣ",
        "İ",
        "文",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


@cache
def library(name):
    """Return a reference encoder that passes the full text to the vocabulary's tokenizer library."""
    path = str(resolve_vocabulary_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("cut_everywhere", [False, True])
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunking_and_caching_preserve_token_ids(name, cut_everywhere, monkeypatch):
    if cut_everywhere:
        monkeypatch.setattr(encoding, "_BYTES_PER_CALL", 1)
        monkeypatch.setattr(encoding, "_BYTES_PER_FINE_CUT", 1)
    path = resolve_vocabulary_path(name)
    encoder = Encoder(path.read_bytes(), path.suffix)

    @settings(max_examples=400, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        ),
        st.integers(3, 99),
    )
    def assert_matches_reference(texts, batch_bytes):
        expected = [library(name)(text) for text in texts]
        ids, counts = encoder.ids(pa.array(texts, "str"), batch_bytes)
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts))[:-1]
        ] == expected
        assert encoder.lengths(pa.array(texts, "str"), batch_bytes).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


@pytest.mark.parametrize(
    "unit",
    ['{"key%d":[1,2]},', "aGVsbG8%d+d29y/", "文字%d文。"],
    ids=["json", "base64", "chinese"],
)
def test_long_text_without_whitespace_is_encoded_in_small_chunks(monkeypatch, unit):
    text = "".join(unit % i for i in range(5000))
    assert measure_max_chunk_bytes("byte_bpe_50k.json", text, 1000, monkeypatch) < 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("letters", ["0123456789abcdef", "ab_-="], ids=["hex", "names"])
def test_long_text_without_whitespace_or_common_punctuation_is_chunked(
    monkeypatch, name, letters
):
    text = "".join(random.Random(1).choices(letters, k=100_000))
    assert measure_max_chunk_bytes(name, text, 30_000, monkeypatch) < 1024


def measure_max_chunk_bytes(name, text, batch_bytes, monkeypatch):
    """Encode the text, assert its token IDs match the reference, and return the largest chunk size in bytes."""
    path = resolve_vocabulary_path(name)
    encoder = Encoder(path.read_bytes(), path.suffix)
    original_call, chunk_sizes = encoder._call, []

    def record_and_encode(chunks):
        chunk_sizes.extend(map(len, chunks.to_pylist()))
        return original_call(chunks)

    monkeypatch.setattr(encoder, "_call", record_and_encode)
    assert encoder.ids(pa.array([text]), batch_bytes)[0].tolist() == library(name)(text)
    return max(chunk_sizes)


def test_does_not_split_digits_when_tokenizer_uses_three_digit_groups():
    tokenizer = Tokenizer(
        models.BPE({"7": 0, "77": 1, "777": 2}, [("7", "7"), ("77", "7")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\d{1,3}"), "isolated")
    ids, _ = Encoder(tokenizer.to_str().encode(), ".json").ids(pa.array(["7" * 9000]))
    assert ids.tolist() == [2] * 3000


def test_does_not_split_at_punctuation_when_tokenizer_merges_it_with_words():
    tokenizer = Tokenizer(models.BPE({"q": 0, ",": 1, "q,": 2}, [("q", ",")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids, _ = Encoder(tokenizer.to_str().encode(), ".json").ids(pa.array(["q, q ,"]))
    assert ids.tolist() == [2, 0, 1]


def test_encoder_is_freed_immediately_when_unreferenced():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    encoder_ref = weakref.ref(Encoder(path.read_bytes(), path.suffix))
    assert encoder_ref() is None


def counted(doc_id, text):
    return (
        doc_id,
        len((text or "").encode()),
        len(library("byte_bpe_50k.json")(text or "")),
    )


def test_corpus_token_counts_match_reference(spark, corpus_dir, corpus):
    expected = [
        (*row, row[2] > 1024) for row in (counted(*item) for item in corpus.items())
    ]
    assert normalize_row_order(
        queries.token_counts(spark, corpus_dir).collect()
    ) == normalize_row_order(expected)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, "x" * 30_000)], []], ids=["odd", "empty"]
)
def test_counts_tokens_for_edge_cases_and_multi_batch_texts(spark, rows):
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        batch_bytes=20_000,
    )
    assert normalize_row_order(counts_df.collect()) == normalize_row_order(
        counted(*row[:2]) for row in rows
    )

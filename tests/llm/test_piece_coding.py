import random
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.building import EDGE_CASE_ROWS, documents, normalize_row_order
from tickstone.llm import piece_model, queries
from tickstone.llm.encoding import resolve_vocabulary_path
from tickstone.llm.merge_rounds import MergeRules
from tickstone.llm.piece_coding import decode_ids, encode_texts, encode_and_decode
from tickstone.llm.piece_model import PieceModel

MODEL_FILE = resolve_vocabulary_path("piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = PieceModel(MODEL_FILE.read_bytes())

FRAGMENTS = [
    *"aeinst-=*.\n\t\x00é文😀▁�",
    " ",
    "   ",
    " " * 15,
    "the",
    "ing",
    "</s>",
    "<unk>",
    "<0x41>",
    "12",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


def make_modified_model(modify):
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    modify(model)
    return model.SerializeToString()


def tidy_spaces(model):
    model.normalizer_spec.remove_extra_whitespaces = True


def fold_characters(model):
    normalizer_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_proto.normalizer_spec.precompiled_charsmap
    )


def drop_bytes(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


def add_markers(model):
    # Synthetic user-defined symbols that overlap and contain spaces and out-of-vocabulary characters.
    for symbol in ("<|turn|>", "<|turn|>\n", "|><|", "▁<|", "🦩🦩"):
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)


OPTIONS = (tidy_spaces, fold_characters, drop_bytes, add_markers)


@cache
def model_with(options):
    model_bytes = make_modified_model(
        lambda model: [option(model) for option in options]
    )
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_query_matches_sentencepiece(spark, corpus_dir, corpus):
    encoded = {
        doc_id: REFERENCE_PROCESSOR.encode(text or "", add_eos=True)
        for doc_id, text in corpus.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(REFERENCE_PROCESSOR.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert normalize_row_order(
        queries.piece_round_trip(spark, corpus_dir).collect()
    ) == normalize_row_order(expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=6), st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(texts, add_bos, add_eos):
    expected = [
        REFERENCE_PROCESSOR.encode(text, add_bos=add_bos, add_eos=add_eos)
        for text in texts
    ]
    assert (
        MODEL.encode(pa.array(["skipped", *texts])[1:], add_bos, add_eos).to_pylist()
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 3)
            | st.integers(0, 270)
            | st.integers(0, 31_999)
            | st.just(28_705)
        )
    )
)
def test_decode_matches_sentencepiece(id_lists):
    decoded = MODEL.decode(pa.array([[200], *id_lists], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("distinct_scores", [1, 3, 10_000])
def test_merge_order_is_preserved_when_scores_tie_or_longer_pieces_rank_higher(
    distinct_scores,
):
    rng = random.Random(distinct_scores)

    def randomize_scores(model):
        for piece in model.pieces:
            piece.score = -rng.randrange(distinct_scores)

    model_bytes = make_modified_model(randomize_scores)
    texts = [
        "".join(rng.choices(letters, k=150))
        for letters in ("a", "an", "-= ", "ster", " e")
        for _ in range(30)
    ]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert PieceModel(model_bytes).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_space_runs_of_varying_length():
    texts = [
        prefix + " " * count + suffix
        for count in range(100)
        for prefix in ("", "a")
        for suffix in ("", "the", "1")
    ]
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


@pytest.mark.parametrize("letters", [" ", "a", "-", "acgt", "0123456789abcdef", "文字"])
def test_merge_rounds_are_bounded_for_long_unbroken_text(letters, monkeypatch):
    rounds, merge_at = [], MergeRules._merge_at
    monkeypatch.setattr(
        MergeRules, "_merge_at", lambda *args: rounds.append(1) or merge_at(*args)
    )
    text = "x" + "".join(random.Random(1).choices(letters, k=300_000)) + "end"
    assert MODEL.encode(pa.array([text])).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text)
    ]
    assert len(rounds) < 200


def test_encoding_is_independent_of_chunk_boundaries(corpus, monkeypatch):
    monkeypatch.setattr(piece_model, "_SYMBOLS_AT_ONCE", 97)
    texts = [
        "",
        *(text or "" for text in list(corpus.values())[:20]),
        "",
        "a" * 500,
        "",
    ]
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


def test_model_without_dummy_prefix_round_trips():
    model_bytes = make_modified_model(
        lambda model: setattr(model.normalizer_spec, "add_dummy_prefix", False)
    )
    model = PieceModel(model_bytes)
    texts = ["the end", " the end", "", "  "]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        texts
    )
    assert model.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "options", [*zip(OPTIONS), OPTIONS], ids=lambda options: options[0].__name__
)
def test_models_with_extra_options_match_sentencepiece(options):
    (model, reference), rng = model_with(options), random.Random(4)
    fragments = [
        *FRAGMENTS,
        "<|turn|>",
        "<|",
        "|>",
        "turn",
        "🦩",
        "🦩",
        "\u0378",
        "ﬁ",
        "Ａ",
        "e\u0301",
        "\u3000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)]
    assert model.encode(pa.array(texts), add_end=True).to_pylist() == reference.encode(
        texts, add_eos=True
    )

    candidate_ids = [
        0,
        1,
        2,
        200,
        *map(reference.piece_to_id, ["▁", "▁", "▁▁", "▁the", "ing"]),
        model.size - 1,
        model.size - 2,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(1, 6)) for _ in range(3_000)]
    assert model.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode(id_lists)


def test_model_with_all_options_works_in_spark_tasks(spark, tmp_path):
    _, reference = model_with(OPTIONS)
    (tmp_path / "all.model").write_bytes(reference.serialized_model_proto())
    encoded = [
        (row[0], reference.encode(row[1] or "", add_eos=True)) for row in EDGE_CASE_ROWS
    ]
    actual = encode_and_decode(
        documents(spark, EDGE_CASE_ROWS), tmp_path / "all.model", add_end=True
    ).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (doc_id, ids, reference.decode(ids)) for doc_id, ids in encoded
    )


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel(
            make_modified_model(
                lambda model: setattr(
                    model.trainer_spec, "model_type", model.trainer_spec.UNIGRAM
                )
            )
        )
    with pytest.raises(ValueError, match="does not mark spaces"):
        PieceModel(
            make_modified_model(
                lambda model: setattr(
                    model.trainer_spec, "treat_whitespace_as_suffix", True
                )
            )
        )


def test_edge_case_rows_round_trip_exactly(spark, scattered):
    encoded = encode_texts(
        documents(spark, EDGE_CASE_ROWS), MODEL_FILE, add_begin=True, add_end=True
    )
    expected = [
        (
            row[0],
            REFERENCE_PROCESSOR.encode(row[1] or "", add_bos=True, add_eos=True),
            row[1] or "",
        )
        for row in EDGE_CASE_ROWS
    ]
    assert normalize_row_order(
        decode_ids(encoded, MODEL_FILE).collect()
    ) == normalize_row_order(expected)
    single_pass_df = encode_and_decode(
        documents(spark, EDGE_CASE_ROWS), MODEL_FILE, add_begin=True, add_end=True
    )
    assert normalize_row_order(single_pass_df.collect()) == normalize_row_order(
        expected
    )


def test_null_or_empty_ids_decode_to_empty_text_and_unknown_ids_raise(spark):
    ids_df = spark.createDataFrame(
        [(None, "old"), ([], "old")], "ids array<long>, text string"
    )
    assert [row.text for row in decode_ids(ids_df, MODEL_FILE).collect()] == ["", ""]
    with pytest.raises(PythonException, match="not from 0 to 31999"):
        decode_ids(
            spark.createDataFrame([([32_000],)], "ids array<int>"), MODEL_FILE
        ).collect()


def test_empty_input(spark):
    assert (
        decode_ids(encode_texts(documents(spark, []), MODEL_FILE), MODEL_FILE).collect()
        == []
    )

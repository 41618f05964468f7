"""Tests for the suffix-array SentencePiece encoder, checked against the sentencepiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farebox.llm import queries
from farebox.llm.corpus import resolve_tokenizer_path
from farebox.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from farebox.llm.suffix_array import PatternSet, to_code_points
from farebox.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, sentence, with_conflicting_columns


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


@settings(deadline=None)
@given(
    st.lists(st.text("ab😀", max_size=30), min_size=1),
    st.lists(st.text("ab😀", min_size=1, max_size=6)),
)
def test_suffix_array_finds_all_occurrences(texts, patterns):
    joined = "|".join(texts)
    offsets = range(len(joined))
    expected = [
        (offset, pattern_id)
        for offset in offsets
        for pattern_id, pattern in enumerate(patterns)
        if joined.startswith(pattern, offset)
    ]
    assert sorted(zip(*PatternSet(patterns).find(to_code_points(texts)[0]))) == expected


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("  the=-\r\n;)▁", max_size=60) | st.text(max_size=20),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_library_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(path):
    # The appended bytes override the serialized model type to unigram, leaving the pieces and scores unchanged.
    model_proto = Path(path).read_bytes() + b"\x12\x02\x18\x01"
    texts = [sentence(seed, 5) + "Ａ" for seed in range(50)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_sample_matches_library_and_round_trips(
    spark, sample_dir, sample_column, library
):
    ids_by_doc = {
        doc_id: library.encode(text)
        for doc_id, text in sample_column("documents", "text").items()
    }
    expected = [(doc_id, len(ids), True, ids) for doc_id, ids in ids_by_doc.items()]
    assert_rows_equal(queries.piece_ids(spark, sample_dir), expected)


def test_edge_cases_round_trip(docs, path, library):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, "ab" * 30_000, "the end " * 300_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(docs(*rows, (-1, "a▁b")), "ids", "round_trip"), path
    )
    expected = [
        (doc_id, text or "", library.encode(text or ""), True) for doc_id, text in rows
    ]
    decoded_df = decode_pieces(encoded_df, path).select(
        "doc_id", "text", "ids", "round_trip"
    )
    assert_rows_equal(
        decoded_df, [*expected, (-1, "a b", library.encode("a b"), False)]
    )
    assert decode_pieces(encode_pieces(docs(), path), path).isEmpty()


def test_invalid_token_ids_decode_to_placeholders(spark, path):
    ids_df = create_local_df(
        spark,
        [(None,), ([1, 264, 2],), ([264, None, 99_999],), ([258],)],
        {"ids": "array<int>"},
    )
    assert_rows_equal(
        decode_pieces(ids_df.coalesce(1), path).select("text"),
        [("",), ("a",), ("a ⁇  ⁇ ",), ("�",)],
    )

"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import dataclasses
import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    query_corpus,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from touchline.errors import ConfigurationError
from touchline.llm.arrays import Ragged
from touchline.llm.piece_model import PieceModel
from touchline.llm.pieces import (
    PieceCodec,
    decode_pieces,
    find_library_mismatches,
    encode_pieces,
)
from touchline.llm.queries import piece_round_trip


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=piece_model.content)


@pytest.fixture(scope="module")
def codec(piece_model) -> PieceCodec:
    return PieceCodec(piece_model)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" ▁\n\r\tthein=-*;)é日"), max_size=5))
def test_encode_matches_library(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == [
        library.encode(t) for t in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.sampled_from([0, 1, 2, 35, 198, 172, 229, 259, 272, 28_705])
        )
    )
)
def test_decode_matches_library(codec, library, id_lists):
    assert codec.decode(Ragged.of_lists(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


def test_heap_fallback_for_long_segment_matches_library(codec, library):
    texts = [
        generate_text(1, 3000),
        generate_text(2, 400).translate(dict.fromkeys(b" \n.,")).lower(),
        " " * 1000,
    ]
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_encode_raises_when_ids_differ_from_library(piece_model):
    negated_score_model = dataclasses.replace(
        piece_model, scores=[-score for score in piece_model.scores]
    )
    with pytest.raises(RuntimeError, match="differ"):
        PieceCodec(negated_score_model).encode(pa.array([generate_text(1, 50)]))


def test_rejects_non_bpe_model(piece_model):
    unigram_override = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    with pytest.raises(ConfigurationError, match="merge type"):
        PieceModel.parse(piece_model.content + unigram_override)


def test_edge_case_rows_round_trip(frame_of, piece_model, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    docs_df = with_conflicting_columns(frame_of(rows))
    result_rows = (
        encode_pieces(docs_df, piece_model)
        .withColumn("back", decode_pieces("token_ids", piece_model))
        .collect()
    )
    assert len(result_rows) == len(rows)
    for row in result_rows:
        ids = library.encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.back, row["a.b"]) == (
            ids,
            len(ids),
            library.decode(ids),
            "mine",
        )
    assert find_library_mismatches(docs_df, piece_model).isEmpty()
    assert encode_pieces(frame_of([]), piece_model).collect() == []


def test_decode_skips_null_ids(frame_of, piece_model):
    ids_df = frame_of([(None,), ([None, 272],)], "ids ARRAY<INT>")
    assert sorted(
        text for text, in ids_df.select(decode_pieces("ids", piece_model)).collect()
    ) == ["", "the"]


def test_query_digests_match_library_output(spark, sample_dir, library):
    def build_expected_row(doc: dict) -> dict:
        ids = library.encode(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": digests[0],
            "decoded_sha256": digests[1],
        }

    assert_same_rows(
        piece_round_trip(spark, sample_dir),
        list(map(build_expected_row, query_corpus(sample_dir, "FROM documents"))),
    )

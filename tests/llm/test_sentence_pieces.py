from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskweave.llm import queries, sentence_pieces
from riskweave.llm.sentence_pieces import (
    LibraryMismatchError,
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from riskweave.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *"aaeth    \n\r\t.;)▁é1漢🙂\0",
    "the",
    "<s>",
    "<0x41>",
    sentence_pieces.BOUNDARY_SENTINEL,
]


@pytest.fixture(scope="module")
def model():
    return resolve_vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model):
    return SentencePieceCodec(Path(model).read_bytes())


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 1, "cd": 3, "bc": 2, "abcd": 0}) == ["abcd"]
    assert merge_symbols("", {}) == []


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=500)
def test_encoding_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([35, 259, 28705, 31999])),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=500)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, rows):
    decoded = codec.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in rows]


def test_raises_on_library_mismatch(model, monkeypatch):
    fresh_codec = SentencePieceCodec(Path(model).read_bytes())
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(LibraryMismatchError):
        fresh_codec.encode(pa.array(["", "unmerged"]))


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 20_000)), (2, "ab" * 30_000)]
    encoded_df = encode_pieces(make_documents_df(spark, rows), model)
    expected = [(doc_id, library.encode(text)) for doc_id, text in normalize_rows(rows)]
    assert collect_sorted_tuples(encoded_df) == expected
    assert collect_sorted_tuples(decode_pieces(encoded_df, model)) == [
        (doc_id, text.replace("▁", " ")) for doc_id, text in normalize_rows(rows)
    ]


def test_handles_empty_input(spark, model):
    assert (
        encode_pieces(make_documents_df(spark, []), model, decode=True).collect() == []
    )


def test_query_matches_sentencepiece(spark, small_dir, library):
    def summarize_tokens(ids):
        parts = (",".join(map(str, ids)), library.decode(ids) if ids else "")
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    assert collect_sorted_tuples(
        queries.sentence_piece_round_trip(spark, small_dir)
    ) == [
        (doc_id, *summarize_tokens(library.encode(text)))
        for doc_id, text in read_stored_rows(small_dir)
    ]

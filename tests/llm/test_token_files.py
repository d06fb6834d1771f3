import io
import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskweave.llm import queries, tokenizing
from riskweave.llm.bit_packing import ShardReader, ShardWriter, pack_bits, unpack_bits
from riskweave.llm.token_files import read_token_files, write_token_files
from riskweave.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)

FRAGMENTS = [*"aAsΣé1.,'!<  \n\n\t\r\x1c\x85\xa0́ 　à漢", "'ll", "<|endoftext|>"]


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids + [1] for _, text in rows
    ]
    return [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(
            rows, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_is_lsb_first_and_round_trips(bits, values):
    ids = [value % 2**bits for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bits)
    expected_int = sum(value << bits * idx for idx, value in enumerate(ids))
    assert packed == expected_int.to_bytes(-(-bits * len(ids) // 8), "little")
    assert unpack_bits(packed, bits, len(ids)).tolist() == ids


def test_shards_support_random_access_and_reject_invalid_input():
    ids = np.arange(100, dtype=np.uint32) * 19
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, bits=11, block_ids=7)
    writer.add(np.array([-3, 8]), ids[:30], np.array([0, 1, 30]))
    writer.add(np.array([20]), ids[30:], np.array([0, 70]))
    writer.finish()
    reader = ShardReader(buffer)
    for start, stop in [(0, 100), (7, 14), (13, 15), (99, 100), (21, 21)]:
        assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(8).tolist() == ids[1:30].tolist()
    with pytest.raises(KeyError):
        reader.document(9)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack_bits(ids, 10)


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    tokenizer_json = Path(resolve_vocabulary_path(name)).read_bytes()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    @settings(deadline=None, max_examples=500)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]

    assert_matches_tokenizer()


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes()
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "so "}
    ids, _ = TextEncoder(json.dumps(config).encode()).encode(
        pa.array(["it goes on"]), 0
    )
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode("it goes on").ids
    )


def test_stores_edge_case_rows_in_order_and_ignores_orphaned_shards(spark, tmp_path):
    rows = [(seed * 37 % 101, generate_text(seed, 60)) for seed in range(40)]
    rows += [*EDGE_CASE_ROWS, (500, generate_text("long", 30_000))]
    vocabulary_path = resolve_vocabulary_path(queries.WORD_VOCABULARY)
    manifest = write_token_files(
        make_documents_df(spark, rows), tmp_path, vocabulary_path, 1, 1000, 512
    ).collect()
    assert len(manifest) > 3
    shard_path = tmp_path / manifest[0].file
    (tmp_path / "left-by-a-lost-task.tokens").write_bytes(shard_path.read_bytes())
    assert ShardReader(io.BytesIO(shard_path.read_bytes())).bits == 16
    assert sorted(
        collect_sorted_tuples(read_token_files(spark, tmp_path))
    ) == expected_documents(normalize_rows(rows))


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        tmp_path,
        resolve_vocabulary_path(queries.WORD_VOCABULARY),
        1,
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir):
    assert collect_sorted_tuples(queries.bit_packed_tokens(spark, small_dir)) == [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_documents(read_stored_rows(small_dir))
    ]

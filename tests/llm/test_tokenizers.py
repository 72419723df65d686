"""Tests for SentencePiece encoding and decoding, sequence packing and token counts against the tokenizer libraries."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rainshed.llm import chunks, packing, queries, sentence_pieces
from rainshed.llm.chunks import get_vocabulary_path
from rainshed.llm.token_counts import TokenCountCache, count_tokens
from rainshed.llm.tokens import json_encoder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    sha256,
)

PIECE_FILE = get_vocabulary_path(queries.PIECE_MODEL)
BYTE_FILE = get_vocabulary_path(queries.BYTE_TOKENIZER)
PIECES = SentencePieceProcessor(model_file=str(PIECE_FILE))
BYTES = Tokenizer.from_file(str(BYTE_FILE))
CODEC = sentence_pieces.PieceCodec(PIECE_FILE.read_bytes())
ENCODER = json_encoder(BYTE_FILE.read_bytes())
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\xa0",
    "\u2003",
    "▁",
    "'s",
    "'",
    "the",
    "é",
    "日",
    "7",
    ".",
    "|",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)
thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def byte_ids(text):
    return BYTES.encode(text or "", add_special_tokens=False).ids


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert sentence_pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert sentence_pieces.merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert sentence_pieces.merge_symbols("abcd", {"ab": 3, "cd": 2, "abcd": 1}) == [
        "abcd"
    ]


@thorough_settings
@given(TEXTS)
def test_chunked_encoding_matches_libraries(texts):
    assert CODEC.encode(pa.array(texts), add_end=True).to_pylist() == PIECES.encode(
        texts, add_eos=True
    )
    assert ENCODER([text.encode() for text in texts]).to_pylist() == list(
        map(byte_ids, texts)
    )


@thorough_settings
@given(
    st.lists(
        st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), max_size=12
    )
)
def test_decoding_arbitrary_token_ids_matches_library(token_ids):
    assert CODEC.decode(pa.array([[], token_ids], pa.list_(pa.int32()))) == [
        "",
        PIECES.decode(token_ids),
    ]


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 10)
    for seed in (1, 2, 1, 3, 3, 1):
        assert ENCODER([generate_text(seed).encode()]).to_pylist() == [
            byte_ids(generate_text(seed))
        ]


def test_full_cache_retains_most_recently_used_short_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", 2)
    encoded_chunks = []
    long_chunk = "x" * (chunks.MAX_CACHED_CHUNK_LENGTH + 1)

    def encode_as_lengths(cache_misses):
        encoded_chunks.extend(cache_misses.to_pylist())
        return pa.array(
            [[len(chunk)] for chunk in cache_misses.to_pylist()], chunks.ID_LIST_TYPE
        )

    encoder = chunks.ChunkEncoder(
        lambda data: np.zeros_like(data[1:], bool), encode_as_lengths
    )
    for texts in (
        ["a", "b", "a"],
        ["c", "dd"],
        ["a", "dd", long_chunk],
        ["dd", "a", "b", long_chunk],
    ):
        assert encoder([text.encode() for text in texts]).to_pylist() == [
            [len(text)] for text in texts
        ]
    assert encoded_chunks == ["a", "b", "c", "dd", long_chunk, "b", long_chunk]


def test_raises_when_merge_differs_from_library(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda chunk, costs: list(chunk)
    )
    with pytest.raises(ValueError, match="differs"):
        CODEC.encode(pa.array(["", "unremembered"]), add_end=True)


@pytest.mark.parametrize("place", [1, 19, 22])
def test_invalid_chunk_boundary_raises_at_any_batch_position(monkeypatch, place):
    monkeypatch.setattr(
        CODEC._encode_chunks, "_may_cut", lambda data: data[1:] == ord("h")
    )
    with pytest.raises(ValueError, match="differs"):
        CODEC.encode(
            pa.array(["the" if i == place else "a" for i in range(23)]), add_end=True
        )


@pytest.mark.parametrize("place", [1, 19, 22])
def test_decoding_mismatch_raises_at_any_batch_position(monkeypatch, place):
    token_ids = CODEC.encode(
        pa.array(["The" if i == place else "a" for i in range(23)]), add_end=True
    )
    monkeypatch.setattr(sentence_pieces, "_decoded", lambda data: data.decode().lower())
    with pytest.raises(ValueError, match="differs"):
        CODEC.decode(token_ids)


def test_encode_and_decode_match_library_on_edge_cases(spark):
    encoded_df = sentence_pieces.encode(
        create_documents_df(spark, EDGE_CASE_TEXTS), PIECE_FILE
    )
    expected = [PIECES.encode(text or "", add_eos=True) for text in EDGE_CASE_TEXTS]
    assert collect_by_id(encoded_df, "ids") == dict(enumerate(expected))
    nulls_df = spark.createDataFrame(
        [(-1, None), (None, [None, 264])], "doc_id bigint, ids array<int>"
    )
    decoded = collect_by_id(
        sentence_pieces.decode(encoded_df.union(nulls_df), PIECE_FILE), "text"
    )
    assert decoded == {
        -1: "",
        None: "a",
        **dict(enumerate(map(PIECES.decode, expected))),
    }


def test_round_trip_preserves_duplicate_rows_and_null_doc_ids(spark):
    rows = sentence_pieces.encode_and_decode(
        create_documents_df(spark, ["a"] * 3, ids=[7, 7, None]), PIECE_FILE
    ).collect()
    assert sorted(rows, key=repr) == [
        (doc_id, [264, 2], "a") for doc_id in (7, 7, None)
    ]


def test_round_trip_query(spark, sample_folder, sample_texts):
    result = collect_by_id(
        queries.piece_round_trip(spark, sample_folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    token_ids = {
        doc_id: PIECES.encode(text, add_eos=True)
        for doc_id, text in sample_texts.items()
    }
    assert result == {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(PIECES.decode(ids)))
        for doc_id, ids in token_ids.items()
    }


def test_splits_length_into_powers_of_two():
    assert packing.split_into_binary_lengths(2 * 2048 + 1024 + 8 + 1, 2048) == [
        2048,
        2048,
        1024,
        8,
        1,
    ]
    assert packing.split_into_binary_lengths(2048, 2048) == [2048]


def test_packing_emits_each_token_once_and_respects_document_boundaries(spark):
    rows = sorted(
        packing.pack(create_documents_df(spark, EDGE_CASE_TEXTS), BYTE_FILE).collect(),
        key=lambda row: row.sequence_id,
    )
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (row.length, row.doc_id, row.start))
    assert all(
        row.offset == 0 and row.length.bit_count() == 1 and row.length <= 2048
        for row in rows
    )
    reconstructed_ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (
            row.start == len(reconstructed_ids[row.doc_id])
            and len(row.ids) == 4 * row.length
        )
        reconstructed_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert reconstructed_ids == {
        doc_id: [*byte_ids(text), 1] for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_packs_duplicate_rows_and_null_doc_ids_into_separate_sequences(spark):
    rows = packing.pack(
        create_documents_df(spark, ["a", "a", "a"], ids=[7, 7, None]), BYTE_FILE
    ).collect()
    assert sorted((row.sequence_id, row.doc_id, row.length) for row in rows) == [
        (0, None, 2),
        (1, 7, 2),
        (2, 7, 2),
    ]


def test_packing_query(spark, sample_folder, sample_texts):
    token_ids = {
        doc_id: np.array([*byte_ids(text), 1], "<u4")
        for doc_id, text in sample_texts.items()
    }
    rows = queries.binary_packing(spark, sample_folder).collect()
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    for row in rows:
        sequence = token_ids[row.doc_id][row.start : row.start + row.length]
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(sequence),
            len(token_ids[row.doc_id]),
        )


def test_encodes_and_stores_only_distinct_cache_misses(
    spark, tmp_path, without_broadcasts
):
    cache_dir = str(tmp_path)
    texts = EDGE_CASE_TEXTS + ["a crowd of copies"] * 40
    first_run_df = count_tokens(create_documents_df(spark, texts), BYTE_FILE, cache_dir)
    expected = {
        doc_id: (len((text or "").encode()), len(byte_ids(text)), False)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(first_run_df, "n_bytes", "n_tokens", "was_cached") == expected
    cache = TokenCountCache(spark, cache_dir, BYTE_FILE)
    n_distinct = len({text or "" for text in texts})
    assert cache.read().count() == n_distinct

    second_run_df = count_tokens(
        create_documents_df(
            spark, ["one", "new text", "new text"], ids=[1, None, None]
        ),
        BYTE_FILE,
        cache_dir,
    )
    assert sorted(map(tuple, second_run_df.collect()), key=repr) == [
        (1, 3, 1, True),
        *[(None, 8, 2, False)] * 2,
    ]
    assert cache.read().count() == n_distinct + 1


def test_token_count_cache_is_scoped_to_tokenizer(spark, tmp_path):
    cache_entries_df = spark.createDataFrame(
        [(bytes.fromhex(sha256("Two Words")), 99)] * 2, "digest binary, n_tokens bigint"
    )
    TokenCountCache(spark, str(tmp_path), BYTE_FILE).append(cache_entries_df)
    documents_df = create_documents_df(spark, ["Two Words"])
    other_tokenizer_path = get_vocabulary_path("word_bpe_49k.json")
    assert collect_by_id(
        count_tokens(documents_df, BYTE_FILE, str(tmp_path)), "n_tokens"
    ) == {0: 99}
    assert collect_by_id(
        count_tokens(documents_df, other_tokenizer_path, str(tmp_path)), "n_tokens"
    ) == {0: 2}


def test_token_count_query(spark, sample_folder, sample_texts):
    counts = {doc_id: len(byte_ids(text)) for doc_id, text in sample_texts.items()}
    result = collect_by_id(
        queries.cached_token_counts(spark, sample_folder), "n_tokens", "over_limit"
    )
    assert result == {doc_id: (count, count > 1024) for doc_id, count in counts.items()}


def test_empty_input(no_documents, tmp_path):
    assert sentence_pieces.encode_and_decode(no_documents, PIECE_FILE).collect() == []
    assert packing.pack(no_documents, BYTE_FILE).collect() == []
    assert count_tokens(no_documents, BYTE_FILE, str(tmp_path)).collect() == []

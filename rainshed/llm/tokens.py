"""Encode text to the same token ids as the ``tokenizers`` library, with no added special tokens, truncation or padding."""

from __future__ import annotations

import json
import os
import string
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rainshed.llm.chunks import ID_LIST_TYPE, ChunkEncoder, encode_byte_pairs

# Limit the batch size per tokenizer call, because the returned Encoding objects are large.
CHUNKS_PER_CALL = 512
WORD_PATTERN = "^ [A-Za-z0-9\u00c0-\u07ff]+$"


def json_encoder(content: bytes) -> ChunkEncoder:
    """Build an encoder from tokenizer JSON. Plain byte-level tokenizers encode per word, all others per text."""
    # Spark already runs one task per core, and each tokenizer thread would hold additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        return ChunkEncoder(
            lambda data: np.zeros_like(data[1:], bool),
            partial(_encode_individually, tokenizer),
        )
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    return ChunkEncoder(
        partial(_find_word_boundaries, _build_split_table(added_token_chars)),
        partial(_encode_chunks, tokenizer, token_bytes),
    )


def _encode_individually(
    tokenizer: Tokenizer, texts: pa.Array, per_call: int = CHUNKS_PER_CALL
) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    id_batches = (
        pa.array([encoding.ids for encoding in encode(batch)], ID_LIST_TYPE)
        for batch in batched(texts.to_pylist(), per_call)
    )
    return pa.chunked_array(id_batches, ID_LIST_TYPE).combine_chunks()


def _encode_concatenated(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode concatenated words to amortise per-call overhead, then split the token ids by word using byte offsets."""
    word_batches = pa.ListArray.from_arrays(
        [*range(0, len(words), CHUNKS_PER_CALL), len(words)], words
    )
    ids = _encode_individually(
        tokenizer, pc.binary_join(word_batches, pa.scalar("", words.type)), per_call=1
    ).flatten()
    token_offsets = np.append(0, token_bytes[ids.to_numpy()].cumsum())
    word_offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum())
    if token_offsets[-1] != word_offsets[-1]:
        return _encode_individually(tokenizer, words)
    return pa.ListArray.from_arrays(np.searchsorted(token_offsets, word_offsets), ids)


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    is_word = pc.match_substring_regex(chunks, WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    word_indices = np.flatnonzero(is_word)
    other_indices = np.flatnonzero(~is_word)
    ids = _encode_concatenated(
        tokenizer, token_bytes, chunks.take(word_indices)
    ), _encode_individually(tokenizer, chunks.take(other_indices))
    return pa.concat_arrays(ids).take(
        np.argsort(np.append(word_indices, other_indices))
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    boundary_sensitive = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(string.whitespace)
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(boundary_sensitive)
    )


def _build_split_table(added_token_chars: str) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits.

    These are a visible character followed by a space or newline, and a letter followed by punctuation that
    appears in no added token.
    """
    table = np.zeros((256, 256), bool)
    visible_chars = string.ascii_letters + string.digits + string.punctuation
    punctuation = "".join(
        char for char in string.punctuation if char not in added_token_chars
    )
    for left_chars, right_chars in (
        (visible_chars, " \n"),
        (string.ascii_letters, punctuation),
    ):
        table[np.ix_(list(left_chars.encode()), list(right_chars.encode()))] = True
    return table.ravel()


def _find_word_boundaries(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    is_boundary = table[encode_byte_pairs(data)]
    # Two-byte UTF-8 characters from U+00C0 up are never whitespace, so a space after one also starts a chunk.
    is_boundary[1:] |= (
        (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    return is_boundary

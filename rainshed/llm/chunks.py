"""Tokenize a batch by encoding its distinct chunks: substrings, usually words, whose boundaries no token crosses."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum chunks left in a worker's token id cache after eviction. The cache can grow to twice this size.
REMEMBERED_CHUNKS = 300_000
MAX_CACHED_CHUNK_LENGTH = 64
MAX_CACHE_BYTES = 24 << 20
ID_LIST_TYPE = pa.list_(pa.int32())


def get_vocabulary_path(name: str) -> Path:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


class ChunkEncoder:
    """Tokenizes texts with an LRU cache of chunks, calling ``encode`` only on cache misses.

    ``can_split`` returns, for each UTF-8 byte after the first, whether a chunk may start there. The cache is stored
    in flat arrays, so cached chunks are never converted to Python objects.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._may_cut, self._encode = can_split, encode
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._idle_batches = np.empty(0, np.int32)

    def __call__(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
        )

        cache_indices = self._remember(chunks.dictionary)
        ids = self._ids.take(cache_indices[chunks.indices.to_numpy()])
        self._forget()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
        )

    def _remember(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Encode and cache any new chunks, and return the cache index of each input chunk."""
        matches = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[hit_indices]] = hit_indices
        new_chunks = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )

        self._ids = pa.concat_arrays([self._ids, self._encode(new_chunks)])
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(new_chunks)))
        self._idle_batches[cache_indices] = 0
        return cache_indices

    def _forget(self) -> None:
        """If the cache is full, evict all but the most recently used short chunks."""
        if (
            len(self._chunks) > 2 * REMEMBERED_CHUNKS
            or self._chunks.nbytes > MAX_CACHE_BYTES
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(self._chunks).to_numpy() <= MAX_CACHED_CHUNK_LENGTH
            )
            retained = cacheable[
                np.argsort(self._idle_batches[cacheable], kind="stable")[
                    :REMEMBERED_CHUNKS
                ]
            ]
            self._chunks, self._ids = self._chunks.take(retained), self._ids.take(
                retained
            )
            self._idle_batches = self._idle_batches[retained]

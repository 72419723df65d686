"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Text is normalised by the model's rules and split between any two bytes that are never adjacent in a piece, since no
merge can cross that boundary. Each distinct chunk is merged using a priority queue of adjacent symbol pairs, highest
score first. Encoding and decoding of each full text are validated against the sentencepiece library, which covers
every merge and split. A mismatch or an unsupported vocabulary type fails the job.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rainshed.llm.batches import WorkerModel, map_columns
from rainshed.llm.chunks import ID_LIST_TYPE, ChunkEncoder, encode_byte_pairs
from rainshed.llm.corpus import sanitise_text

SPACE_MARK = "▁"
ESCAPED_BYTE_RE = re.compile("[\udc80-\udcff]")


def merge_symbols(chunk: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges starting from single characters, lowest-cost pair first and leftmost on ties."""
    size = len(chunk)
    # Symbols are indexed by start offset. ``ends`` is 0 for a symbol that has been merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (costs[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := chunk[i : i + 2]) in costs
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (pair := chunk[prev_starts[start] : end]) in costs:
            heappush(heap, (costs[pair], prev_starts[start], start, end))
        if end < size and (pair := chunk[start : ends[end]]) in costs:
            heappush(heap, (costs[pair], start, end, ends[end]))
    return [chunk[start:end] for start, end in enumerate(ends) if end]


class PieceCodec:
    """Batch encoder and decoder that uses the pieces and scores of a SentencePiece model file."""

    def __init__(self, content: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=content)
        self._drops_first_space = not processor.decode_pieces([SPACE_MARK])
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("The model has no byte fallback.")

        ids = range(processor.get_piece_size())
        self._is_control = np.array([processor.is_control(id_) for id_ in ids])
        special_ids = {
            *self._byte_ids,
            *np.flatnonzero(self._is_control),
            processor.unk_id(),
        }
        self._ids = {
            processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
            for id_ in ids
            if id_ not in special_ids
        }
        self._costs = {
            piece: -processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        self._word_starts = {
            id_ for piece, id_ in self._ids.items() if piece.startswith(" ")
        }

        id_to_bytes = {id_: piece.encode() for piece, id_ in self._ids.items()}
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids)}
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = np.array([id_to_bytes.get(id_, b"") for id_ in ids], object)

        can_split = np.tile(np.arange(256) >> 6 != 0b10, 256)
        can_split[
            encode_byte_pairs(
                np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
            )
        ] = False
        self._encode_chunks = ChunkEncoder(
            lambda data: can_split[encode_byte_pairs(data)], self._merged
        )

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode each text as token ids, appending the EOS id if ``add_end`` is set."""
        texts = texts.to_pylist()
        ids = self._encode_chunks(
            [
                self._library.normalize(text).replace(SPACE_MARK, " ").encode()
                for text in texts
            ]
        )
        _check_matches_reference(
            ids, pa.array(self._library.encode(texts, num_threads=1), ID_LIST_TYPE)
        )
        if not add_end:
            return ids
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy(), offsets[1:], self._library.eos_id()
        )
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids_with_eos)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        rows = [
            row.values.drop_null().to_numpy() if row.is_valid else np.empty(0, np.int32)
            for row in ids
        ]
        texts = list(map(self._text, rows))
        _check_matches_reference(
            texts, [self._library.decode(row.tolist()) for row in rows]
        )
        return texts

    def _merged(self, new_chunks: pa.Array) -> pa.ListArray:
        encoded = []
        for chunk in new_chunks.to_pylist():
            symbols = merge_symbols(chunk, self._costs)
            ids = list(map(self._ids.get, symbols))
            encoded.append(
                [id_ for symbol in symbols for id_ in self._with_fallback(symbol)]
                if None in ids
                else ids
            )
        return pa.array(encoded, ID_LIST_TYPE)

    def _with_fallback(self, symbol: str) -> list[int]:
        return (
            [self._ids[symbol]]
            if symbol in self._ids
            else [self._byte_ids[byte] for byte in symbol.encode()]
        )

    def _text(self, ids: np.ndarray) -> str:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError("An id lies outside the vocabulary.")
        # A multi-byte character cannot span a control token, so decode each segment separately.
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]), len(ids)]
        segments = [
            ids[left + 1 : right]
            for left, right in pairwise(boundaries)
            if right > left + 1
        ]
        text = "".join(
            _decoded(b"".join(self._surfaces[segment].tolist())) for segment in segments
        )
        return (
            text[1:]
            if segments
            and self._drops_first_space
            and segments[0][0] in self._word_starts
            else text
        )


def _decoded(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return ESCAPED_BYTE_RE.sub("�", data.decode(errors="surrogateescape"))


def _check_matches_reference(
    actual: list | pa.Array, expected: list | pa.Array
) -> None:
    if actual != expected:
        raise ValueError(
            "The result differs from the sentencepiece library's. Is the model a plain BPE model?"
        )


def encode(
    documents: DataFrame, model_file: str | Path, add_end: bool = True
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row. An empty or null text yields only the EOS id, if enabled."""
    codec = WorkerModel(documents.sparkSession, model_file, PieceCodec)
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    return map_columns(
        texts,
        lambda batch: [codec.get().encode(batch, add_end)],
        ["text"],
        "ids array<int>",
    )


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null and control ids produce no text, and each invalid UTF-8 byte is replaced with U+FFFD. An out-of-vocabulary
    id fails the job.
    """
    codec = WorkerModel(encoded.sparkSession, model_file, PieceCodec)
    return map_columns(
        encoded.select("doc_id", "ids"),
        lambda ids: [codec.get().decode(ids)],
        ["ids"],
        "text string",
    )


def encode_and_decode(
    documents: DataFrame, model_file: str | Path, add_end: bool = True
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text a model actually sees."""
    codec = WorkerModel(documents.sparkSession, model_file, PieceCodec)

    def round_trip(texts: pa.Array) -> tuple:
        ids = codec.get().encode(texts, add_end)
        return ids, codec.get().decode(ids)

    texts = documents.select("doc_id", sanitise_text().alias("text"))
    return map_columns(texts, round_trip, ["text"], "ids array<int>, decoded string")

"""Byte-level BPE from a file of ranked tokens, with merges vectorized over padded matrices of text pieces."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coplay import files
from coplay.batches import Columns, with_computed_columns
from coplay.llm.splitting import SPLIT_PATTERN, PatternSplitter, StandardSplitter
from coplay.llm.texts import (
    TextBatch,
    dictionary_encode,
    lengths_to_offsets,
    with_measures,
)

# Padded matrix widths; each piece is assigned to the smallest bucket that fits it.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Hash table from adjacent token pairs to their merged token, with vectorized linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = (4 * len(merged) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_TOKEN, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_empty = self.keys[slots] < 0
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``_NO_TOKEN`` if probing reaches an empty slot."""
        keys, slots = self._home(left, right)
        slot_keys = self.keys.take(slots)
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys.take(next_slots)
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self.ranks.take(slots).reshape(left.shape)


class Vocabulary:
    """BPE tokens ordered by rank. A token's rank is both its id and its merge priority."""

    def __init__(self, tokens: Sequence[bytes | None], pattern: str = SPLIT_PATTERN):
        self.split = (
            StandardSplitter() if pattern == SPLIT_PATTERN else PatternSplitter(pattern)
        )
        self.tokens = pa.array(tokens, pa.binary())
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if missing := [byte for byte in range(256) if bytes([byte]) not in self.ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte; {len(missing)} have none"
            )
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (self.ranks[token[:split_idx]], self.ranks[token[split_idx:]], rank)
            for token, rank in self.ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in self.ranks and token[split_idx:] in self.ranks
        ]
        self.pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64 token and its rank per line. Executors don't need the file."""
        if (content := files.read_file(spark, path)) is None:
            raise FileNotFoundError(path)
        lines = (line.split() for line in content.splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank) for rank in range(max(tokens) + 1)], pattern)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, overwriting any column of that name.

    Null and empty texts produce no tokens, and special tokens are encoded as ordinary text. Among pairs
    of equal rank, the leftmost merges first. Encoding requires no shuffle.
    """
    return with_measures(
        docs, text, "token_ids array<int>", lambda texts: [_encode(texts, vocabulary)]
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, overwriting any column of that name.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    return with_computed_columns(
        docs, col(token_ids), "decoded binary", lambda ids: [[_decode(ids, vocabulary)]]
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Equivalent to :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: TextBatch) -> Columns:
        token_ids = _encode(texts, vocabulary)
        return [token_ids, _decode(token_ids, vocabulary)]

    return with_measures(
        docs, text, "token_ids array<int>, decoded binary", encode_and_decode
    )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )


def _encode(texts: TextBatch, vocabulary: Vocabulary) -> pa.Array:
    """Pre-tokenize the texts into pieces, encode each distinct piece once and concatenate the ids for each text."""
    pieces, piece_offsets = vocabulary.split(texts)
    codes, unique_pieces = dictionary_encode(pieces)
    tokens = _merge_pieces(unique_pieces, vocabulary).take(codes)
    return pa.ListArray.from_arrays(tokens.offsets.take(piece_offsets), tokens.values)


def _merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each piece. Ids are written to a shared buffer at the piece's byte offset."""
    lengths = pc.binary_length(pieces).to_numpy()
    offsets = lengths_to_offsets(lengths)
    byte_ids = vocabulary.byte_ids[
        np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
    ]
    merged = np.full(len(byte_ids), _NO_TOKEN, np.int32)

    exact_match_ids = (
        pc.index_in(pieces, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
    )
    merged[offsets[:-1][lengths > 0]] = exact_match_ids[lengths > 0]
    buckets = np.where(
        exact_match_ids == _NO_TOKEN, np.searchsorted(BUCKET_WIDTHS, lengths), -1
    )
    for bucket_idx, width in enumerate(BUCKET_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket_idx)
        valid_mask = np.arange(width) < lengths[piece_indices, None]
        positions = (offsets[piece_indices, None] + np.arange(width))[valid_mask]
        matrix = np.full(valid_mask.shape, _NO_TOKEN, np.int32)
        matrix[valid_mask] = byte_ids[positions]
        merged[positions] = _merge_rows(matrix, vocabulary.pairs)[valid_mask]
    for piece_idx in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        ids = _merge_long_piece(pieces[piece_idx].as_py(), vocabulary.ranks)
        merged[offsets[piece_idx] : offsets[piece_idx] + len(ids)] = ids

    is_token = merged != _NO_TOKEN
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token)[offsets], merged[is_token]
    )


def _merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Repeatedly merge the leftmost lowest-rank pair in each row until no mergeable pairs remain.

    Each pass shifts the remaining tokens left, shrinking the matrix by one column, and drops finished
    rows. Only the two pairs adjacent to a merge are looked up again.
    """
    result, rows = np.full_like(ids, _NO_TOKEN), np.arange(len(ids))
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_TOKEN)
    ranks = pairs.rank(ids[:, :-1], ids[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        token = ranks[np.arange(len(rows)), pos]
        active = token != _NO_TOKEN
        if not active.all():
            result[rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
            rows, ids, ranks, pos, token = (
                arr.compress(active, axis=0) for arr in (rows, ids, ranks, pos, token)
            )

        left_of_merge = np.arange(ids.shape[1] - 1) < pos[:, None]
        ids = np.where(left_of_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(left_of_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        ids[row_idx, pos] = token
        ranks[row_idx, pos - 1] = pairs.rank(ids[row_idx, pos - 1], token)
        ranks[row_idx, pos] = pairs.rank(token, ids[row_idx, pos + 1])
    return result


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to a long piece using a heap, avoiding the quadratic cost of one pass per merge."""
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := token_ends[start]) < size:
            if (rank := ranks.get(piece[start : token_ends[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]

"""Batches of texts as flat arrays, for vectorized tokenization and word counting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from coplay.batches import Columns, with_computed_columns

# Target size in bytes and maximum number of texts per batch. An oversized text is never split.
PIECE_BYTES = 1 << 20
PIECE_TEXTS = 2048

WHITESPACE = b" \t\n\v\f\r"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def all_bytes_but(excluded: bytes) -> bytes:
    return bytes(range(256)).translate(None, excluded)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def dictionary_encode(values) -> tuple[np.ndarray, pa.Array]:
    """Return a zero-based dictionary index for each value, and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def byte_strings(data, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextSpans:
    """Ordered byte spans within a :class:`TextBatch`, such as its words."""

    def __init__(self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        # First span index per text, span count per text, and text index per span.
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def cut_from(self, buffer: bytes) -> pa.Array:
        """Extract each span's bytes from the joined texts, or from a length-preserving transformation of them."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(buffer))
        return byte_strings(buffer, offsets).take(np.arange(0, 2 * len(self), 2))


class TextBatch:
    """A batch of complete UTF-8 texts. ``joined`` holds them in one buffer, each terminated by a line feed."""

    def __init__(self, values: list[bytes]):
        self.values = values
        self.joined = b"\n".join([*values, b""])
        self.bounds = lengths_to_offsets([len(value) + 1 for value in values])

    def __len__(self) -> int:
        return len(self.values)

    def mask(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask over ``joined`` that marks the bytes in ``byte_set``."""
        lookup = np.zeros(256, bool)
        lookup[np.frombuffer(byte_set, np.uint8)] = True
        return np.frombuffer(self.joined.translate(lookup.tobytes()), bool)

    def count(self, byte_set: bytes) -> list[int]:
        """Count the bytes of each text that are in ``byte_set``."""
        other_bytes = all_bytes_but(byte_set)
        return [len(value.translate(None, other_bytes)) for value in self.values]

    def runs(self, byte_set: bytes, min_length: int = 1) -> TextSpans:
        """Find maximal runs of at least ``min_length`` bytes from ``byte_set``, which must exclude the line feed."""
        starts, ends = (
            np.flatnonzero(np.diff(self.mask(byte_set), prepend=False)).reshape(-1, 2).T
        )
        is_long_enough = ends - starts >= min_length
        return TextSpans(self, starts[is_long_enough], ends[is_long_enough])

    def words(self) -> TextSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(all_bytes_but(WHITESPACE))


def iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    """Split an array of :func:`utf8` values into batches of bounded size."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(offsets.searchsorted(offsets[start] + PIECE_BYTES)), start + PIECE_TEXTS
        )
        yield TextBatch(texts[start:end].to_pylist())
        start = end


def utf8(text_col: str) -> Column:
    """Convert the named column to valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit("")).cast(
        "binary"
    )


def with_measures(
    docs: DataFrame, text_col: str, schema: str, measure: Callable[[TextBatch], Columns]
) -> DataFrame:
    """Add the columns in the DDL ``schema``, computed by ``measure`` from ``text_col``, without a shuffle."""
    return with_computed_columns(
        docs,
        utf8(text_col),
        schema,
        lambda batch: map(measure, iter_text_batches(batch)),
    )


def with_word_count(
    docs: DataFrame, output_col: str, text_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the number of words delimited by ASCII whitespace."""
    return with_measures(
        docs, text_col, f"{output_col} long", lambda texts: [texts.words().counts]
    )

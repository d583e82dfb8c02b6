"""Vectorized text utilities that operate on flat byte and word arrays inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# Byte translation tables that lower-case A-Z and map every word separator to a space.
WHITESPACE_SPLIT_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)).lower())
PUNCTUATION_SPLIT_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", WHITESPACE_SPLIT_TABLE
)

_BLOCK_BYTES, _LONG_WORD_BYTES = 8, 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `max_bytes` of `text`. A longer text gets its own chunk."""
    for batch in batches:
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            count = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, count)
            start += count


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    _, offset_buffer, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, empty)


def from_utf8_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets without copying. Inverse of `to_utf8_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group consecutive `values` into an Arrow list column with lengths `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Like `to_list_array`, but return a binary column, which Spark copies in bulk rather than per element."""
    offsets = (counts_to_offsets(counts) * values.strides[0]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the value count per row. Inverse of `pack_binary`."""
    counts = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_numpy()), dtype), counts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit integers so that high and low bits are equally well distributed."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO
    return hashes ^ (hashes >> np.uint64(29))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each complete sliding window of `length` words."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:count].copy()
    for step in range(1, length):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[step : step + count]
    return mix_hashes(hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively. Text `i` spans words `bounds[i]:bounds[i + 1]`.

    `edges` holds each word's start and end offsets in the lower-cased `data`.
    """

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split texts into words using `WHITESPACE_SPLIT_TABLE` or `PUNCTUATION_SPLIT_TABLE`."""
        data, offsets = to_utf8_bytes(pad_with_spaces(texts))
        data = data.translate(translation_table) + b" " * _BLOCK_BYTES
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spelt(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at `positions` as strings, or all words by default."""
        words_and_separators = from_utf8_bytes(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(
            2 * (np.arange(self.bounds[-1]) if positions is None else positions)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized over 8-byte blocks. The few long words are hashed individually."""
        blocks = np.ndarray(
            len(self.data) - _BLOCK_BYTES + 1, "<u8", self.data, strides=1
        )
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, _BLOCK_BYTES):
            excess_bytes = np.maximum(
                offset + _BLOCK_BYTES - lengths[remaining], 0
            ).astype(np.uint64)
            block = blocks[starts[remaining] + offset] << (excess_bytes << np.uint64(3))
            hashes[remaining] = mix_hashes(mix_hashes(hashes[remaining] + block))
            remaining = np.flatnonzero(lengths > offset + _BLOCK_BYTES)
        spans = zip(starts[remaining].tolist(), lengths[remaining].tolist())
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + length])
            for start, length in spans
        ]
        return hashes

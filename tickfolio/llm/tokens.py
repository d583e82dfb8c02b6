"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import codecs
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickfolio.llm.tables import select_id_and_text
from tickfolio.llm.text import (
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
    from_utf8_bytes,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
_CHUNK_BYTES = 1 << 20
_REMEMBERED_BYTES = 16 << 20
# Latin, Greek or Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώА-я]+$"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and return one row per piece: doc_id, piece (0-based), start, length and `ids`.

    Each document is encoded as the token ids of its `text` followed by `end_id`. Only documents longer than
    `capacity` are split, with the remainder in the first piece. `ids` holds little-endian uint32 values. NULL or
    empty text yields only `end_id`, and special token strings in the text are encoded as those tokens. Every row
    is treated as a document, even if its id is NULL or duplicated. Other columns are ignored, and empty input
    returns no rows.

    `tokenizer_file` is read on the driver and serialized with the tasks. It defaults to the byte-level BPE
    vocabulary in the directory set by the TOKENIZER_DIR environment variable.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = encoder.encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return select_id_and_text(documents).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    offsets = (counts_to_offsets(end - start) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )


class Encoder:
    """Caching tokenizer wrapper that returns identical ids while encoding each distinct word only once.

    A byte-level tokenizer pre-tokenizes text into words, numbers, punctuation and whitespace, and never merges
    across those boundaries. Texts can therefore be split at guaranteed boundaries and each segment encoded
    independently. Texts are left unsplit for other tokenizer types, or if they contain an added token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_byte_level = _is_byte_level(self.tokenizer)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_tokens = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in added_tokens
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level:
            is_boundary[1:-1] = _find_guaranteed_splits(np.frombuffer(data, np.uint8))
            for text_idx in np.flatnonzero(self._names_added_token(texts)):
                is_boundary[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_utf8_bytes(data, boundaries).dictionary_encode()
        cache_idx = self._remembered(segments.dictionary)
        segment_idx = segments.indices.to_numpy()
        starts = counts_to_offsets(self.counts)[cache_idx][segment_idx]
        counts = self.counts[cache_idx][segment_idx]
        return (
            self.ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _remembered(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `segments`, encoding and caching any misses."""
        if self.segments.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_idx = np.full(len(segments), -1)
        match_idx = pc.index_in(self.segments, segments).fill_null(-1).to_numpy()
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_segments = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.segments) + np.arange(len(new_segments))

        ids, counts = array("I"), []
        for token_ids in self._ask_tokenizer(new_segments):
            ids.extend(token_ids)
            counts.append(len(token_ids))
        self.segments = pa.concat_arrays([self.segments, new_segments])
        self.ids = np.concatenate([self.ids, np.array(ids, ID_TYPE)])
        self.counts = np.concatenate([self.counts, np.array(counts, np.int32)])
        return cache_idx

    def _ask_tokenizer(self, segments: pa.Array) -> Iterator[list[int]]:
        """Yield each segment's token ids. Single plain words skip pre-tokenization and go directly to the model."""
        tokenize_word = self.tokenizer.model.tokenize
        plain_mask = (
            pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.is_byte_level
        )
        plain_mask &= ~self._names_added_token(segments)
        for segment, is_plain in zip(
            segments.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            plain_mask.tolist(),
        ):
            if is_plain:
                yield [
                    token.id
                    for token in tokenize_word(
                        codecs.charmap_decode(segment, "strict", _BYTE_CHARACTERS)[0]
                    )
                ]
            else:
                yield self.tokenizer.encode(
                    segment.decode(), add_special_tokens=False
                ).ids

    def _names_added_token(self, texts: pa.Array) -> np.ndarray:
        has_match = pc.match_substring_regex(texts, self._added_tokens).to_numpy(
            zero_copy_only=False
        )
        return has_match & bool(self._added_tokens)

    def _forget(self) -> None:
        self.segments = pa.array([], pa.large_string())
        self.ids, self.counts = np.zeros(0, ID_TYPE), np.zeros(0, np.int32)


def _find_guaranteed_splits(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that a byte-level tokenizer is guaranteed to split."""

    def in_range(first: str, last: str) -> np.ndarray:
        return (codes >= ord(first)) & (codes <= ord(last))

    is_visible = in_range("!", "~")
    is_letter = in_range("a", "z") | in_range("A", "Z")
    is_newline = codes == ord("\n")
    is_punct = is_visible & ~is_letter & ~in_range("0", "9")
    # The UTF-8 lead byte 0xC3 starts an accented Latin letter, except for the multiplication and division signs.
    is_letter[1:] |= (codes[:-1] == 0xC3) & (codes[1:] != 0x97) & (codes[1:] != 0xB7)
    splits = (is_visible | is_letter)[:-1] & (is_newline | (codes == ord(" ")))[
        1:
    ] | is_letter[:-1] & is_punct[1:]
    splits[1:] |= splits[:-1] & is_newline[1:-1] & is_visible[2:]
    return splits


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

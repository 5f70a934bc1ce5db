"""Bytes, words and word shingles of a batch of non-null texts, as flat numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from limnoqc.llm.tasks import SLICE_BYTES, to_binary_array

WHITE_SPACE_BYTES = list(b" \t\n\v\f\r")
PIECE_BYTES = SLICE_BYTES

_WHITE_SPACE_PATTERN = re.compile(rb"\s")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixer, using its published constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the lengths of consecutive runs."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_offsets(lengths), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than `np.unique` on integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and each value's byte length."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def is_oversized_text(texts: pa.Array) -> bool:
    """Return whether a slice is a single text that is too long to tokenize at once."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > PIECE_BYTES


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a slice unchanged, or an oversized text in word-aligned chunks of about `PIECE_BYTES`.

    Every chunk has the same row count as the slice, so per-text counts can be summed over chunks.
    """
    if not is_oversized_text(texts):
        yield texts
        return
    content, start = flatten_bytes(texts)[0], 0
    while start < len(content):
        separator = _WHITE_SPACE_PATTERN.search(content.data, start + PIECE_BYTES - 1)
        stop = separator.end() if separator else len(content)
        yield pa.array([content[start:stop].tobytes()]).view(pa.string())
        start = stop


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each byte value (column) in each text (row)."""
    content, lengths = flatten_bytes(texts)
    if is_oversized_text(texts):
        chunks = np.array_split(content, len(content) // PIECE_BYTES)
        return sum(np.bincount(chunk, minlength=256) for chunk in chunks)[None]
    bin_indices = np.repeat(np.arange(len(texts)) * 256, lengths)
    bin_indices += content
    return np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    counts = np.zeros(len(texts), np.int64)
    for trimmed in map(pc.ascii_trim_whitespace, iter_text_chunks(texts)):
        token_counts = pc.list_value_length(
            pc.ascii_split_whitespace(trimmed)
        ).to_numpy()
        counts += token_counts * (pc.binary_length(trimmed).to_numpy() > 0)
    return counts


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: flat word `ids` into `vocabulary`, and each text's word count."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word occurrence, stable across batches."""
        content, lengths = flatten_bytes(self.vocabulary)
        starts = run_offsets(lengths)
        sums = np.zeros(len(lengths), np.uint64)
        # A single word can be arbitrarily long, so accumulate its byte hashes chunk by chunk.
        for offset in range(0, len(content), PIECE_BYTES):
            begins, ends = np.clip(
                [starts, starts + lengths], offset, offset + PIECE_BYTES
            )
            sizes = ends - begins
            positional_bytes = (
                concat_ranges(begins - starts, sizes) * 256
                + content[offset : offset + PIECE_BYTES]
            )
            sums[sizes > 0] += np.add.reduceat(
                splitmix64(positional_bytes), run_offsets(sizes[sizes > 0])
            )
        return splitmix64(sums)[self.ids]

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count `width`-word shingles per text: one for a shorter text, zero if it has no words."""
        return np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash for every shingle, stable across batches."""
        return _combine_hashes(*self._window_columns(self.hashes(), width))

    def shingle_ids(self, width: int) -> np.ndarray:
        """Return a batch-local id for every shingle, equal if and only if the words are equal."""
        shingles = np.column_stack(self._window_columns(self.ids + 1, width))
        return (
            to_binary_array(shingles)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    def _window_columns(self, values: np.ndarray, width: int) -> list[np.ndarray]:
        """Return one array of values per shingle position, zero-padded past the end of a text."""
        starts = run_offsets(self.counts + width)
        padded = np.zeros(len(values) + width * len(starts), values.dtype)
        padded[concat_ranges(starts, self.counts)] = values
        shingle_starts = concat_ranges(starts, self.shingle_counts(width))
        return [padded[shingle_starts + offset] for offset in range(width)]


def _combine_hashes(hashes: np.ndarray, *remaining_hashes: np.ndarray) -> np.ndarray:
    for next_hashes in remaining_hashes:
        hashes = splitmix64(hashes) ^ next_hashes
    return splitmix64(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's `TokenizedTexts` hashes and counts, using a few bytes of memory per word."""
    hashes, counts = zip(
        *(
            (chunk.hashes(), chunk.counts)
            for chunk in map(TokenizedTexts.of, iter_text_chunks(texts))
        )
    )
    return np.concatenate(hashes), sum(counts)


def window_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes`, but return the `shingle_hashes` with the word counts."""
    if not is_oversized_text(texts):
        tokenized = TokenizedTexts.of(texts)
        return tokenized.shingle_hashes(width), tokenized.counts
    hashes, counts = word_hashes(texts)
    if 0 < len(hashes) < width:
        hashes = np.pad(hashes, (0, width - len(hashes)))
    num_shingles = max(len(hashes) - width + 1, 0)
    for start in range(0, num_shingles, PIECE_BYTES):
        stop = min(start + PIECE_BYTES, num_shingles)
        hashes[start:stop] = _combine_hashes(
            *(hashes[start + n : stop + n] for n in range(width))
        )
    return hashes[:num_shingles], counts

"""Vectorised helpers that represent texts as NumPy arrays of words, for use inside Spark tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 2 * 2**20


def iter_chunk_bounds(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a batch into index ranges of about ``chunk_bytes`` each to bound task memory. Values are never split."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    return pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[str | Column], Column]:
    """Build an Arrow UDF that applies ``kernel`` in chunks. Nulls become empty strings and invalid UTF-8 U+FFFD."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            kernel(texts[start:stop].fill_null(""))
            for start, stop in iter_chunk_bounds(texts, chunk_bytes)
        ]
        # Workers are reused, and an idle one would otherwise hold on to its peak memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # The UDF is deterministic; marking it otherwise only stops Catalyst from duplicating it in downstream filters.
    udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda text: udf(make_valid_utf8(text))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes every input bit into the output."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TextSegments(NamedTuple):
    """The words or lines of a batch of texts, flattened and dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def counts(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the segments per text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def distinct_counts(self) -> np.ndarray:
        packed_keys = np.sort(self.owners << 32 | self.codes)
        return self.counts(np.diff(packed_keys, prepend=-1) != 0)

    def remaining(self) -> np.ndarray:
        """Return the number of segments from each segment to the end of its text, inclusive."""
        return np.cumsum(self.counts())[self.owners] - np.arange(len(self.codes))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the sliding window of ``width`` segments starting at each segment, truncated at the end of its text."""
        segment_hashes = hash_strings(self.vocabulary)[self.codes]
        remaining = self.remaining()
        hashes = segment_hashes
        for offset in range(1, width):
            hashes = splitmix64(hashes) + np.roll(segment_hashes, -offset) * (
                remaining > offset
            )
        return splitmix64(hashes)


def _build_segments(
    segment_lists: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
) -> TextSegments:
    segments = segment_lists.flatten()
    mask = predicate(segments)
    encoded = segments.filter(mask).dictionary_encode()
    text_indices = pc.list_parent_indices(segment_lists).filter(mask)
    return TextSegments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.to_numpy(),
        len(segment_lists),
    )


def split_words(texts: pa.Array) -> TextSegments:
    return _build_segments(
        pc.ascii_split_whitespace(texts),
        lambda words: pc.not_equal(pc.binary_length(words), 0),
    )


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts into non-blank lines. Only a line feed counts as a line separator."""
    return _build_segments(
        pc.split_pattern(texts, "\n"),
        lambda lines: pc.not_equal(pc.ascii_trim_whitespace(lines), ""),
    )

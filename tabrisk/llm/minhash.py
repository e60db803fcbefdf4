"""Executor-side steps of near-duplicate detection: computing MinHash signatures and linking documents within a tile."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabrisk.llm.binomial import min_successes_bound
from tabrisk.llm.words import counts_to_offsets, concat_ranges, splitmix64, split_words

SKETCH_SCHEMA = "n_shingles BIGINT, fingerprint BINARY, signature ARRAY<BIGINT>"
_POSTING_LIST_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ``coordinates`` is the signature length. ``miss`` bounds the false negative probability for a pair exactly at the
    threshold; more similar pairs are missed far less often. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.coordinates <= 256
            and self.min_matches() > 0
        ):
            raise ValueError(
                f"signatures of at most 256 coordinates cannot serve {self}"
            )

    def min_matches(self) -> int:
        """Return the number of signature collisions a pair needs to qualify for exact comparison."""
        return min_successes_bound(self.coordinates, self.percent / 100, self.miss)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.window_hashes(shingle_size)
    shingle_sets = []
    for start, stop in pairwise(counts_to_offsets(words.counts()).tolist()):
        shingles = np.sort(
            hashes[start : max(stop - shingle_size + 1, min(start + 1, stop))]
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def sketch(texts: pa.Array, similarity: MinHashConfig) -> pa.StructArray:
    """Compute each text's shingle count, shingle set digest and MinHash signature.

    The lowest byte of a signature value stores its coordinate, so one integer encodes a (coordinate, value) pair.
    """
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
    min_hashes = np.zeros((len(shingle_sets), len(coordinates)), np.uint64)
    # Multiplying by an odd number permutes the hashes.
    for coordinate, multiplier in enumerate(splitmix64(coordinates + 1) | 1):
        min_hashes[sizes > 0, coordinate] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    values = (min_hashes >> 8 << 8 | coordinates).view(np.int64)
    signatures = pa.ListArray.from_arrays(
        np.arange(len(shingle_sets) + 1) * len(coordinates), values.ravel()
    )
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, signatures], ["n_shingles", "fingerprint", "signature"]
    )


class _ShingleSetIndex:
    """A tile's shingle sets, indexed for exact one-to-many Jaccard comparisons."""

    def __init__(self, texts: pa.Array, similarity: MinHashConfig):
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        self._percent = similarity.percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._starts = counts_to_offsets(self._sizes)
        self._codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        self._is_own = np.zeros(len(unique_shingles), bool)

    def similar(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        doc_codes = self._codes[self._starts[doc_index] : self._starts[doc_index + 1]]
        sizes = self._sizes[candidates]
        self._is_own[doc_codes] = True
        hits = self._is_own[self._codes[concat_ranges(self._starts[candidates], sizes)]]
        self._is_own[doc_codes] = False
        overlap = np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * overlap >= self._percent * (len(doc_codes) + sizes - overlap)
        ]


class _InvertedIndex:
    """A tile's posting lists, stored in one sorted array. Each entry is a list offset plus a document index."""

    def __init__(self, signatures: np.ndarray, min_matches: int):
        self._size = len(signatures)
        self._min_matches = min_matches
        self._lists_of = (
            pd.factorize(signatures.ravel())[0].reshape(signatures.shape) * self._size
        )
        self._entries = np.sort(
            self._lists_of + np.arange(self._size)[:, None], axis=None
        )

    def merge_prefix(
        self, doc_index: int, below: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge enough of a document's shortest posting lists that any match must appear in at least one of them.

        Returns the candidates with an index less than ``below``, by descending collision count; the collision counts
        so far; and the remaining, longer lists.
        """
        list_offsets = self._lists_of[doc_index]
        starts, stops = self._entries.searchsorted([list_offsets, list_offsets + below])
        prefix, suffix = np.split(
            np.argsort(stops - starts), [len(list_offsets) - self._min_matches + 1]
        )
        collisions = np.bincount(
            self._entries[concat_ranges(starts[prefix], (stops - starts)[prefix])]
            % self._size
        )
        candidates = np.argsort(-collisions)[: np.count_nonzero(collisions)]
        return candidates, collisions, list_offsets[suffix]

    def skip_merge(
        self, candidates: np.ndarray, collisions: np.ndarray, list_offsets: np.ndarray
    ) -> np.ndarray:
        """Binary-search the longer lists to finish counting, pruning candidates that cannot reach ``min_matches``."""
        while len(list_offsets) and len(candidates):
            search_keys = list_offsets[:_POSTING_LIST_BATCH_SIZE, None] + candidates
            list_offsets = list_offsets[_POSTING_LIST_BATCH_SIZE:]
            found_entries = self._entries.take(
                self._entries.searchsorted(search_keys), mode="clip"
            )
            collisions = collisions + (found_entries == search_keys).sum(axis=0)
            can_match = collisions + len(list_offsets) >= self._min_matches
            candidates = candidates[can_match]
            collisions = collisions[can_match]
        return candidates


def find_tile_edges(
    tile: pa.Table, similarity: MinHashConfig, min_matches: int
) -> pa.Table:
    """Run a similarity self-join on a tile and return a spanning forest over the components that it connects.

    Each document probes the documents of earlier components. A pair with at least ``min_matches`` collisions is
    verified on its full shingle sets, unless other edges have already connected it.
    """
    tile = tile.sort_by([("roams", "ascending"), ("component", "ascending")])
    initial_components = tile["component"].to_numpy()
    labels, components = pd.factorize(initial_components)
    postings = _InvertedIndex(
        pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1),
        min_matches,
    )
    shingle_index = _ShingleSetIndex(tile["text"].combine_chunks(), similarity)
    component_start = 0

    for doc_index in range(1, len(tile)):
        if initial_components[doc_index] != initial_components[doc_index - 1]:
            component_start = doc_index
        if not component_start:
            continue
        # Verify the most likely candidates first, since one edge usually makes the rest redundant.
        (candidates, collisions, long_lists), batch_size = (
            postings.merge_prefix(doc_index, component_start),
            1,
        )
        while len(candidates := candidates[labels[candidates] != labels[doc_index]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 16 * batch_size
            for match_index in shingle_index.similar(
                doc_index, postings.skip_merge(batch, collisions[batch], long_lists)
            ):
                labels[labels == labels[match_index]] = labels[doc_index]

    np.minimum.at(components, labels, initial_components)
    is_relabeled = initial_components != components[labels]
    return pa.table(
        {
            "node": initial_components[is_relabeled],
            "other": components[labels][is_relabeled],
        }
    )

"""A small convolutional text classifier (Kim, 2014) with hashed word embeddings, implemented in NumPy.

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so inflected and unseen forms
share parameters. Filters of several widths are convolved over the full text. K-max pooling (Kalchbrenner et al.,
2014) keeps each filter's top activations, which distinguishes one isolated match from several informative words.
A logistic output layer combines the pooled features.
"""

import io
import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabrisk.llm.words import (
    get_bytes_and_offsets,
    iter_chunk_bounds,
    hash_strings,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)

STEM_LENGTHS = (4, 5, 7)
_POSITIONS_AT_ONCE = 2**15
_WITHOUT_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters.

    ``peaks`` is the k in k-max pooling. ``word_dropout`` prevents overfitting to individual words.
    """

    buckets: int = 2**18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    peaks: int = 3
    epochs: int = 4
    min_steps: int = 300
    batch: int = 32
    learning_rate: float = 0.03
    word_dropout: float = 0.15
    seed: int = 0


class HashedTexts(NamedTuple):
    """A batch of tokenized, feature-hashed texts.

    ``rows`` holds the embedding indices of each distinct word, ``codes`` the concatenated word IDs of all texts,
    and ``sizes`` the word count of each text.
    """

    rows: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "HashedTexts":
        """Split texts on whitespace and ASCII punctuation, then hash the lowercased words and their prefixes."""
        data, offsets = get_bytes_and_offsets(texts)
        buffers = pa.py_buffer(offsets), pa.py_buffer(
            data.tobytes().translate(_WITHOUT_PUNCTUATION)
        )
        words = split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))
        lowercased = pc.utf8_lower(words.vocabulary)
        forms = [
            lowercased,
            *(
                pc.utf8_slice_codeunits(lowercased, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        bucket_ids = [
            splitmix64(hash_strings(form) + salt) % n_buckets
            for salt, form in enumerate(forms)
        ]
        return cls(
            np.column_stack(bucket_ids).astype(np.int32), words.codes, words.counts()
        )

    def rows_by_text(self) -> list[np.ndarray]:
        return [
            self.rows[self.codes[start:stop]]
            for start, stop in pairwise(counts_to_offsets(self.sizes))
        ]


class Network(NamedTuple):
    """Model parameters. ``kernels`` has shape (filter, offset, dimension), with narrower filters zero-padded.

    ``biases`` and ``weights`` have shape (filter, k), ordered from lowest to highest pooled activation.
    """

    table: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the network in NumPy ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Network":
        return cls(**np.load(io.BytesIO(data)))

    @property
    def n_peaks(self) -> int:
        return self.weights.shape[1]

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.table.take(column, axis=0) for column in rows.T)

    def laid_out(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the embeddings of all texts into one padded sequence and return it with the text offsets.

        Zero padding before each text separates it from the previous one and gives short texts enough values to pool.
        """
        max_width = self.kernels.shape[1]
        offsets = counts_to_offsets(lengths + max_width + self.n_peaks - 1)
        padded = np.zeros((offsets[-1] + max_width, words.shape[1]), words.dtype)
        padded[concat_ranges(offsets[1:] - lengths, lengths)] = words
        return padded, offsets

    def responses(self, line: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Convolve each filter over positions ``start:stop`` of the padded sequence ``line``."""
        kernel_offsets = range(self.kernels.shape[1])
        return sum(
            self.kernels[:, offset] @ line[start + offset : stop + offset].T
            for offset in kernel_offsets
        )

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        features = np.maximum(pooled + self.biases, 0).astype(np.float64)
        logits = (features * self.weights).sum(axis=(1, 2)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        hashed = HashedTexts.of(texts, len(self.table))
        # Use float64: in float32, rounding error would make a score depend on the text's position in the batch.
        embeddings = self.embed(hashed.rows).astype(np.float64)
        padded, offsets = self.laid_out(
            embeddings.take(hashed.codes, axis=0), hashed.sizes
        )
        pooled = np.zeros((len(texts), *self.weights.shape))
        for start, stop in pairwise(
            [*range(0, offsets[-1], _POSITIONS_AT_ONCE), offsets[-1]]
        ):
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, stop)
            segments = np.split(
                self.responses(padded, start, stop),
                offsets[first + 1 : last] - start,
                axis=1,
            )
            for top_k, segment in zip(pooled[first:last], segments):
                top_k[:] = np.partition(np.hstack([top_k, segment]), -self.n_peaks)[
                    :, -self.n_peaks :
                ]
        return self.chances(np.sort(pooled))

    def peak_positions(self, activations: np.ndarray) -> np.ndarray:
        """Return the positions of each filter's top-k activations for one text, with the highest activation last."""
        remaining = activations.copy()
        filter_ids = np.arange(len(activations))
        positions = np.empty(self.weights.shape, int)
        for rank in reversed(range(self.n_peaks)):
            positions[:, rank] = max_positions = remaining.argmax(axis=1)
            remaining[filter_ids, max_positions] = -np.inf
        return positions

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, "Network"]:
        """Return the active embedding rows and the mean log loss gradients. The table gradient covers only those rows."""
        rows = np.concatenate(texts)
        lengths = np.array([len(text) for text in texts])
        padded, offsets = self.laid_out(self.embed(rows), lengths)
        activations = self.responses(padded, 0, offsets[-1])
        top_positions = np.array(
            [
                start + self.peak_positions(activations[:, start:stop])
                for start, stop in pairwise(offsets)
            ]
        )
        pooled = activations[np.arange(len(activations))[:, None], top_positions]
        features = np.maximum(pooled + self.biases, 0)

        grad_logits = (self.chances(pooled) - labels) / len(labels)
        grad_weights = np.tensordot(grad_logits, features, 1)
        grad_pooled = np.multiply.outer(grad_logits, self.weights) * (features > 0)
        windows = top_positions[..., None] + np.arange(self.kernels.shape[1])
        grad_kernels = np.einsum("tfp,tfpsd->fsd", grad_pooled, padded[windows])

        word_index = np.full(len(padded), -1)
        word_index[concat_ranges(offsets[1:] - lengths, lengths)] = np.arange(len(rows))
        is_word = word_index[windows] >= 0
        grad_words = (grad_pooled[..., None, None] * self.kernels[:, None])[is_word]
        active_rows, inverse = np.unique(
            rows[word_index[windows][is_word]], return_inverse=True
        )
        grad_table = np.zeros((len(active_rows), self.table.shape[1]))
        np.add.at(grad_table, inverse, grad_words[:, None])
        return active_rows, Network(
            grad_table,
            grad_kernels,
            grad_pooled.sum(axis=0),
            grad_weights,
            grad_logits.sum(),
        )


def _compute_log_count_ratios(
    texts: list[np.ndarray], labels: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log-count ratio (label 1 to label 0) and the document frequency of each hash bucket."""
    counts = np.zeros((2, n_buckets))
    for rows, label in zip(texts, labels):
        counts[label, rows.ravel()] += 1
    class_ratio = (counts[1].sum() + 1) / (counts[0].sum() + 1)
    return np.log((counts[1] + 2) / (class_ratio * counts[0] + 2)), counts.sum(axis=0)


def train(texts: pa.Array, labels: np.ndarray, config: ConvNetConfig) -> Network:
    """Train the network with mini-batch AdaGrad.

    Max pooling backpropagates to only a few words of a long text, so informative words would be slow to learn. To
    speed this up, the first embedding dimension is initialized from naive Bayes log-count ratios, and the filters
    start with a high weight on that dimension.
    """
    rng = np.random.default_rng(config.seed)
    n_filters = len(config.widths) * config.filters
    chunks = (
        HashedTexts.of(texts[start:stop], config.buckets)
        for start, stop in iter_chunk_bounds(texts)
    )
    examples = [rows for chunk in chunks for rows in chunk.rows_by_text()]
    log_count_ratios, doc_freq = _compute_log_count_ratios(
        examples, labels, config.buckets
    )
    # An embedding row used by only one text could only memorize that text, so it is frozen at 0.
    is_trainable = (doc_freq > 1)[:, None]
    kernel_mask = (
        np.arange(max(config.widths))
        < np.repeat(config.widths, config.filters)[:, None]
    )[:, :, None]

    table = rng.normal(0, 0.01, (config.buckets, config.dimensions))
    table[:, 0] = log_count_ratios / (1 + len(STEM_LENGTHS))
    kernels = rng.normal(0, 0.2, (n_filters, max(config.widths), config.dimensions))
    kernels[:, :, 0] += 1
    biases = -rng.random((n_filters, config.peaks))
    params = (
        table * is_trainable,
        kernels * kernel_mask,
        biases,
        np.zeros_like(biases),
        np.zeros(1),
    )
    network = Network(*(param.astype(np.float32) for param in params))
    if not examples:
        return network

    accumulators = Network(*(np.full_like(param, 1e-4) for param in network))
    for _ in range(
        max(config.min_steps, config.epochs * len(examples) // config.batch)
    ):
        batch_indices = rng.integers(len(examples), size=config.batch)
        batch = [
            examples[i][rng.random(len(examples[i])) >= config.word_dropout]
            for i in batch_indices
        ]
        active_rows, grads = network.gradients(batch, labels[batch_indices])
        grads = grads._replace(
            table=grads.table * is_trainable[active_rows],
            kernels=grads.kernels * kernel_mask,
        )
        for param, accumulator, grad, index in zip(
            network, accumulators, grads, (active_rows, ..., ..., ..., ...)
        ):
            accumulator[index] += grad**2
            param[index] -= config.learning_rate * grad / np.sqrt(accumulator[index])
    return network

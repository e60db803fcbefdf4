"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabrisk.llm.words import iter_chunk_bounds

REMEMBERED_BYTES = 16 * 2**20

_WORDS_AT_ONCE = 512
_BYTES_AT_ONCE = 2**16
_PUNCTUATION_AFTER_LETTER = "([A-Za-zß-öø-ÿ])([.,;:!?#*$%&])"
_PROBE = "It's  one\tword,\nthen (ANOTHER)... naïve!? x.y 3.14 a#b\r\n\v\f end; "


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts on whitespace, encode each distinct word once, and reassemble the token IDs per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


class TextEncoder:
    """Produces the same token IDs as running the tokenizer on the full text, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently of its context.
    In that case, words are deduplicated per batch and the first ``REMEMBERED_BYTES`` of words are cached across
    batches, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self.id_type = np.min_scalar_type(self.n_ids - 1)

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.n_ids, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known = pa.array([], pa.string())
        self._known_ids = self._one_by_one(self._known)
        probe = pa.array([_PROBE])
        self.works_by_word = bool(suffix) and self._by_word(probe).equals(
            self._one_by_one(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_word(texts) if self.works_by_word else self._one_by_one(texts)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            self._ids(texts[start:stop].to_pylist())
            for start, stop in iter_chunk_bounds(texts, _BYTES_AT_ONCE)
        )
        return pa.concat_arrays(
            [
                pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))
                for ids in chunks
            ]
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        def encode_words(words: pa.Array) -> pa.ListArray:
            spaced_words = pc.replace_substring_regex(
                words, _PUNCTUATION_AFTER_LETTER, r"\1 \2"
            )
            return _encode_distinct_words(spaced_words, self._recalled)

        return _encode_distinct_words(texts, encode_words)

    def _recalled(self, pretokens: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(pretokens, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pretokens.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._units(cache_misses)])
        if self._known.nbytes + cache_misses.nbytes <= REMEMBERED_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _units(self, pretokens: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(pretokens).to_numpy(zero_copy_only=False)
        alpha_ids = map(
            self._plain_words,
            batched(
                pretokens.filter(is_alpha).to_numpy(zero_copy_only=False),
                _WORDS_AT_ONCE,
            ),
        )
        encoded = pa.concat_arrays(
            [self._one_by_one(pretokens.filter(~is_alpha)), *alpha_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _plain_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode alphabetic words in one call and split at end-of-word tokens, provided there is one per word."""
        ids = np.array(self._ids([" ".join(words)])[0], self.id_type)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._one_by_one(pa.array(words))
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def distribute_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a getter that caches one encoder per worker process across tasks."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder

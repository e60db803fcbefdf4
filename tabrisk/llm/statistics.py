"""Document-level counts and derived ratios for detecting low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from tabrisk.frames import build_schema_ddl
from tabrisk.llm.words import (
    TextSegments,
    get_bytes_and_offsets,
    split_lines,
    splitmix64,
    make_text_udf,
    split_words,
)

REPEAT_WINDOW = 5

# Byte values counted for each character class. Each UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_CHAR_CLASS_BYTES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHAR_CLASS_BYTES,
)

# SQL expressions over the counts. Each ratio is in [0, 1] and is 0 for an empty text; high values indicate low quality.
RATIO_EXPRESSIONS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "echo_share": "n_echo_words / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    class_masks = np.array(
        [
            np.bincount(list(class_bytes), minlength=256)
            for class_bytes in _CHAR_CLASS_BYTES.values()
        ]
    )
    counts = [
        class_masks @ np.bincount(data[start:stop], minlength=256)
        for start, stop in pairwise(offsets)
    ]
    return dict(
        zip(
            _CHAR_CLASS_BYTES,
            np.array(counts, np.int64).reshape(-1, len(class_masks)).T,
        )
    )


def _repeated_window_mask(words: TextSegments) -> np.ndarray:
    window_hashes = words.window_hashes(REPEAT_WINDOW) + splitmix64(
        words.owners.astype(np.uint64)
    )
    is_repeated = pd.Series(window_hashes).duplicated(keep=False).to_numpy()
    starts = np.flatnonzero(is_repeated & (words.remaining() >= REPEAT_WINDOW))
    mask = np.zeros(len(window_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _compute_counts_batch(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    is_consecutive_duplicate = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    counts = {
        "n_words": words.counts(),
        "n_distinct_words": words.distinct_counts(),
        "n_echo_words": words.counts(is_consecutive_duplicate),
        "n_repeat_words": words.counts(_repeated_window_mask(words)),
        "n_lines": lines.counts(),
        "n_dup_lines": lines.counts() - lines.distinct_counts(),
        **_count_character_classes(texts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def compute_text_counts(text: str | Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` computed over the full text. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. The punctuation, capital and digit counts are ASCII-only.
    ``n_echo_words`` counts words equal to the previous word, and ``n_repeat_words`` counts words in a 5-gram that
    occurs more than once in the text. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that
    duplicate an earlier line.
    """
    return make_text_udf(
        _compute_counts_batch, build_schema_ddl("BIGINT", COUNT_FIELDS)
    )(text)

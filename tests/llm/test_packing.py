import os
import random
import zlib
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabrisk.llm import queries, tokens
from tabrisk.llm.hilbert import hilbert_keys
from tabrisk.llm.packing import assemble_sequences, pack_pieces
from tabrisk.llm.tokens import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import read_table_rows

WORD_LEVEL, BYTE_LEVEL = (
    str(Path(os.environ["TOKENIZER_DIR"], name))
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


def reference_token_ids(tokenizer_path: str, texts: list) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sort_and_check_contiguous(pieces: list, length: int) -> list:
    """Return the pieces sorted by sequence and offset, asserting that they fill the sequences without gaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for piece, position in zip(
        pieces, accumulate((piece.length for piece in pieces), initial=0)
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
    return pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("file, by_word", [(WORD_LEVEL, True), (BYTE_LEVEL, False)])
def test_encoder_matches_reference_tokenizer(monkeypatch, file, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    fragments = [
        *"aZsé'.,!#3ßÿİΣ̸́क़  \x00\x1c\x85<😀中 \t\n\v\f\r",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)
    ] + [prose(rng, 3000)]
    encoder = TextEncoder(Path(file).read_text("utf-8"))
    assert encoder.works_by_word == by_word
    for batch in (slice(1, 900), slice(500, None), slice(None)):
        assert encoder.encode(
            pa.array(texts)[batch]
        ).to_pylist() == reference_token_ids(file, texts[batch])


@pytest.mark.parametrize("file, end_id", [(WORD_LEVEL, 1), (BYTE_LEVEL, 70_000)])
def test_edge_case_rows_round_trip_through_packing(spark, file, end_id):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, "twice"),
        (30, "twice"),
        (None, "no id"),
        (31, prose(random.Random(1), 900)),
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(documents(spark, input_rows)), file, end_id, length=96
    )
    pieces = sort_and_check_contiguous(packed_df.collect(), 96)
    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(reconstructed[-1][2])
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    reference_ids = reference_token_ids(file, [text for _, text in input_rows])
    expected = [
        (doc_id, len(token_ids) + 1, [*token_ids, end_id])
        for (doc_id, _), token_ids in zip(input_rows, reference_ids)
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)

    sequences = sorted(assemble_sequences(packed_df, length=96, pad_id=7).collect())
    assert b"".join(row.ids[: 4 * row.n_tokens] for row in sequences) == b"".join(
        piece.ids for piece in pieces
    )


@pytest.mark.parametrize(
    "n_documents, padded", [(3, [1, 1, 1, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_padding_is_skipped_when_token_count_is_power_of_two(
    spark, n_documents, padded
):
    pieces_df = pack_pieces(
        documents(spark, [""] * n_documents), WORD_LEVEL, end_id=1, length=6
    )
    (sequence,) = assemble_sequences(pieces_df, length=6, pad_id=7).collect()
    assert np.frombuffer(
        sequence.ids, "<u4"
    ).tolist() == padded and sequence.doc_ids == list(range(n_documents))


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(2)
    topics = [
        "red green blue yellow",
        "one two three four",
        "cat dog bird fish",
        "north south east west",
    ]
    texts = [" ".join(rng.choices(topics[i % 4].split(), k=200)) for i in range(200)]
    pieces = sort_and_check_contiguous(
        pack_pieces(documents(spark, texts), WORD_LEVEL, 1).collect(), 2048
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(pieces)) < 12


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(documents(spark, []), WORD_LEVEL, 1).collect() == []


def test_packed_pieces_query_covers_every_token_once(spark, small_dir):
    input_rows = read_table_rows(small_dir, "documents")
    reference_ids = reference_token_ids(WORD_LEVEL, [row["text"] for row in input_rows])
    ids_by_doc = {
        row["doc_id"]: np.array([*token_ids, 1], "<u4")
        for row, token_ids in zip(input_rows, reference_ids)
    }
    offsets = dict.fromkeys(ids_by_doc, 0)
    for piece in sort_and_check_contiguous(
        queries.packed_pieces(spark, small_dir).collect(), 2048
    ):
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : offsets[piece.doc_id]]
        )
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

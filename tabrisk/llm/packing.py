"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed bag of tokens is projected to a few dimensions, and documents are range-sorted by their
Hilbert curve index in that space. The concatenated token ids are then split into fixed-length sequences, so only
the last sequence needs padding. Token ids are returned as bytes, encoded as little-endian uint32.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabrisk.frames import named
from tabrisk.llm.hilbert import hilbert_keys
from tabrisk.llm.tokens import TextEncoder, distribute_encoder
from tabrisk.llm.words import iter_chunk_bounds, splitmix64, make_text_udf
from tabrisk.operators.ordering import with_running_totals
from tabrisk.sources.storage import materialize_as_parquet

# Larger than other chunk sizes because the lookup of distinct words is repeated for every chunk.
_ENCODE_CHUNK_BYTES = 16 * 2**20
_PIECE_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class HilbertCurveConfig:
    """Settings for hashing tokens into ``buckets`` features and applying a Gaussian projection to ``dimensions``."""

    dimensions: int = 4
    buckets: int = 2**14
    seed: int = 0

    def keys(self, documents: list[np.ndarray], n_ids: int) -> np.ndarray:
        token_to_bucket = (
            splitmix64(np.arange(n_ids, dtype=np.uint64)) % self.buckets
        ).astype(np.int32)
        projection = np.random.default_rng(self.seed).standard_normal(
            (self.buckets, self.dimensions)
        )
        points = np.zeros((len(documents), self.dimensions))
        for point, token_ids in zip(points, documents):
            buckets, counts = np.unique(
                token_to_bucket.take(token_ids), return_counts=True
            )
            point[:] = np.sqrt(counts / len(token_ids)) @ projection.take(
                buckets, axis=0
            )
        # The vectors have unit norm, so the coordinates are standard normal; the sigmoid spreads them over the grid.
        bits = min(63 // self.dimensions, 30)
        return hilbert_keys((2**bits - 1) / (1 + np.exp(-1.7 * points)), bits)


def _tokenize_texts(
    texts: pa.Array,
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
    curve: HilbertCurveConfig,
) -> pa.StructArray:
    """Return each text's token count, Hilbert key and token ids, serialized with the smallest dtype that fits."""
    encoder = get_encoder()
    token_lists = encoder.encode(texts)
    token_ids = token_lists.values.to_numpy()
    end_token = np.array([end_id], np.min_scalar_type(end_id))
    documents = [
        np.concatenate([token_ids[start:stop], end_token])
        for start, stop in pairwise(token_lists.offsets.to_pylist())
    ]
    columns = {
        "doc_tokens": pa.array([len(document) for document in documents], pa.int64()),
        "key": curve.keys(documents, max(encoder.n_ids, end_id + 1)),
        "ids": pa.array([document.tobytes() for document in documents], pa.binary()),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in _PIECE_NUMERIC_COLUMNS), ("ids", pa.binary())]
    )
    for batch in batches:
        for chunk_start, chunk_stop in iter_chunk_bounds(batch["ids"]):
            pieces = []
            for doc_id, n_tokens, position, id_bytes in zip(
                *batch[chunk_start:chunk_stop].to_pydict().values()
            ):
                token_ids = np.frombuffer(
                    id_bytes, f"u{len(id_bytes) // n_tokens}"
                ).astype("<u4")
                for start, stop in pairwise(
                    [0, *range(length - position % length, n_tokens, length), n_tokens]
                ):
                    sequence_and_offset = divmod(position + start, length)
                    pieces.append(
                        (
                            doc_id,
                            start,
                            stop - start,
                            n_tokens,
                            *sequence_and_offset,
                            token_ids[start:stop].tobytes(),
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema)


def pack_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    curve: HilbertCurveConfig = HilbertCurveConfig(),
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, splitting them into pieces at sequence boundaries.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids``. ``end_id`` is appended to every document, so it is
    the only token of a null or empty text. All rows are packed, including duplicates and rows with a null id. Ties
    on the Hilbert key are broken by ``doc_id``. ``tokenizer_file`` is read on the driver and sent to the executors.
    """
    get_encoder = distribute_encoder(documents.sparkSession, tokenizer_file)
    tokenize_batch = partial(
        _tokenize_texts, get_encoder=get_encoder, end_id=end_id, curve=curve
    )
    tokenize_udf = make_text_udf(
        tokenize_batch, "doc_tokens BIGINT, key BIGINT, ids BINARY", _ENCODE_CHUNK_BYTES
    )
    encoded_df = documents.select(
        expr("bigint(doc_id) AS doc_id"), tokenize_udf("text").alias("encoded")
    )
    encoded_df = materialize_as_parquet(
        encoded_df.selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "encoded.*"
        )
    )

    # Compute positions from the token counts alone, so the token ids are shuffled only once.
    running_totals_df = with_running_totals(
        encoded_df.drop("ids"),
        [],
        ["key", "doc_id", "doc_tokens", "row"],
        ["doc_tokens"],
    )
    positions_df = running_totals_df.selectExpr(
        "row", "running_doc_tokens - doc_tokens AS position"
    )
    positioned_df = encoded_df.join(positions_df, "row").select(
        "doc_id", "doc_tokens", "position", "ids"
    )
    schema = (
        f"{', '.join(f'{name} BIGINT' for name in _PIECE_NUMERIC_COLUMNS)}, ids BINARY"
    )
    return positioned_df.mapInArrow(partial(_cut, length=length), schema)


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and padded ``ids``.

    Sequences are padded to ``length`` unless their token count is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        *named(
            n_tokens="sum(length)",
            pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        )
    )
    concat_sql = "aggregate(pieces.ids, X'', (all, ids) -> all || ids)"
    byte_length_sql = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {length}))"
    padded_sql = f"rpad({concat_sql}, {byte_length_sql}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    columns = named(doc_ids="pieces.doc_id", offsets="pieces.offset", ids=padded_sql)
    return grouped_df.select("sequence_id", "n_tokens", *columns)

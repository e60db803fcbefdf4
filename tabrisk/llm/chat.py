"""Apply chat templates to conversations and record the text spans used to compute the training loss."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.frames import count_rows, named
from tabrisk.llm.templates import ChatTemplate, RenderBuffer, Turn, unescape
from tabrisk.llm.words import CHUNK_BYTES, iter_chunk_bounds

TAGGED_TURNS_TEMPLATE = ChatTemplate(
    r"""
    {%- for message in messages -%}
        {{- turn_start ~ message.role | escape ~ text_start -}}
        {%- if message.role == "assistant" -%}
            {%- generation -%}{{- message.text | escape -}}{%- endgeneration -%}
        {%- else -%}
            {{- message.text | escape -}}
        {%- endif -%}
        {{- turn_end ~ "\n" -}}
    {%- endfor -%}
    {%- if add_generation_prompt -%}{{- turn_start ~ "assistant" ~ text_start -}}{%- endif -%}
    """,
    constants={
        "turn_start": "<turn>",
        "text_start": "<text>",
        "turn_end": "</turn>",
        "add_generation_prompt": False,
    },
    controls=("<turn>", "<text>", "</turn>"),
)
_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)

_PARTS_SCHEMA = (
    "conv_id BIGINT, first_turn BIGINT, n_turns BIGINT, text STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
)
_DIGESTS_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterable[tuple]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, buffering only one chunk of input and output at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in iter_chunk_bounds(batch["text"])
        )
        buffer, buffer_size = [], 0
        for record in func(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        ):
            buffer.append(record)
            buffer_size += sum(
                len(value) if isinstance(value, str) else 8 for value in record.values()
            )
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _render_conversations(
    rows: Iterable[tuple], template: ChatTemplate, part_chars: int
) -> Iterator[dict]:
    render = template.compile()
    for (conv_id, first_turn, stop_turn, n_turns), turns in groupby(
        rows, itemgetter(0, 1, 2, 3)
    ):
        buffer = RenderBuffer()
        for position, (*_, role, text) in enumerate(turns, first_turn):
            render(Turn(role, text, position, n_turns), buffer)
            if buffer.size >= part_chars or position + 1 == stop_turn:
                metadata = {
                    "conv_id": conv_id,
                    "first_turn": first_turn,
                    "n_turns": position + 1 - first_turn,
                }
                yield {
                    **metadata,
                    "text": "".join(buffer.parts),
                    "loss_spans": buffer.spans,
                }
                buffer, first_turn = RenderBuffer(), position + 1


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = TAGGED_TURNS_TEMPLATE,
    part_turns: int = 1024,
    part_chars: int = 2**22,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``text`` and ``loss_spans`` (code point offsets).

    A typical conversation produces one row. Very long conversations are split into parts that can be rendered by
    separate tasks and are ordered by ``first_turn``. A part ends every ``part_turns`` turn numbers, or once it
    reaches ``part_chars`` characters.

    A null role or text is treated as empty. Turns are sorted by turn number (nulls last), role and text; duplicate
    rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    template.compile()
    cleaned_df = turns_df.select(
        *named(
            conversation="struct(bigint(conv_id) AS id)",
            block=f"ifnull(bigint(turn) DIV {part_turns}, {2**63 - 1})",
            turn="turn",
            role="make_valid_utf8(ifnull(role, ''))",
            text="make_valid_utf8(ifnull(text, ''))",
        )
    )
    running_total = "sum(n) OVER (PARTITION BY conversation ORDER BY block)"
    range_cols = named(
        first=f"{running_total} - n",
        stop=running_total,
        n_turns="sum(n) OVER (PARTITION BY conversation)",
    )
    blocks_df = count_rows(cleaned_df, "conversation", "block").select(
        "conversation", "block", *range_cols
    )

    # Repartition explicitly to keep each block in one task under any join strategy. This is the only shuffle of the text.
    joined_df = cleaned_df.repartition("conversation", "block").join(
        blocks_df.hint("merge"), ["conversation", "block"]
    )
    sorted_df = joined_df.sortWithinPartitions(
        "conversation", "block", asc_nulls_last("turn"), "role", "text"
    )
    projected_df = sorted_df.select(
        "conversation.id", "first", "stop", "n_turns", "role", "text"
    )
    return _map_partitions(
        projected_df,
        partial(_render_conversations, template=template, part_chars=part_chars),
        _PARTS_SCHEMA,
    )


def _digest(rows: Iterable[tuple]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for _, text, spans in parts:
            counts["formatted_chars"] += len(text)
            for match in _TAGGED_TURN_PATTERN.finditer(text):
                counts["n_turns"] += 1
                turns_hash.update(
                    f"{unescape(match[1])}\n{unescape(match[2])}\n".encode()
                )
            for span in spans:
                loss_text = unescape(text[span["start"] : span["stop"]])
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse ``TAGGED_TURNS_TEMPLATE`` output and compute checksums of each conversation's turns and loss spans.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a newline. SHA-256 cannot be computed
    in parallel, so a single task streams all parts of a conversation, one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"), _digest, _DIGESTS_SCHEMA
    )

"""Read folders of large delimited files whose quoted fields may contain line breaks.

Spark's CSV reader assigns such a file to a single task, regardless of its size. This module reads files as
text lines, which Spark can split. The first pass computes each split's quote-state transition (inside or outside
a quoted field); composing the transitions gives the initial state of every split. In the second pass, each task
joins its own lines into records. Only fragments of records that span split boundaries are shuffled. (This is the
two-pass method in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019.)
"""

import logging
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, bool_or, expr, isnull, lit, size, when

from tabrisk.frames import create_local_df
from tabrisk.functions import delimited
from tabrisk.functions.literals import index_in_list
from tabrisk.operators.lookup import Lookup
from tabrisk.rules import FileLayout
from tabrisk.sources.deliveries import (
    absent_columns,
    project_declared_columns,
    with_header,
)
from tabrisk.sources.releases import Release
from tabrisk.sources.storage import FileSystemClient, checkpoint_to_storage

logger = logging.getLogger(__name__)

# The last line of a header must begin within this many bytes of the start of the file.
HEADER_BYTES = 2**16

# Quote-state transitions, stored in the ``effect`` column. The high bit is set if the text ends inside a quoted
# field when it starts outside one; the low bit is set if it ends inside one when it starts inside.
_CLOSES = 0b00
_KEEPS = 0b01
_FLIPS = 0b10
_OPENS = 0b11


def _read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.text(input_dir, lineSep="\n", pathGlobFilter="*.csv").selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS split",
    )


def _quote_transition_sql(sep: str) -> str:
    from_outside = delimited.has_unclosed_quote_sql("value", sep)
    from_inside = delimited.has_unclosed_quote_sql("""concat('"', value)""", sep)
    return f"""if(contains(value, '"'), 2 * int({from_outside}) + int({from_inside}), {_KEEPS})"""


def _compute_quote_states(transitions: np.ndarray, initial_state: int) -> np.ndarray:
    """Return the quote state after each line: the state set by the last open or close, toggled by each later flip."""
    flip_counts = np.cumsum(transitions == _FLIPS)
    last_reset = np.maximum.accumulate(
        np.where(
            (transitions == _CLOSES) | (transitions == _OPENS),
            np.arange(len(transitions)),
            -1,
        )
    )
    return (
        np.where(
            last_reset < 0,
            initial_state,
            (transitions[last_reset] == _OPENS) + flip_counts[last_reset],
        )
        + flip_counts
    ) & 1


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's lines by split, holding at most one batch in memory."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(iter_chunks(), key=lambda chunk: chunk["split"][0].as_py())


def _drop_empty_lines(lines: pa.Array) -> pa.Array:
    return lines.filter(pc.and_(pc.not_equal(lines, b""), pc.not_equal(lines, b"\r")))


def _concat_in_order(column: str) -> Column:
    """Build an aggregate that concatenates text fragments in file order. The cast to string preserves the bytes."""
    fragments = expr(
        f"sort_array(collect_list(struct(start, string({column}) AS text))).text"
    )
    return array_join(fragments, "\n").cast("binary").alias(column)


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's UTF-8 validity, its portion of the file's ``head``, and its transition per separator."""
    separator_names = list(delimited.SEPARATORS)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, chunks in _group_by_split(batches):
            end_states, never_closes = np.array(
                [[0, 1]] * len(separator_names)
            ), np.ones(len(separator_names), bool)
            is_utf8 = True
            has_content = False
            head_lines = []
            bytes_read = 0
            for chunk in chunks:
                is_utf8 = is_utf8 and pc.all(chunk["is_utf8"]).as_py()
                has_content = has_content or len(_drop_empty_lines(chunk["text"])) > 0
                if (
                    remaining_bytes := HEADER_BYTES
                    - chunk["start"][0].as_py()
                    - bytes_read
                ) > 0:
                    line_ends = np.cumsum(
                        pc.binary_length(chunk["text"]).to_numpy() + 1
                    )
                    head_lines += chunk["text"][
                        : np.searchsorted(line_ends, remaining_bytes) + 1
                    ].to_pylist()
                    bytes_read += line_ends[-1]
                for i, name in enumerate(separator_names):
                    from_outside, from_inside = (
                        _compute_quote_states(chunk[name].to_numpy(), state)
                        for state in end_states[i]
                    )
                    end_states[i] = from_outside[-1], from_inside[-1]
                    never_closes[i] &= from_inside.all()
            yield pa.record_batch(
                {
                    "split": [split_id],
                    "path": chunk["path"][:1],
                    "start": chunk["start"][:1],
                    "is_utf8": [is_utf8],
                    "is_filled": [has_content],
                    "head": pa.array(
                        [b"\n".join(head_lines) if head_lines else None], pa.binary()
                    ),
                    "effects": [2 * end_states[:, 0] + end_states[:, 1]],
                    "never_closes": [never_closes],
                }
            )

    transition_exprs = (
        f"{_quote_transition_sql(sep)} AS {name}"
        for name, sep in delimited.SEPARATORS.items()
    )
    annotated_df = lines_df.selectExpr(
        "split",
        "path",
        "start",
        "binary(value) AS text",
        "is_valid_utf8(value) AS is_utf8",
        *transition_exprs,
    )
    return annotated_df.mapInArrow(
        summarise,
        "split BIGINT, path STRING, start BIGINT, is_utf8 BOOLEAN, is_filled BOOLEAN, head BINARY, "
        "effects ARRAY<BIGINT>, never_closes ARRAY<BOOLEAN>",
    )


def _detect_dialects(summaries_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's encoding, the separator and header of its first complete record, and its ``splits``."""
    encoding = expr("if(bool_and(is_utf8), 'utf-8', 'latin1') AS encoding")
    splits = expr(
        "collect_list(struct(split, start, is_filled, effects, never_closes)) AS splits"
    )
    return (
        summaries_df.groupBy("path")
        .agg(encoding, _concat_in_order("head"), splits)
        .withColumn("head", delimited.decode_content("head", "encoding"))
        .transform(with_header, "head", layout)
        .withColumn("head", delimited.extract_first_record("head", "separator"))
        .withColumn("is_cut_off", delimited.has_unclosed_quote("head", "separator"))
        .drop("head")
    )


def _resolve_split_boundaries(summaries_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each split's file dialect and status, whether it starts mid-record, and where that record began."""
    file_window = "OVER (PARTITION BY path)"
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_reset_sql = f"last(CASE effect WHEN {_CLOSES} THEN flips WHEN {_OPENS} THEN flips + 1 END, true) {preceding_window}"
    status_sql = f"""CASE WHEN separator IS NULL THEN 'no_header'
                      WHEN max_by(getbit(effect, 1 - starts_inside), start) {file_window} = 1 THEN 'open_quote'
                      WHEN is_cut_off THEN 'long_header'
                      ELSE 'ok' END"""
    return (
        _detect_dialects(summaries_df, layout)
        .selectExpr("*", "inline(splits)")
        .drop("splits")
        .withColumn(
            "has_header", expr(f"start = min(if(is_filled, start, NULL)) {file_window}")
        )
        .withColumn("choice", index_in_list("separator", list(delimited.SEPARATORS)))
        .withColumns(
            {
                "effect": expr("effects[choice]"),
                "never_closes": expr("never_closes[choice]"),
            }
        )
        .withColumn("flips", expr(f"count_if(effect = {_FLIPS}) {preceding_window}"))
        .withColumn(
            "starts_inside", expr(f"int((coalesce({last_reset_sql}, 0) + flips) & 1)")
        )
        .selectExpr(
            *(
                "split",
                "path",
                "start",
                "encoding",
                "separator",
                "header",
                "slots",
                "has_header",
                "starts_inside",
            ),
            f"{status_sql} AS status",
            f"last(if(starts_inside = 1 AND never_closes, NULL, split), true) {preceding_window} AS opened_in",
        )
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each split's lines into numbered records, flagging the last as ``is_open`` if the split ends inside it."""

    def build_record_batch(
        split_id: int, first_record_no: int, records: pa.Array, is_open: bool
    ) -> pa.RecordBatch:
        columns = {
            "split": np.full(len(records), split_id),
            "no": first_record_no + np.arange(len(records)),
        }
        return pa.record_batch(
            {**columns, "text": records, "is_open": np.full(len(records), is_open)}
        )

    def concat_lines(lines: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), lines), b"\n"
        )

    for split_id, chunks in _group_by_split(batches):
        quote_state = None
        n_records = 0
        pending_lines = pa.array([], pa.binary())
        for chunk in chunks:
            quote_state = (
                chunk["starts_inside"][0].as_py()
                if quote_state is None
                else quote_state
            )
            states = _compute_quote_states(chunk["effect"].to_numpy(), quote_state)
            offsets = np.concatenate(
                [[0], len(pending_lines) + 1 + np.flatnonzero(states == 0)]
            )
            lines = pa.concat_arrays([pending_lines, chunk["text"]])
            records = _drop_empty_lines(concat_lines(lines, offsets))
            yield build_record_batch(split_id, n_records, records, is_open=False)
            quote_state = states[-1]
            n_records = n_records + len(records)
            pending_lines = lines[offsets[-1] :]
        if len(pending_lines):
            yield build_record_batch(
                split_id,
                n_records,
                concat_lines(pending_lines, np.array([0, len(pending_lines)])),
                is_open=True,
            )


def _assemble_records(lines_df: DataFrame, split_lookup: Lookup) -> DataFrame:
    """Return the raw record ``text`` of readable files. For a fragment, ``home`` is the split its record began in."""
    unknown_split_error = "raise_error('the export changed, or was split differently, between its two scans')"
    joined_df = split_lookup.attach(
        lines_df.selectExpr("split", "value", "monotonically_increasing_id() AS line")
    )
    if not split_lookup.is_broadcast:
        joined_df = joined_df.sortWithinPartitions("line")
    records_df = (
        joined_df.filter(f"coalesce(status, {unknown_split_error}) = 'ok'")
        .withColumn(
            "effect",
            delimited.dispatch_on_separator("separator", _quote_transition_sql),
        )
        .selectExpr("split", "binary(value) AS text", "effect", "starts_inside")
        .mapInArrow(
            _join_lines, "split BIGINT, no BIGINT, text BINARY, is_open BOOLEAN"
        )
    )
    origin_split = expr(
        "CASE WHEN no = 0 AND starts_inside = 1 THEN opened_in WHEN is_open THEN split END"
    )
    flagged_df = split_lookup.attach(records_df).withColumns(
        {"home": origin_split, "is_header": expr("has_header AND no = 0")}
    )
    return flagged_df.filter("is_open OR NOT is_header")


def _parse_records(records_df: DataFrame, layout: FileLayout) -> DataFrame:
    status_sql = "CASE WHEN home IS NOT NULL THEN 'piece' WHEN size(cells) > width THEN 'long_record' ELSE 'ok' END"
    return (
        records_df.withColumn(
            "record",
            expr("if(endswith(text, X'0D'), left(text, length(text) - 1), text)"),
        )
        .withColumn(
            "record",
            when(isnull("home"), delimited.decode_content("record", "encoding")),
        )
        .withColumn("cells", delimited.split_record("record", "separator"))
        .withColumn("status", expr(status_sql))
        .withColumn(
            "raw", expr("if(status = 'ok', NULL, struct(home, start, is_header, text))")
        )
        .select(*project_declared_columns(layout), "path", "raw", "status")
    )


def copy_export(input_dir: str, layout: FileLayout, release: Release) -> DataFrame:
    """Load a directory's '.csv' files into two tables, detecting each file's dialect, and return the valid records.

    ``files`` holds the ``status`` of every '.csv' file. Unreadable files are marked 'no_header', 'long_header',
    'open_quote', or 'hidden_name' (the name starts with an underscore or a dot, so Spark does not read it).
    ``records`` is partitioned by ``status``: 'ok', 'long_record' (too many fields; quarantined so that one bad line
    does not reject a whole large file), and 'piece' (fragments used to reassemble records that span splits).
    """
    lines_df = _read_lines(release.spark, input_dir)
    splits_df = checkpoint_to_storage(
        _resolve_split_boundaries(_summarise_splits(lines_df), layout)
    )
    files_df = splits_df.filter("start = 0").withColumn(
        "absent_columns", absent_columns(layout)
    )
    skipped_files = [
        (file.path, "no_header" if file.is_empty else "hidden_name")
        for file in FileSystemClient(release.spark, input_dir).skipped_by_spark()
        if file.name.endswith(".csv")
    ]
    files_df = files_df.unionByName(
        create_local_df(release.spark, skipped_files, "path STRING, status STRING"),
        True,
    )
    release.write(
        files=files_df.select(
            "path", "status", "encoding", "separator", "header", "absent_columns"
        )
    )
    if n_unreadable := release.read("files").filter("status != 'ok'").count():
        logger.warning(
            "%d '.csv' file(s) in %s cannot be read; see %s",
            n_unreadable,
            input_dir,
            release.path("files"),
        )

    # No split is much larger than the others, so the join needs no skew detection.
    split_metadata_df = splits_df.withColumns(
        {"width": size("header"), "n": lit(1)}
    ).drop("header")
    split_lookup = Lookup(split_metadata_df, ["split"], is_from_rows=True)
    release.write_partitioned(
        "records",
        _parse_records(_assemble_records(lines_df, split_lookup), layout),
        "status",
    )
    fragments_df = release.read("records").filter("status = 'piece'").select("raw.*")
    if not fragments_df.isEmpty():
        reassembled_df = fragments_df.groupBy("home").agg(
            _concat_in_order("text"), bool_or("is_header").alias("is_header")
        )
        records_df = reassembled_df.filter("NOT is_header").selectExpr(
            "home AS split", "text", "is_header", "bigint(NULL) AS home"
        )
        release.write_partitioned(
            "records", _parse_records(split_lookup.attach(records_df), layout), "status"
        )
    return release.read("records").filter("status = 'ok'").select(*layout.columns)

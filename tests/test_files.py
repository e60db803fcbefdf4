"""Test delimited file ingestion against a character-by-character reference parser."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import udf

from tabrisk.frames import create_local_df
from tabrisk.operators import lookup, search
from tabrisk.plans import browsing, ingestion, serving
from tabrisk.plans.serving_sql import SCORE_CASES
from tabrisk.sellers import ANSWER_COLUMNS, FEATURES, FILE_LAYOUT, MONTHS
from tabrisk.sources import deliveries, exports
from tabrisk.sources.releases import Release, new_release, read_output
from tabrisk.sources.tables import SCHEMAS, read_table
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, run_sql, settings, work_done


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _expected_dialects(data_dir):
    return [
        (
            row["file_id"],
            *file[:3],
            *(
                (len(file.header), len(file.records))
                if file.status == "ok"
                else (None, None)
            ),
        )
        for row, file in brute_force.read_files(data_dir)
    ]


def test_detects_file_dialects(spark, data_dir):
    assert_same_rows(
        ingestion.detect_file_dialects(spark, data_dir).collect(),
        _expected_dialects(data_dir),
    )


def test_ingestion_with_quarantine_and_warnings(spark, data_dir, tmp_path):
    assert_same_rows(
        ingestion.ingest_survey_files(spark, data_dir, tmp_path).collect(),
        brute_force.ingested_rows(data_dir),
    )
    files = brute_force.read_files(data_dir)
    assert_same_rows(
        read_output(spark, tmp_path, "quarantine")
        .select("file_id", "reason", "content")
        .collect(),
        [
            (row["file_id"], file.status, row["content"])
            for row, file in files
            if file.status not in ("ok", "skipped")
        ],
    )
    assert_same_rows(
        read_output(spark, tmp_path, "warnings").select("file_id", "field").collect(),
        [
            (row["file_id"], column)
            for row, file in files
            if file.status == "ok"
            for column in set(FILE_LAYOUT.columns)
            - set(map(FILE_LAYOUT.headers.get, file.header))
        ],
    )


def test_chunking_large_files_preserves_results(spark, odd_dir, monkeypatch):
    expected_types = ingestion.infer_file_column_types(spark, odd_dir).collect()
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr(deliveries, "RECORDS_PER_CHUNK", 3)
    assert_same_rows(
        ingestion.ingest_survey_files(spark, odd_dir).collect(),
        brute_force.ingested_rows(odd_dir),
    )
    assert_same_rows(
        ingestion.infer_file_column_types(spark, odd_dir).collect(), expected_types
    )


def _random_delimited_bytes(rng: random.Random, length: int) -> bytes:
    """Generate a header followed by a random mix of delimiters, quotes, line endings and text."""
    sep = rng.choice(",;\t")
    header = sep.join(["N", "EDAD", "GÉNERO", "NACIONALIDAD", *"abcdefgh"])
    body = "".join(
        rng.choices(
            [sep, sep, '"', '"', '""', "\n", "\r\n", "\r", "x", "é", " ", ";"], k=length
        )
    )
    return f"{header}\n{body}".encode(rng.choice(["utf-8", "latin1"]))


def test_parses_fuzzed_files_and_large_quoted_field(spark, tmp_path):
    rng = random.Random(6)
    contents = [_random_delimited_bytes(rng, rng.randrange(40)) for _ in range(600)] + [
        b'N,EDAD\n1,"' + b'a""\n' * 100_000 + b'"'
    ]
    template = odd_tables.make_tables(seed=1)["survey_files"][0] | {
        "file_name": "a.csv"
    }
    data_dir = odd_tables.write(
        tmp_path,
        survey_files=[
            template | {"file_id": i, "content": c} for i, c in enumerate(contents)
        ],
    )
    assert_same_rows(
        ingestion.detect_file_dialects(spark, data_dir).collect(),
        _expected_dialects(data_dir),
    )
    assert_same_rows(
        ingestion.ingest_survey_files(spark, data_dir).collect(),
        brute_force.ingested_rows(data_dir),
    )


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(150, 2**25), (700, 0), (2**27, 2**25)]
)
def test_export_ingestion_is_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(7)
    contents = [odd_tables.make_delimited_file(rng, 6) for _ in range(12)] + [
        _random_delimited_bytes(rng, 400) for _ in range(15)
    ]
    contents += [
        b"\n" * 400
        + b'N;EDAD\n1;"'
        + b"spans many splits\n\n" * 60
        + b'"\n2;"a\n'
        + b"b" * 500
        + b'";\n3;x'
    ]
    contents += [
        b'"a\nb",N,"EDAD\r\n"\n7,8,9\n',
        b'"' + b"long name\n" * 90 + b'"\tN\n\n"x\ny"\t4',
        b"",
        b"\n",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "notes.txt").write_text("N,EDAD\n1,2\n")
    for i, content in enumerate(contents):
        (tmp_path / "export" / f"part {i}.csv").write_bytes(content)

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        records_df = ingestion.ingest_export(
            spark, str(tmp_path / "export"), tmp_path / "out"
        )
    files = [
        brute_force.read_file(".csv", content, drop_long_records=True)
        for content in contents
    ]
    assert_same_rows(
        records_df.collect(), [record for file in files for record in file.declared()]
    )
    statuses = read_output(spark, tmp_path / "out", "files").select("status").collect()
    assert Counter(status for (status,) in statuses) == Counter(
        file.status for file in files
    )
    assert (
        read_output(spark, tmp_path / "out", "records")
        .filter("status = 'long_record' AND endswith(string(raw.text), 'bbb\";')")
        .count()
        == 1
    )


def test_resolving_split_boundaries_uses_one_scan_and_one_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text("N;EDAD\n" + '1;"3\n0"\n' * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 150}), work_done(
        spark
    ) as metrics:
        summaries_df = exports._summarise_splits(
            exports._read_lines(spark, str(tmp_path))
        )
        splits = exports._resolve_split_boundaries(summaries_df, FILE_LAYOUT).collect()
    assert metrics["stages"] == 2 and metrics["rows_shuffled"] == len(splits) == 6


@pytest.mark.parametrize(
    ("contents", "expected"),
    [
        ([], []),
        (["N;EDAD", "\n\n", "unknown\n1"], []),
        (["N;EDAD\n1;30\n1;30\n;NA\nx"] * 2, [(1, "30"), (None, None)] * 4),
    ],
)
def test_export_accepts_empty_input_and_keeps_duplicates_and_null_keys(
    spark, tmp_path, contents, expected
):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_text(content)
    assert_same_rows(
        ingestion.ingest_export(spark, str(tmp_path)).select("n", "edad").collect(),
        expected,
    )


def test_reports_files_skipped_by_spark(spark, tmp_path):
    oversized_header = b'N,"' + b"x\n" * 40_000 + b'"\n1,2'
    contents = {
        "_2025.csv": b"N\n1",
        "empty.csv": b"",
        "fine.csv": b"N\n2",
        "long.csv": oversized_header,
        "_log": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = {"_2025.csv": "hidden_name", "empty.csv": "no_header", "fine.csv": "ok"}

    parsed_df = deliveries.parse(
        deliveries.read_folder(spark, str(tmp_path), 1), FILE_LAYOUT
    )
    assert dict(parsed_df.select("file_name", "status").collect()) == expected | {
        "long.csv": "ok",
        "_log": "skipped",
    }
    assert [
        row.n
        for row in ingestion.ingest_export(
            spark, str(tmp_path), tmp_path / "_out"
        ).collect()
    ] == [2]
    files_df = read_output(spark, tmp_path / "_out", "files").selectExpr(
        "substring_index(path, '/', -1)", "status"
    )
    assert dict(files_df.collect()) == expected | {"long.csv": "long_header"}


@pytest.mark.parametrize("large_file_bytes", [1000, deliveries.LARGE_FILE_BYTES])
def test_file_content_is_scanned_once(
    spark, odd_dir, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", large_file_bytes)
    monkeypatch.setattr(deliveries, "RECORDS_PER_CHUNK", 3)
    files_df = read_table(spark, odd_dir, "survey_files")
    read_count = spark.sparkContext.accumulator(0)
    tracked_df = files_df.withColumn(
        "content",
        udf(lambda content: read_count.add(1) or content, "binary")("content"),
    )
    with new_release(spark, tmp_path) as release:
        deliveries.IngestionResult.write(tracked_df, FILE_LAYOUT, release)
    assert read_count.value == files_df.count()
    deliveries.explode_records(deliveries.parse(tracked_df, FILE_LAYOUT)).collect()
    assert read_count.value == 2 * files_df.count()


def test_header_check_reports_missing_and_unknown_columns(spark, data_dir):
    expected = []
    for row, file in brute_force.read_files(data_dir):
        if file.header:
            columns = set(map(FILE_LAYOUT.headers.get, file.header))
            columns |= {
                {"edad": "adulto_mayor", "nacionalidad": "migrante_venezolano"}.get(
                    column
                )
                for column in columns
            }
            missing = [name for name in FEATURES.names if name not in columns]
            expected.append(
                (
                    row["file_id"],
                    missing,
                    [name for name in file.header if name not in FILE_LAYOUT.headers],
                    not missing,
                )
            )
    assert_same_rows(ingestion.check_file_columns(spark, data_dir).collect(), expected)


def _infer_column_type(values: list[str | None]) -> str:
    type_checks = {
        "long": lambda cell: brute_force.whole_number(cell) is not None,
        "double": lambda cell: cell is None or brute_force.number(cell) is not None,
        "boolean": lambda cell: (cell or "").lower() in ("true", "false"),
    }
    return next(
        (
            name
            for name, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def test_infers_column_types(spark, data_dir):
    expected = []
    for row, file in brute_force.read_files(data_dir):
        for i, name in enumerate(file.header if file.status == "ok" else []):
            values = [brute_force.null_if_missing(record[i]) for record in file.records]
            expected.append(
                (
                    row["file_id"],
                    i + 1,
                    name,
                    _infer_column_type(values),
                    values.count(None),
                )
            )
    assert_same_rows(
        ingestion.infer_file_column_types(spark, data_dir).collect(), expected
    )


def _first_file_per_municipality(
    data_dir,
) -> dict[int, tuple[int, brute_force.ParsedFile]]:
    files = sorted(
        brute_force.read_files(data_dir),
        key=lambda pair: (
            pair[1].status == "skipped",
            pair[0]["file_name"],
            pair[0]["file_id"],
        ),
    )
    return {
        row["municipio_id"]: (row["file_id"], file) for row, file in reversed(files)
    }


def _expected_page(file: brute_force.ParsedFile, query: dict) -> list[tuple]:
    """Return the position, match count, record number and cells of each row on the requested page."""
    display_rows = [
        [(brute_force.null_if_missing(cell) or "").strip() for cell in record]
        for record in file.records
    ]
    terms = (query["search_text"] or "").lower().split()
    matches = [
        row
        for row in enumerate(display_rows, 1)
        if all(any(term in c.lower() for c in row[1]) for term in terms)
    ]
    sort_column = query["order_column"]
    fields = [FILE_LAYOUT.headers.get(name) for name in file.header or []]
    sort_indices = [
        i
        for i, name in enumerate(fields)
        if sort_column
        and (name == sort_column or file.header[i] == sort_column.upper())
    ]

    def sort_key(match: tuple):
        if not sort_indices:
            return match[0]
        cell = match[1][sort_indices[0]]
        field = fields[sort_indices[0]]
        if field in ("n", "edad"):
            return (
                -math.inf
                if brute_force.number(cell) is None
                else brute_force.number(cell)
            )
        return (
            (MONTHS.index(cell) if cell in MONTHS else -1)
            if field == "mes_de_radicacion"
            else cell.lower()
        )

    matches.sort(key=sort_key, reverse=bool(query["descending"]))
    page_size = (
        query["page_size"] if query["page_size"] in (10, 20, 30, 50, 100) else 10
    )
    stop = page_size * max(query["page_no"] or 1, 1)
    return [
        (position, len(matches), *match) for position, match in enumerate(matches, 1)
    ][stop - page_size : stop]


@pytest.mark.parametrize("shallow_rows", [10, search.SHALLOW_ROWS])
def test_search_resolves_columns_per_folder(spark, data_dir, monkeypatch, shallow_rows):
    monkeypatch.setattr(search, "SHALLOW_ROWS", shallow_rows)
    sort_columns = {None: "sector", -1: "Barrio", -2: "n"}
    extra_df = create_local_df(
        spark,
        [(i, "", name, True, 20, 1) for i, name in sort_columns.items()],
        SCHEMAS["saved_searches"],
    )
    searches_df = read_table(spark, data_dir, "saved_searches").union(extra_df)
    assert_same_rows(
        browsing.search_folders(
            searches_df, read_table(spark, data_dir, "survey_files")
        ).collect(),
        [
            (
                query.search_id,
                municipality_id,
                position,
                n_matches,
                file_id,
                record_no,
                len(file.records),
                cells,
            )
            for query, (municipality_id, (file_id, file)) in product(
                searches_df.collect(), _first_file_per_municipality(data_dir).items()
            )
            for position, n_matches, record_no, cells in _expected_page(
                file, query.asDict()
            )
        ],
    )


def test_search_reads_folders_from_storage(spark, tmp_path):
    contents = [
        "Punto fijo;Nº\nzona b;1\nZONA C;2\nplaza;3\nZona a;4",
        "punto_fijo,N\nzona b\nzona a",
    ]
    for municipality_id, content in enumerate(contents):
        (tmp_path / str(municipality_id)).mkdir()
        (tmp_path / str(municipality_id) / "sellers.csv").write_text(content)
    searches_df = create_local_df(
        spark, [(1, "zona", " punto FIJO", True, 10, 1)], SCHEMAS["saved_searches"]
    )
    result_df = browsing.search_folders(
        searches_df,
        {
            municipality_id: f"{tmp_path}/{municipality_id}"
            for municipality_id in (0, 1)
        },
    )
    assert [row.record_no for row in sorted(result_df.collect())] == [2, 1, 4, 2, 1]


def test_browse_returns_records_of_first_file_per_municipality(
    spark, data_dir, tmp_path
):
    selected_files = _first_file_per_municipality(data_dir)
    assert_same_rows(
        browsing.browse_data_folders(spark, data_dir, tmp_path).collect(),
        [
            (
                municipality_id,
                record_no,
                file_id,
                len(file.records),
                [(brute_force.null_if_missing(cell) or "").strip() for cell in record],
            )
            for municipality_id, (file_id, file) in selected_files.items()
            for record_no, record in enumerate(file.records, 1)
        ],
    )
    problems = [
        (municipality_id, file.status.replace("skipped", "no_csv_file"))
        for municipality_id, (_, file) in selected_files.items()
        if file.status != "ok"
    ]
    assert_same_rows(read_output(spark, tmp_path, "problems").collect(), problems)
    assert read_output(spark, tmp_path, "column_names").count() == len(
        selected_files
    ) - len(problems)


def test_file_scores_match_typed_table_scores(spark, data_dir, tmp_path):
    keys, typed_rows = [], []
    for row, file in brute_force.read_files(data_dir):
        for record_no, (_, *answers) in enumerate(file.declared(), 1):
            record = dict(zip(ANSWER_COLUMNS, answers))
            record["edad"] = (
                brute_force.number(record["edad"]) if "EDAD" in file.header else 0
            )
            for flag in FEATURES.flags:
                record[flag] = int(
                    (record.get(flag) or "").strip().upper()
                    in ("SI", "SÍ", "VERDADERO", "TRUE", "1")
                )
            typed_rows.append(record | {"case_id": len(keys)})
            keys.append((row["file_id"], record_no))
    typed_dir = odd_tables.write(
        tmp_path,
        reviewed_cases=typed_rows,
        model_bundles=brute_force.read_table_rows(data_dir, "model_bundles"),
    )
    expected = [
        (*keys[i], p_bajo, prediction, unknown)
        for i, prediction, _, p_bajo, unknown in run_sql(SCORE_CASES, typed_dir)[1]
    ]
    assert_same_rows(serving.score_survey_files(spark, data_dir).collect(), expected)


def _expected_current_records(data_dir):
    delivery_times = {
        row["file_id"]: row["delivered_at"]
        for row, _ in brute_force.read_files(data_dir)
    }
    oldest_first = sorted(
        brute_force.ingested_rows(data_dir),
        key=lambda row: (delivery_times[row[0]], row[0], row[2]),
    )
    return {
        (municipality_id, n): (
            municipality_id,
            n,
            file_id,
            delivery_times[file_id],
            *answers,
        )
        for file_id, municipality_id, _, n, *answers in oldest_first
        if n is not None
    }.values()


def test_upsert_keeps_latest_record_per_key(spark, data_dir):
    assert_same_rows(
        ingestion.upsert_survey_deliveries(spark, data_dir).collect(),
        _expected_current_records(data_dir),
    )


def test_merge_handles_out_of_order_replayed_and_failed_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    files_df = read_table(spark, odd_dir, "survey_files")
    newer_df, older_df = (
        files_df.filter(f"delivered_at {op} '2025-04-01'") for op in (">=", "<")
    )
    table = ingestion.get_current_survey_table(spark, tmp_path)
    ingestion.merge_deliveries(newer_df, tmp_path)
    rows_before_failure = table.read().collect()

    def write_then_fail(release, name, *args, original_write=Release.write_partitioned):
        original_write(release, name, *args)
        if name == "rows":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "write_partitioned", write_then_fail)
        ingestion.merge_deliveries(older_df, tmp_path)
    assert_same_rows(table.read().collect(), rows_before_failure)

    for batch_df in (older_df, newer_df.filter("municipio_id = 1")):
        ingestion.merge_deliveries(batch_df, tmp_path)
    assert_same_rows(
        table.read()
        .select("municipio_id", "n", "file_id", "delivered_at", *ANSWER_COLUMNS)
        .collect(),
        _expected_current_records(odd_dir),
    )

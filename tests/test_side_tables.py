"""Tests that each job's side output tables are consistent with its main result."""

from collections import Counter
from tabrisk.plans import monitoring, preparation, reports
from tabrisk.sellers import FEATURES
from tabrisk.sources.releases import read_output
from tests.support import assert_same_rows, read_table_rows


def _count_rows_by_key(keys) -> list[tuple]:
    return [(*key, n) for key, n in Counter(keys).items()]


def test_value_counts_match_cleaned_survey(spark, odd_dir, tmp_path):
    rows = preparation.clean_survey(spark, odd_dir, tmp_path).collect()
    expected = _count_rows_by_key(
        (name, row[name]) for row in rows for name in FEATURES.categories
    )
    assert_same_rows(read_output(spark, tmp_path, "value_counts").collect(), expected)


def test_level_counts_and_threshold_match_labelled_survey(spark, odd_dir, tmp_path):
    rows = preparation.label_survey(spark, odd_dir, tmp_path).collect()
    levels = read_output(spark, tmp_path, "levels").collect()
    assert_same_rows(
        [level[:2] for level in levels],
        _count_rows_by_key((row.nivel,) for row in rows),
    )
    assert all((row.score > levels[0].cut) == (row.nivel == "Alto") for row in rows)


def test_slots_table_decodes_one_hot_rows(spark, odd_dir, tmp_path):
    rows = preparation.one_hot_survey(spark, odd_dir, tmp_path).collect()
    value_by_slot = {
        row.slot: row.value for row in read_output(spark, tmp_path, "slots").collect()
    }
    cleaned_df = preparation.clean_survey(spark, odd_dir).select(
        "record_id", *FEATURES.categories
    )
    assert_same_rows(
        [(row.record_id, *map(value_by_slot.get, row.hot_slots)) for row in rows],
        cleaned_df.collect(),
    )


def test_deduplicated_records_preserve_raw_values(spark, odd_dir, tmp_path):
    retained_ids = {
        row.record_id
        for row in preparation.dedupe_survey(spark, odd_dir, tmp_path).collect()
    }
    expected = [
        row.values()
        for row in read_table_rows(odd_dir, "survey_records")
        if row["record_id"] in retained_ids
    ]
    assert_same_rows(
        read_output(spark, tmp_path, "survivors").drop("copies").collect(), expected
    )


def test_chart_tables_match_survey_report(spark, odd_dir, tmp_path):
    report = reports.publish_survey_report(spark, odd_dir, tmp_path).collect()
    for chart in reports.CHARTS:
        assert_same_rows(
            read_output(spark, tmp_path, chart).collect(),
            [row for row in report if row.field == chart],
        )


def test_every_log_entry_is_written_with_logged_and_rescored_predictions(
    spark, odd_dir, tmp_path
):
    monitoring.rescore_prediction_log(spark, odd_dir, tmp_path)
    entries = read_table_rows(odd_dir, "prediction_log")
    rescored_df = read_output(spark, tmp_path, "rescored").filter(
        "logged_nivel IS NOT NULL AND prediction IS NOT NULL"
    )
    assert_same_rows(
        rescored_df.select(*entries[0]).collect(), [entry.values() for entry in entries]
    )

"""End-to-end tests for the training jobs, evaluated on held-out rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tabrisk.errors import BundleNotFoundError, ClassCountError, MissingFeatureError
from tabrisk.operators import tuning
from tabrisk.operators.evaluation import Evaluation
from tabrisk.plans import (
    preparation,
    preparation_sql,
    retraining,
    serving,
    serving_sql,
    training,
)
from tabrisk.plans.inputs import load_bundle
from tabrisk.sellers import ANSWER_COLUMNS, FEATURES, RULES
from tabrisk.sources.bundles import BundleStore
from tabrisk.sources.deliveries import read_folder
from tabrisk.sources.releases import get_latest_release, read_output
from tabrisk.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.support import assert_same_rows, run_sql, read_table_rows


def test_training_from_files(spark, medium_dir, tmp_path):
    records = [
        dict(zip(ANSWER_COLUMNS, row[4:]), record_id=i)
        for i, row in enumerate(brute_force.ingested_rows(medium_dir))
    ]
    labelled = run_sql(
        preparation_sql.LABEL_SURVEY,
        odd_tables.write(tmp_path / "data", survey_records=records),
    )[1]
    level_counts = Counter(row[-1] for row in labelled)

    (summary,) = training.train_from_files(
        spark, medium_dir, tmp_path / "out"
    ).collect()
    assert summary[:4] == (
        len(records),
        len(labelled),
        level_counts["Alto"],
        math.ceil(len(labelled) / 5),
    )
    assert summary.n_synthetic == pytest.approx(
        0.8 * (level_counts["Bajo"] - level_counts["Alto"]), abs=2
    )
    assert min(
        summary.accuracy, summary.auc
    ) >= 0.99 and summary.weighted_recall == pytest.approx(summary.accuracy)


def test_training_from_a_single_small_csv_file(spark, tmp_path):
    (tmp_path / "data").mkdir()
    rng = random.Random(9)
    # Synthetic data for one municipality with 90 sellers.
    header = "Nº;Género;Edad;Nacionalidad;Producto que vende;Persona en discapacidad;Identificado LGBTIQ+;"
    header += "Certificado registro único de víctimas conflicto armado;"
    header += "Certificado resguardo indígena;Pertenece a alguna asociación"
    lines = [
        f"{i};{rng.choice('FM')};{rng.randrange(20, 80)};Colombiano;Café;{'Sí' if i % 9 == 0 else 'No'};No;No;No;false"
        for i in range(90)
    ]
    (tmp_path / "data" / "sellers.csv").write_text(
        "\n".join([header, *lines]), encoding="latin1"
    )
    (summary,) = training.train_on_deliveries(
        read_folder(spark, str(tmp_path / "data"), municipio_id=1)
    ).collect()
    assert (summary.n_kept, summary.n_test) == (90, 18) and summary.accuracy > 0.9


def test_missing_column_raises_in_training_but_only_warns_in_cleaning(
    spark, odd_dir, tmp_path
):
    records_df = read_table(spark, odd_dir, "survey_records").drop("genero", "edad")
    records_df.write.parquet(str(tmp_path / "survey_records.parquet"))
    with pytest.raises(MissingFeatureError) as exc_info:
        training.train_on_survey(spark, str(tmp_path))
    assert exc_info.value.missing == ["genero", "edad", "adulto_mayor"]

    assert (
        preparation.clean_survey(spark, str(tmp_path), tmp_path / "out").count()
        == records_df.count()
    )
    assert {
        row.field for row in read_output(spark, tmp_path / "out", "warnings").collect()
    } == {"genero", "edad"}


def test_training_raises_when_a_feature_is_missing_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("GENERO,EDAD\nF,70\nM,30\n")
    with pytest.raises(MissingFeatureError, match="nacionalidad"):
        training.train_on_deliveries(read_folder(spark, str(tmp_path), municipio_id=1))


def test_training_raises_on_a_single_class(spark, tmp_path):
    data_dir = odd_tables.write(
        tmp_path,
        survey_records=[
            {"record_id": i, "genero": "F", "edad": "70"} for i in range(8)
        ],
    )
    with pytest.raises(ClassCountError, match="'Alto': 0, 'Bajo': 8"):
        training.train_on_survey(spark, data_dir)


def test_failed_stage_publishes_nothing(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(Evaluation, "write_to", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        training.train_from_files(spark, small_dir, tmp_path)
    assert get_latest_release(spark, tmp_path) is None
    with pytest.raises(BundleNotFoundError):
        BundleStore(spark, str(tmp_path)).load("survey")


def test_requests_are_scored_by_the_newly_trained_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    scored = training.train_and_serve(spark, medium_dir, tmp_path).collect()
    valid_ids = [row[0] for row in run_sql(serving_sql.SCORE_REQUESTS, medium_dir)[1]]
    assert sorted(row.request_id for row in scored) == sorted(valid_ids)

    store = BundleStore(spark, str(tmp_path))
    requests = read_table_rows(medium_dir, "form_requests")
    bundle = store.load(store.served_name())
    requests_by_id = {row["request_id"]: row for row in requests}
    matches_rule = []
    for row in scored:
        request, scaler = requests_by_id[row.request_id], bundle.encoding.scaler
        values = {flag: request[flag] is not None for flag in FEATURES.flags}
        values["edad"] = (int(request["edad"]) - scaler.mean) / scaler.std
        for name, encoder in bundle.encoding.encoders.items():
            values[name] = dict(map(reversed, enumerate(encoder.classes))).get(
                request[name].strip().upper()
            )
        margin = (
            np.dot([values[name] or 0 for name in FEATURES.names], bundle.weights)
            + bundle.intercept
        )
        assert row[2:6] == pytest.approx(
            [values[name] or 0 for name in row.__fields__[2:6]]
        )
        assert (row.margin, row.p_bajo) == pytest.approx(
            (margin, np.exp(-np.logaddexp(0, -margin)))
        )
        assert row.was_unknown == (None in values.values())
        if 18 <= int(request["edad"]) <= 90:
            matches_rule.append(
                (row.prediction == "Alto") == any(map(values.get, RULES.score_parts))
            )
    assert np.mean(matches_rule) >= 0.97

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Evaluation, "write_to", lambda *_: 1 / 0)
        training.train_and_serve(spark, medium_dir, tmp_path, features=["discapacidad"])
    assert store.load(store.served_name()) == bundle
    assert_same_rows(
        training.train_and_serve(
            spark, medium_dir, tmp_path, features=["discapacidad"]
        ).collect(),
        scored,
    )
    assert store.load(store.served_name()).terms == ("discapacidad",)


def test_training_on_selected_features_from_files_with_missing_columns(
    spark, odd_dir, tmp_path, caplog
):
    rng = random.Random(3)
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    # Synthetic sellers in two CSV dialects. The second file has no record ID column.
    sellers = [
        (rng.choice("FM"), rng.randrange(20, 80), rng.choice(["SI"] + ["NO"] * 8))
        for _ in range(200)
    ]
    lines_with_id = [
        f"{i};{gender};{age};{flag}"
        for i, (gender, age, flag) in enumerate(sellers[:100])
    ]
    (data_dir / "a.csv").write_text(
        "\n".join(["Nº;Género;Edad;Persona en discapacidad", *lines_with_id]),
        encoding="latin1",
    )
    lines_without_id = [f"{gender},{age},{flag}" for gender, age, flag in sellers[100:]]
    (data_dir / "b.csv").write_text(
        "\n".join(["GENERO,EDAD,PERSONA_EN_DISCAPACIDAD", *lines_without_id])
    )

    with pytest.raises(MissingFeatureError, match="lgbtiq.*available.*discapacidad"):
        training.train_on_export(spark, str(data_dir), features=["edad", "lgbtiq"])
    predictions = training.train_on_export(
        spark, str(data_dir), tmp_path / "out", features=["edad", "genero"]
    ).collect()
    assert "column resguardo_indigena is absent" in caplog.text
    assert Counter(row.split for row in predictions) == {"train": 160, "test": 40}
    bundle = BundleStore(spark, f"{tmp_path}/out").load("survey")
    ages = [age for _, age, _ in sellers]
    expected = [
        (
            i if i < 100 else None,
            "Alto" if age > 60 or flag == "SI" else "Bajo",
            np.dot(
                [(age - np.mean(ages)) / np.std(ages), gender == "M"], bundle.weights
            )
            + bundle.intercept,
        )
        for i, (gender, age, flag) in enumerate(sellers)
    ]
    assert bundle.terms == ("edad", "genero")
    assert_same_rows(
        [(row.record_id, row.nivel, row.margin) for row in predictions], expected
    )

    requests_df = read_table(spark, odd_dir, "form_requests")
    scored = training.train_and_score(
        str(data_dir), requests_df, tmp_path / "served", ["edad", "genero"]
    ).collect()
    assert scored and all(
        row.nacionalidad is None and row.edad is not None for row in scored
    )
    assert_same_rows(
        read_output(spark, tmp_path / "served", "rated").drop("row_no").collect(),
        predictions,
    )


def test_validation_folds_do_not_leak_into_encoding_or_oversampling(
    spark, odd_dir, tmp_path, monkeypatch
):
    captured = {}

    def grid_search_spy(
        train_df, validation_df, features, original=tuning.grid_search_on_samples
    ):
        captured.update(fitting=train_df.collect(), validation=validation_df.collect())
        return original(train_df, validation_df, features)

    monkeypatch.setattr(tuning, "grid_search_on_samples", grid_search_spy)
    predictions = retraining.train_without_leakage(spark, odd_dir, tmp_path).collect()
    for fold in range(5):
        train_rows = [row for row in captured["fitting"] if row.sample == fold]
        real_rows = [row for row in train_rows if row.case_id is not None]
        validation_ids = {
            row.case_id for row in captured["validation"] if row.sample == fold
        }
        assert validation_ids and not validation_ids & {
            row.case_id for row in real_rows
        }
        ages = [row.edad for row in real_rows]
        codes = {row.producto_que_vende for row in real_rows}
        assert (np.mean(ages), np.std(ages)) == pytest.approx(
            (0, 1), abs=1e-9
        ) and codes == set(range(len(codes)))
        parent_ids = {
            parent
            for row in train_rows
            if row.case_id is None
            for parent in (row.base_id, row.neighbour_id)
        }
        assert parent_ids and max(parent_ids) < sum(
            row.nivel == "Alto" for row in real_rows
        )

    scored = serving.score_cases(
        spark, odd_dir, BundleStore(spark, str(tmp_path)).load("cases")
    ).collect()
    p_bajo_by_id = {row.case_id: row.p_bajo for row in scored}
    assert [p_bajo_by_id[row.case_id] for row in predictions] == pytest.approx(
        [row.p_bajo for row in predictions]
    )


def test_held_out_cases_do_not_affect_the_leak_free_model(spark, medium_dir, tmp_path):
    cases = brute_force.load_encoded_cases(medium_dir)
    rows = retraining.train_without_leakage(spark, medium_dir).collect()
    is_test = cases.in_order(rows, "split") == "test"
    y = cases.labels == "Bajo"
    baseline_probs = brute_force.probability(cases.x, brute_force.fit_l2(cases.x, y))
    assert (
        brute_force.auc(y[is_test], cases.in_order(rows, "p_bajo")[is_test])
        >= brute_force.auc(y[is_test], baseline_probs[is_test]) - 0.03
    )

    test_ids = {row.case_id for row in rows if row.split == "test"}
    perturbed_cases = [
        row | ({"edad": 500.0, "genero": "AAA"} if row["case_id"] in test_ids else {})
        for row in read_table_rows(medium_dir, "reviewed_cases")
    ]
    rerun = retraining.train_without_leakage(
        spark, odd_tables.write(tmp_path, reviewed_cases=perturbed_cases)
    ).collect()
    assert_same_rows(
        *([row for row in result if row.split == "train"] for result in (rerun, rows))
    )


def test_oversampling_improves_minority_recall(spark, medium_dir):
    cases = brute_force.load_encoded_cases(medium_dir)
    y = cases.labels == "Bajo"
    expected_auc = brute_force.auc(
        y, brute_force.probability(cases.x, brute_force.fit_l2(cases.x, y))
    )
    oversampled, baseline = sorted(
        retraining.oversampling_effect(spark, medium_dir).collect()
    )
    assert baseline.n_train + baseline.n_test == len(
        y
    ) and oversampled.n_test == baseline.n_test == math.ceil(len(y) / 5)
    assert oversampled.n_train == pytest.approx(2 * 0.8 * y.sum(), abs=3)
    assert oversampled.minority_recall > baseline.minority_recall
    assert [baseline.auc, oversampled.auc] == pytest.approx(
        [expected_auc, expected_auc], abs=0.06
    )


def test_model_is_promoted_only_if_it_outperforms_the_current_one(
    spark, odd_dir, tmp_path
):
    cases = brute_force.load_encoded_cases(odd_dir)
    rows = retraining.retrain_and_promote(spark, odd_dir, tmp_path).collect()
    is_test = cases.in_order(rows, "split") == "test"
    y = cases.labels == "Bajo"
    p_new, p_current = (
        cases.in_order(rows, f"p_bajo_{name}") for name in ("new", "current")
    )
    assert p_new == pytest.approx(
        brute_force.probability(
            cases.x, brute_force.fit_l2(cases.x[~is_test], y[~is_test])
        ),
        abs=1e-6,
    )
    assert brute_force.weighted_f1(
        y[is_test], p_new[is_test] > 0.5
    ) > brute_force.weighted_f1(y[is_test], p_current[is_test] > 0.5)
    assert all(row.promoted for row in rows)
    assert_same_rows(
        read_output(spark, tmp_path, "test_metrics")
        .select("model", "accuracy", "weighted_f1")
        .collect(),
        [
            (
                name,
                (y == (p_bajo > 0.5))[is_test].mean(),
                brute_force.weighted_f1(y[is_test], p_bajo[is_test] > 0.5),
            )
            for name, p_bajo in {"new": p_new, "current": p_current}.items()
        ],
    )

    store = BundleStore(spark, str(tmp_path))
    promoted_name = store.served_name()
    rerun = retraining.retrain_and_promote(spark, odd_dir, tmp_path).collect()
    assert cases.in_order(rerun, "p_bajo_current") == pytest.approx(p_new)
    assert not rerun[0].promoted and store.served_name() == promoted_name


def test_failed_retraining_keeps_serving_the_current_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retraining, "_test_metrics", lambda *_: 1 / 0)
        retraining.retrain_and_promote(spark, odd_dir, tmp_path)
    store = BundleStore(spark, str(tmp_path))
    assert store.load(store.served_name()) == load_bundle(spark, odd_dir, "current")
    assert retraining.retrain_and_promote(spark, odd_dir, tmp_path).head().promoted

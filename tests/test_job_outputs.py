"""Test the outputs of the data preparation jobs and the CLI that runs them."""

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from tabwright import cli
from tabwright.operators.columns import MissingColumnsError
from tabwright.operators.stages import FittedColumns
from tabwright.plans import biometry, screenings, shell_neighbors, shells, thickness
from tabwright.sources.sinks import write_csv, write_tables
from tabwright.sources.tables import read_csv, read_table
from tests.helpers import assert_same_rows, to_sorted_pandas, read_pandas, rows

EXPECTED_OUTPUTS = {
    "screening_preprocess": "screenings_prepared rows_dropped columns_before columns_after",
    "screening_feature_review": "boxplots correlations",
    "screening_outcome_study": "summary correlations holdout_accuracy predictions prediction_arrays",
    "screening_knn_holdout": "held_out",
    "smote_oversample": "balanced",
    "silhouette_estimate": "",
    "screening_knn_submit": "predictions prediction_arrays",
    "shell_knn_submit": "predictions prediction_arrays",
    "insulin_by_age": "insulin_by_age",
    "robust_scale": "model",
    "one_hot_learned": "model",
    "knn_grid_search": "model best_setting",
    "shell_ratio_prepare": "shell_ratios maxima_before maxima_after boxplots_before boxplots_after",
    "thickness_clean": "thickness_clean funnel missing summary_before summary_after boxplots correlations",
}


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_cli_writes_result_and_all_reports(spark, small_tables, tmp_path, job):
    cli.main([job, small_tables, str(tmp_path)])
    assert {path.stem for path in tmp_path.iterdir()} == {
        "result",
        *EXPECTED_OUTPUTS[job].split(),
    }
    assert all(
        len(read_pandas(tmp_path, path.stem)) for path in tmp_path.glob("*.parquet")
    )


def test_job_parameters_are_exposed_as_cli_options(spark, small_tables, tmp_path):
    cli.main(["trial_top_settings", small_tables, str(tmp_path), "--k", "2"])
    assert read_pandas(tmp_path, "result").place.max() == 2
    assert "winsorize_approx" in cli.build_parser().format_help()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in jobs_doc] == []


def test_thickness_clean_accepts_csv_without_patient_columns(
    spark, small_tables, tmp_path
):
    scans_df = spark.read.parquet(f"{small_tables}/thickness_scans.parquet")
    write_csv(scans_df.drop("patient_id", "gender", "eye", "age"), str(tmp_path), "in")
    csv_result_df = thickness.thickness_clean(spark, str(tmp_path / "in.csv"))
    assert rows(csv_result_df) == rows(thickness.thickness_clean(spark, small_tables))


def test_exported_csv_matches_result(spark, small_tables, tmp_path):
    result_df = screenings.insulin_by_age(spark, small_tables, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path / "insulin_by_age.csv"))) == rows(
        result_df
    )


def test_union_of_train_and_test_splits_equals_input(spark, small_tables, tmp_path):
    assignments = to_sorted_pandas(
        screenings.holdout_split(spark, small_tables, str(tmp_path)), "row_id"
    )
    train_df, test_df = (
        read_table(spark, str(tmp_path), subset) for subset in ("train", "test")
    )
    assert rows(train_df.union(test_df)) == rows(
        read_table(spark, small_tables, "screenings")
    )
    assert (
        assignments[assignments.subset == "test"].row_id.tolist()
        == to_sorted_pandas(test_df, "row_id").row_id.tolist()
    )
    assert test_df.count() == -(-len(assignments) // 5)


def test_splits_and_folds_are_stratified_by_shell_type(spark, small_tables):
    assignments = to_sorted_pandas(
        shells.stratified_split(spark, small_tables), "row_id"
    )
    test_groups = assignments[assignments.subset == "test"].groupby("shell_type")
    assert test_groups.size().tolist() == test_groups.class_test_rows.max().tolist()
    assert test_groups.size().sum() == -(-len(assignments) // 5)
    folds = to_sorted_pandas(
        shells.repeated_stratified_folds(spark, small_tables), "row_id"
    )
    sizes = folds.groupby(["repeat_no", "shell_type", "fold"]).size().unstack()
    assert (
        len(folds) == 2 * len(assignments)
        and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    )


def test_reloaded_models_transform_and_inverse_transform(spark, small_tables, tmp_path):
    result_df = shells.frozen_impute_encode(spark, small_tables, str(tmp_path / "a"))
    transformed_df = PipelineModel.load(str(tmp_path / "a" / "model")).transform(
        shells.read_requests(spark, small_tables)
    )
    assert rows(transformed_df.select(result_df.columns)) == rows(result_df)

    scaled_df = biometry.standard_scale(spark, small_tables, str(tmp_path / "b"))
    restored_df = FittedColumns.load(str(tmp_path / "b" / "model")).inverse_transform(
        scaled_df
    )
    assert_same_rows(
        restored_df.toArrow(), biometry.read_eyes(spark, small_tables).toArrow()
    )


@pytest.mark.parametrize(
    "job", [shells.shell_ratio_prepare, shell_neighbors.knn_full_search]
)
def test_jobs_report_all_missing_columns(spark, small_tables, tmp_path, job):
    write_tables(
        str(tmp_path),
        shells=read_table(spark, small_tables, "shells").drop("shell_type", "height"),
    )
    with pytest.raises(MissingColumnsError, match=r"\['height', 'shell_type'\]"):
        job(spark, str(tmp_path))

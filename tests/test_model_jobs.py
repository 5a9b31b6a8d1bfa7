"""Test modelling jobs on the sample tables: holdout accuracy, leakage-free splits and report output."""

import numpy as np
import pandas as pd
import pytest
from tabwright.plans import shell_neighbors, shells, surgeries
from tabwright.plans.shells import FEATURES, MEASUREMENTS, RATIOS
from tests import brute_force
from tests.helpers import to_sorted_pandas, sort_by_seeded_hash, read_pandas, rows


def read_with_derived_features(input_dir, name):
    pdf = read_pandas(input_dir, name).drop_duplicates(
        "row_id" if name == "shells" else "request_id"
    )
    ratios = pd.DataFrame(
        {
            ratio: pdf[num] / pdf[denom] ** power
            for ratio, (num, denom, power) in RATIOS.items()
        }
    )
    return pdf.assign(
        **ratios.where(np.isfinite(ratios)), sex_m=pdf.sex == "M", sex_i=pdf.sex == "I"
    )


def usable(input_dir, name="shells"):
    return read_with_derived_features(input_dir, name).dropna(
        subset=[*MEASUREMENTS, *RATIOS, *["shell_type"] * (name == "shells")]
    )


def scaled(pdf, train):
    """Winsorize and standardize the features using statistics from the training set."""
    low, high = np.quantile(train[FEATURES.continuous], [0.05, 0.95], axis=0)
    values, train_values = (
        frame[FEATURES.all].to_numpy(float).clip([*low, 0, 0], [*high, 1, 1])
        for frame in (pdf, train)
    )
    return (values - train_values.mean(axis=0)) / train_values.std(axis=0)


def held_out(pdf):
    ids_by_class = sort_by_seeded_hash(pdf, "split").groupby("shell_type").row_id
    is_test = (
        ids_by_class.cumcount() < ids_by_class.transform("size") / 5
    ).sort_index()
    return pdf[~is_test], pdf[is_test]


def nearest_centroid_f1(train, test):
    predictions = brute_force.predict_nearest_centroid(
        scaled(train, train), train.shell_type.to_numpy(), scaled(test, train)
    )
    return brute_force.macro_f1(test.shell_type, predictions)


def test_pca_whiten_matches_direct_decomposition(spark, medium_tables):
    vectors = scaled(usable(medium_tables), usable(medium_tables))
    axes, variances = brute_force.principal_axes(vectors)
    n_components = np.searchsorted(np.cumsum(variances) / variances.sum(), 0.95) + 1
    actual = to_sorted_pandas(
        shells.pca_whiten(spark, medium_tables), "row_id", "component"
    ).whitened.to_numpy()
    assert np.allclose(
        actual,
        (vectors @ axes[:n_components].T / np.sqrt(variances[:n_components])).ravel(),
    )


def test_yeo_johnson_fits_maximum_likelihood_lambda_per_feature(spark, medium_tables):
    pdf = read_pandas(medium_tables, "shells")
    for name, group in to_sorted_pandas(
        shells.yeo_johnson(spark, medium_tables), "row_id"
    ).groupby("feature"):
        values, [power] = pdf[name].dropna().to_numpy(), group.fitted_power.unique()
        assert power == pytest.approx(
            brute_force.fit_yeo_johnson_lambda(values), abs=5e-4
        )
        assert np.allclose(
            group.scaled, brute_force.z_scores(brute_force.yeo_johnson(values, power))
        )


def test_approx_quantiles_and_winsorization_bounds_are_within_rank_error(
    spark, medium_tables
):
    pdf = read_with_derived_features(medium_tables, "shells")
    clipped = to_sorted_pandas(shells.winsorize_approx(spark, medium_tables), "row_id")
    estimates = [
        (name, pct, estimate)
        for name, pct, _, estimate in rows(shells.describe_approx(spark, medium_tables))
    ]
    assert len(estimates) == 55
    for name in MEASUREMENTS:
        estimates += [(name, 5, clipped[name].min()), (name, 95, clipped[name].max())]
        assert clipped[name].equals(
            pdf[name].clip(clipped[name].min(), clipped[name].max())
        )
    for name, pct, estimate in estimates:
        values = np.sort(pdf[name].dropna())
        low, high = (
            int((pct / 100 + error) * len(values)) for error in (-0.001, 0.001)
        )
        assert values[low - 1] <= estimate <= values[high]


def test_nested_cv_accepts_custom_fold_counts_and_repeats(spark, small_tables):
    cv_df = shell_neighbors.knn_nested_cv(
        spark, small_tables, outer_folds=2, inner_folds=3, repeats=2
    )
    actual = to_sorted_pandas(cv_df, "outer_fold")
    assert actual.outer_fold.tolist() == [
        0,
        1,
        2,
        3,
    ] and actual.n_test.sum() == 2 * len(usable(small_tables))
    assert actual.inner_f1[:2].tolist() != actual.inner_f1[2:].tolist()


def test_smote_balances_classes_by_interpolating_same_class_neighbors(
    spark, medium_tables
):
    pdf = (
        read_pandas(medium_tables, "shells")
        .dropna(subset=[*MEASUREMENTS, "shell_type"])
        .set_index("row_id")
    )
    class_counts = pdf.shell_type.value_counts()
    synthetic = to_sorted_pandas(
        shells.smote_oversample(spark, medium_tables), "synthetic_no"
    )
    assert set(synthetic.shell_type) == set(class_counts.index[1:])
    for shell_type, group in synthetic.groupby("shell_type"):
        class_rows = pdf[pdf.shell_type == shell_type][MEASUREMENTS]
        bases = class_rows.loc[group.base_id].to_numpy()
        neighbors = class_rows.loc[group.neighbor_id].to_numpy()
        knn_ids = brute_force.find_nearest_neighbors(
            bases, class_rows.to_numpy(), class_rows.index.to_numpy(), 6
        )
        assert group.synthetic_no.tolist() == list(
            range(1, class_counts.max() - len(class_rows) + 1)
        )
        assert all(
            neighbor in set(ids) - {base}
            for base, neighbor, ids in zip(group.base_id, group.neighbor_id, knn_ids)
        )
        assert np.allclose(
            group[MEASUREMENTS], bases + group[["gap"]].to_numpy() * (neighbors - bases)
        )


def test_silhouette_estimates_are_close_to_exact_scores(spark, medium_tables):
    pdf = read_pandas(medium_tables, "shells").dropna(
        subset=[*MEASUREMENTS, "shell_type"]
    )
    exact = brute_force.silhouettes(
        brute_force.z_scores(pdf[MEASUREMENTS].to_numpy()), pdf.shell_type.to_numpy()
    )
    by_type = pdf.assign(exact=exact).groupby("shell_type").exact
    actual = to_sorted_pandas(
        shells.silhouette_estimate(spark, medium_tables), "shell_type"
    )
    assert actual.n_rows.tolist() == by_type.size().tolist()
    assert actual.group_silhouette.to_numpy() == pytest.approx(
        by_type.mean().to_numpy(), abs=0.02
    )
    assert actual.overall_silhouette.to_numpy() == pytest.approx(exact.mean(), abs=0.01)


def test_samples_two_surgeries_per_lens_model_with_enough_rows(spark, medium_tables):
    lens_models = (
        read_pandas(medium_tables, "lens_surgeries").set_index("row_id").lens_model
    )
    actual = to_sorted_pandas(
        surgeries.sample_per_group(spark, medium_tables), "lens_model", "draw_no"
    )
    sizes = lens_models.value_counts()
    expected = [
        [name, draw, size]
        for name, size in sorted(sizes[sizes > 1].items())
        for draw in (1, 2)
    ]
    assert actual[["lens_model", "draw_no", "group_size"]].values.tolist() == expected
    assert (
        actual.row_id.is_unique
        and lens_models[actual.row_id].tolist() == actual.lens_model.tolist()
    )


def test_surgery_outcome_job_evaluates_holdout_and_writes_predictions(
    spark, medium_tables, tmp_path
):
    pdf = read_pandas(medium_tables, "lens_surgeries")
    labelled = sort_by_seeded_hash(pdf.dropna(subset="success"), "split")
    train = labelled[-(-len(labelled) // 5) :]
    to_score = pdf.drop(train.index)
    imputed = pdf[surgeries.NUMERIC_FEATURES].fillna(
        train[surgeries.NUMERIC_FEATURES].median()
    )
    vectors = brute_force.z_scores(imputed.to_numpy())
    inputs = (
        vectors[train.index],
        train.success.to_numpy(),
        np.ones(len(train)),
        vectors[to_score.index],
    )
    baseline = brute_force.logistic_probabilities(*inputs).argmax(axis=1)
    actual = to_sorted_pandas(
        surgeries.surgery_outcome_submit(spark, medium_tables, str(tmp_path)), "row_id"
    )
    is_holdout = actual.row_role == "held_out"
    accuracy = (actual.prediction == actual.success)[is_holdout].mean()
    assert actual.row_id.tolist() == to_score.row_id.tolist() and is_holdout.equals(
        actual.success.notna()
    )
    assert (
        accuracy > (baseline == actual.success)[is_holdout].mean() - 0.04
        and (baseline == actual.prediction).mean() > 0.8
    )
    assert read_pandas(tmp_path, "holdout_scores").accuracy[0] == pytest.approx(
        accuracy
    )
    assert (
        spark.read.json(str(tmp_path / "predictions.json")).count()
        == (~is_holdout).sum()
    )

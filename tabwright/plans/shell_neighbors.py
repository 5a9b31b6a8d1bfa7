"""k-NN jobs on the shells dataset: similarity join, classification, grid search and nested cross-validation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tabwright.functions.vectors import assemble_vector
from tabwright.operators import knn_search, metrics, splits
from tabwright.operators.boosting import BoostedModel
from tabwright.operators.cleaning import drop_null_rows
from tabwright.operators.knn_model import KnnModel
from tabwright.operators.knn_search import KnnGrid, KnnSetting
from tabwright.operators.neighbors import nearest_neighbors, explode_neighbors
from tabwright.operators.points import StandardizedPoints
from tabwright.operators.voting import (
    WEIGHTINGS,
    WeightRule,
    knn_classify,
    vote_by_weighting,
)
from tabwright.plans import shells
from tabwright.plans.shells import FEATURES, LABEL, MEASUREMENTS
from tabwright.runtime import checkpoint, make_scratch_path, repartition_and_checkpoint
from tabwright.sources.sinks import write_predictions, write_tables

# Untuned baseline: 31 neighbours, Manhattan distance and inverse-distance weighting.
BASELINE = KnnSetting(k=31, p=1.0, weighting="distance")
SHELL_COLUMN_MAPPING = {"id": "row_id", "label": LABEL}


def load_features(spark: SparkSession, source: str) -> DataFrame:
    """Load ``id``, ``label`` and the unscaled features of the shells with no missing values."""
    features_df = PipelineModel(shells.build_feature_stages()).transform(
        shells.read_labelled_shells(spark, source)
    )
    return features_df.selectExpr("row_id AS id", f"{LABEL} AS label", *FEATURES.all)


def build_cv_splits(df: DataFrame, folds: int, repeats: int = 1) -> DataFrame:
    """Build repeated stratified k-fold splits, one per fold and repeat."""
    return splits.build_repeated_kfold_splits(df, "id", "label", folds, repeats)


def build_holdout_split(df: DataFrame) -> DataFrame:
    """Build a single stratified split that holds out 20% of each class, rounded up."""
    split_df = splits.stratified_holdout(
        df, "id", "label", quota_rule=splits.ceiling_quotas
    )
    return repartition_and_checkpoint(
        split_df.drop("class_test_rows").withColumn("split", lit(0)), "id", df.count()
    )


def write_evaluation(predictions_df: DataFrame, output: str) -> None:
    """Write the classification report, confusion matrix and overall metrics for ``label`` vs ``prediction``."""
    counts_df = checkpoint(
        metrics.confusion_counts(predictions_df, "label", "prediction")
    )
    write_tables(
        output,
        class_report=metrics.classification_report(counts_df),
        confusion=metrics.confusion_matrix(counts_df),
        scores=metrics.overall_scores(counts_df),
    )


def score_splits(predictions_df: DataFrame) -> DataFrame:
    """Compute the overall metrics for each split, keeping any model metadata columns."""
    group_cols = predictions_df.drop("id", "label", "prediction").columns
    scores_df = metrics.overall_scores(
        metrics.confusion_counts(predictions_df, "label", "prediction", group_cols),
        group_cols,
    )
    return scores_df.withColumnRenamed("n_rows", "n_test")


def fit_knn(spark: SparkSession, source: str, params: KnnSetting) -> KnnModel:
    """Fit a k-NN classifier and its preprocessing on all valid labelled shells."""
    return KnnModel.fit(
        shells.read_shells(spark, source),
        "row_id",
        LABEL,
        shells.build_feature_stages(),
        FEATURES,
        params,
    )


def submit(
    model: KnnModel | BoostedModel, requests_df: DataFrame, output: str | None
) -> DataFrame:
    """Save the model, reload it and score every request. Invalid requests get a null prediction."""
    spark = requests_df.sparkSession
    model_path = f"{output}/model" if output else make_scratch_path(spark, "model")
    model.save(model_path)
    predictions_df = model.load(spark, model_path).predict(requests_df, "request_id")
    scored_df = requests_df.select("request_id").join(
        predictions_df, "request_id", "left"
    )
    if output:
        scored_df = checkpoint(scored_df)
        write_predictions(scored_df, output, ["request_id"])
    return scored_df


def knn_join(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Find the exact k nearest reference shells for each request, using standardised measurements."""
    reference = StandardizedPoints(
        drop_null_rows(shells.read_shells(spark, source), MEASUREMENTS),
        "row_id",
        MEASUREMENTS,
    )
    requests_df = reference.scaler.transform(
        drop_null_rows(shells.read_requests(spark, source), MEASUREMENTS)
    )
    neighbors_df = nearest_neighbors(
        requests_df.select(expr("request_id AS id"), assemble_vector(MEASUREMENTS)),
        reference.points(),
        k,
    )
    return explode_neighbors(neighbors_df).withColumnsRenamed(
        {"id": "request_id", "neighbor_id": "row_id"}
    )


def shell_knn_submit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each request with k-NN (k=3) on unscaled measurements and encoded sex, as a baseline.

    If ``output`` is set, write the predictions as JSON.
    """
    encode = shells.build_sex_encoder().transform
    train_df = encode(shells.read_shells(spark, source))
    requests_df = encode(shells.read_requests(spark, source))
    scored_df = knn_classify(
        train_df,
        requests_df,
        [*MEASUREMENTS, *shells.SEX_INDICATORS],
        LABEL,
        "row_id",
        "request_id",
    )
    scored_df = scored_df.select("request_id", "prediction")
    if output:
        scored_df = checkpoint(scored_df)
        write_predictions(scored_df, output, ["request_id"])
    return scored_df


def knn_weighted_vote(
    spark: SparkSession, source: str, rules: dict[str, WeightRule] | None = None
) -> DataFrame:
    """Classify each request with k-NN (k=31) for four Minkowski orders and several distance weighting rules.

    ``rules`` overrides the built-in inverse-distance weighting rules.
    """
    train_df = shells.read_labelled_shells(spark, source)
    preprocess = (
        Pipeline(stages=shells.build_scaled_feature_stages()).fit(train_df).transform
    )
    vector_col = assemble_vector(FEATURES.all)
    reference_df = preprocess(train_df).select(
        expr("row_id AS id"), vector_col, col(LABEL).alias("label")
    )
    requests_df = preprocess(shells.read_requests(spark, source)).select(
        expr("request_id AS id"), vector_col
    )
    neighbors_df = nearest_neighbors(
        requests_df, reference_df, BASELINE.k, KnnGrid().orders
    )
    predictions_df = vote_by_weighting(
        neighbors_df,
        rules or {name: rule for name, rule in WEIGHTINGS.items() if rule.exponent},
    )
    return predictions_df.selectExpr("id AS request_id", "p", "weighting", "prediction")


def knn_cross_validate(spark: SparkSession, source: str, folds: int = 10) -> DataFrame:
    """Cross-validate the weighted k-NN baseline (k=31), refitting winsorisation and scaling in each fold."""
    params_by_fold = dict.fromkeys(range(folds), BASELINE)
    predictions_df = knn_search.predict_splits(
        build_cv_splits(load_features(spark, source), folds), FEATURES, params_by_fold
    )
    scores_df = score_splits(predictions_df).selectExpr(
        "split AS fold", "n_test", "n_correct", "macro_f1"
    )
    return metrics.with_fold_spread(scores_df)


def knn_grid_search(
    spark: SparkSession, source: str, output: str | None = None, folds: int = 5
) -> DataFrame:
    """Score 600 combinations of k, Minkowski order and weighting by cross-validated macro-F1, and flag the best.

    If ``output`` is set, write the best hyperparameters and a ``KnnModel`` refitted with them on all rows.
    """
    features_df = load_features(spark, source).withColumn("study", lit(0))
    scores_df = checkpoint(
        knn_search.score_grid(features_df, FEATURES, KnnGrid(), folds, "fold")
    )
    best_df = knn_search.best_settings(scores_df)
    param_cols = ["k", "p", "weighting"]
    if output and (best_row := best_df.first()):
        fit_knn(spark, source, KnnSetting.from_row(best_row)).save(f"{output}/model")
        write_tables(output, best_setting=best_df.select(*param_cols, "mean_f1"))
    is_best = struct(*param_cols) == best_df.select(struct(*param_cols)).scalar()
    return scores_df.select(*param_cols, "mean_f1", is_best.alias("is_best"))


def knn_nested_cv(
    spark: SparkSession,
    source: str,
    outer_folds: int = 5,
    inner_folds: int = 5,
    repeats: int = 1,
) -> DataFrame:
    """Evaluate the tuned classifier with nested cross-validation to avoid selection bias.

    The grid search runs inside each outer fold. Each repeat generates new outer folds, numbered
    consecutively across repeats.
    """
    outer_splits_df = build_cv_splits(
        load_features(spark, source), outer_folds, repeats
    )
    predictions_df = knn_search.search_and_predict(
        outer_splits_df, outer_folds * repeats, FEATURES, KnnGrid(), inner_folds
    )
    scores_df = score_splits(predictions_df)
    columns = [
        "split AS outer_fold",
        "k",
        "p",
        "weighting",
        "cv_f1 AS inner_f1",
        "n_test",
        "macro_f1",
    ]
    return metrics.with_fold_spread(scores_df.selectExpr(*columns, "balanced_accuracy"))


def knn_full_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: KnnGrid = knn_search.FULL_GRID,
) -> DataFrame:
    """Run the full grid search and predict a holdout set with the best hyperparameters.

    The default grid has 10,800 combinations, including oversampling, scaler and whitening options.
    If ``output`` is set, write the best model's classification report, confusion matrix and overall metrics.
    """
    predictions_df = knn_search.search_and_predict(
        build_holdout_split(load_features(spark, source)), 1, FEATURES, grid, folds=10
    )
    if output:
        predictions_df = checkpoint(predictions_df)
        write_evaluation(predictions_df, output)
    return predictions_df.drop("split").withColumnsRenamed(SHELL_COLUMN_MAPPING)


def shell_tuned_knn_submit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folds: int = 10,
    grid: KnnGrid = knn_search.FULL_GRID,
) -> DataFrame:
    """Run the full grid search on the labelled shells, then save the best model and score every request with it.

    The default grid has 10,800 combinations. If ``output`` is set, write the model (loadable with
    ``KnnModel.load``) and the predictions as JSON.
    """
    features_df = load_features(spark, source).withColumn("study", lit(0))
    requests_df = shells.read_requests(spark, source)
    best_df = knn_search.best_settings(
        knn_search.score_grid(features_df, FEATURES, grid, folds, "fold")
    )
    best_df = best_df.drop("study").withColumnRenamed("mean_f1", "cv_f1")
    if (best_row := best_df.first()) is None:
        raise ValueError(f"Too few usable shells have a {LABEL} to tune on")
    scored_df = submit(
        fit_knn(spark, source, KnnSetting.from_row(best_row)), requests_df, output
    )
    return scored_df.withColumns(
        {
            field.name: lit(best_row[field.name]).cast(field.dataType)
            for field in best_df.schema
        }
    )


JOBS = (
    knn_join,
    shell_knn_submit,
    knn_weighted_vote,
    knn_cross_validate,
    knn_grid_search,
    knn_nested_cv,
    knn_full_search,
    shell_tuned_knn_submit,
)

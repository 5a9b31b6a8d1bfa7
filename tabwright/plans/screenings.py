"""Clinical screening jobs: preprocessing, feature selection and k-NN classification of the outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, desc_nulls_last, expr, lit

from tabwright.operators import profile
from tabwright.operators.cleaning import (
    drop_null_rows,
    drop_exact_duplicates,
    drop_sparse_rows,
    funnel,
    null_count,
)
from tabwright.operators.columns import drop_columns
from tabwright.operators.encoding import AnovaSelector
from tabwright.operators.groups import group_extremes
from tabwright.operators.ordering import top_k
from tabwright.operators.scaling import (
    MaxNormalizer,
    MedianImputer,
    QuartileScaler,
    Winsorizer,
)
from tabwright.operators.splits import random_holdout, split_train_test
from tabwright.operators.voting import knn_classify
from tabwright.runtime import checkpoint, create_local_df
from tabwright.sources.sinks import (
    write_csv,
    write_model,
    write_predictions,
    write_tables,
)
from tabwright.sources.tables import read_table

FEATURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
]
LABEL = "outcome"
MAX_NULLS = 2
# Insulin is missing from most visits, so no model uses it.
MODEL_FEATURES = [name for name in FEATURES if name != "insulin"]
HOLDOUT_FEATURES = [name for name in MODEL_FEATURES if name != "skin_thickness"]
STUDY_FEATURES = [name for name in MODEL_FEATURES if name != "blood_pressure"]


def read_screenings(spark: SparkSession, source: str) -> DataFrame:
    """Read the ID, features and label of each screening visit."""
    return read_table(spark, source, "screenings", ["row_id", *FEATURES, LABEL])


def read_requests(
    spark: SparkSession, source: str, features: Sequence[str]
) -> DataFrame:
    """Read the scoring requests and drop exact duplicates."""
    return drop_exact_duplicates(
        read_table(spark, source, "screening_requests", ["request_id", *features])
    )


def filter_training_rows(screenings_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null label and at most ``MAX_NULLS`` missing features."""
    return drop_sparse_rows(drop_null_rows(screenings_df, [LABEL]), FEATURES, MAX_NULLS)


def build_cleaning_pipeline(features: Sequence[str]) -> Pipeline:
    """Build a pipeline that imputes the median, winsorises at 5% and 95%, then divides by the maximum."""
    return Pipeline(
        stages=[
            stage(inputCols=list(features))
            for stage in (MedianImputer, Winsorizer, MaxNormalizer)
        ]
    )


def classify(
    preprocessor: PipelineModel,
    train_df: DataFrame,
    query_df: DataFrame,
    query_id_col: str,
) -> DataFrame:
    """Classify the query rows with k-NN (k=3) after applying the same fitted preprocessing to both inputs.

    A feature that was entirely null in training is null after preprocessing and does not affect distances.
    """
    features = preprocessor.stages[0].getInputCols()
    clean_train_df, clean_query_df = (
        preprocessor.transform(df).fillna(0.0, features) for df in (train_df, query_df)
    )
    return knn_classify(
        clean_train_df, clean_query_df, features, LABEL, "row_id", query_id_col
    )


def screening_preprocess(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Preprocess the screenings: drop sparse rows and the insulin column, then impute, winsorise and normalise.

    If ``output`` is set, write the result as CSV, the dropped row count and column profiles before and after.
    """
    raw_df = read_screenings(spark, source)
    filtered_df = drop_columns(
        drop_sparse_rows(raw_df, [*FEATURES, LABEL], MAX_NULLS), ["insulin"]
    )
    prepared_df = (
        build_cleaning_pipeline(MODEL_FEATURES).fit(filtered_df).transform(filtered_df)
    )
    if output:
        write_csv(prepared_df, output, "screenings_prepared")
        stage_counts = {
            "raw": count("*"),
            "dense": count_if(null_count([*FEATURES, LABEL]) <= MAX_NULLS),
        }
        write_tables(
            output,
            rows_dropped=funnel(raw_df, stage_counts),
            columns_before=profile.column_profile(raw_df),
            columns_after=profile.column_profile(prepared_df),
        )
    return prepared_df


def screening_feature_review(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the preprocessed features by ANOVA F-score and select the top three.

    If ``output`` is set, write the box plot statistics and correlation matrix of the preprocessed columns.
    """
    prepared_df = screening_preprocess(spark, source)
    selector = AnovaSelector(inputCols=MODEL_FEATURES, labelCol=LABEL, k=3).fit(
        prepared_df
    )
    if output:
        columns = [*MODEL_FEATURES, LABEL]
        write_tables(
            output,
            boxplots=profile.boxplot(prepared_df, columns),
            correlations=profile.correlation_matrix(prepared_df, columns),
        )
    return create_local_df(
        spark,
        selector.ranking(),
        "feature string, f_score double, place int, selected boolean",
    )


def screening_outcome_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the features by correlation with the outcome to identify candidates for removal.

    If ``output`` is set, write summary statistics and correlations of the imputed data, the holdout
    accuracy of a model that excludes insulin and blood pressure, and that model's predictions as JSON.
    """
    filtered_df = drop_sparse_rows(
        read_screenings(spark, source), [*FEATURES, LABEL], MAX_NULLS
    )
    imputed_df = (
        MedianImputer(inputCols=["glucose", "blood_pressure", "skin_thickness", "bmi"])
        .fit(filtered_df)
        .transform(filtered_df)
    )
    if output:
        write_tables(
            output,
            summary=profile.describe(imputed_df, [*FEATURES, LABEL]),
            correlations=profile.correlation_matrix(imputed_df, [*FEATURES, LABEL]),
            holdout_accuracy=screening_study_accuracy(spark, source),
        )
        _score_requests(
            filter_training_rows(filtered_df),
            read_requests(spark, source, STUDY_FEATURES),
            STUDY_FEATURES,
            output,
        )
    correlations_df = profile.target_correlation(imputed_df, FEATURES, LABEL)
    return top_k(correlations_df, len(FEATURES), [desc_nulls_last("r"), "feature"])


def screening_study_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the study's classifier, which excludes insulin and blood pressure, on a 20% holdout set."""
    return _evaluate_holdout_accuracy(
        filter_training_rows(read_screenings(spark, source)), STUDY_FEATURES
    )


def screening_knn_holdout(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Evaluate k-NN (k=3) on a 20% holdout set, fitting the preprocessing and model on the training set only.

    If ``output`` is set, write the prediction for each holdout row.
    """
    return _evaluate_holdout_accuracy(
        filter_training_rows(read_screenings(spark, source)), HOLDOUT_FEATURES, output
    )


def screening_knn_submit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each request's outcome with k-NN (k=3). If ``output`` is set, write the predictions as JSON."""
    train_df = filter_training_rows(read_screenings(spark, source))
    return _score_requests(
        train_df, read_requests(spark, source, MODEL_FEATURES), MODEL_FEATURES, output
    )


def corr_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the raw clinical columns using pairwise-complete observations."""
    return profile.correlation_matrix(
        read_screenings(spark, source), [*FEATURES, LABEL]
    )


def insulin_by_age(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the min and max insulin by age and outcome. If ``output`` is set, write the result as CSV."""
    visits_df = drop_null_rows(
        read_table(spark, source, "screenings", ["age", LABEL, "insulin"]),
        ["age", LABEL],
    )
    ranges_df = group_extremes(visits_df, ["age", LABEL], "insulin")
    if output:
        write_csv(ranges_df.orderBy("age", LABEL), output, "insulin_by_age")
    return ranges_df


def holdout_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Randomly assign exactly 20% of the rows, rounded up, to the test set.

    If ``output`` is set, write the train and test sets with all their columns.
    """
    split_df = random_holdout(read_table(spark, source, "screenings"), "row_id")
    if output:
        train_df, test_df = split_train_test(split_df)
        write_tables(output, train=train_df, test=test_df)
    return split_df.selectExpr("row_id", "IF(is_test, 'test', 'train') AS subset")


def robust_scale(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Scale requests by the screenings' median and IQR. If ``output`` is set, save the fitted scaler."""
    scaler = QuartileScaler(inputCols=FEATURES).fit(read_screenings(spark, source))
    if output:
        write_model(scaler, output)
    return scaler.transform(read_requests(spark, source, FEATURES))


def _evaluate_holdout_accuracy(
    labelled_df: DataFrame, features: Sequence[str], output: str | None = None
) -> DataFrame:
    train_df, test_df = split_train_test(
        checkpoint(
            random_holdout(labelled_df.select("row_id", *features, LABEL), "row_id")
        )
    )
    predictions_df = classify(
        build_cleaning_pipeline(features).fit(train_df), train_df, test_df, "row_id"
    )
    if output:
        predictions_df = checkpoint(predictions_df)
        write_tables(output, held_out=predictions_df)
    return predictions_df.agg(
        lit(train_df.count()).cast("long").alias("n_train"),
        expr("count(*) AS n_test"),
        expr(f"count_if(prediction = {LABEL}) AS n_correct"),
        expr(f"try_divide(count_if(prediction = {LABEL}), count(*)) AS accuracy"),
    )


def _score_requests(
    train_df: DataFrame,
    requests_df: DataFrame,
    features: Sequence[str],
    output: str | None,
) -> DataFrame:
    scored_df = classify(
        build_cleaning_pipeline(features).fit(train_df),
        train_df,
        requests_df,
        "request_id",
    ).select("request_id", "prediction")
    if output:
        scored_df = checkpoint(scored_df)
        write_predictions(scored_df, output, ["request_id"])
    return scored_df


JOBS = (
    screening_preprocess,
    screening_feature_review,
    screening_outcome_study,
    screening_study_accuracy,
    screening_knn_holdout,
    screening_knn_submit,
    corr_matrix,
    insulin_by_age,
    holdout_split,
    robust_scale,
)

"""Lens surgery jobs: reports per lens model and a classifier that predicts surgery success."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.operators import groups, metrics
from tabwright.operators.cleaning import drop_null_rows
from tabwright.operators.encoding import LevelEncoder
from tabwright.operators.logistic import fit_logistic
from tabwright.operators.scaling import MedianImputer, ZScoreScaler
from tabwright.operators.splits import random_holdout, split_train_test
from tabwright.runtime import map_concurrently
from tabwright.sources.sinks import write_model, write_predictions, write_tables
from tabwright.sources.tables import read_table

NUMERIC_FEATURES = ["age", "sf", "diopter", "al", "acd", "wtw", "k1", "k2", "k_mean"]
CATEGORICAL_FEATURES = ["sex", "lens_model"]
LABEL = "success"
NUM_HASHED_FEATURES = 2_048


def group_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the frequency of each lens model and the mean and variance of its numeric features."""
    return groups.group_profile(
        _read_surgeries_with_lens_model(spark, source, NUMERIC_FEATURES),
        "lens_model",
        NUMERIC_FEATURES,
    )


def sample_per_group(spark: SparkSession, source: str) -> DataFrame:
    """Deterministically sample two surgeries for each lens model that has at least two."""
    sampled_df = groups.sample_per_group(
        _read_surgeries_with_lens_model(spark, source, ["row_id"]),
        "lens_model",
        "row_id",
        2,
    )
    return sampled_df.select("lens_model", "draw_no", "row_id", "group_size")


def one_hot_learned(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode ``lens_model`` using the categories in labelled rows. Save the encoder to ``output`` if set."""
    surgeries = read_table(
        spark, source, "lens_surgeries", ["row_id", "lens_model", LABEL]
    )
    encoder = LevelEncoder(inputCol="lens_model", dropFirst=True).fit(
        drop_null_rows(surgeries, [LABEL])
    )
    if output:
        write_model(encoder, output)
    return encoder.transform(surgeries).select(
        "row_id", "indicators", encoder.hot_name().alias("hot_column")
    )


def surgery_outcome_submit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate a logistic regression on a 20% holdout, then refit it to predict success for unlabelled surgeries.

    If ``output`` is set, write the holdout scores, the refitted model and its predictions as JSON.
    """
    surgeries = read_table(
        spark,
        source,
        "lens_surgeries",
        ["row_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL],
    )
    labelled_df = drop_null_rows(surgeries, [LABEL])
    train_df, test_df = split_train_test(random_holdout(labelled_df, "row_id"))
    validation_model, final_model = map_concurrently(
        spark, _fit, [train_df, labelled_df]
    )
    holdout_predictions = validation_model.transform(test_df)
    predictions = final_model.transform(surgeries.filter(col(LABEL).isNull()))
    if output:
        counts = metrics.confusion_counts(holdout_predictions, LABEL, "prediction")
        write_tables(output, holdout_scores=metrics.overall_scores(counts))
        write_predictions(predictions, output, ["row_id"])
        write_model(final_model, output)
    role_expr = f"IF({LABEL} IS NULL, 'scored', 'held_out') AS row_role"
    return holdout_predictions.unionByName(predictions).selectExpr(
        "row_id", role_expr, LABEL, "prediction"
    )


def _fit(train: DataFrame) -> PipelineModel:
    # Feature hashing keeps the vector size fixed regardless of the cardinality of the free-text categories.
    hasher = FeatureHasher(
        inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    stages = [
        MedianImputer(inputCols=NUMERIC_FEATURES),
        ZScoreScaler(inputCols=NUMERIC_FEATURES),
        hasher,
    ]
    return fit_logistic(train, LABEL, stages, balanced=False)


def _read_surgeries_with_lens_model(
    spark: SparkSession, source: str, columns: list[str]
) -> DataFrame:
    return drop_null_rows(
        read_table(spark, source, "lens_surgeries", ["lens_model", *columns]),
        ["lens_model"],
    )


JOBS = (group_profile, sample_per_group, one_hot_learned, surgery_outcome_submit)

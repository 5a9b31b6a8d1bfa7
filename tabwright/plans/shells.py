"""Jobs that profile, split and preprocess shell measurements, and the feature sets shared by the models."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from tabwright.operators import profile, splits
from tabwright.operators.cleaning import (
    Ratio,
    add_ratios,
    drop_null_rows,
    drop_exact_duplicates,
    exclude_rows,
)
from tabwright.operators.columns import melt
from tabwright.operators.encoding import DeclaredIndicators, ModeImputer, RatioFeatures
from tabwright.operators.groups import with_class_weights
from tabwright.operators.oversampling import balanced_table, synthetic_rows
from tabwright.operators.pca import PrincipalComponents
from tabwright.operators.points import StandardizedPoints
from tabwright.operators.power import YeoJohnsonScaler
from tabwright.operators.preparation import Features
from tabwright.operators.scaling import (
    MaxNormalizer,
    MedianImputer,
    Winsorizer,
    ZScoreScaler,
)
from tabwright.operators.silhouette import estimate_by_label, exact_silhouettes
from tabwright.runtime import checkpoint
from tabwright.sources.sinks import write_csv, write_model, write_tables
from tabwright.sources.tables import read_table

MEASUREMENTS = [
    "shell_length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
]
LABEL = "shell_type"
# Ratio features describing a shell's shape and weight composition.
RATIOS = {
    "bmi": Ratio("whole_weight", "height", power=2),
    "length_dia_ratio": Ratio("shell_length", "diameter"),
    "meat_yield": Ratio("shucked_weight", "whole_weight"),
    "shell_ratio": Ratio("shell_weight", "whole_weight"),
}
SEX_INDICATORS = {"sex_f": "F", "sex_i": "I", "sex_m": "M"}
# The ratios replace the six measurements they are derived from. F is the reference category for sex.
FEATURES = Features(
    continuous=["viscera_weight", *RATIOS], indicators=["sex_m", "sex_i"]
)
# Shells with known measurement errors.
EXCLUDED_IDS = [2134]
RANK_ERROR = 0.001


def read_shells(spark: SparkSession, source: str) -> DataFrame:
    """Read all shells, including unlabelled ones."""
    return read_table(spark, source, "shells", ["row_id", "sex", *MEASUREMENTS, LABEL])


def read_labelled_shells(spark: SparkSession, source: str) -> DataFrame:
    """Read the shells with a non-null label."""
    return drop_null_rows(read_shells(spark, source), [LABEL])


def read_complete_shells(spark: SparkSession, source: str) -> DataFrame:
    """Read the labelled shells that have all seven measurements."""
    return drop_null_rows(read_labelled_shells(spark, source), MEASUREMENTS)


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read the shell scoring requests and drop exact duplicates."""
    return drop_exact_duplicates(
        read_table(
            spark, source, "shell_requests", ["request_id", "sex", *MEASUREMENTS]
        )
    )


def build_sex_encoder() -> DeclaredIndicators:
    """Build a one-hot encoder for the three predefined sex categories."""
    return DeclaredIndicators(inputCol="sex", levels=SEX_INDICATORS)


def build_feature_stages() -> list:
    """Build stateless stages that derive ``FEATURES`` and drop rows with missing measurements or undefined ratios."""
    return [
        RatioFeatures(ratios=RATIOS, required=[*MEASUREMENTS, *RATIOS]),
        build_sex_encoder(),
    ]


def build_scaled_feature_stages() -> list:
    """Extend ``build_feature_stages`` with winsorizing at the 5th and 95th percentiles and z-score scaling."""
    return [
        *build_feature_stages(),
        Winsorizer(inputCols=FEATURES.continuous),
        ZScoreScaler(inputCols=FEATURES.all),
    ]


def build_imputation_stages(group_col: str | None = None) -> list:
    """Build stages that derive the ratios and impute nulls without dropping rows, fitted per ``group_col`` if set."""
    return [
        RatioFeatures(ratios=RATIOS),
        MedianImputer(inputCols=[*MEASUREMENTS, *RATIOS], groupCol=group_col),
        ModeImputer(inputCols=["sex"], groupCol=group_col),
    ]


def shell_ratio_prepare(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the table of winsorized, normalised ratio features, excluding shells with known measurement errors.

    If ``output`` is set, write the table as CSV, plus each feature's box plot and argmax row before and after scaling.
    """
    shells = build_sex_encoder().transform(
        exclude_rows(read_shells(spark, source), "row_id", EXCLUDED_IDS)
    )
    columns = FEATURES.continuous
    ratios_df = add_ratios(shells, RATIOS, on_invalid="drop").select(
        "row_id", *columns, "sex_i", "sex_m", LABEL
    )
    scaling_pipeline = Pipeline(
        stages=[Winsorizer(inputCols=columns), MaxNormalizer(inputCols=columns)]
    )
    scaled_df = scaling_pipeline.fit(ratios_df).transform(ratios_df)
    if output:
        write_csv(scaled_df, output, "shell_ratios")
        write_tables(
            output,
            maxima_before=profile.argmax_rows(ratios_df, columns, "row_id"),
            maxima_after=profile.argmax_rows(scaled_df, columns, "row_id"),
            boxplots_before=profile.boxplot(ratios_df, columns),
            boxplots_after=profile.boxplot(scaled_df, columns),
        )
    return scaled_df


def describe_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and the 5th and 95th percentiles of all measurements and ratios in a single pass."""
    shells = add_ratios(read_shells(spark, source), RATIOS)
    return profile.estimate_percentiles(
        shells, [*MEASUREMENTS, *RATIOS], [5, 25, 50, 75, 95], RANK_ERROR
    )


def argmax_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the row with the maximum value of each measurement, for outlier inspection."""
    return profile.argmax_rows(read_shells(spark, source), MEASUREMENTS, "row_id")


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Add class weights to the labelled shells so that every class contributes equally to training."""
    return with_class_weights(_read_labels(spark, source), LABEL)


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Randomly split the labelled shells 80/20 into train and test sets, with exact stratification by label."""
    split_df = splits.stratified_holdout(_read_labels(spark, source), "row_id", LABEL)
    return split_df.selectExpr(
        "row_id", LABEL, "IF(is_test, 'test', 'train') AS subset", "class_test_rows"
    )


def repeated_stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign the labelled shells to five stratified folds in each of two independently randomised repeats."""
    folds_df = splits.assign_repeated_folds(
        _read_labels(spark, source), "row_id", LABEL, folds=5, repeats=2
    )
    return folds_df.select("row_id", "repeat_no", LABEL, "fold")


def frozen_impute_encode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute and encode requests using the training medians and mode. Save the model to ``output`` if set."""
    model = _fitted(
        [*build_imputation_stages(), build_sex_encoder()],
        read_labelled_shells(spark, source),
        output,
    )
    return model.transform(read_requests(spark, source)).select(
        "request_id", *MEASUREMENTS, *RATIOS, "sex", *SEX_INDICATORS
    )


def shell_feature_stage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive request features and clip them to the training bounds. Save the model to ``output`` if set."""
    ratio_stage = RatioFeatures(ratios=RATIOS, required=FEATURES.continuous)
    stages = [
        ratio_stage,
        build_sex_encoder(),
        Winsorizer(inputCols=FEATURES.continuous),
    ]
    model = _fitted(stages, read_labelled_shells(spark, source), output)
    return model.transform(read_requests(spark, source)).select(
        "request_id", *FEATURES.all
    )


def yeo_johnson(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply a Yeo-Johnson transform to each measurement, then standardise it. Save the model to ``output`` if set."""
    shells = read_shells(spark, source)
    model = _fitted([YeoJohnsonScaler(inputCols=MEASUREMENTS)], shells, output)
    powers = model.stages[0].learned("power")
    power_map = map_from_arrays(
        lit(MEASUREMENTS), lit([powers.get(name, 1.0) for name in MEASUREMENTS])
    )
    long_df = melt(model.transform(shells), MEASUREMENTS, ["row_id"]).filter(
        "value IS NOT NULL"
    )
    return long_df.select(
        "row_id",
        "feature",
        power_map[col("feature")].alias("fitted_power"),
        expr("value AS scaled"),
    )


def winsorize_approx(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clip measurements at single-pass 5th and 95th percentile estimates. Save the model to ``output`` if set."""
    shells = read_shells(spark, source).select("row_id", *MEASUREMENTS)
    return _fitted(
        [Winsorizer(inputCols=MEASUREMENTS, rankError=RANK_ERROR)], shells, output
    ).transform(shells)


def pca_whiten(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the fewest whitened PCA components explaining over 95% of variance. Save the model to ``output`` if set."""
    shells = read_labelled_shells(spark, source)
    pca = PrincipalComponents(inputCols=FEATURES.all, varianceKept=0.95, whiten=True)
    whitened_df = _fitted(
        [*build_scaled_feature_stages(), pca], shells, output
    ).transform(shells)
    components_expr = "transform(components, (value, slot) -> struct(slot + 1 AS component, value AS whitened))"
    return whitened_df.selectExpr("row_id", f"inline({components_expr})")


def smote_oversample(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the SMOTE rows needed to match the majority class size. Write the balanced table to ``output`` if set."""
    shells = read_complete_shells(spark, source).drop("sex")
    synthetic_df = synthetic_rows(shells, "row_id", LABEL, MEASUREMENTS)
    if output:
        synthetic_df = checkpoint(synthetic_df)
        write_tables(output, balanced=balanced_table(shells, synthetic_df))
    return synthetic_df.drop("smote_k", "row_id")


def silhouette_exact(spark: SparkSession, source: str) -> DataFrame:
    """Compute each shell's exact silhouette coefficient, treating shell types as clusters."""
    return exact_silhouettes(_load_labelled_points(spark, source)).withColumnsRenamed(
        {"id": "row_id", "label": LABEL}
    )


def silhouette_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the per-class and overall silhouette scores in time linear in the number of shells."""
    return estimate_by_label(_load_labelled_points(spark, source)).withColumnRenamed(
        "label", LABEL
    )


def _read_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "shells", ["row_id", LABEL])


def _load_labelled_points(spark: SparkSession, source: str) -> DataFrame:
    return StandardizedPoints(
        read_complete_shells(spark, source), "row_id", MEASUREMENTS
    ).points(LABEL)


def _fitted(stages: list, train_df: DataFrame, output: str | None) -> PipelineModel:
    model = Pipeline(stages=stages).fit(train_df)
    if output:
        write_model(model, output)
    return model


JOBS = (
    shell_ratio_prepare,
    describe_approx,
    argmax_rows,
    class_weights,
    stratified_split,
    repeated_stratified_folds,
    frozen_impute_encode,
    shell_feature_stage,
    yeo_johnson,
    winsorize_approx,
    pca_whiten,
    smote_oversample,
    silhouette_exact,
    silhouette_estimate,
)

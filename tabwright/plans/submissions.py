"""Jobs that evaluate externally submitted shell type predictions against the true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tabwright.operators import metrics
from tabwright.operators.cleaning import join_by_key, drop_null_rows
from tabwright.operators.ordering import with_global_row_number
from tabwright.runtime import checkpoint
from tabwright.sources.tables import read_table

SUBMISSION_KEY = ["submission_id"]


def compute_submission_confusion_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each submission's confusion counts. The latest entry per shell supersedes earlier ones, even if null."""
    entries = read_table(
        spark, source, "submissions", ["entry_id", "submission_id", "row_id", "guess"]
    )
    latest_entries = entries.groupBy("submission_id", "row_id").agg(
        max_by("guess", "entry_id").alias("guess")
    )
    joined_df = join_by_key(
        latest_entries,
        read_table(spark, source, "shells", ["row_id", "shell_type"]),
        "row_id",
    )
    return metrics.confusion_counts(
        drop_null_rows(joined_df, ["shell_type", "guess"]),
        "shell_type",
        "guess",
        SUBMISSION_KEY,
    )


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build each submission's confusion matrix, including zero-count cells."""
    matrix = metrics.confusion_matrix(
        compute_submission_confusion_counts(spark, source), SUBMISSION_KEY
    )
    return matrix.withColumnsRenamed(
        {"truth": "true_type", "predicted": "guessed_type"}
    )


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute each submission's per-class precision, recall and F1, with macro and weighted averages."""
    return metrics.classification_report(
        compute_submission_confusion_counts(spark, source), SUBMISSION_KEY
    )


def submission_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Rank submissions by accuracy. Also report macro F1 and balanced accuracy, which are robust to class imbalance."""
    scores = metrics.overall_scores(
        compute_submission_confusion_counts(spark, source), SUBMISSION_KEY
    )
    ranked_df = with_global_row_number(
        checkpoint(scores.withColumn("behind", -F.round("accuracy", 9))),
        ["behind", *SUBMISSION_KEY],
    )
    return ranked_df.selectExpr(
        *SUBMISSION_KEY,
        "n_rows AS n_pairs",
        "accuracy",
        "macro_f1",
        "balanced_accuracy",
        "place",
    )


JOBS = (confusion_matrix, classification_report, submission_leaderboard)

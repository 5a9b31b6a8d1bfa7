"""Parse and summarize trial logs from parameter searches run against an instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from tabwright.functions.scalar import extract_leading_number
from tabwright.operators.cleaning import drop_null_rows
from tabwright.operators.objective import wrap_angles
from tabwright.operators.ordering import top_k, with_running_max
from tabwright.runtime import checkpoint
from tabwright.sources.keyed_table import KeyedTable

ANGLES = ("phi1", "theta1", "phi2", "theta2", "phi3", "theta3")
ANGLE_SCHEMA = ", ".join(f"{name} int" for name in ANGLES)
HTTP_OK = 200


def parse_replies(log_df: DataFrame) -> DataFrame:
    """Replace ``reply`` with ``gain`` (its leading number) and ``verdict`` (``ok`` or the failure reason)."""
    status = expr(
        f"CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status != {HTTP_OK} THEN 'http_error'"
        " WHEN gain IS NULL THEN 'no_number' ELSE 'ok' END"
    )
    gain = when(col("http_status") == HTTP_OK, extract_leading_number("reply"))
    return log_df.withColumn("gain", gain).withColumn("verdict", status).drop("reply")


def filter_successful_trials(trials: DataFrame) -> DataFrame:
    """Drop parsed trials with a null gain or angle, and wrap the angles of the remaining rows."""
    return wrap_angles(drop_null_rows(trials, ["gain", *ANGLES]), ANGLES)


def best_so_far(trials: DataFrame, patience: int = 500) -> DataFrame:
    """Return the running maximum gain per search and step, and the number of steps since it last improved.

    ``trials`` must already be parsed and deduplicated.
    """
    steps = trials.groupBy("search_id", "step_no").agg(
        count("*").alias("n_trials"), F.max("gain").alias("step_best")
    )
    # Negate the step number so that ties resolve to the earliest step, where the improvement occurred.
    sort_key = expr(
        "nvl2(step_best, named_struct('gain', step_best, 'earliness', -bigint(step_no)), NULL)"
    )
    return with_running_max(
        checkpoint(steps), "search_id", ["step_no"], sort_key, "record"
    ).selectExpr(
        *steps.columns,
        "record.gain AS best_so_far",
        "step_no + record.earliness AS steps_since_gain",
        f"coalesce(step_no + record.earliness >= {patience}, false) AS stalled",
    )


def get_top_settings(trials: DataFrame, by: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` distinct settings per group, each with its best trial. Ties go to the earlier trial."""
    best = (
        filter_successful_trials(trials)
        .groupBy(by, *ANGLES)
        .agg(expr("min(struct(-gain, trial_id, gain)) AS best"))
    )
    settings = best.select(by, *ANGLES, "best.gain", "best.trial_id")
    return top_k(settings, k, [desc("gain"), "trial_id"], [by]).select(
        by, "place", *ANGLES, "gain", "trial_id"
    )


def open_gain_cache(spark: SparkSession, path: str) -> KeyedTable:
    """Open a persistent table for upserting ``filter_successful_trials`` rows, keeping the earliest per setting."""
    schema = f"{ANGLE_SCHEMA}, gain double, trial_id bigint, logged_at timestamp"
    return KeyedTable(spark, path, schema, ANGLES, rank="struct(logged_at, trial_id)")

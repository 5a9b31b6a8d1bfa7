"""Maintain a leaderboard of each search's best trial from a streaming trial log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.trials import ANGLE_SCHEMA, ANGLES, parse_replies
from tabwright.sources.keyed_table import KeyedTable
from tabwright.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start

SCHEMA = f"search_id bigint, n_trials bigint, n_failed bigint, best_gain double, best_trial_id bigint, {ANGLE_SCHEMA}"


def build_search_leaderboard(trial_log: DataFrame) -> DataFrame:
    """Return each search's trial counts and best trial from batch or streaming input. Late data is never dropped."""
    ranking_struct = (
        f"struct(-gain AS loss, step_no, trial_id, gain, {', '.join(ANGLES)})"
    )
    return (
        parse_replies(trial_log)
        .dropDuplicates(["trial_id"])
        .groupBy("search_id")
        .agg(
            expr("count(*) AS n_trials"),
            expr("count_if(gain IS NULL) AS n_failed"),
            expr(f"min(nvl2(gain, {ranking_struct}, NULL)) AS best"),
        )
        .selectExpr(
            "search_id",
            "n_trials",
            "n_failed",
            "best.gain AS best_gain",
            "best.trial_id AS best_trial_id",
            *[f"best.{name}" for name in ANGLES],
        )
    )


class SearchStream:
    """Upserts the searches updated by each micro-batch. A search's latest row is the one with the most trials."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(
            spark, f"{folder}/standings", SCHEMA, ["search_id"], rank="-n_trials"
        )

    def start(
        self, trial_log: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume consuming the trial log."""
        writer = build_search_leaderboard(trial_log).writeStream.outputMode("update")
        upsert_writer = writer.foreachBatch(
            lambda batch_df, _: self.table.append(batch_df)
        )
        return start(trial_log.sparkSession, upsert_writer, self.folder, trigger)

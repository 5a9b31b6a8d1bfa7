"""Jobs that process the log of instrument trials from past searches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators import trials
from tabwright.operators.cleaning import drop_exact_duplicates
from tabwright.runtime import make_scratch_path
from tabwright.sources.tables import read_table
from tabwright.streaming.feeds import iter_time_slices

logger = logging.getLogger(__name__)


def read_trials(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the trial log and parse each reply. The result is not deduplicated."""
    return trials.parse_replies(
        read_table(
            spark, source, "trial_log", ["trial_id", *columns, "http_status", "reply"]
        )
    )


def trial_response_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse the gain from each trial's reply, or report the failure reason."""
    return drop_exact_duplicates(
        read_trials(spark, source, "search_id").drop("http_status")
    )


def trial_best_so_far(spark: SparkSession, source: str) -> DataFrame:
    """Compute each search's running best gain by step, and flag steps where it has stalled."""
    trials_df = read_trials(spark, source, "search_id", "step_no").drop(
        "http_status", "verdict"
    )
    return trials.best_so_far(drop_exact_duplicates(trials_df))


def trial_top_settings(spark: SparkSession, source: str, k: int = 15) -> DataFrame:
    """Return the top k distinct settings by gain for each search strategy."""
    return trials.get_top_settings(
        read_trials(spark, source, "strategy", *trials.ANGLES), "strategy", k
    )


def trial_cache_merge(
    spark: SparkSession, source: str, store: str | None = None, increments: int = 3
) -> DataFrame:
    """Upsert each setting's first logged gain into a cache, so searches can avoid repeat requests.

    ``store`` persists the cache between runs. The merge is idempotent.
    """
    cache = trials.open_gain_cache(
        spark, f"{store or make_scratch_path(spark, 'store')}/gains"
    )
    for increment_df in iter_time_slices(
        read_trials(spark, source, "logged_at", *trials.ANGLES), "logged_at", increments
    ):
        cache.upsert(trials.filter_successful_trials(increment_df))
    entries_df = cache.current().drop("logged_at")
    logger.info("The cache holds %d settings", entries_df.count())
    return entries_df


JOBS = (trial_response_parse, trial_best_so_far, trial_top_settings, trial_cache_merge)

"""Jobs that process the per-frame logs of game-playing agents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.cleaning import drop_exact_duplicates
from tabwright.operators.episodes import (
    roll_up_frames,
    summarize_episodes,
    with_episodes,
)
from tabwright.operators.states import (
    StateFeature,
    json_list_length,
    json_number,
    with_state_features,
)
from tabwright.sources.tables import read_table

STATE_FEATURES = {
    "catch": [
        json_number("player_x"),
        json_number("player_vel"),
        json_number("fruit_x"),
        json_number("fruit_y"),
    ],
    "snake": [
        json_number("snake_head_x"),
        json_number("snake_head_y"),
        json_number("food_x"),
        json_number("food_y"),
        json_list_length("snake_body"),
    ],
}


def episode_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Split each run into episodes and derive per-step rewards from the cumulative score."""
    return _read_episode_steps(spark, source).select(
        "run_id", "step_no", "episode", "episode_step", "reward"
    )


def episode_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each episode: length, total reward, gain and loss counts, and whether it finished."""
    return summarize_episodes(_read_episode_steps(spark, source))


def frame_skip_rollup(
    spark: SparkSession, source: str, frame_skip: int = 2
) -> DataFrame:
    """Aggregate frames into decision steps for an agent that repeats each action for ``frame_skip`` frames."""
    return roll_up_frames(_read_episode_steps(spark, source, "action_code"), frame_skip)


def state_features(
    spark: SparkSession,
    source: str,
    mappings: Mapping[str, Sequence[StateFeature]] = STATE_FEATURES,
) -> DataFrame:
    """Extract numeric features from each JSON state, using the default or custom per-game ``mappings``."""
    steps_df = read_table(
        spark, source, "game_steps", ["run_id", "step_no", "game", "state_json"]
    )
    # Deduplicate last so that only the numeric features are shuffled, not the raw state JSON.
    return drop_exact_duplicates(
        with_state_features(steps_df, mappings).drop("game", "state_json")
    )


def _read_episode_steps(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    columns = ["run_id", "step_no", "score", "is_terminal", *extra_columns]
    return with_episodes(read_table(spark, source, "game_steps", columns))


JOBS = (episode_rewards, episode_summary, frame_skip_rollup, state_features)

"""Episodes and rewards from frame-by-frame agent logs. Long runs are split across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, last, row_number

from tabwright.functions.scalar import finite_or_null
from tabwright.operators.cleaning import drop_exact_duplicates
from tabwright.operators.ordering import build_range_spans


def with_episodes(
    steps: DataFrame, order_by: Sequence[str] = ("step_no",)
) -> DataFrame:
    """Add ``episode``, ``episode_step`` and ``reward`` to steps with ``run_id``, ``score`` and ``is_terminal``.

    A terminal step belongs to the episode it ends. The reward is the score minus the episode's previous
    non-null score (0 if there is none), and is null if the score is null. Exact duplicate steps are dropped.
    """
    return scan_episodes(with_episode_boundaries(steps), order_by)


def with_episode_boundaries(steps: DataFrame) -> DataFrame:
    """Add ``ends``, the number of episodes each step terminates, and the next reward's ``baseline``, if any."""
    cleaned = steps.withColumns(
        {
            "score": finite_or_null("score"),
            "is_terminal": expr("coalesce(is_terminal, false)"),
        }
    )
    return cleaned.selectExpr(
        "*", "bigint(is_terminal) AS ends", "IF(is_terminal, 0D, score) AS baseline"
    )


def scan_episodes(steps: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like ``with_episodes``, for rows that already have ``ends`` and ``baseline``. A row may summarise prior steps."""
    span, is_split = build_range_spans(steps, order_by, "run_id")
    span_window = Window.partitionBy("run_id", "_span").orderBy(*order_by)
    preceding = span_window.rowsBetween(Window.unboundedPreceding, -1)
    windowed_df = (
        drop_exact_duplicates(steps)
        .withColumn("_span", span)
        .withColumns(
            {
                "_place": row_number().over(span_window).cast("long"),
                "_ends": F.sum("ends").over(preceding),
                "_baseline": last("baseline", ignorenulls=True).over(preceding),
            }
        )
        .withColumn(
            "_closed", F.max(expr("IF(ends > 0, _place, NULL)")).over(preceding)
        )
    )
    # Safe to broadcast: only split runs have carryover, with at most two rows per split point.
    carryover_df = broadcast(_compute_span_carryover(windowed_df.filter(is_split)))
    return windowed_df.join(carryover_df, ["run_id", "_span"], "left").selectExpr(
        *steps.columns,
        "coalesce(_ends, 0) + coalesce(_carried_ends, 0) AS episode",
        "_place - 1 + coalesce(-_closed, _carried_steps, 0) AS episode_step",
        "score - coalesce(_baseline, _carried_baseline, 0) AS reward",
    )


def _compute_span_carryover(windowed_df: DataFrame) -> DataFrame:
    """Compute each span's carryover from its run's earlier spans: episode count, baseline and open-episode steps."""
    totals = windowed_df.groupBy("run_id", "_span").agg(
        expr("count(*) AS steps"),
        expr("sum(ends) AS ends"),
        expr("max(IF(ends > 0, _place, NULL)) AS closed"),
        expr("max_by(baseline, nvl2(baseline, _place, NULL)) AS baseline"),
    )
    preceding = "OVER (PARTITION BY run_id ORDER BY _span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return totals.selectExpr(
        "*", f"coalesce(sum(steps) {preceding}, 0) AS passed"
    ).selectExpr(
        "run_id",
        "_span",
        f"sum(ends) {preceding} AS _carried_ends",
        f"last(baseline) IGNORE NULLS {preceding} AS _carried_baseline",
        f"passed - coalesce(max(passed + closed) {preceding}, 0) AS _carried_steps",
    )


def summarize_episodes(steps: DataFrame) -> DataFrame:
    """Aggregate ``with_episodes`` output by episode: step range, total reward, gain and loss counts, and completion."""
    return steps.groupBy("run_id", "episode").agg(
        expr("min(step_no) AS first_step"),
        expr("max(step_no) AS last_step"),
        expr("count(*) AS n_steps"),
        expr("max_by(score, nvl2(score, episode_step, NULL)) AS total_reward"),
        expr("count_if(reward > 0) AS n_gains"),
        expr("count_if(reward < 0) AS n_losses"),
        expr("bool_or(is_terminal) AS finished"),
    )


def roll_up_frames(steps: DataFrame, frame_skip: int) -> DataFrame:
    """Aggregate every ``frame_skip`` steps of an episode into one row per decision, summing their rewards."""
    blocks = steps.groupBy(
        "run_id", "episode", expr(f"episode_step div {frame_skip} AS block_no")
    )
    return blocks.agg(
        expr("min_by(step_no, episode_step) AS first_step"),
        expr("min_by(action_code, episode_step) AS action_code"),
        expr("int(count(*)) AS n_steps"),
        expr("coalesce(sum(reward), 0) AS block_reward"),
        expr("bool_or(is_terminal) AS is_terminal"),
    )

"""Jobs that tune a six-angle scoring rule against the full screening table.

``store`` is a directory that persists scored settings between runs. If omitted, the run starts
with an empty store in the shared directory.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tabwright.functions.draws import SEED
from tabwright.operators import search
from tabwright.operators.objective import (
    AngleRule,
    ScoreCache,
    Setting,
    score_uncached,
    wrap_angles,
)
from tabwright.operators.ordering import top_k
from tabwright.operators.skew import GroupLookup
from tabwright.operators.trials import ANGLE_SCHEMA, ANGLES
from tabwright.runtime import checkpoint, create_local_df, make_scratch_path
from tabwright.sources.sinks import write_tables
from tabwright.sources.tables import read_table

logger = logging.getLogger(__name__)

FEATURE_BY_ANGLE = dict(
    zip(ANGLES, ["pregnancies", "glucose", "blood_pressure", "bmi", "pedigree", "age"])
)
# Initial angles for each search, in degrees.
HILL_CLIMB_START = (10, 180, 1, 182, 182, 156)
ANNEAL_START = (0, 0, 0, 0, 0, 0)


def build_screening_rule(spark: SparkSession, source: str) -> AngleRule:
    """Build the objective function: the rule's accuracy at predicting screening outcomes."""
    screenings_df = read_table(
        spark, source, "screenings", ["row_id", "outcome", *FEATURE_BY_ANGLE.values()]
    )
    return AngleRule(screenings_df, "row_id", "outcome", FEATURE_BY_ANGLE)


def score_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Score every candidate. Candidates with a missing angle get a null score."""
    candidates_df = wrap_angles(
        read_table(spark, source, "candidate_vectors", ["candidate_id", *ANGLES]),
        ANGLES,
    )
    with build_screening_rule(spark, source) as rule:
        scores_df = checkpoint(rule.score_table(candidates_df)).join(
            candidates_df.groupBy(*ANGLES).count(), list(ANGLES)
        )
    return (
        GroupLookup(scores_df, ANGLES, "count")
        .attach(candidates_df, "left")
        .drop("count")
    )


def incremental_trials(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Process candidates in batch order, scoring only settings that are not already in the store."""
    candidates_df = read_table(
        spark, source, "candidate_vectors", ["candidate_id", "batch_no", *ANGLES]
    )
    column_renames = {"batch_no": "first_batch", "candidate_id": "first_candidate_id"}
    requests_df = wrap_angles(candidates_df, ANGLES).withColumnsRenamed(column_renames)
    with build_screening_rule(spark, source) as rule:
        score_store = rule.store(
            f"{store or make_scratch_path(spark, 'store')}/requested",
            "first_batch int, first_candidate_id bigint",
            rank="(first_batch, first_candidate_id)",
        )
        pending_df = requests_df
        while (batch_no := pending_df.agg(F.min("first_batch")).first()[0]) is not None:
            score_uncached(
                rule, score_store, requests_df.filter(col("first_batch") == batch_no)
            )
            pending_df = requests_df.filter(col("first_batch") > batch_no)
    stored_df = score_store.current()
    logger.info("The store holds %d settings", stored_df.count())
    return stored_df


def tune_hill_climb(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    seed: int = SEED,
    start: Setting = HILL_CLIMB_START,
    steps: int = 2_000,
    patience: int = 500,
    stride: int = 10,
) -> DataFrame:
    """Tune the rule by hill climbing and return every step. Write the best setting to ``output`` if set.

    Each step moves each angle by up to ``stride`` degrees. Stops after ``patience`` consecutive rejected steps.
    """
    with _open_score_cache(spark, source, store) as cache:
        history = search.hill_climb(cache, start, steps, patience, stride, seed)
    return _build_search_history(spark, history, output).drop("temperature", "draw")


def tune_anneal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    seed: int = SEED,
    start: Setting = ANNEAL_START,
    steps: int = 2_000,
    temperature: float = 100.0,
    cooling: float = 0.99,
    stride: int = 10,
) -> DataFrame:
    """Tune the rule by simulated annealing and return every step. Write the best setting to ``output`` if set.

    The initial ``temperature`` is in score points and is multiplied by ``cooling`` after each step.
    """
    with _open_score_cache(spark, source, store) as cache:
        history = search.anneal(cache, start, steps, temperature, cooling, stride, seed)
    return _build_search_history(spark, history, output)


def tune_genetic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    store: str | None = None,
    seed: int = SEED,
    generations: int = 100,
    population: int = 500,
    tournament: int = 5,
    mutation_rate: float = 0.1,
) -> DataFrame:
    """Tune the rule with a genetic algorithm and return every population member with its lineage.

    If ``output`` is set, write each generation's best score and the overall best setting to it.
    """
    with _open_score_cache(spark, source, store) as cache:
        history = search.genetic_search(
            cache, population, generations, tournament, mutation_rate, seed
        )
    rows = [
        (generation, index, *member.setting, *member[1:])
        for generation, members in enumerate(history)
        for index, member in enumerate(members)
    ]
    lineage_schema = "parent_a int, parent_b int, cut int, mutated int"
    members = create_local_df(
        spark,
        rows,
        f"generation int, member int, {ANGLE_SCHEMA}, score double, {lineage_schema}",
    )
    if output:
        best_scores_df = members.groupBy("generation").agg(
            F.max("score").alias("best_score")
        )
        write_tables(
            output,
            generations=best_scores_df,
            best=_get_best_setting(members, "generation", "member"),
        )
    return members


@contextmanager
def _open_score_cache(
    spark: SparkSession, source: str, store: str | None
) -> Iterator[ScoreCache]:
    path = f"{store or make_scratch_path(spark, 'store')}/searched"
    with build_screening_rule(spark, source) as rule, ScoreCache(rule, path) as cache:
        yield cache


def _build_search_history(
    spark: SparkSession, steps: list[search.SearchStep], output: str | None
) -> DataFrame:
    rows = [
        (
            index,
            *step.setting,
            step.score,
            step.temperature,
            step.draw,
            step.accepted,
            step.best_score,
        )
        for index, step in enumerate(steps)
    ]
    result_schema = "score double, temperature double, draw double, accepted boolean, best_score double"
    history_df = create_local_df(
        spark, rows, f"step_no int, {ANGLE_SCHEMA}, {result_schema}"
    )
    if output:
        write_tables(output, best=_get_best_setting(history_df, "step_no"))
    return history_df


def _get_best_setting(history_df: DataFrame, *tiebreak_columns: str) -> DataFrame:
    return top_k(history_df, 1, [desc("score"), *tiebreak_columns]).select(
        *tiebreak_columns, *ANGLES, "score"
    )


JOBS = (
    score_candidates,
    incremental_trials,
    tune_hill_climb,
    tune_anneal,
    tune_genetic,
)

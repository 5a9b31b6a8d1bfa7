"""Test hill climbing, simulated annealing and genetic search, including reuse of stored scores."""

import numpy as np
import pytest

from tabwright import cli
from tabwright.operators import objective
from tabwright.operators.objective import AngleRule
from tabwright.operators.trials import ANGLES
from tabwright.plans import tuning
from tabwright.sources.sinks import write_tables
from tabwright.sources.tables import read_table
from tests import brute_force
from tests.helpers import to_sorted_pandas, read_pandas, rows


@pytest.fixture
def passes(monkeypatch):
    """Record the number of candidates scored in each pass over the table."""
    batch_sizes, original_score = [], AngleRule.score
    monkeypatch.setattr(
        AngleRule,
        "score",
        lambda rule, batch: batch_sizes.append(len(batch))
        or original_score(rule, batch),
    )
    return batch_sizes


def assert_scores_are_exact(history, input_dir):
    features = list(tuning.FEATURE_BY_ANGLE.values())
    screenings = read_pandas(input_dir, "screenings").dropna(
        subset=[*features, "outcome"]
    )
    sums = (
        np.cos(np.radians(history[list(ANGLES)].to_numpy()))
        @ brute_force.z_scores(screenings[features].to_numpy()).T
    )
    assert history.score.to_numpy() == pytest.approx(
        100 * ((sums > 1e-9) == screenings.outcome.to_numpy()).mean(axis=1)
    )


def score_changes(history):
    """Validate step sizes and return each proposal's score delta from the last accepted proposal."""
    last_accepted = (
        history.where(history.accepted)[[*ANGLES, "score"]].ffill().shift()[1:]
    )
    angle_deltas = (
        (history[1:] - last_accepted)[list(ANGLES)].to_numpy(float) + 180
    ) % 360 - 180
    assert set(angle_deltas.ravel()) == set(range(-10, 11))
    assert history.accepted[0] and history.best_score.equals(history.score.cummax())
    return history.score[1:] - last_accepted.score


def test_hill_climbing_accepts_only_improvements_and_stops_early(
    spark, small_tables, tmp_path, passes
):
    history = to_sorted_pandas(
        tuning.tune_hill_climb(
            spark, small_tables, str(tmp_path), str(tmp_path / "store")
        ),
        "step_no",
    )
    assert_scores_are_exact(history, small_tables)
    assert tuple(history.loc[0, list(ANGLES)]) == tuning.HILL_CLIMB_START
    assert (history.accepted[1:] == (score_changes(history) > 0)).all()
    assert history.step_no.max() == min(
        2_000, history.step_no[history.accepted].max() + 500
    )
    assert (
        read_pandas(tmp_path, "best").score.tolist() == [history.score.max()]
        and len(passes) < 60
    )

    passes.clear()
    assert to_sorted_pandas(
        tuning.tune_hill_climb(spark, small_tables, store=str(tmp_path / "store")),
        "step_no",
    ).equals(history)
    assert passes == []


def test_annealing_follows_metropolis_acceptance_criterion(spark, small_tables, passes):
    history = to_sorted_pandas(tuning.tune_anneal(spark, small_tables), "step_no")
    assert_scores_are_exact(history, small_tables)
    proposals = history[1:]
    score_deltas = score_changes(history)
    assert proposals.temperature.to_numpy() == pytest.approx(
        100 * 0.99 ** np.arange(2_000)
    )
    assert (
        proposals.accepted
        == (proposals.draw < np.exp(score_deltas.clip(upper=0) / proposals.temperature))
    ).all()
    assert history.loc[0, ["temperature", "draw"]].isna().all() and len(passes) < 120


def test_genetic_search_selects_fit_parents_and_resumes_from_store(
    spark, small_tables, tmp_path, passes
):
    tuning.tune_genetic(
        spark, small_tables, store=str(tmp_path / "store"), generations=3
    )
    history = tuning.tune_genetic(
        spark, small_tables, str(tmp_path), str(tmp_path / "store"), generations=6
    )
    history = to_sorted_pandas(history, "generation", "member")
    assert_scores_are_exact(history, small_tables)
    assert sum(passes) == len(history.drop_duplicates(list(ANGLES)))
    genes = history[list(ANGLES)].to_numpy().reshape(7, 500, 6)
    children = history[500:].fillna(0).astype(int)
    for child in children.itertuples():
        parents = genes[child.generation - 1]
        crossover_genes = np.append(
            parents[child.parent_a, : child.cut], parents[child.parent_b, child.cut :]
        )
        assert set(
            np.flatnonzero(crossover_genes != genes[child.generation, child.member]) + 1
        ) <= {child.mutated}
    assert set(children.cut) == {1, 2, 3, 4, 5} and (
        children.mutated > 0
    ).mean() == pytest.approx(0.1, abs=0.02)
    assert history.score[:500].rank(pct=True)[
        children.parent_a[:500]
    ].mean() == pytest.approx(5 / 6, abs=0.03)
    best_scores = history.groupby("generation").score.max()
    assert (
        read_pandas(tmp_path, "generations").best_score.tolist() == best_scores.tolist()
    )


def test_tuning_jobs_accept_cli_options(spark, small_tables, tmp_path):
    def run_job(job, options):
        cli.main([job, small_tables, str(tmp_path / job), *options.split()])
        return read_pandas(tmp_path / job, "result")

    history = run_job(
        "tune_hill_climb", "--start 9,8,7,6,5,4 --steps 40 --patience 3 --stride 1"
    )
    assert (
        tuple(history.loc[0, list(ANGLES)]) == (9, 8, 7, 6, 5, 4)
        and history[list(ANGLES)].diff().loc[1].abs().max() == 1
    )
    assert history.step_no.max() == min(40, history.step_no[history.accepted].max() + 3)
    assert run_job(
        "tune_anneal", "--steps 3 --temperature 8 --cooling 0.5"
    ).temperature[1:].tolist() == [8, 4, 2]
    members = run_job(
        "tune_genetic",
        "--generations 2 --population 12 --tournament 2 --mutation-rate 1",
    )
    assert len(members) == 36 and members.mutated.count() == 24


def test_large_candidate_table_is_scored_exactly_across_row_blocks(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(objective, "BLOCK_ROWS", 70)
    angle_exprs = [
        f"int(pmod(xxhash64(id, '{name}'), 360)) AS {name}" for name in ANGLES
    ]
    with tuning.build_screening_rule(spark, small_tables) as rule:
        scored = to_sorted_pandas(
            rule.score_table(spark.range(45_000).selectExpr(*angle_exprs)), *ANGLES
        )
    assert len(scored) == 45_000
    assert_scores_are_exact(scored, small_tables)


def test_stored_scores_are_reused_only_when_input_is_unchanged(
    spark, small_tables, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    batch_sizes = []
    original_score_table = AngleRule.score_table
    monkeypatch.setattr(
        AngleRule,
        "score_table",
        lambda *args: batch_sizes.append(args[1].count())
        or original_score_table(*args),
    )
    candidates_df = read_table(spark, small_tables, "candidate_vectors").where(
        "batch_no < 3"
    )
    write_tables(
        str(tmp_path),
        candidate_vectors=candidates_df,
        screenings=read_table(spark, small_tables, "screenings"),
    )
    first_run = rows(tuning.incremental_trials(spark, str(tmp_path), store_path))
    assert rows(
        tuning.incremental_trials(spark, str(tmp_path), store_path)
    ) == first_run and sum(batch_sizes) == len(first_run)

    write_tables(
        str(tmp_path),
        screenings=read_table(spark, small_tables, "screenings").where(
            "outcome IS NULL"
        ),
    )
    assert rows(tuning.incremental_trials(spark, str(tmp_path), store_path)) == []
    assert rows(
        tuning.score_candidates(spark, str(tmp_path)).select("score").distinct()
    ) == [(None,)]
    with pytest.raises(ValueError, match="cannot be scored"):
        tuning.tune_anneal(spark, str(tmp_path))

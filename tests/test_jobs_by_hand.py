"""Test jobs on small synthetic inputs against manually calculated results."""

import math

import pytest
from pyspark.sql.types import StructType

from tabwright.plans import (
    biometry,
    games,
    screenings,
    shells,
    submissions,
    thickness,
    trials,
    tuning,
)
from tabwright.runtime import create_local_df
from tabwright.sources.sinks import write_tables
from tabwright.sources.tables import SCHEMAS
from tests.helpers import rows


@pytest.fixture
def table(spark, tmp_path):
    """Provide a function that writes a table and returns its directory. Unspecified columns are null."""

    def write_table(name, columns, values, **constants):
        schema = StructType.fromDDL(SCHEMAS[name])
        records = [
            constants | dict(zip(columns.split(), row, strict=True)) for row in values
        ]
        df = create_local_df(
            spark, [map(record.get, schema.names) for record in records], schema
        )
        write_tables(str(tmp_path), **{name: df})
        return str(tmp_path)

    return write_table


def test_class_weights_and_argmax_rows(spark, table):
    values = [(4, 1, 9.0), (2, 1, 9.0), (3, 1, math.inf), (1, 2, 5.0), (5, None, 1.0)]
    input_dir = table("shells", "row_id shell_type height", values)
    assert rows(shells.class_weights(spark, input_dir)) == [
        (1, 2, 1, 2),
        *[(row_id, 1, 3, 4 / 6) for row_id in (2, 3, 4)],
    ]
    assert [row[:4] for row in rows(shells.argmax_rows(spark, input_dir))] == [
        ("height", 9, 2, 2)
    ]


def test_insulin_ranges(spark, table):
    values = [
        (1, 30, 0, 80.0),
        (2, 30, 0, math.nan),
        (3, 30, 0, 20.0),
        (4, 30, 1, None),
        (5, None, 1, 7.0),
    ]
    input_dir = table("screenings", "row_id age outcome insulin", values)
    assert rows(screenings.insulin_by_age(spark, input_dir)) == [
        (30, 0, 3, 20, 80),
        (30, 1, 1, None, None),
    ]


def test_boxplot_whisker_includes_value_on_iqr_fence(spark, table):
    input_dir = table(
        "eye_biometry", "row_id al", enumerate([-1.0, 2.0, 3.0, 4.0, 7.5, None])
    )
    stats = {row[0]: row[1:] for row in rows(biometry.boxplot_stats(spark, input_dir))}
    assert stats["al"] == (2, 3, 4, -1, 4, 0, 1) and stats["k1"] == (*[None] * 5, 0, 0)


def test_detects_duplicate_and_invalid_scans(spark, table):
    values = [
        (1, 7, 50.0),
        (2, 7, 50.0),
        (3, 8, 50.0),
        (4, 1, None),
        (5, None, math.nan),
        (6, 1, 160.0),
        (7, 1, 10.0),
    ]
    input_dir = table(
        "thickness_scans",
        "scan_id patient_id r_c",
        values,
        **dict.fromkeys(thickness.READINGS, 55.0)
    )
    assert rows(thickness.duplicate_scans(spark, input_dir)) == [
        (2, 1, 3, True),
        (3, 1, 3, False),
        (5, 4, 2, None),
    ]
    funnel = rows(thickness.cleaning_funnel(spark, input_dir))
    assert [row[2:] for row in funnel] == [(7, 0), (4, 3), (4, 0), (3, 1), (2, 1)]


def test_scoring_uses_latest_prediction_per_labelled_shell(spark, table):
    table("shells", "row_id shell_type", [(1, 1), (2, 1), (3, 2), (4, None)])
    entries = [
        (1, 9, 1, 2),
        (2, 9, 1, 1),
        (3, 9, 2, 2),
        (4, 9, 3, 2),
        (5, 9, 4, 1),
        (6, 9, 5, 1),
        (7, 8, 3, 4),
    ]
    input_dir = table("submissions", "entry_id submission_id row_id guess", entries)
    expected_cells = [
        (8, 2, 2, 0),
        (8, 2, 4, 1),
        (8, 4, 2, 0),
        (8, 4, 4, 0),
        (9, 1, 1, 1),
        (9, 1, 2, 1),
        (9, 2, 1, 0),
    ]
    assert rows(submissions.confusion_matrix(spark, input_dir)) == [
        *expected_cells,
        (9, 2, 2, 1),
    ]
    worst, best = rows(submissions.submission_leaderboard(spark, input_dir))
    assert worst == (8, 1, 0, 0, 0, 2) and best == pytest.approx(
        (9, 3, 2 / 3, 2 / 3, 0.75, 1)
    )


def test_trial_response_parsing_and_running_best_score(spark, table):
    log = [
        (1, 0, None, None),
        (2, 1, 200, " -.25 dB"),
        (3, 2, 500, "9"),
        (4, 2, 200, "1e1"),
        (5, 502, 200, "gain 11"),
    ]
    input_dir = table(
        "trial_log", "trial_id step_no http_status reply", [*log, log[3]], search_id=1
    )
    expected = [
        (None, "no_reply"),
        (-0.25, "ok"),
        (None, "http_error"),
        (10, "ok"),
        (None, "no_number"),
    ]
    assert [
        row[2:] for row in rows(trials.trial_response_parse(spark, input_dir))
    ] == expected
    assert [row[1:] for row in rows(trials.trial_best_so_far(spark, input_dir))] == [
        (0, 1, None, None, None, False),
        (1, 1, -0.25, -0.25, 0, False),
        (2, 2, 10, 10, 0, False),
        (502, 1, None, 10, 500, True),
    ]


def test_episode_summary_and_frame_skip_rollup(spark, table):
    steps = [
        (0, None, 1.0, False),
        (2, 4, None, None),
        (3, 5, -1.0, True),
        (8, 6, 2.0, False),
        (8, 6, 2.0, False),
    ]
    input_dir = table(
        "game_steps", "step_no action_code score is_terminal", steps, run_id=1
    )
    expected_summaries = [
        (1, 0, 0, 3, 3, -1, 1, 1, True),
        (1, 1, 8, 8, 1, 2, 1, 0, False),
    ]
    assert rows(games.episode_summary(spark, input_dir)) == expected_summaries
    expected_rollup = [
        (1, 0, 0, 0, None, 2, 1, False),
        (1, 0, 1, 3, 5, 1, -2, True),
        (1, 1, 0, 8, 6, 1, 2, False),
    ]
    assert rows(games.frame_skip_rollup(spark, input_dir)) == expected_rollup


def test_opposite_rules_have_complementary_scores(spark, table):
    constants = {
        "pregnancies": 1,
        "blood_pressure": 70.0,
        "bmi": 25.0,
        "pedigree": 0.5,
        "age": 30,
    }
    screening_rows = [
        (1, 90.0, 0),
        (2, 100.0, 1),
        (3, 150.0, 1),
        (4, 160.0, 1),
        (5, None, 1),
    ]
    table("screenings", "row_id glucose outcome", screening_rows, **constants)
    defaults = dict.fromkeys(tuning.FEATURE_BY_ANGLE, 0.0)
    input_dir = table(
        "candidate_vectors",
        "candidate_id theta1",
        [(1, 725.0), (2, -180.9), (3, math.nan)],
        **defaults
    )
    scored_df = tuning.score_candidates(spark, input_dir)[
        "candidate_id", "theta1", "score"
    ]
    assert rows(scored_df) == [(1, 5, 75), (2, 180, 25), (3, None, None)]

"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tabwright.plans import games, screenings, shells, thickness
from tests.helpers import physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        screenings.screening_preprocess,
        screenings.holdout_split,
        shells.stratified_split,
        shells.class_weights,
        thickness.region_profile,
    ],
)
def test_plan_has_no_shuffle_or_python_udf(spark, small_tables, job):
    assert not [
        name
        for name in get_plan_operators(job(spark, small_tables))
        if re.match("Exchange|.*(Arrow|Python)", name)
    ]


def test_episode_summary_prunes_state_json_column(spark, small_tables):
    assert "state_json" not in physical_plan(games.episode_summary(spark, small_tables))


def test_head_per_group_applies_limit_before_shuffle(spark, small_tables):
    operators = get_plan_operators(thickness.head_per_group(spark, small_tables))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")

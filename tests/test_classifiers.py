"""Test stratified sampling of classifier training data on a synthetic dataset."""

import numpy as np
import pytest
from tabwright.operators.splits import stratified_sample
from tabwright.runtime import create_local_df
from tests.helpers import to_sorted_pandas, rows


@pytest.fixture(scope="module")
def rings(spark):
    """Build two splits of three concentric classes (not linearly separable). A third of the vectors are identical."""
    vectors = np.random.default_rng(1).uniform(-1, 1, (2_400, 3))
    vectors[:800] = 0.05
    labels = np.array(["core", "ring", "rim"])[
        np.digitize(np.hypot(*vectors.T[:2]), [0.5, 0.9])
    ]
    records = [
        (split, index % 4 == split, index, labels[index], vectors[index].tolist())
        for split in (0, 1)
        for index in range(2_400)
    ]
    return create_local_df(
        spark,
        records,
        "split int, is_test boolean, id long, label string, vector array<double>",
    )


def test_training_sample_is_stratified_bounded_and_deterministic(rings):
    sample_df = stratified_sample(rings, 240)
    total_counts, sample_counts = (
        to_sorted_pandas(df, "id").groupby(["split", "label"]).size()
        for df in (rings, sample_df)
    )
    assert (
        sample_counts.groupby("split").sum().tolist() == [240, 240]
        and (sample_counts - total_counts / 10).abs().max() < 1
    )
    assert rows(sample_df) == rows(stratified_sample(rings.repartition(5), 240))
    assert rows(stratified_sample(rings, 2_400)) == rows(rings)

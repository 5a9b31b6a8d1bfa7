"""Test the per-block processing of points used in boosting passes."""

import numpy as np
from tabwright.operators.blocks import PointBlocks, add
from tests.helpers import create_points_df


def test_blocks_packed_by_label_keep_labels_contiguous(spark):
    points_df = create_points_df(
        spark, np.arange(600.0).reshape(300, 2), labels=np.arange(300) % 10
    )
    with PointBlocks(points_df, by_label=True) as blocks:
        assert blocks.reduce(
            lambda block: [len(block.id), np.count_nonzero(np.diff(block.label))]
        ) == [300, 9]

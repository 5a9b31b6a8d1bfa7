"""Test that grid search disk usage does not grow with the number of folds and preprocessing configurations."""

import time
from pathlib import Path

import numpy as np
import pytest
from tabwright.operators import cells, quantiles
from tests.helpers import rows


@pytest.fixture
def plain_session(spark):
    """Yield the session with automatic checkpoint cleanup unset, matching Spark's default."""
    conf = spark.sparkContext._jsc.sc().conf()
    key = "spark.cleaner.referenceTracking.cleanCheckpoints"
    original_value = conf.get(key)
    conf.remove(key)
    yield spark
    conf.set(key, original_value)


def test_quantiles_from_value_counts_are_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUFFER_VALUES", 50)
    df = spark.range(5_000).selectExpr(
        "IF(id % 7 = 0, NULL, sqrt(id % 1700)) AS x", "double(NULL) AS y"
    )
    [(_, *quartiles), null_summary] = rows(
        quantiles.summarize_columns(df, ["x", "y"], quantiles.QUARTILES), "feature"
    )
    assert quartiles == pytest.approx(
        df.toPandas().x.quantile([0.25, 0.5, 0.75]).tolist(), abs=1e-12
    )
    assert null_summary == ("y", None, None, None)

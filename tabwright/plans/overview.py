"""Column profiling across all measurement tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators.profile import column_profile
from tabwright.sources.tables import read_table

MEASUREMENT_TABLES = (
    "screenings",
    "shells",
    "eye_biometry",
    "thickness_scans",
    "lens_surgeries",
)


def table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the data type and missing-value statistics of every column in the measurement tables."""
    profile_dfs = [
        column_profile(read_table(spark, source, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in MEASUREMENT_TABLES
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


JOBS = (table_profile,)

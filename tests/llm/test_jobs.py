"""Test the corpus jobs: parity with reference SQL, physical plans and the CLI."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tabwright import cli
from tabwright.llm import jobs, jobs_sql
from tabwright.sources.sinks import write_tables
from tabwright.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    assert_scalable_plan,
    physical_plan,
    read_pandas,
    rows,
    run_sql,
)

SQL_BY_JOB = {
    jobs.jaccard_components: jobs_sql.SHINGLE_COMPONENTS_SQL,
    jobs.quality_verdicts: jobs_sql.QUALITY_RULES_SQL,
    jobs.embedding_neighbors: jobs_sql.TOP_INNER_PRODUCTS_SQL,
}


@pytest.fixture(scope="module")
def gappy_tables(spark, medium_tables, tmp_path_factory):
    """Copy the sample tables with nulls injected into every non-key column and return the path."""
    folder = str(tmp_path_factory.mktemp("gappy"))
    for name in ("documents", "embeddings"):
        df = read_table(spark, medium_tables, name)
        key_col, *value_cols = df.columns
        masked_cols = {
            col: when(F.col(key_col) % (37 + i) != 1, F.col(col))
            for i, col in enumerate(value_cols)
        }
        write_tables(folder, **{name: df.withColumns(masked_cols).repartition(4)})
    return folder


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, gappy_tables, job):
    assert_same_rows(
        job(spark, gappy_tables).toArrow(), run_sql(gappy_tables, SQL_BY_JOB[job])
    )


@pytest.mark.parametrize(
    "job", [jobs.license_scan, jobs.quality_verdicts, jobs.pseudonymize_documents]
)
def test_native_job_uses_no_python_udfs(spark, small_tables, job):
    result = job(spark, small_tables)
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    assert_scalable_plan(result)


def test_secret_is_read_from_session_config_and_not_exposed_in_plan(
    spark, small_tables
):
    session_with_secret = spark.newSession()
    session_with_secret.conf.set(jobs.SECRET_CONFIG_KEY, "made up for this test")
    result = jobs.pseudonymize_documents(session_with_secret, small_tables)
    assert "made up" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )
    assert rows(result) != rows(jobs.pseudonymize_documents(spark, small_tables))


def test_cli_passes_options_to_job(spark, small_tables, tmp_path):
    cli.main(
        ["quality_verdicts", small_tables, str(tmp_path), "--max-line-documents", "1"],
        jobs.JOBS,
    )
    result = read_pandas(tmp_path, "result")
    assert (
        result.n_removed_lines.any()
        and len(read_pandas(tmp_path, "kept")) == result.kept.sum()
    )


def test_every_job_is_documented():
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    assert [
        job.__name__ for job in jobs.JOBS if f"`{job.__name__}`" not in readme
    ] == []

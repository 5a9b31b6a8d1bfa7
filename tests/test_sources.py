"""Test readers, writers and landing file ingestion. All test files, including the corrupt ones, are synthetic."""

import csv
import json
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tabwright.operators.columns import MissingColumnsError
from tabwright.plans.screenings import FEATURES
from tabwright.runtime import create_local_df
from tabwright.sources import sinks
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.tables import read_csv, read_table
from tabwright.sources.workbooks import parse_workbooks, extract_workbook_records
from tests.helpers import rows
from tests.workbooks import build_workbook

SCREENING_COLUMNS = [*FEATURES, "outcome"]
EYE_COLUMNS = ["al", "acd", "wtw", "k1", "k2"]


def create_files_df(spark, *contents):
    return create_local_df(
        spark, enumerate(contents), "file_id long, file_bytes binary"
    )


def write_landing_files(landing_dir, files):
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def read_json_lines(directory):
    return [
        json.loads(line)
        for part in sorted(directory.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_csv_round_trip_only_changes_empty_strings_to_null(
    spark, small_tables, tmp_path
):
    for name in ("shells", "lens_surgeries"):
        df = read_table(spark, small_tables, name)
        for _ in range(2):
            sinks.write_csv(df, str(tmp_path / "new" / "folder"), name)
        assert rows(read_table(spark, str(tmp_path / "new" / "folder"), name)) == rows(
            df.replace("", None)
        )


def test_csv_columns_are_matched_by_name_and_invalid_input_raises(spark, tmp_path):
    write_landing_files(
        tmp_path,
        {"a.csv": b"note,age,row_id,bmi\nx,,1,NaN\n", "bad.csv": b"row_id\nseven\n"},
    )
    path = str(tmp_path / "a.csv")
    assert rows(read_table(spark, path, "screenings", ["row_id", "age", "bmi"])) == [
        (1, None, None)
    ]
    assert dict(read_csv(spark, path).dtypes)["row_id"] == "int"
    with pytest.raises(MissingColumnsError, match=r"\['glucose', 'outcome'\]"):
        read_table(spark, path, "screenings", ["outcome", "age", "glucose"])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path / "bad.csv"), "screenings").collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "screenings")


def test_predictions_are_exported_in_key_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "VALUES_PER_ARRAY", 40)
    predictions_df = (
        spark.range(100)
        .selectExpr("id", "nullif(id % 7, 0) AS prediction")
        .repartition(5)
    )
    sinks.write_predictions(predictions_df, str(tmp_path), ["id"])
    values = [key % 7 or None for key in range(100)]
    assert read_json_lines(tmp_path / "predictions.json") == [
        {"id": key, "prediction": values[key]} for key in range(100)
    ]
    assert read_json_lines(tmp_path / "prediction_arrays.json") == [
        values[:40],
        values[40:80],
        values[80:],
    ]


def test_upsert_keeps_min_rank_row_per_key_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path / "t"),
        "key int, moment int, text string",
        ["key"],
        rank="moment",
    )
    assert rows(table.current()) == []
    for batch in (
        [(1, 5, "late"), (2, 1, "kept")],
        *[[(1, 3, "early"), (1, 4, "x"), (2, 9, "x")]] * 2,
    ):
        table.upsert(create_local_df(spark, batch, table.schema))
    assert (
        rows(table.current()) == [(1, 3, "early"), (2, 1, "kept")]
        and table.versions().count() == 3
    )


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_parser_extracts_only_numeric_cells_from_first_sheet(spark, shared):
    sheet = {
        1: ["b", "id", *[None] * 26, "a", "b"],
        2: [1.5, 9, *[None] * 26, ("n", "<f>A2*2</f><v>3</v>"), 77],
        3: ["12", 9, *[None] * 26, ("b", "<v>1</v>")],
        7: [("e", "<v>#DIV/0!</v>"), None, *[None] * 26, -4],
    }
    valid_bytes = build_workbook(sheet, shared)
    parsed_df = parse_workbooks(
        create_files_df(
            spark,
            valid_bytes,
            build_workbook({1: ["a"], 2: [1]}),
            valid_bytes[:-40],
            b"",
            None,
        ),
        ["a", "b"],
    )
    assert rows(extract_workbook_records(parsed_df, ["a", "b"])) == [
        (0, 2, 3.0, 1.5),
        (0, 7, -4.0, None),
    ]
    assert [row[1] for row in rows(parsed_df, "file_id")] == [
        ["b", "id", "a"],
        ["a"],
        None,
        None,
        None,
    ]

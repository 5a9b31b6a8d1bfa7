"""Input table schemas and their Parquet and CSV readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tabwright.operators.columns import nonfinite_to_null, select_columns
from tabwright.runtime import path_exists

_CLINICAL_FIELDS = (
    "pregnancies int, glucose double, blood_pressure double, skin_thickness double, insulin double, bmi double,"
    " pedigree double, age int"
)
_SHELL_FIELDS = (
    "sex string, shell_length double, diameter double, height double, whole_weight double, shucked_weight double,"
    " viscera_weight double, shell_weight double"
)
_EYE_FIELDS = "al double, acd double, wtw double, k1 double, k2 double"
_ANGLE_FIELDS_TEMPLATE = (
    "phi1 {0}, theta1 {0}, phi2 {0}, theta2 {0}, phi3 {0}, theta3 {0}"
)

SCHEMAS = {
    "screenings": f"row_id bigint, {_CLINICAL_FIELDS}, outcome int",
    "screening_requests": f"request_id bigint, {_CLINICAL_FIELDS}, sent_at timestamp",
    "shells": f"row_id bigint, {_SHELL_FIELDS}, shell_type int",
    "shell_requests": f"request_id bigint, {_SHELL_FIELDS}, sent_at timestamp",
    "submissions": "entry_id bigint, submission_id bigint, row_id bigint, guess int",
    "eye_biometry": f"row_id bigint, {_EYE_FIELDS}, correct_flag string",
    "thickness_scans": (
        "scan_id bigint, patient_id bigint, gender string, eye string, age int, r_c double, r_s double, r_st double,"
        " r_t double, r_it double, r_i double, r_in double, r_n double, r_sn double"
    ),
    "lens_surgeries": (
        f"row_id bigint, age int, sex string, lens_model string, sf double, diopter double, {_EYE_FIELDS}, k_mean double,"
        " success int"
    ),
    "landed_files": "file_id bigint, folder string, file_name string, landed_at timestamp, file_bytes binary",
    "candidate_vectors": f"candidate_id bigint, batch_no int, {_ANGLE_FIELDS_TEMPLATE.format('double')}",
    "trial_log": (
        f"trial_id bigint, search_id bigint, strategy string, step_no int, {_ANGLE_FIELDS_TEMPLATE.format('int')}, http_status int,"
        " reply string, logged_at timestamp"
    ),
    "game_steps": (
        "run_id bigint, step_no bigint, game string, played_at timestamp, received_at timestamp, action_code int,"
        " score double, is_terminal boolean, state_json string"
    ),
}


def read_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null. Fail if any of ``columns`` is missing.

    ``source`` is a directory containing ``<table_name>.parquet`` or ``<table_name>.csv``, or a path to such a file.
    """
    path = source.rstrip("/")
    if not path.lower().endswith((".parquet", ".csv")):
        parquet_path = f"{path}/{table_name}.parquet"
        csv_path = f"{path}/{table_name}.csv"
        path = (
            csv_path
            if not path_exists(spark, parquet_path) and path_exists(spark, csv_path)
            else parquet_path
        )
    df = (
        read_csv(spark, path, SCHEMAS[table_name])
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    return nonfinite_to_null(df if columns is None else select_columns(df, columns))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header, treating empty fields as null and failing on malformed lines.

    Schema fields are matched to the header by name, and undeclared columns are read as strings.
    Without a schema, types are inferred, which requires an extra pass over the data.
    """
    reader = spark.read.options(
        header=True, mode="FAILFAST", enforceSchema=False, escape='"'
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    fields_by_name = {field.name: field for field in StructType.fromDDL(schema)}
    header = reader.csv(path).columns
    return reader.schema(
        StructType(
            [
                fields_by_name.get(name, StructField(name, StringType()))
                for name in header
            ]
        )
    ).csv(path)

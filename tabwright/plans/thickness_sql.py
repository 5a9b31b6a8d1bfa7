"""DuckDB SQL equivalents of the thickness scan jobs."""

from tabwright.plans import shared_sql as sql

_READINGS = ["r_c", "r_s", "r_st", "r_t", "r_it", "r_i", "r_in", "r_n", "r_sn"]
_SCANS_CTES = f"""
scans AS (SELECT * REPLACE ({sql.finite_or_null(_READINGS)}) FROM thickness_scans),
deduplicated AS (SELECT min(scan_id) AS scan_id, {sql.render_per_column("@", _READINGS)}, true AS is_train FROM scans GROUP BY ALL),
dense AS (SELECT * FROM deduplicated WHERE {sql.null_count(_READINGS)} <= 2),
below_upper AS (SELECT * FROM ({sql.filled("dense", _READINGS)}) WHERE r_c < 160 AND {sql.render_per_column("@ < 300", _READINGS, " AND ")}),
above_lower AS (SELECT * FROM below_upper WHERE {sql.render_per_column("@ > 10", _READINGS, " AND ")})"""

CLEAN_SCANS = f"WITH {_SCANS_CTES} SELECT * EXCLUDE is_train FROM above_lower"

ROW_COUNTS_BY_STAGE = f"""
WITH {_SCANS_CTES},
stages(stage_no, stage, n_left) AS (
    SELECT 0, 'raw', count(*) FROM scans UNION ALL SELECT 1, 'deduplicated', count(*) FROM deduplicated
    UNION ALL SELECT 2, 'dense', count(*) FROM dense UNION ALL SELECT 3, 'below_upper', count(*) FROM below_upper
    UNION ALL SELECT 4, 'above_lower', count(*) FROM above_lower)
SELECT *, lag(n_left, 1, n_left) OVER (ORDER BY stage_no) - n_left AS n_removed FROM stages"""

COLUMN_SUMMARIES = f"""
WITH {_SCANS_CTES}
SELECT feature, count(value) AS n_values, {sql.SUMMARY_STATS} FROM {sql.cells("scans", ["age", *_READINGS])} GROUP BY feature"""

DUPLICATE_SCANS = f"""
WITH {_SCANS_CTES}
SELECT scan_id, first(scan_id) OVER alike AS kept_scan_id, count(*) OVER alike AS group_size,
       patient_id = first_value(patient_id) OVER alike AS same_patient
FROM scans
WINDOW alike AS (
    PARTITION BY {sql.render_per_column("@", _READINGS)} ORDER BY scan_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY scan_id != kept_scan_id"""

FIRST_SCANS_PER_PATIENT = f"""
WITH {_SCANS_CTES}
SELECT scan_id, patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY scan_id)::INT AS place,
       count(*) OVER (PARTITION BY patient_id) AS group_size, eye, r_c
FROM scans QUALIFY place <= 5"""

UNPIVOTED_READINGS = f"""
WITH {_SCANS_CTES},
places(region, angle, radius) AS (VALUES
    ('C', 0, 0), ('S', 90, 1), ('ST', 45, 1), ('T', 0, 1), ('IT', -45, 1), ('I', -90, 1), ('IN', -135, 1),
    ('N', 180, 1), ('SN', 135, 1))
SELECT scan_id, region, round(radius * cos(radians(angle)), 6) AS x, round(radius * sin(radians(angle)), 6) AS y,
       value AS thickness
FROM {sql.cells("scans", _READINGS)} JOIN places ON feature = 'r_' || lower(region)"""

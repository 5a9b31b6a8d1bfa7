"""DuckDB SQL equivalents of the shell preprocessing jobs."""

from tabwright.plans import shared_sql as sql

MEASUREMENTS = [
    "shell_length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
]
_RATIOS = ["bmi", "length_dia_ratio", "meat_yield", "shell_ratio"]
CONTINUOUS = ["viscera_weight", *_RATIOS]

DERIVED_COLUMNS_CTES = f"""
raw AS (
    SELECT row_id, sex, {sql.finite_or_null(MEASUREMENTS)}, shell_type, true AS is_train FROM shells
    UNION ALL SELECT DISTINCT request_id, sex, {sql.finite_or_null(MEASUREMENTS)}, NULL, false FROM shell_requests),
quotients AS (
    SELECT *, whole_weight / (height * height) AS bmi, shell_length / diameter AS length_dia_ratio,
           shucked_weight / whole_weight AS meat_yield, shell_weight / whole_weight AS shell_ratio,
           {sql.render_per_column("coalesce(sex = upper('@'), false)::INT AS sex_@", "fim")}
    FROM raw),
derived AS (SELECT * REPLACE ({sql.finite_or_null(_RATIOS)}) FROM quotients),
known AS (SELECT * FROM derived WHERE is_train),
typed AS (SELECT * FROM derived WHERE shell_type IS NOT NULL OR NOT is_train),
usable AS (SELECT * FROM typed WHERE {sql.all_not_null([*MEASUREMENTS, *_RATIOS])})"""

NORMALISED_RATIOS = f"""
WITH {DERIVED_COLUMNS_CTES}, kept AS (SELECT * FROM known WHERE row_id != 2134 AND {sql.all_not_null(_RATIOS)}),
clipped AS ({sql.clipped("kept", CONTINUOUS)}), prepared AS ({sql.normalise("clipped", CONTINUOUS)})
SELECT row_id, {sql.render_per_column("@", CONTINUOUS)}, sex_i, sex_m, shell_type FROM prepared"""

LARGEST_SHELLS = f"""
WITH {DERIVED_COLUMNS_CTES}
SELECT feature, value AS max_value, count(*) OVER (PARTITION BY feature, value) AS n_tied, row_id, sex,
       {sql.render_per_column("@", MEASUREMENTS)}, shell_type
FROM {sql.cells("known", MEASUREMENTS)} WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY value DESC, row_id) = 1"""

CLASS_WEIGHTS = """
SELECT row_id, shell_type, count(*) OVER (PARTITION BY shell_type) AS class_size,
       count(*) OVER () / (count(DISTINCT shell_type) OVER () * class_size) AS weight
FROM shells WHERE shell_type IS NOT NULL"""

IMPUTED_REQUESTS = f"""
WITH {DERIVED_COLUMNS_CTES}, filled AS ({sql.filled("typed", [*MEASUREMENTS, *_RATIOS])}),
commonest AS (
    SELECT sex FROM typed WHERE is_train AND sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
sexed AS (SELECT * REPLACE (coalesce(sex, (SELECT sex FROM commonest)) AS sex) FROM filled WHERE NOT is_train)
SELECT row_id AS request_id, {sql.render_per_column("@", [*MEASUREMENTS, *_RATIOS])}, sex,
       {sql.render_per_column("coalesce(sex = upper('@'), false)::INT AS sex_@", "fim")}
FROM sexed"""

CLIPPED_REQUEST_FEATURES = f"""
WITH {DERIVED_COLUMNS_CTES}, kept AS (SELECT * FROM typed WHERE {sql.all_not_null(CONTINUOUS)})
SELECT row_id AS request_id, {sql.render_per_column("@", CONTINUOUS)}, sex_m, sex_i
FROM ({sql.clipped("kept", CONTINUOUS)}) WHERE NOT is_train"""

SHELL_SILHOUETTES = f"""
WITH {DERIVED_COLUMNS_CTES}, kept AS (SELECT * FROM typed WHERE is_train AND {sql.all_not_null(MEASUREMENTS)}),
scaled AS ({sql.standardise("kept", MEASUREMENTS)}),
means AS (
    SELECT a.row_id, a.shell_type, b.shell_type AS other,
           avg({sql.distance(MEASUREMENTS)}) FILTER (a.row_id != b.row_id) AS mean_distance
    FROM scaled a, scaled b GROUP BY ALL),
sides AS (
    SELECT row_id, shell_type, min(mean_distance) FILTER (other = shell_type) AS own_distance,
           min(mean_distance) FILTER (other != shell_type) AS other_distance
    FROM means GROUP BY ALL)
SELECT *, CASE WHEN other_distance IS NOT NULL THEN
    coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0) END AS silhouette
FROM sides"""

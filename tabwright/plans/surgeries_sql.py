"""DuckDB SQL equivalents of the lens surgery reports."""

from tabwright.plans import shared_sql as sql

_NUMERIC_FEATURES = ["age", "sf", "diopter", "al", "acd", "wtw", "k1", "k2", "k_mean"]

LENS_MODEL_PROFILES = f"""
WITH grouped AS (
    SELECT lens_model, {sql.finite_or_null(_NUMERIC_FEATURES)}, count(*) OVER () AS total
    FROM lens_surgeries WHERE lens_model IS NOT NULL)
SELECT lens_model, feature, count(*) AS n_rows, {sql.percent("count(*)", "max(total)")} AS share_pct,
       count(value) AS n_values, avg(value) AS mean_value, var_samp(value) AS var_value
FROM {sql.cells("grouped", _NUMERIC_FEATURES)} GROUP BY lens_model, feature"""

LENS_MODEL_INDICATORS = """
WITH vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT lens_model))[2:], []) AS levels
    FROM lens_surgeries WHERE success IS NOT NULL AND lens_model IS NOT NULL)
SELECT row_id, [(level IS NOT DISTINCT FROM lens_model)::INT FOR level IN levels] AS indicators,
       CASE WHEN list_contains(levels, lens_model) THEN 'lens_model_' || lens_model END AS hot_column
FROM lens_surgeries, vocabulary"""

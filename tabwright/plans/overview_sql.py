"""DuckDB reference query for the table profiling job."""

from tabwright.plans import shared_sql as sql

_TABLE_PROFILE_TEMPLATE = """
SELECT '@' AS table_name, column_name, column_no, data_type, data_type != 'string' AS is_numeric, count(*) AS n_rows,
       count(text) FILTER (data_type != 'double' OR text NOT IN ('nan', '-nan', 'inf', '-inf')) AS n_present
FROM (SELECT COLUMNS(*)::VARCHAR FROM @) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
JOIN (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE @)) USING (column_name)
GROUP BY ALL"""
_TABLES = ["screenings", "shells", "eye_biometry", "thickness_scans", "lens_surgeries"]

COLUMN_PROFILES = f"""
SELECT *, n_rows - n_present AS n_missing, {sql.percent("n_missing", "n_rows")} AS missing_pct
FROM ({sql.render_per_column(_TABLE_PROFILE_TEMPLATE, _TABLES, " UNION ALL ")})"""

"""DuckDB SQL equivalents of the trial log jobs."""

from tabwright.plans import shared_sql as sql

_ANGLE_COLUMNS = ["phi1", "theta1", "phi2", "theta2", "phi3", "theta3"]
_ANGLE_COLUMNS_SQL = ", ".join(_ANGLE_COLUMNS)
_TRIALS_CTES = rf"""
numbered AS (
    SELECT DISTINCT *, try_cast(
        regexp_extract(reply, '^[ \t\r\n]*([-+]?([0-9]*\.)?[0-9]+([eE][-+]?[0-9]+)?)', 1) AS DOUBLE) AS number
    FROM trial_log),
trials AS (SELECT *, CASE WHEN http_status = 200 AND isfinite(number) THEN number END AS gain FROM numbered),
successes AS (
    SELECT * REPLACE ({sql.render_per_column("(@ % 360 + 360) % 360 AS @", _ANGLE_COLUMNS)}) FROM trials
    WHERE {sql.all_not_null(["gain", *_ANGLE_COLUMNS])})"""

PARSED_REPLIES = f"""
WITH {_TRIALS_CTES}
SELECT trial_id, search_id, gain,
       CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status != 200 THEN 'http_error'
            WHEN gain IS NULL THEN 'no_number' ELSE 'ok' END AS verdict
FROM trials"""

SEARCH_PROGRESS = f"""
WITH {_TRIALS_CTES},
steps AS (SELECT search_id, step_no, count(*) AS n_trials, max(gain) AS step_best FROM trials GROUP BY ALL),
records AS (SELECT *, max(step_best) OVER (PARTITION BY search_id ORDER BY step_no) AS best_so_far FROM steps)
SELECT *, CASE WHEN best_so_far IS NOT NULL
          THEN step_no::BIGINT - min(step_no) OVER (PARTITION BY search_id, best_so_far) END AS steps_since_gain,
       coalesce(steps_since_gain >= 500, false) AS stalled
FROM records"""

BEST_SETTINGS_PER_STRATEGY = f"""
WITH {_TRIALS_CTES},
settings AS (
    SELECT * FROM successes
    QUALIFY row_number() OVER (PARTITION BY strategy, {_ANGLE_COLUMNS_SQL} ORDER BY gain DESC, trial_id) = 1)
SELECT strategy, row_number() OVER (PARTITION BY strategy ORDER BY gain DESC, trial_id)::INT AS place, {_ANGLE_COLUMNS_SQL}, gain,
       trial_id
FROM settings QUALIFY place <= 15"""

FIRST_GAINS = f"""
WITH {_TRIALS_CTES}
SELECT {_ANGLE_COLUMNS_SQL}, gain, trial_id FROM successes
QUALIFY row_number() OVER (PARTITION BY {_ANGLE_COLUMNS_SQL} ORDER BY logged_at, trial_id) = 1"""

SEARCH_LEADERBOARD = f"""
WITH {_TRIALS_CTES},
best AS (
    SELECT search_id, gain AS best_gain, trial_id AS best_trial_id, {_ANGLE_COLUMNS_SQL} FROM trials WHERE gain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY gain DESC, step_no, trial_id) = 1)
SELECT * FROM (SELECT search_id, count(*) AS n_trials, count(*) - count(gain) AS n_failed FROM trials GROUP BY ALL)
LEFT JOIN best USING (search_id)"""

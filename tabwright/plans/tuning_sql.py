"""DuckDB SQL equivalents of the candidate scoring jobs."""

from tabwright.plans import shared_sql as sql

_ANGLES = ["phi1", "theta1", "phi2", "theta2", "phi3", "theta3"]
_FEATURES = ["pregnancies", "glucose", "blood_pressure", "bmi", "pedigree", "age"]
_WEIGHTED_SUM = " + ".join(
    f"cos(radians({angle})) * {feature}" for angle, feature in zip(_ANGLES, _FEATURES)
)
_SCORING_CTES = f"""
usable AS (
    SELECT * FROM (SELECT {sql.finite_or_null(_FEATURES)}, outcome, true AS is_train FROM screenings)
    WHERE outcome IN (0, 1) AND {sql.all_not_null(_FEATURES)}),
scaled AS ({sql.standardise("usable", _FEATURES)}),
wrapped AS (
    SELECT candidate_id, batch_no,
           {sql.render_per_column("CASE WHEN isfinite(@) THEN ((trunc(@) % 360 + 360) % 360)::INT END AS @", _ANGLES)}
    FROM candidate_vectors),
scored AS (
    SELECT wrapped.*, 100 * avg((({_WEIGHTED_SUM} > 1e-9)::INT = outcome)::INT) AS score
    FROM wrapped LEFT JOIN scaled ON true GROUP BY ALL)"""

CANDIDATE_SCORES = f"WITH {_SCORING_CTES} SELECT * EXCLUDE batch_no FROM scored"

STORED_SETTINGS = f"""
WITH {_SCORING_CTES}
SELECT {sql.render_per_column("@", _ANGLES)}, score, batch_no AS first_batch, candidate_id AS first_candidate_id
FROM scored WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.render_per_column("@", _ANGLES)} ORDER BY batch_no, candidate_id) = 1"""

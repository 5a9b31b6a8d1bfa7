"""DuckDB reference queries for the screening jobs."""

from tabwright.plans import shared_sql as sql

_FEATURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
]
_COLUMNS = [*_FEATURES, "outcome"]
_MODEL_FEATURES = [name for name in _FEATURES if name != "insulin"]

_VISITS_CTES = f"""
visits AS (SELECT row_id, {sql.finite_or_null(_FEATURES)}, outcome, true AS is_train FROM screenings),
dense AS (SELECT * FROM visits WHERE {sql.null_count(_COLUMNS)} <= 2),
labelled AS (SELECT * FROM visits WHERE outcome IS NOT NULL AND {sql.null_count(_FEATURES)} <= 2)"""
_REQUESTS_QUERY = f"SELECT DISTINCT request_id, {sql.finite_or_null(_FEATURES)}, NULL, false FROM screening_requests"


def _build_preprocessing_ctes(table: str, features: list[str]) -> str:
    return f"""
filled AS ({sql.filled(table, features)}),
clipped AS ({sql.clipped("filled", features)}),
prepared AS ({sql.normalise("clipped", features)})"""


def _build_knn_ctes(table: str, features: list[str]) -> str:
    return f"""{_build_preprocessing_ctes(table, features)},
nearest AS (
    SELECT a.row_id, a.outcome, b.outcome AS prediction
    FROM prepared a JOIN prepared b ON b.is_train AND NOT a.is_train
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY round({sql.distance(features)}, 9), b.row_id) <= 3),
voted AS (
    SELECT row_id, outcome, prediction, count(*)::INT AS votes FROM nearest GROUP BY row_id, outcome, prediction
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY votes DESC, prediction) = 1)"""


def _build_ablation_query(excluded_feature: str) -> str:
    return f"""
WITH {_VISITS_CTES},
marked AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY md5('42:split:' || row_id)) > ceil(count(*) OVER () / 5) AS is_train)
    FROM labelled),
{_build_knn_ctes("marked", [name for name in _MODEL_FEATURES if name != excluded_feature])}
SELECT (SELECT count(*) FROM marked WHERE is_train) AS n_train, count(*) AS n_test,
       count(*) FILTER (prediction = outcome) AS n_correct, n_correct / n_test AS accuracy
FROM voted"""


PREPARED_SCREENINGS = f"WITH {_VISITS_CTES}, {_build_preprocessing_ctes('dense', _MODEL_FEATURES)} SELECT * EXCLUDE (insulin, is_train) FROM prepared"

FEATURE_F_SCORES = f"""
WITH {_VISITS_CTES}, {_build_preprocessing_ctes("dense", _MODEL_FEATURES)},
centred AS (
    SELECT feature, outcome, value, avg(value) OVER (PARTITION BY feature, outcome) AS class_mean,
           avg(value) OVER (PARTITION BY feature) AS grand_mean
    FROM {sql.cells("prepared", _MODEL_FEATURES)} WHERE outcome IS NOT NULL),
scores AS (
    SELECT feature, (sum((class_mean - grand_mean) ** 2) / nullif(count(DISTINCT outcome) - 1, 0))
           / nullif(sum((value - class_mean) ** 2) / nullif(count(*) - count(DISTINCT outcome), 0), 0) AS f_score
    FROM centred GROUP BY feature)
SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature)::INT AS place, place <= 3 AS selected
FROM scores"""

OUTCOME_CORRELATIONS = f"""
WITH {_VISITS_CTES}, filled AS ({sql.filled("dense", ["glucose", "blood_pressure", "skin_thickness", "bmi"])}),
scores AS (SELECT feature, {sql.pearson("value", "outcome")} FROM {sql.cells("filled", _FEATURES)} GROUP BY feature)
SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, feature)::INT AS place FROM scores"""

HOLDOUT_ACCURACY = _build_ablation_query("skin_thickness")

STUDY_ACCURACY = _build_ablation_query("blood_pressure")

REQUEST_VOTES = f"""
WITH {_VISITS_CTES}, everyone AS (SELECT * FROM labelled UNION ALL {_REQUESTS_QUERY}), {_build_knn_ctes("everyone", _MODEL_FEATURES)}
SELECT row_id AS request_id, prediction, votes FROM voted"""

REQUEST_PREDICTIONS = f"SELECT request_id, prediction FROM ({REQUEST_VOTES})"

CORRELATION_MATRIX = f"""
WITH {_VISITS_CTES}, cells AS {sql.cells("visits", _COLUMNS)}
SELECT a.feature AS column_a, b.feature AS column_b, {sql.pearson("a.value", "b.value")}
FROM cells a JOIN cells b USING (row_id) GROUP BY ALL"""

INSULIN_RANGES = f"""
WITH {_VISITS_CTES}
SELECT age::INT AS age, outcome, count(*) AS n_rows, min(insulin) AS min_insulin, max(insulin) AS max_insulin
FROM visits WHERE age IS NOT NULL AND outcome IS NOT NULL GROUP BY ALL"""

_ROBUST_SCALE_TEMPLATE = "(t.@ - fit.@[2]) / CASE WHEN fit.@[3] = fit.@[1] THEN 1 ELSE fit.@[3] - fit.@[1] END"
QUARTILE_SCALED_REQUESTS = f"""
WITH {_VISITS_CTES}, everyone AS (SELECT * FROM visits UNION ALL {_REQUESTS_QUERY}),
scaled AS ({sql.fit_transform("everyone", _FEATURES, "quantile_cont(@, [0.25, 0.5, 0.75])", _ROBUST_SCALE_TEMPLATE)})
SELECT row_id AS request_id, {sql.render_per_column("@", _FEATURES)} FROM scaled WHERE NOT is_train"""

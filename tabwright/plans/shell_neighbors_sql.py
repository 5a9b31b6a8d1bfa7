"""DuckDB SQL equivalents of the k-nearest-neighbour (kNN) jobs on shells."""

from tabwright.plans import shared_sql as sql
from tabwright.plans.shells_sql import CONTINUOUS, DERIVED_COLUMNS_CTES, MEASUREMENTS

_FEATURES = [*CONTINUOUS, "sex_m", "sex_i"]
_MINKOWSKI_ORDERS = "[1, 1.5, 2, 3]"
_WEIGHTINGS = "['uniform', 'distance', 'power_0.5', 'power_1', 'power_2']"


def _build_knn_ctes(k_values: str, minkowski_orders: str, weightings: str) -> str:
    """Build CTEs that predict and score the test rows in ``splits``, per split and hyperparameter combination."""
    return f"""
clipped AS ({sql.clipped("splits", CONTINUOUS, "split")}),
scaled AS ({sql.standardise("clipped", _FEATURES, "split")}),
lists AS (
    SELECT split, a.row_id, a.shell_type, p,
           min({{'d': round({sql.distance(_FEATURES, "p")}, 9), 'id': b.row_id, 'vote': b.shell_type}}, 61) AS nearest
    FROM scaled a JOIN scaled b USING (split), (SELECT unnest({minkowski_orders})::DOUBLE AS p)
    WHERE b.is_train AND NOT a.is_train GROUP BY ALL),
ranked AS (
    SELECT * EXCLUDE nearest, nearest[1].d AS closest, unnest(nearest, recursive := true),
           generate_subscripts(nearest, 1) AS place
    FROM lists),
totals AS (
    SELECT split, row_id, shell_type, k, p, weighting, vote, fsum(CASE
        WHEN weighting = 'uniform' THEN 1
        WHEN weighting = 'distance' THEN CASE WHEN closest = 0 THEN (d = 0)::INT ELSE 1 / d END
        ELSE 1 / pow(d + 1e-9, weighting[7:]::DOUBLE) END) AS weight
    FROM ranked, (SELECT unnest({k_values})::INT AS k), (SELECT unnest({weightings}) AS weighting)
    WHERE place <= k GROUP BY ALL),
voted AS (
    SELECT split, row_id, shell_type, k, p, weighting, arg_min(vote, (-weight, vote)) AS prediction
    FROM totals GROUP BY ALL),
classes AS (
    SELECT split, k, p, weighting, class, count(*) FILTER (shell_type = class) AS n_true,
           count(*) FILTER (prediction = class) AS n_predicted, count(*) FILTER (prediction = shell_type) AS n_right
    FROM (SELECT *, unnest(list_distinct([shell_type, prediction])) AS class FROM voted) GROUP BY ALL),
scores AS (
    SELECT split, k, p, weighting, sum(n_true)::BIGINT AS n_test, sum(n_right)::BIGINT AS n_correct,
           avg(2 * n_right / (n_true + n_predicted)) AS macro_f1, avg(n_right / nullif(n_true, 0)) AS balanced_accuracy
    FROM classes GROUP BY ALL)"""


def _build_kfold_query(n_folds: int) -> str:
    fold_expr = f"(row_number() OVER (PARTITION BY shell_type ORDER BY md5('42:fold:' || row_id)) - 1) % {n_folds}"
    return f"""
    SELECT * EXCLUDE fold REPLACE (fold != split AS is_train)
    FROM (SELECT *, {fold_expr} AS fold FROM usable WHERE is_train), (SELECT unnest(range({n_folds}))::INT AS split)"""


_F1_STATS = "avg(macro_f1) OVER () AS mean_f1, stddev_pop(macro_f1) OVER () AS std_f1"
_GRID_SEARCH_CTES = _build_knn_ctes("range(3, 62, 2)", _MINKOWSKI_ORDERS, _WEIGHTINGS)
_TIE_BREAKERS = f"k, p, list_position({_WEIGHTINGS}, weighting)"

TEN_NEAREST_SHELLS = f"""
WITH {DERIVED_COLUMNS_CTES}, kept AS (SELECT * FROM derived WHERE {sql.all_not_null(MEASUREMENTS)}),
scaled AS ({sql.standardise("kept", MEASUREMENTS)}),
pairs AS (
    SELECT a.row_id AS request_id, b.row_id, round({sql.distance(MEASUREMENTS)}, 9) AS distance
    FROM scaled a JOIN scaled b ON b.is_train AND NOT a.is_train)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, row_id)::INT AS place, row_id, distance
FROM pairs QUALIFY place <= 10"""

RAW_NEIGHBOR_PREDICTIONS = f"""
WITH {DERIVED_COLUMNS_CTES}, kept AS (SELECT * FROM typed WHERE {sql.all_not_null(MEASUREMENTS)}),
nearest AS (
    SELECT a.row_id, b.shell_type FROM kept a JOIN kept b ON b.is_train AND NOT a.is_train
    QUALIFY row_number() OVER (
        PARTITION BY a.row_id
        ORDER BY round({sql.distance([*MEASUREMENTS, "sex_f", "sex_i", "sex_m"])}, 9), b.row_id) <= 3),
voted AS (
    SELECT row_id, arg_min(shell_type, (-votes, shell_type)) AS prediction
    FROM (SELECT *, count(*) AS votes FROM nearest GROUP BY ALL) GROUP BY ALL)
SELECT row_id AS request_id, prediction FROM derived LEFT JOIN voted USING (row_id) WHERE NOT is_train"""

WEIGHTED_VOTES = f"""
WITH {DERIVED_COLUMNS_CTES}, splits AS (SELECT *, 0 AS split FROM usable), {_build_knn_ctes("[31]", _MINKOWSKI_ORDERS, f"{_WEIGHTINGS}[2:]")}
SELECT row_id AS request_id, p, weighting, prediction FROM voted"""

FOLD_SCORES = f"""
WITH {DERIVED_COLUMNS_CTES}, splits AS ({_build_kfold_query(10)}), {_build_knn_ctes("[31]", "[1]", "['distance']")}
SELECT split AS fold, n_test, n_correct, macro_f1, {_F1_STATS} FROM scores"""

GRID_SCORES = f"""
WITH {DERIVED_COLUMNS_CTES}, splits AS ({_build_kfold_query(5)}), {_GRID_SEARCH_CTES}
SELECT *, row_number() OVER (ORDER BY round(mean_f1, 9) DESC, {_TIE_BREAKERS}) = 1 AS is_best
FROM (SELECT k, p, weighting, avg(macro_f1) AS mean_f1 FROM scores GROUP BY ALL)"""

NESTED_FOLD_SCORES = f"""
WITH {DERIVED_COLUMNS_CTES}, outer_splits AS ({_build_kfold_query(5)}),
dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY split, shell_type ORDER BY md5('42:inner:' || row_id)) - 1) % 5 AS fold
    FROM outer_splits WHERE is_train),
splits AS (
    SELECT * FROM outer_splits UNION ALL
    SELECT * EXCLUDE (fold, turn) REPLACE (fold != turn AS is_train, 5 * (split + 1) + turn AS split)
    FROM dealt, (SELECT unnest(range(5))::INT AS turn)),
{_GRID_SEARCH_CTES},
winners AS (
    SELECT * FROM (
        SELECT split // 5 - 1 AS split, k, p, weighting, avg(macro_f1) AS inner_f1
        FROM scores WHERE scores.split >= 5 GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY split ORDER BY round(inner_f1, 9) DESC, {_TIE_BREAKERS}) = 1)
SELECT split AS outer_fold, k, p, weighting, inner_f1, n_test, macro_f1, balanced_accuracy, {_F1_STATS}
FROM winners JOIN scores USING (split, k, p, weighting)"""

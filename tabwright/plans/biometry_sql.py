"""DuckDB reference queries for the eye biometry jobs."""

from tabwright.plans import shared_sql as sql

_MEASUREMENTS = ["al", "acd", "wtw", "k1", "k2"]
_EYES_CTES = f"""
eyes AS (SELECT row_id, {sql.finite_or_null(_MEASUREMENTS)}, true AS is_train FROM eye_biometry),
complete AS (SELECT * FROM eyes WHERE {sql.all_not_null(_MEASUREMENTS)}),
scaled AS ({sql.standardise("complete", _MEASUREMENTS)}),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbor_id, round({sql.distance(_MEASUREMENTS)}, 9) AS distance FROM scaled a, scaled b)"""
_DBSCAN_CTES = f"""RECURSIVE {_EYES_CTES},
near AS (SELECT row_id, neighbor_id FROM pairs WHERE distance <= 1.73),
core AS (SELECT row_id FROM near GROUP BY row_id HAVING count(*) >= 10),
links AS (SELECT * FROM near WHERE row_id IN (FROM core) AND neighbor_id IN (FROM core)),
reached(row_id, origin) AS (
    SELECT row_id, row_id FROM links GROUP BY row_id HAVING row_id = min(neighbor_id)
    UNION SELECT neighbor_id, origin FROM reached JOIN links USING (row_id)),
clusters AS (
    SELECT row_id AS neighbor_id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY row_id),
assigned AS (
    SELECT row_id, coalesce(min(number), -1)::INT AS cluster,
           CASE WHEN count(*) >= 10 THEN 'core' WHEN count(number) > 0 THEN 'border' ELSE 'noise' END AS point_kind
    FROM near LEFT JOIN clusters USING (neighbor_id) GROUP BY row_id)"""

FIRST_EYES = f"""
WITH {_EYES_CTES}
SELECT * EXCLUDE is_train, row_number() OVER (ORDER BY row_id)::INT AS place FROM eyes QUALIFY place <= 5"""

RANGE_AUDIT = f"""
WITH {_EYES_CTES},
limits(feature, low, high) AS (
    VALUES ('al', 22, 25), ('acd', 2.5, 3.6), ('wtw', 10.8, 12.8), ('k1', 36, 48), ('k2', 36, 48))
SELECT feature, count(value) AS n_values, count(*) FILTER (value < low) AS n_below,
       count(*) FILTER (value > high) AS n_above, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, median(value) AS median_value
FROM {sql.cells("eyes", _MEASUREMENTS)} JOIN limits USING (feature) GROUP BY feature"""

BOX_PLOTS = f"""
WITH {_EYES_CTES}, cells AS {sql.cells("eyes", _MEASUREMENTS)},
fences AS (
    SELECT feature, {sql.QUARTILES}, round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM cells GROUP BY feature)
SELECT feature, q1, q2, q3, min(value) FILTER (value >= low) AS whisker_low,
       max(value) FILTER (value <= high) AS whisker_high, count(*) FILTER (value < low) AS n_low,
       count(*) FILTER (value > high) AS n_high
FROM cells JOIN fences USING (feature) GROUP BY ALL"""

Z_SCORES = f"WITH {_EYES_CTES} SELECT * EXCLUDE is_train FROM ({sql.standardise('eyes', _MEASUREMENTS)})"

CLOSE_PAIRS = f"WITH {_EYES_CTES} SELECT * FROM pairs WHERE row_id <= neighbor_id AND distance <= 0.1"

TENTH_NEIGHBOR_DISTANCES = f"""
WITH {_EYES_CTES}, curve AS (SELECT row_id, min(distance, 10)[10] AS k_distance FROM pairs GROUP BY row_id)
SELECT *, row_number() OVER (ORDER BY k_distance, row_id) AS place FROM curve WHERE k_distance IS NOT NULL"""

DBSCAN_LABELS = f"WITH {_DBSCAN_CTES} SELECT * FROM assigned"

DBSCAN_CLUSTER_SIZES = f"""
WITH {_DBSCAN_CTES}, sizes AS (SELECT cluster, count(*) AS n_rows, sum(count(*)) OVER () AS total FROM assigned GROUP BY 1)
SELECT cluster, n_rows, {sql.percent("n_rows", "total")} AS share_pct,
       row_number() OVER (ORDER BY n_rows DESC, cluster) AS place
FROM sizes"""

NOISE_EYES = f"WITH {_DBSCAN_CTES} SELECT eyes.* EXCLUDE is_train FROM eyes JOIN assigned USING (row_id) WHERE cluster = -1"

DBSCAN_CLUSTER_SUMMARIES = f"""
WITH {_DBSCAN_CTES}
SELECT cluster, feature, count(*) AS n_rows, {sql.SUMMARY_STATS}
FROM {sql.cells("eyes", _MEASUREMENTS)} JOIN assigned USING (row_id) GROUP BY cluster, feature"""

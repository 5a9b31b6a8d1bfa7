"""Eye biometry jobs: data quality checks, PCA, and DBSCAN, k-means, k-medoids and Ward clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from tabwright.functions.vectors import nearest_centre
from tabwright.operators import profile
from tabwright.operators.blocks import PointBlocks
from tabwright.operators.cleaning import join_by_key, drop_null_rows, keep_rows
from tabwright.operators.dbscan import dbscan, k_distances
from tabwright.operators.groups import (
    NOISE,
    count_clusters_and_noise,
    filter_by_cluster,
    group_sizes,
)
from tabwright.operators.kmeans import CORESET_ROWS, fit_centres, label_clusters
from tabwright.operators.medoids import fit_alternating_medoids
from tabwright.operators.ordering import top_k, with_global_row_number
from tabwright.operators.points import StandardizedPoints
from tabwright.operators.radius import radius_pairs
from tabwright.operators.scaling import ZScoreScaler
from tabwright.operators.silhouette import estimate_by_centres
from tabwright.operators.ward import DEFAULT_MICROCLUSTERS, build_ward_tree
from tabwright.runtime import checkpoint, create_local_df
from tabwright.sources.sinks import write_model, write_tables
from tabwright.sources.tables import read_table

# Clinical reference range of each measurement: lengths in millimetres, curvatures in dioptres.
REFERENCE_RANGES = {
    "al": (22, 25),
    "acd": (2.5, 3.6),
    "wtw": (10.8, 12.8),
    "k1": (36, 48),
    "k2": (36, 48),
}
MEASUREMENTS = list(REFERENCE_RANGES)
# A core point has at least DBSCAN_MIN_SAMPLES points within DBSCAN_EPS, measured in z-score units.
DBSCAN_EPS = 1.73
DBSCAN_MIN_SAMPLES = 2 * len(MEASUREMENTS)


def read_eyes(spark: SparkSession, source: str) -> DataFrame:
    """Read ``row_id`` and the five measurement columns from ``eye_biometry``."""
    return read_table(spark, source, "eye_biometry", ["row_id", *MEASUREMENTS])


def load_complete_eyes(spark: SparkSession, source: str) -> StandardizedPoints:
    """Load the rows with no missing measurements as standardised points."""
    return StandardizedPoints(
        drop_null_rows(read_eyes(spark, source), MEASUREMENTS), "row_id", MEASUREMENTS
    )


def biometry_preview(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``row_id``, as a quick check that the table loaded correctly."""
    return top_k(read_eyes(spark, source), n, ["row_id"])


def biometry_range_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count values outside each measurement's reference range and report its min, max, mean and median."""
    return profile.range_audit(read_eyes(spark, source), REFERENCE_RANGES)


def boxplot_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of each measurement."""
    return profile.boxplot(read_eyes(spark, source), MEASUREMENTS)


def standard_scale(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardise the measurements to z-scores.

    If ``output`` is set, save the fitted scaler, whose ``inverse_transform`` restores the original units.
    """
    eyes_df = read_eyes(spark, source)
    scaler = ZScoreScaler(inputCols=MEASUREMENTS).fit(eyes_df)
    if output:
        write_model(scaler, output)
    return scaler.transform(eyes_df)


def pca_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the explained variance and loadings of the first two principal components."""
    return load_complete_eyes(spark, source).plane.report(spark)


def radius_join(spark: SparkSession, source: str, radius: float = 0.1) -> DataFrame:
    """Return pairs of eyes within ``radius`` of each other in z-score space, to detect near-duplicates."""
    pairs_df = radius_pairs(
        load_complete_eyes(spark, source).points(), len(MEASUREMENTS), radius
    )
    return _rename_id_to_row_id(pairs_df)


def k_distance_curve(spark: SparkSession, source: str) -> DataFrame:
    """Rank eyes by distance to their tenth nearest neighbour. The knee of the curve suggests a DBSCAN eps."""
    return _rename_id_to_row_id(
        k_distances(load_complete_eyes(spark, source).points(), DBSCAN_MIN_SAMPLES)
    )


def dbscan_labels(
    spark: SparkSession, source: str, radius: float = DBSCAN_EPS
) -> DataFrame:
    """Label each eye with its DBSCAN cluster and point type (core, border or noise)."""
    return _rename_id_to_row_id(
        dbscan(
            load_complete_eyes(spark, source).points(),
            len(MEASUREMENTS),
            radius,
            DBSCAN_MIN_SAMPLES,
        )
    )


def biometry_density_census(
    spark: SparkSession, source: str, radius: float = DBSCAN_EPS
) -> DataFrame:
    """Rank DBSCAN clusters and noise by size, to check whether ``radius`` merges or fragments clusters."""
    sizes_df = group_sizes(dbscan_labels(spark, source, radius), "cluster").withColumn(
        "fewer", -col("n_rows")
    )
    return with_global_row_number(checkpoint(sizes_df), ["fewer", "cluster"]).drop(
        "fewer"
    )


def biometry_noise_eyes(
    spark: SparkSession, source: str, radius: float = DBSCAN_EPS
) -> DataFrame:
    """Return the measurements of the eyes that DBSCAN labels as noise, for manual review."""
    noise_df = filter_by_cluster(dbscan_labels(spark, source, radius), NOISE)
    return keep_rows(read_eyes(spark, source), "row_id", noise_df)


def biometry_density_outliers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    radius: float = DBSCAN_EPS,
) -> DataFrame:
    """Compute summary statistics for each DBSCAN cluster and for the outliers (cluster -1).

    If ``output`` is set, write the k-distance curve, the labelled rows and the cluster and noise counts.
    """
    labelled_df = checkpoint(
        join_by_key(
            read_eyes(spark, source), dbscan_labels(spark, source, radius), "row_id"
        )
    )
    if output:
        k_distances_df = k_distance_curve(spark, source)
        write_tables(
            output,
            k_distances=k_distances_df,
            labels=labelled_df,
            census=count_clusters_and_noise(labelled_df),
        )
    return profile.describe(labelled_df, MEASUREMENTS, ["cluster"]).withColumnRenamed(
        "n_values", "n_rows"
    )


def biometry_kmeans_pca(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 3,
    coreset_rows: int = CORESET_ROWS,
) -> DataFrame:
    """Cluster the eyes with k-means and project them onto the first two principal components.

    Centroids are initialised from a sample of ``coreset_rows`` rows, then fitted on the full dataset.
    If ``output`` is set, write the PCA report.
    """
    eyes = load_complete_eyes(spark, source)
    with PointBlocks(eyes.points()) as blocks:
        labelled_df, _ = label_clusters(
            blocks.points, fit_centres(blocks, k, coreset_rows)
        )
    if output:
        write_tables(output, components=eyes.plane.report(spark))
    return _rename_id_to_row_id(
        eyes.on_plane(labelled_df.select("id", "cluster", "vector"))
    )


def biometry_medoid_segments(
    spark: SparkSession, source: str, output: str | None = None, max_k: int = 10
) -> DataFrame:
    """Run k-medoids for each k from 2 to ``max_k`` and select the best k by silhouette score.

    If ``output`` is set, write the results for the best k: the cluster labels, the medoids in their
    original units, the 2D PCA projections of both, and the PCA report.
    """
    eyes = load_complete_eyes(spark, source)
    with PointBlocks(eyes.points()) as blocks:
        models_by_k = fit_alternating_medoids(blocks, range(2, max_k + 1))
        scores = dict(
            zip(
                models_by_k,
                estimate_by_centres(
                    blocks, [model.centres for model in models_by_k.values()]
                ),
            )
        )
    best_k = min(
        scores, key=lambda k: (scores[k] is None, -(scores[k] or 0), k), default=None
    )
    if output and best_k:
        medoids_df = eyes.centres(models_by_k[best_k].centres)
        labelled_df = eyes.points().withColumn(
            "cluster", nearest_centre(models_by_k[best_k].centres)["cluster"]
        )
        write_tables(
            output,
            labels=_rename_id_to_row_id(eyes.on_plane(labelled_df)),
            medoids=eyes.in_units(medoids_df).withColumns(
                {name: bround(name, 2) for name in MEASUREMENTS}
            ),
            medoid_projections=eyes.on_plane(medoids_df),
            components=eyes.plane.report(spark),
        )
    rows = [
        (k, cluster, *cluster_stats, scores[k], k == best_k)
        for k, model in models_by_k.items()
        for cluster, cluster_stats in enumerate(
            zip(model.ids.tolist(), model.sizes.tolist(), model.costs.tolist())
        )
    ]
    schema = "k int, cluster int, medoid_id long, n_rows long, cost double, silhouette double, chosen boolean"
    return create_local_df(spark, rows, schema)


def biometry_ward_tree(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    leaves: int = 12,
    summaries: int = DEFAULT_MICROCLUSTERS,
) -> DataFrame:
    """Return the leaf clusters and merges of the truncated Ward dendrogram.

    Rows are first aggregated into at least ``summaries`` microclusters, or more if the approximation
    error is too high. If ``output`` is set, write each eye's leaf assignment.
    """
    tree = build_ward_tree(
        load_complete_eyes(spark, source).points(), leaves, summaries
    )
    if output:
        write_tables(output, labels=_rename_id_to_row_id(tree.labels))
    return tree.nodes


def _rename_id_to_row_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "row_id")


JOBS = (
    biometry_preview,
    biometry_range_audit,
    boxplot_stats,
    standard_scale,
    pca_report,
    radius_join,
    k_distance_curve,
    dbscan_labels,
    biometry_density_census,
    biometry_noise_eyes,
    biometry_density_outliers,
    biometry_kmeans_pca,
    biometry_medoid_segments,
    biometry_ward_tree,
)

"""Jobs on corneal thickness scans: cleaning, kNN graphs and clustering.

k-means is initialised from a sample of ``coreset_rows`` scans and then runs on the full dataset.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from tabwright.functions.scalar import polar_to_cartesian
from tabwright.functions.vectors import nearest_centre
from tabwright.operators import cleaning, groups, profile
from tabwright.operators.blocks import PointBlocks
from tabwright.operators.columns import melt, numeric_columns
from tabwright.operators.kmeans import (
    CORESET_ROWS,
    fit_centres,
    fit_best_kmeans,
    run_kmeans,
    label_clusters,
)
from tabwright.operators.medoid_swaps import fit_swap_medoids
from tabwright.operators.neighbors import approx_knn_self_join, explode_neighbors
from tabwright.operators.points import StandardizedPoints
from tabwright.operators.scaling import MedianImputer
from tabwright.operators.silhouette import estimate_by_centres
from tabwright.runtime import checkpoint, create_local_df
from tabwright.sources.sinks import write_csv, write_tables
from tabwright.sources.tables import read_table

logger = logging.getLogger(__name__)

# Polar coordinates of each corneal region: (angle in degrees, radius).
REGION_POSITIONS = {
    "C": (0, 0),
    "S": (90, 1),
    "ST": (45, 1),
    "T": (0, 1),
    "IT": (-45, 1),
    "I": (-90, 1),
    "IN": (-135, 1),
    "N": (180, 1),
    "SN": (135, 1),
}
READINGS = [f"r_{region.lower()}" for region in REGION_POSITIONS]
# Exclusive lower and upper bounds for a valid reading, in micrometres.
VALID_RANGES = {name: (10, 160 if name == "r_c" else 300) for name in READINGS}
MAX_NULLS = 2


def read_scans(spark: SparkSession, source: str, *extra_cols: str) -> DataFrame:
    """Read the ID, the nine readings and any ``extra_cols`` for every scan."""
    return read_table(
        spark, source, "thickness_scans", ["scan_id", *extra_cols, *READINGS]
    )


class ScanCleaning:
    """Scan cleaning pipeline: deduplicate on readings, drop sparse rows, impute nulls and filter to valid ranges."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        self.distinct = checkpoint(cleaning.drop_duplicates(raw, "scan_id", READINGS))
        dense_df = cleaning.drop_sparse_rows(self.distinct, READINGS, MAX_NULLS)
        self.imputer = MedianImputer(inputCols=READINGS).fit(dense_df)
        self.clean = cleaning.range_filter(
            self.imputer.transform(dense_df), VALID_RANGES
        )

    def funnel(self) -> DataFrame:
        """Count the scans removed and remaining at each cleaning stage."""
        flagged_df = self.distinct.withColumn(
            "is_dense", cleaning.null_count(READINGS) <= MAX_NULLS
        )
        is_dense_and_below_upper = col("is_dense") & cleaning.below_upper(VALID_RANGES)
        stage_counts = {
            "raw": lit(self.raw.count()).cast("long"),
            "deduplicated": count("*"),
            "dense": count_if("is_dense"),
            "below_upper": count_if(is_dense_and_below_upper),
            "above_lower": count_if(
                is_dense_and_below_upper & cleaning.above_lower(VALID_RANGES)
            ),
        }
        return cleaning.funnel(self.imputer.transform(flagged_df), stage_counts)


def load_clean_scans(spark: SparkSession, source: str) -> StandardizedPoints:
    """Read and clean the scans, and return them as standardised points."""
    return StandardizedPoints(
        ScanCleaning(read_scans(spark, source)).clean, "scan_id", READINGS
    )


def unpivot_readings(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the nine readings to one row per ``region``, with its ``x`` and ``y`` coordinates and ``thickness``."""
    region_rows = [
        (name, region, *position)
        for name, (region, position) in zip(READINGS, REGION_POSITIONS.items())
    ]
    x, y = polar_to_cartesian("angle", "radius")
    regions = create_local_df(
        df.sparkSession,
        region_rows,
        "feature string, region string, angle int, radius int",
    ).select("feature", "region", F.round(x, 6).alias("x"), F.round(y, 6).alias("y"))
    readings = melt(df, READINGS, id_cols).join(broadcast(regions), "feature")
    return readings.selectExpr(*id_cols, "region", "x", "y", "value AS thickness")


def thickness_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the scans for clustering: deduplicate, drop sparse rows, impute nulls and drop out-of-range rows.

    If ``output`` is set, write the table as CSV, row counts per stage, null counts before imputation,
    summary statistics before and after cleaning, and box plots and correlations of the result.
    """
    scans = ScanCleaning(read_scans(spark, source))
    if output:
        write_csv(scans.clean, output, "thickness_clean")
        write_tables(
            output,
            funnel=scans.funnel(),
            missing=profile.column_profile(scans.distinct.select(*READINGS)),
            summary_before=profile.describe(scans.raw, READINGS),
            summary_after=profile.describe(scans.clean, READINGS),
            boxplots=profile.boxplot(scans.clean, READINGS),
            correlations=profile.correlation_matrix(scans.clean, READINGS),
        )
    return scans.clean


def cleaning_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report how many scans each cleaning rule removes and how many remain."""
    return ScanCleaning(read_scans(spark, source)).funnel()


def describe_columns(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact summary statistics for every numeric measurement in the raw scans."""
    scans = read_table(spark, source, "thickness_scans")
    return profile.describe(
        scans, numeric_columns(scans, exclude=["scan_id", "patient_id"])
    )


def duplicate_scans(spark: SparkSession, source: str) -> DataFrame:
    """List the scans removed by deduplication. A duplicate across patients suggests a misattributed scan."""
    duplicates = cleaning.find_removed_duplicates(
        read_scans(spark, source, "patient_id"), "scan_id", READINGS
    )
    return duplicates.selectExpr(
        "scan_id",
        "kept.scan_id AS kept_scan_id",
        "group_size",
        "patient_id = kept.patient_id AS same_patient",
    )


def head_per_group(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's first five scans and total scan count."""
    scans = read_table(
        spark, source, "thickness_scans", ["scan_id", "patient_id", "eye", "r_c"]
    )
    first_scans = groups.head_per_group(scans, "patient_id", ["scan_id"])
    return first_scans.select(
        "scan_id", "patient_id", "place", "group_size", "eye", "r_c"
    )


def region_profile(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each scan's readings and add region coordinates for plotting a corneal map."""
    return unpivot_readings(read_scans(spark, source), "scan_id")


def knn_join_approx(spark: SparkSession, source: str, recall: float = 0.9) -> DataFrame:
    """Find ten approximate nearest neighbours per clean scan, pruning distant cells subject to a measured ``recall``."""
    return _rename_id_to_scan_id(
        explode_neighbors(
            approx_knn_self_join(
                checkpoint(load_clean_scans(spark, source).points()), 10, recall
            )
        )
    )


def kmeans_from_centres(spark: SparkSession, source: str, k: int = 8) -> DataFrame:
    """Return k-means centres in micrometres, seeded with the first k clean scans for cross-system reproducibility."""
    scans, rows = load_clean_scans(spark, source), []
    with PointBlocks(scans.points()) as blocks:
        if blocks.n_rows:
            [model] = run_kmeans(
                blocks,
                [np.array([row.vector for row in blocks.points.orderBy("id").take(k)])],
            )
            rows = zip(
                range(k),
                model.centres.tolist(),
                model.sizes.tolist(),
                model.inertias.tolist(),
            )
    clusters = create_local_df(
        spark, rows, "cluster int, vector array<double>, n_rows long, inertia double"
    )
    return scans.in_units(clusters).select("cluster", *READINGS, "n_rows", "inertia")


def thickness_elbow_sweep(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    profile_k: int = 8,
    coreset_rows: int = CORESET_ROWS,
) -> DataFrame:
    """Run k-means for 3 to 15 clusters and report inertia and silhouette scores for choosing k.

    If ``output`` is set, write the mean and variance of each reading per cluster for k = ``profile_k``.
    """
    scans = load_clean_scans(spark, source)
    with PointBlocks(scans.points()) as blocks:
        models_by_k = fit_best_kmeans(blocks, range(3, 16), coreset_rows=coreset_rows)
        valid_models = {
            k: model for k, model in models_by_k.items() if len(model.centres) == k
        }
        scores = estimate_by_centres(
            blocks, [model.centres for model in valid_models.values()]
        )
    if output and profile_k in valid_models:
        write_tables(
            output,
            cluster_profile=_profile_clusters(scans, valid_models[profile_k].centres),
        )
    rows = [
        (k, cluster, centre, size, float(model.inertias.sum()), score)
        for (k, model), score in zip(valid_models.items(), scores)
        for cluster, (centre, size) in enumerate(
            zip(model.centres.tolist(), model.sizes.tolist())
        )
    ]
    schema = "k int, cluster int, centre array<double>, n_rows long, inertia double, silhouette double"
    return create_local_df(spark, rows, schema)


def thickness_cluster_profiles(
    spark: SparkSession, source: str, k: int = 8, coreset_rows: int = CORESET_ROWS
) -> DataFrame:
    """Fit k-means for a single k and return the mean and variance of each reading per cluster."""
    scans = load_clean_scans(spark, source)
    with PointBlocks(scans.points()) as blocks:
        return _profile_clusters(scans, fit_centres(blocks, k, coreset_rows))


def thickness_kmeans_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    k: int = 16,
    coreset_rows: int = CORESET_ROWS,
) -> DataFrame:
    """Assign the clean scans to k clusters using k-means.

    If ``output`` is set, write the mean silhouette score and per-cluster reports: size, centre, first
    scans and projections onto two principal components.
    """
    scans = load_clean_scans(spark, source)
    with PointBlocks(scans.points()) as blocks:
        centres = fit_centres(blocks, k, coreset_rows)
        assignments, cluster_means = label_clusters(blocks.points, centres)
        if output:
            _write_silhouette(blocks, centres, output)
            _write_segments(scans, assignments, cluster_means, output)
    return _rename_id_to_scan_id(
        assignments.select("id", "cluster", "cluster_size", "distance")
    )


def thickness_medoid_segments(
    spark: SparkSession, source: str, output: str | None = None, k: int = 16
) -> DataFrame:
    """Assign the clean scans to k clusters using swap-based k-medoids.

    If ``output`` is set, write the same reports as ``thickness_kmeans_segments``, a corneal map of each
    medoid, and two sample scans from each of the first three clusters.
    """
    scans = load_clean_scans(spark, source)
    with PointBlocks(scans.points()) as blocks:
        medoids = fit_swap_medoids(blocks, k)
        assignments = blocks.points.withColumn(
            "near", nearest_centre(medoids.centres)
        ).select("id", "vector", "near.*")
        if output:
            centres = scans.centres(medoids.centres)
            _write_silhouette(blocks, medoids.centres, output)
            _write_segments(scans, assignments, centres, output)
            examples = groups.sample_per_group(
                assignments.filter("cluster < 3"), "cluster", "id", 2
            )
            write_tables(
                output,
                medoid_maps=unpivot_readings(scans.in_units(centres), "cluster"),
                examples=_rename_id_to_scan_id(scans.in_units(examples)),
            )
    medoid_id = lit(medoids.ids.tolist()).cast("array<bigint>")[col("cluster")]
    return _rename_id_to_scan_id(
        assignments.select("id", "cluster", medoid_id.alias("medoid_id"), "distance")
    )


def thickness_medoid_maps(spark: SparkSession, source: str, k: int = 16) -> DataFrame:
    """Return the corneal map and cluster size for each of the k medoids."""
    scans = load_clean_scans(spark, source)
    with PointBlocks(scans.points()) as blocks:
        medoids = fit_swap_medoids(blocks, k)
    rows = zip(range(k), medoids.ids.tolist(), medoids.sizes.tolist())
    medoids_df = broadcast(
        create_local_df(spark, rows, "cluster int, scan_id long, n_rows long")
    )
    return unpivot_readings(
        scans.rows.join(medoids_df, "scan_id"), "cluster", "scan_id", "n_rows"
    )


def _profile_clusters(scans: StandardizedPoints, centres: np.ndarray) -> DataFrame:
    assignments = scans.points().withColumn(
        "cluster", nearest_centre(centres)["cluster"]
    )
    return groups.group_profile(scans.in_units(assignments), "cluster", READINGS)


def _write_silhouette(blocks: PointBlocks, centres: np.ndarray, output: str) -> None:
    [score] = estimate_by_centres(blocks, [centres])
    if score is None:
        logger.warning("Fewer than two clusters formed, so there is no silhouette")
    write_tables(
        output,
        silhouette=create_local_df(blocks.spark, [(score,)], "silhouette double"),
    )


def _write_segments(
    scans: StandardizedPoints, assignments: DataFrame, centres: DataFrame, output: str
) -> None:
    members = checkpoint(
        _rename_id_to_scan_id(assignments.select("id", "cluster", "vector"))
    )
    write_tables(
        output,
        sizes=groups.group_sizes(members, "cluster"),
        centres=scans.in_units(centres),
        first_rows=scans.in_units(
            groups.head_per_group(members, "cluster", ["scan_id"])
        ),
        projections=scans.on_plane(members),
        centre_projections=scans.on_plane(centres),
    )


def _rename_id_to_scan_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "scan_id")


JOBS = (
    thickness_clean,
    cleaning_funnel,
    describe_columns,
    duplicate_scans,
    head_per_group,
    region_profile,
    knn_join_approx,
    kmeans_from_centres,
    thickness_elbow_sweep,
    thickness_cluster_profiles,
    thickness_kmeans_segments,
    thickness_medoid_segments,
    thickness_medoid_maps,
)

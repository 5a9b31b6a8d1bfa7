"""Test the clustering jobs and their reports against brute-force results on the sample tables."""

import numpy as np
import pytest

from tabwright.plans import biometry, thickness, thickness_sql
from tests import brute_force
from tests.helpers import to_sorted_pandas, read_pandas, run_sql


@pytest.fixture(scope="module")
def eyes(medium_tables):
    df = read_pandas(medium_tables, "eye_biometry").dropna(subset=biometry.MEASUREMENTS)
    values = df[biometry.MEASUREMENTS].to_numpy()
    return df.row_id.to_numpy(), values, brute_force.z_scores(values)


@pytest.fixture(scope="module")
def scans(medium_tables):
    df = (
        run_sql(medium_tables, thickness_sql.CLEAN_SCANS).sort_by("scan_id").to_pandas()
    )
    values = df[thickness.READINGS].to_numpy()
    return df.scan_id.to_numpy(), values, brute_force.z_scores(values)


def assert_good_kmeans(vectors, labels, k):
    """Check cluster numbering, convergence and inertia, and return each row's distance to its centroid."""
    assert list(dict.fromkeys(labels)) == list(range(k))
    centroid_distances = brute_force.pairwise_distances(
        vectors,
        np.array([vectors[labels == cluster].mean(axis=0) for cluster in range(k)]),
    )
    assigned_distances = centroid_distances[np.arange(len(labels)), labels]
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.995
    assert (assigned_distances**2).sum() <= 1.02 * brute_force.best_inertia(vectors, k)
    return assigned_distances


def test_biometry_kmeans_and_pca_match_brute_force(
    spark, medium_tables, eyes, tmp_path
):
    ids, _, vectors = eyes
    actual = to_sorted_pandas(
        biometry.biometry_kmeans_pca(spark, medium_tables, str(tmp_path)), "row_id"
    )
    axes, variances = brute_force.principal_axes(vectors)
    assert actual.row_id.tolist() == ids.tolist()
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(vectors @ axes[:2].T)
    assert_good_kmeans(vectors, actual.cluster.to_numpy(), 3)
    for report in (
        biometry.pca_report(spark, medium_tables).toPandas(),
        read_pandas(tmp_path, "components"),
    ):
        assert len(report) == 10
        for component, feature, *metrics in report.itertuples(index=False):
            loading = axes[component - 1, biometry.MEASUREMENTS.index(feature)]
            variance_ratios = variances / variances.sum()
            assert metrics == pytest.approx(
                [
                    loading,
                    variance_ratios[component - 1],
                    variance_ratios[:component].sum(),
                ]
            )


def test_biometry_medoids_match_brute_force_for_every_k(
    spark, medium_tables, eyes, tmp_path
):
    ids, values, vectors = eyes
    actual = to_sorted_pandas(
        biometry.biometry_medoid_segments(spark, medium_tables, str(tmp_path)),
        "k",
        "cluster",
    )
    distances = brute_force.pairwise_distances(vectors, vectors)
    assert actual.k.unique().tolist() == list(range(2, 11))
    for k, clusters in actual.groupby("k"):
        expected = brute_force.alternating_medoids(distances, k)
        labels = distances[:, expected].argmin(axis=1)
        assert (
            clusters.medoid_id.tolist() == ids[expected].tolist()
            and clusters.n_rows.tolist() == np.bincount(labels).tolist()
        )
        assert clusters.cost.to_numpy() == pytest.approx(
            np.bincount(labels, distances[:, expected].min(axis=1))
        )
        assert clusters.silhouette.iloc[0] == pytest.approx(
            brute_force.silhouettes(vectors, labels).mean(), abs=0.01
        )
    selected_clusters = actual[actual.chosen]
    assert set(selected_clusters.k) == {actual.k[actual.silhouette.idxmax()]}
    assert (
        np.bincount(read_pandas(tmp_path, "labels").cluster).tolist()
        == selected_clusters.n_rows.tolist()
    )
    reported_medoids = read_pandas(tmp_path, "medoids")[
        biometry.MEASUREMENTS
    ].to_numpy()
    assert reported_medoids == pytest.approx(
        values[np.searchsorted(ids, selected_clusters.medoid_id)], abs=0.005
    )


def test_biometry_ward_tree_approximates_exact_linkage(
    spark, medium_tables, eyes, tmp_path
):
    _, _, vectors = eyes
    nodes = to_sorted_pandas(
        biometry.biometry_ward_tree(spark, medium_tables, str(tmp_path)), "node"
    )
    inertia = (
        (vectors - np.stack(nodes.centre)[read_pandas(tmp_path, "labels").leaf]) ** 2
    ).sum()
    assert len(nodes) == 23 and nodes.n_rows.iloc[-1] == len(vectors)
    assert inertia == pytest.approx(
        (brute_force.ward_heights(vectors)[:-11] ** 2).sum() / 2, rel=0.06
    )


def test_density_outlier_reports_are_consistent(spark, small_tables, tmp_path):
    summary = to_sorted_pandas(
        biometry.biometry_density_outliers(
            spark, small_tables, str(tmp_path), radius=1.2
        ),
        "cluster",
    )
    labels = read_pandas(tmp_path, "labels")
    sizes = summary.groupby("cluster").n_rows.max()
    assert labels.groupby("cluster").size().equals(sizes)
    assert read_pandas(tmp_path, "census").values.tolist() == [
        [len(sizes) - 1, sizes[-1]]
    ]
    assert (labels.point_kind == "core").equals(
        read_pandas(tmp_path, "k_distances").k_distance <= 1.2
    )


def test_kmeans_initialized_from_first_scans_matches_lloyd(spark, medium_tables, scans):
    _, values, vectors = scans
    actual = to_sorted_pandas(
        thickness.kmeans_from_centres(spark, medium_tables), "cluster"
    )
    centroids, labels, inertia = brute_force.lloyd(vectors, vectors[:8])
    assert actual[thickness.READINGS].to_numpy() == pytest.approx(
        centroids * values.std(axis=0) + values.mean(axis=0)
    )
    assert actual.n_rows.tolist() == np.bincount(
        labels
    ).tolist() and actual.inertia.sum() == pytest.approx(inertia)


def test_elbow_sweep_scores_every_k(spark, medium_tables, scans, tmp_path):
    _, _, vectors = scans
    actual = to_sorted_pandas(
        thickness.thickness_elbow_sweep(spark, medium_tables, str(tmp_path)),
        "k",
        "cluster",
    )
    assert actual.groupby("k").size().to_dict() == {k: k for k in range(3, 16)}
    for k in (3, 8, 15):
        clusters = actual[actual.k == k]
        distances = brute_force.pairwise_distances(vectors, np.stack(clusters.centre))
        labels = distances.argmin(axis=1)
        assert clusters.n_rows.tolist() == np.bincount(labels).tolist()
        centroids = np.array(
            [vectors[labels == cluster].mean(axis=0) for cluster in range(k)]
        )
        assert np.stack(clusters.centre) == pytest.approx(centroids, abs=0.01)
        assert clusters.inertia.iloc[0] == pytest.approx(
            (distances.min(axis=1) ** 2).sum()
        )
        assert clusters.inertia.iloc[0] <= 1.02 * brute_force.best_inertia(vectors, k)
        assert clusters.silhouette.iloc[0] == pytest.approx(
            brute_force.silhouettes(vectors, labels).mean(), abs=0.01
        )
    assert len(read_pandas(tmp_path, "cluster_profile")) == 8 * 9


def test_cluster_profiles_decompose_total_variance(spark, medium_tables, scans):
    _, values, _ = scans
    actual = to_sorted_pandas(
        thickness.thickness_cluster_profiles(spark, medium_tables).where(
            "feature = 'r_c'"
        ),
        "cluster",
    )
    ss_within = (actual.var_value * (actual.n_rows - 1)).sum()
    ss_between = (actual.n_rows * (actual.mean_value - values[:, 0].mean()) ** 2).sum()
    assert len(actual) == 8 and ss_within < ss_between
    assert ss_within + ss_between == pytest.approx(values[:, 0].var() * len(values))


def test_kmeans_segments_and_reports_match_brute_force(
    spark, medium_tables, scans, tmp_path
):
    ids, values, vectors = scans
    actual = to_sorted_pandas(
        thickness.thickness_kmeans_segments(spark, medium_tables, str(tmp_path)),
        "scan_id",
    )
    labels = actual.cluster.to_numpy()
    assert actual.distance.to_numpy() == pytest.approx(
        assert_good_kmeans(vectors, labels, 16), abs=1e-9
    )
    assert (
        actual.cluster_size.tolist()
        == read_pandas(tmp_path, "sizes").n_rows[labels].tolist()
    )
    first_centroid = read_pandas(tmp_path, "centres").loc[0, thickness.READINGS]
    assert first_centroid.tolist() == pytest.approx(values[labels == 0].mean(axis=0))
    assert (
        read_pandas(tmp_path, "first_rows").scan_id.tolist()
        == actual.groupby("cluster").head(5).scan_id.tolist()
    )
    assert read_pandas(tmp_path, "projections").scan_id.tolist() == ids.tolist()
    exact_silhouette = brute_force.silhouettes(vectors, labels).mean()
    assert read_pandas(tmp_path, "silhouette").silhouette[0] == pytest.approx(
        exact_silhouette, abs=0.01
    )


def test_medoid_segments_and_reports_match_brute_force(
    spark, medium_tables, scans, tmp_path
):
    ids, values, vectors = scans
    actual = to_sorted_pandas(
        thickness.thickness_medoid_segments(spark, medium_tables, str(tmp_path)),
        "scan_id",
    )
    medoids = np.searchsorted(ids, np.unique(actual.medoid_id))
    distances = brute_force.pairwise_distances(vectors, vectors[medoids]).round(9)
    assert (
        len(medoids) == 16
        and actual.cluster.tolist() == distances.argmin(axis=1).tolist()
    )
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert brute_force.best_swap_gain(vectors, medoids) < 0.003
    maps = read_pandas(tmp_path, "medoid_maps")
    assert maps[maps.region == "C"].thickness.to_numpy() == pytest.approx(
        values[medoids, 0]
    )
    maps_with_sizes = to_sorted_pandas(
        thickness.thickness_medoid_maps(spark, medium_tables).where("region = 'C'"),
        "cluster",
    )
    assert maps_with_sizes.thickness.tolist() == values[medoids, 0].tolist()
    assert maps_with_sizes.n_rows.tolist() == np.bincount(actual.cluster).tolist()
    assert read_pandas(tmp_path, "examples").groupby("cluster").size().max() == 2


def test_approximate_knn_join_has_high_recall(spark, medium_tables, scans):
    ids, _, vectors = scans
    actual = to_sorted_pandas(
        thickness.knn_join_approx(spark, medium_tables), "scan_id", "place"
    )
    neighbors = np.searchsorted(ids, actual.neighbor_id).reshape(-1, 10)
    distances = actual.distance.to_numpy().reshape(-1, 10)
    kth_distances = [
        np.partition(brute_force.pairwise_distances(vector[None], vectors)[0], 10)[10]
        for vector in vectors
    ]
    assert (actual.scan_id != actual.neighbor_id).all() and not actual.duplicated(
        ["scan_id", "neighbor_id"]
    ).any()
    assert np.allclose(
        distances, np.linalg.norm(vectors[:, None] - vectors[neighbors], axis=2)
    )
    assert (distances <= np.array(kth_distances)[:, None] + 1e-9).mean() >= 0.9

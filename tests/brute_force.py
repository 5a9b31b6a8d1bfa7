"""Brute-force, quadratic reference implementations for validating the distributed algorithms on small inputs."""

import numpy as np


def z_scores(values):
    std = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(std > 0, std, np.inf)


def pairwise_distances(left, right, order=2.0):
    return sum(np.abs(a[:, None] - b) ** order for a, b in zip(left.T, right.T)) ** (
        1 / order
    )


def find_nearest_neighbors(queries, candidates, ids, k, order=2.0, radius=np.inf):
    """Return each query's nearest neighbor ids, ordered by rounded distance and then by id."""
    neighbor_ids = []
    for distances in pairwise_distances(queries, candidates, order).round(9):
        top_k = np.lexsort((ids, distances))[:k]
        neighbor_ids.append(np.asarray(ids)[top_k[distances[top_k] <= radius]].tolist())
    return neighbor_ids


def yeo_johnson(values, power):
    exponents = np.where(values >= 0, power, 2 - power)
    logs = np.log1p(np.abs(values))
    with np.errstate(invalid="ignore"):
        return np.where(values >= 0, 1, -1) * np.where(
            exponents == 0, logs, np.expm1(exponents * logs) / exponents
        )


def fit_yeo_johnson_lambda(values):
    def log_likelihood(power):
        mean_log = np.mean(np.sign(values) * np.log1p(np.abs(values)))
        return (power - 1) * mean_log - np.log(yeo_johnson(values, power).std())

    coarse_power = max(np.linspace(-5, 5, 201), key=log_likelihood)
    return max(
        np.linspace(coarse_power - 0.05, coarse_power + 0.05, 1_001).clip(-5, 5),
        key=log_likelihood,
    )


def principal_axes(vectors):
    """Return the principal axes as rows, each with its largest loading positive, and their sample variances."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ), singular_values**2 / (len(vectors) - 1)


def silhouettes(vectors, labels):
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    is_member = np.eye(len(sizes), dtype=bool)[clusters]
    chunks = np.array_split(vectors, len(vectors) // 500 + 1)
    sums = np.concatenate(
        [pairwise_distances(chunk, vectors) @ is_member for chunk in chunks]
    )
    intra = sums[is_member] / np.maximum(sizes[clusters] - 1, 1)
    inter = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        sizes[clusters] > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0,
    )


def lloyd(vectors, centres, tolerance=1e-4):
    """Run Lloyd's k-means algorithm and return the final centroids, cluster labels and inertia."""
    for _ in range(300):
        labels = (pairwise_distances(vectors, centres) ** 2).round(9).argmin(axis=1)
        means = [
            vectors[labels == i].mean(axis=0) if i in labels else centre
            for i, centre in enumerate(centres)
        ]
        shift, centres = ((np.array(means) - centres) ** 2).sum(), np.array(means)
        if shift <= tolerance:
            break
    sq_dists = pairwise_distances(vectors, centres) ** 2
    return centres, sq_dists.round(9).argmin(axis=1), sq_dists.min(axis=1).sum()


def best_inertia(vectors, k, restarts=10):
    rng, inertias = np.random.default_rng(7), []
    for _ in range(restarts):
        seed_indices = [rng.integers(len(vectors))]
        while len(seed_indices) < k:
            sq_dists = (
                pairwise_distances(vectors, vectors[seed_indices]).min(axis=1) ** 2
            )
            seed_indices.append(rng.choice(len(vectors), p=sq_dists / sq_dists.sum()))
        inertias.append(lloyd(vectors, vectors[seed_indices])[2])
    return min(inertias)


def alternating_medoids(distances, k):
    """Run alternating k-medoids and return the medoid indices. Rows must be sorted by id."""
    medoids = np.argsort(distances.sum(axis=1).round(8), kind="stable")[:k]
    while True:
        labels = distances[:, medoids].round(9).argmin(axis=1)
        new_medoids = medoids.copy()
        for cluster in np.unique(labels):
            members = np.flatnonzero(labels == cluster)
            new_medoids[cluster] = members[
                distances[np.ix_(members, members)].sum(axis=1).round(8).argmin()
            ]
        if (new_medoids == medoids).all():
            return medoids
        medoids = new_medoids


def best_swap_gain(vectors, medoids):
    """Return the largest relative reduction in total distance from swapping one medoid with any row."""
    medoid_dists = pairwise_distances(vectors, vectors[medoids])
    leave_one_out_dists = [
        np.delete(medoid_dists, i, axis=1).min(axis=1, initial=np.inf)
        for i in range(len(medoids))
    ]
    min_cost = np.inf
    for chunk in np.array_split(vectors, len(vectors) // 200 + 1):
        candidate_dists = pairwise_distances(chunk, vectors)
        min_cost = min(
            min_cost,
            *[
                np.minimum(candidate_dists, dists).sum(axis=1).min()
                for dists in leave_one_out_dists
            ],
        )
    return 1 - min_cost / medoid_dists.min(axis=1).sum()


def dbscan(vectors, radius, min_samples):
    """Return each row's cluster label and point type (core, border or noise). Rows must be sorted by id."""
    adjacency = pairwise_distances(vectors, vectors).round(9) <= radius
    is_core = adjacency.sum(axis=1) >= min_samples
    clusters = np.full(len(vectors), -1)
    for seed in np.flatnonzero(is_core):
        if clusters[seed] < 0:
            members = np.arange(len(vectors)) == seed
            while (
                expanded := adjacency[members & is_core].any(axis=0)
            ).sum() > members.sum():
                members = expanded
            clusters[members & (clusters < 0)] = clusters.max() + 1
    return clusters, np.where(
        is_core, "core", np.where(clusters < 0, "noise", "border")
    )


def ward_heights(vectors):
    """Return the Ward merge heights in ascending order, computed with the Lance-Williams update."""
    sq_dists = pairwise_distances(vectors, vectors) ** 2
    sizes = np.ones(len(vectors))
    heights = []
    np.fill_diagonal(sq_dists, np.inf)
    chain = []
    while len(heights) < len(vectors) - 1:
        chain = chain or [int(np.flatnonzero(sizes)[0])]
        a = chain[-1]
        b = int(sq_dists[chain[-1]].argmin())
        if len(chain) < 2 or sq_dists[a, b] < sq_dists[a, chain[-2]]:
            chain.append(b)
            continue
        a, b = chain.pop(), chain.pop()
        heights.append(np.sqrt(sq_dists[a, b]))
        merged = (
            (sizes + sizes[a]) * sq_dists[a]
            + (sizes + sizes[b]) * sq_dists[b]
            - sizes * sq_dists[a, b]
        )
        sq_dists[a] = sq_dists[:, a] = merged / (sizes + sizes[a] + sizes[b])
        sq_dists[b] = sq_dists[:, b] = np.inf
        sizes[a], sizes[b] = sizes[a] + sizes[b], 0
    return np.sort(heights)


def macro_f1(y_true, y_pred):
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    class_masks = [
        ((y_true == label), (y_pred == label)) for label in np.union1d(y_true, y_pred)
    ]
    return np.mean(
        [
            2 * (true & pred).sum() / (true.sum() + pred.sum())
            for true, pred in class_masks
        ]
    )


def predict_nearest_centroid(train, labels, test):
    """Predict the class with the nearest centroid for each test row, as a baseline."""
    classes = np.unique(labels)
    return classes[
        pairwise_distances(
            test, np.array([train[labels == label].mean(axis=0) for label in classes])
        ).argmin(axis=1)
    ]


def logistic_probabilities(train, labels, weights, test):
    """Fit multinomial logistic regression (unit L2 penalty, Newton's method) and return test probabilities."""
    onehot = (labels[:, None] == np.unique(labels)).astype(float)
    inputs = np.column_stack([train, np.ones(len(train))])
    n_classes = onehot.shape[1]
    penalty, theta = np.append(np.ones(train.shape[1]), 1e-8), np.zeros(
        (n_classes, inputs.shape[1])
    )

    def predict_proba(features):
        scores = np.exp(features @ theta.T)
        return scores / scores.sum(axis=1, keepdims=True)

    for _ in range(25):
        probs = predict_proba(inputs)
        gradient = ((probs - onehot) * weights[:, None]).T @ inputs + penalty * theta
        covariances = (
            probs[:, :, None]
            * (np.eye(n_classes) - probs[:, None, :])
            * weights[:, None, None]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", covariances, inputs, inputs, optimize=True
        ).reshape(theta.size, -1)
        theta -= np.linalg.solve(
            hessian + np.diag(np.tile(penalty, n_classes)), gradient.ravel()
        ).reshape(theta.shape)
    return predict_proba(np.column_stack([test, np.ones(len(test))]))


def oversample_smote(train, labels, rng, k=5):
    """Return the features and labels after oversampling every class to the majority class size with SMOTE."""
    classes, sizes = np.unique(labels, return_counts=True)
    for label, size in zip(classes, sizes):
        samples = train[labels == label]
        n_synthetic = sizes.max() - size
        bases = rng.integers(size, size=n_synthetic)
        neighbors = np.argsort(pairwise_distances(samples, samples))[
            bases, 1 + rng.integers(k, size=n_synthetic)
        ]
        train = np.vstack(
            [
                train,
                samples[bases]
                + rng.random((n_synthetic, 1)) * (samples[neighbors] - samples[bases]),
            ]
        )
        labels = np.append(labels, [label] * n_synthetic)
    return train, labels


def leafwise_boosting(
    train, labels, test, iterations=100, max_leaves=31, min_leaf_size=20
):
    """Predict test labels using softmax gradient boosting with leaf-wise tree growth and a learning rate of 0.1."""
    classes = np.unique(labels)
    points = np.vstack([train, test])
    n = len(train)
    margins = np.zeros((len(points), len(classes)))

    def build_leaf(members, gradients, hessians):
        train_indices = members[members < n]
        order = train_indices[np.argsort(points[train_indices], axis=0)]
        g = gradients[order].cumsum(axis=0)
        h = hessians[order].cumsum(axis=0) + 1e-9
        gains = (
            g**2 / h + (g[-1] - g) ** 2 / (h[-1] - h + 1e-9) - g[-1] ** 2 / h[-1]
        )[:-1]
        values = np.take_along_axis(points, order, axis=0)
        gains[: min_leaf_size - 1] = gains[len(train_indices) - min_leaf_size :] = (
            gains[values[1:] == values[:-1]]
        ) = 0
        split_index, feature = np.unravel_index(gains.argmax(), gains.shape)
        return (
            gains.max(),
            members,
            points[members, feature] <= values[split_index, feature],
            -g[-1, 0] / h[-1, 0],
        )

    for _ in range(iterations):
        probs = np.exp(margins[:n]) / np.exp(margins[:n]).sum(axis=1, keepdims=True)
        for class_index, (label, class_probs) in enumerate(zip(classes, probs.T)):
            derivatives = class_probs - (labels == label), class_probs * (
                1 - class_probs
            )
            leaves = [build_leaf(np.arange(len(points)), *derivatives)]
            while len(leaves) < max_leaves and leaves[-1][0] > 0:
                _, members, left_mask, _ = leaves.pop()
                leaves += [
                    build_leaf(members[left_mask], *derivatives),
                    build_leaf(members[~left_mask], *derivatives),
                ]
                leaves.sort(key=lambda leaf: leaf[0])
            for _, members, _, leaf_value in leaves:
                margins[members, class_index] += 0.1 * leaf_value
    return classes[margins[n:].argmax(axis=1)]

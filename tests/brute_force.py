"""Brute-force NumPy reference implementations of feature preparation, models and clustering algorithms."""

import numpy as np
import pandas as pd

from wagescope.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SEGMENT_FEATURES


def load_postings(data_dir: str) -> pd.DataFrame:
    """Load the postings sorted by `row_ord`, replacing infinite values with NaN."""
    postings = (
        pd.read_parquet(f"{data_dir}/postings.parquet")
        .set_index("row_ord")
        .sort_index()
    )
    return postings.replace([np.inf, -np.inf], np.nan)


def load_salary_features(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the imputed features and the salaries for postings with a non-null salary."""
    postings = load_postings(data_dir)
    numeric = postings[list(NUMERIC_FEATURES)]
    features = numeric.fillna(numeric.median()).join(
        postings[list(CATEGORICAL_FEATURES)].fillna("Unknown")
    )
    return features[postings.salary_usd.notna()], postings.salary_usd.dropna()


def design_matrix(
    features: pd.DataFrame, is_train: np.ndarray, *, standardize: bool
) -> np.ndarray:
    """Combine the numeric features with one-hot encodings of the categories seen in the training set."""
    numeric = features[list(NUMERIC_FEATURES)].to_numpy(float)
    if standardize:
        numeric = (numeric - numeric[is_train].mean(axis=0)) / numeric[is_train].std(
            axis=0
        )
    one_hot = pd.get_dummies(features[list(CATEGORICAL_FEATURES)]).to_numpy(float)
    return np.hstack([numeric, one_hot[:, one_hot[is_train].any(axis=0)]])


def least_squares(x: np.ndarray, y: np.ndarray, is_train: np.ndarray) -> np.ndarray:
    """Fit minimum-norm least squares on the training set and return predictions for all rows."""
    centred = x - x[is_train].mean(axis=0)
    mean = y[is_train].mean()
    return (
        centred @ np.linalg.lstsq(centred[is_train], y[is_train] - mean, rcond=1e-11)[0]
        + mean
    )


def logistic(x: np.ndarray, y: np.ndarray, is_train: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression on the training set and return probabilities for all rows."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    penalty = np.diag(np.arange(x.shape[1]) > 0)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-x[is_train] @ weights))
        hessian = x[is_train].T * (probs * (1 - probs)) @ x[is_train] + penalty
        weights -= 0.2 * np.linalg.solve(
            hessian, x[is_train].T @ (probs - y[is_train]) + penalty @ weights
        )
    return 1 / (1 + np.exp(-x @ weights))


def best_split_gain(
    feature_bins: np.ndarray, y: np.ndarray, weights: np.ndarray, min_leaf: int
) -> float:
    """Return the largest reduction in the weighted sum of squared errors (SSE) over all valid splits."""

    def sse(mask: np.ndarray) -> float:
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    left_masks = (
        values <= threshold
        for values in feature_bins.T
        for threshold in np.unique(values)
    )
    split_sses = [
        sse(left) + sse(~left)
        for left in left_masks
        if min_leaf <= left.sum() <= len(y) - min_leaf
    ]
    parent_sse = sse(np.ones(len(y), bool))
    return parent_sse - min(split_sses, default=parent_sse)


def segmentation_features(data_dir: str) -> pd.DataFrame:
    """Return the median-imputed segmentation features as z-scores."""
    features = load_postings(data_dir)[list(SEGMENT_FEATURES)]
    imputed = features.fillna(features.median())
    return (imputed - imputed.mean()) / imputed.std(ddof=0)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def within_cluster_ss(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_kmeans_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    """Return the lowest inertia reached by Lloyd's algorithm over `n_init` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        labels, prev_labels = (
            pairwise_distances(points, rng.choice(points, k, replace=False)).argmin(
                axis=1
            ),
            None,
        )
        while not np.array_equal(labels, prev_labels):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            labels, prev_labels = (
                pairwise_distances(points, centroids).argmin(axis=1),
                labels,
            )
        inertias.append(within_cluster_ss(points, labels))
    return min(inertias)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the exact silhouette coefficient of each point."""
    membership = labels[:, None] == np.unique(labels)
    distance_sums = np.vstack(
        [
            pairwise_distances(batch, points) @ membership
            for batch in np.array_split(points, 1 + len(points) // 50)
        ]
    )
    cluster_sizes = membership.sum(axis=0)
    own_cluster_size = membership @ cluster_sizes
    intra = distance_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        own_cluster_size > 1,
        (inter - intra) / np.maximum(np.maximum(intra, inter), 1e-300),
        0.0,
    )


def dbscan(points: np.ndarray, eps: float, min_points: int) -> list[tuple[str, int]]:
    """Return the DBSCAN point type (core, border or noise) and cluster label of each point."""
    adjacency = pairwise_distances(points, points) <= eps
    core_mask = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(core_mask):
        if labels[start] < 0:
            cluster_id, frontier = labels.max() + 1, [start]
            while len(frontier):
                labels[frontier] = cluster_id
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & core_mask & (labels < 0)
                )
    return [
        (
            ("core" if is_core else "border", labels[row & core_mask].min())
            if (row & core_mask).any()
            else ("noise", -1)
        )
        for row, is_core in zip(adjacency, core_mask)
    ]

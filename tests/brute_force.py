"""Brute-force reference implementations for validating the distributed search and clustering algorithms."""

import re
from fractions import Fraction

import numpy as np


def pairwise_distances(left, right):
    return np.array([np.sqrt(np.square(right - point).sum(axis=1)) for point in left])


def find_nearest_neighbours(queries, points, k):
    """Return the indices of the ``k`` nearest points for each query, breaking ties by lowest index."""
    return np.argsort(pairwise_distances(queries, points), axis=1, kind="stable")[:, :k]


def build_tfidf_matrix(texts, idf):
    """Return the L2-normalized TF-IDF weights of the texts as a dense matrix."""
    vocabulary = {term: column for column, term in enumerate(idf)}
    matrix = np.zeros((len(texts), len(idf)))
    for row, text in enumerate(texts):
        for term in filter(idf.__contains__, re.findall(r"\w\w+", text.lower())):
            matrix[row, vocabulary[term]] += idf[term]
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def dbscan(points, eps, min_samples):
    is_neighbour = pairwise_distances(points, points) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels, cluster = np.full(len(points), -1), 0
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            labels[seed], stack = cluster, [seed]
            while stack:
                neighbours = np.flatnonzero(is_neighbour[stack.pop()] & (labels == -1))
                labels[neighbours] = cluster
                stack.extend(neighbours[is_core[neighbours]])
            cluster += 1
    return labels


def ward(points, n_clusters):
    """Run Ward clustering one merge at a time, using the Lance-Williams update."""
    costs = pairwise_distances(points, points) ** 2
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    np.fill_diagonal(costs, np.inf)
    for _ in range(len(points) - n_clusters):
        a, b = sorted(np.unravel_index(costs.argmin(), costs.shape))
        weighted_costs = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = weighted_costs / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return np.unique(labels, return_inverse=True)[1]


def exact_ward_merges(points):
    """Return the ordered Ward merges of integer points as ``(target, source)`` rows, breaking ties by lowest index."""
    rows = list(range(len(points)))
    sums = points.astype(np.int64)
    sizes = np.ones(len(points), np.int64)
    merges = []
    while len(rows) > 1:
        numerators = np.square(
            sums[:, None] * sizes[:, None] - sums * sizes[:, None, None]
        ).sum(axis=2)
        denominators = np.outer(sizes, sizes) * np.add.outer(sizes, sizes)
        approx_costs = np.where(
            np.triu(denominators, 1), numerators / denominators, np.inf
        )
        candidates = np.argwhere(
            approx_costs <= approx_costs.min() * (1 + 1e-9)
        ).tolist()
        _, a, b = min(
            (Fraction(int(numerators[a, b]), int(denominators[a, b])), a, b)
            for a, b in candidates
        )
        merges.append((rows[a], rows.pop(b)))
        sums[a], sizes[a] = sums[a] + sums[b], sizes[a] + sizes[b]
        sums = np.delete(sums, b, axis=0)
        sizes = np.delete(sizes, b)
    return merges


def silhouette(points, labels, power=1):
    scores, sizes = [], np.bincount(labels)
    for distances, label in zip(pairwise_distances(points, points) ** power, labels):
        totals = np.bincount(labels, distances)
        intra_dist = totals[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(totals / sizes, label).min()
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if sizes[label] > 1
            else 0
        )
    return np.mean(scores)


def inertia(points, labels):
    return sum(
        np.square(points[labels == label] - points[labels == label].mean(axis=0)).sum()
        for label in set(labels)
    )


def predict_gradient_boosting(
    x_train,
    y_train,
    x_test,
    n_trees=300,
    learning_rate=0.05,
    max_depth=8,
    subsample=0.8,
):
    """Fit gradient-boosted trees sequentially with exhaustive split search and return predictions for ``x_test``."""
    rng = np.random.default_rng(0)
    x_all = np.vstack([x_train, x_test])
    predictions = np.full(len(x_all), y_train.mean())

    def grow_tree(train_idx, node_idx, residuals, remaining_depth):
        values = np.sort(x_train[train_idx], axis=0)
        left_sizes = np.arange(1, len(train_idx))[:, None]
        sums = np.cumsum(
            (residuals[train_idx] - residuals[train_idx].mean())[
                x_train[train_idx].argsort(axis=0)
            ],
            axis=0,
        )[:-1]
        gains = (
            sums**2 / left_sizes / left_sizes[::-1] * (values[:-1] < values[1:])
        )[1:-1]
        if remaining_depth == 0 or len(train_idx) < 5 or not gains.any():
            predictions[node_idx] += learning_rate * residuals[train_idx].mean()
            return
        split_idx, feature = np.unravel_index(gains.argmax(), gains.shape)
        left_mask = (
            x_all[:, feature] <= values[split_idx + 1 : split_idx + 3, feature].mean()
        )
        for mask in (left_mask, ~left_mask):
            grow_tree(
                train_idx[mask[train_idx]],
                node_idx[mask[node_idx]],
                residuals,
                remaining_depth - 1,
            )

    for _ in range(n_trees):
        sample_idx = rng.permutation(len(x_train))[: int(subsample * len(x_train))]
        grow_tree(
            sample_idx,
            np.arange(len(x_all)),
            y_train - predictions[: len(x_train)],
            max_depth,
        )
    return predictions[len(x_train) :]

"""NumPy kernels that run inside Spark tasks, each on a group of bounded size."""

import numpy as np
import pandas as pd

from cropstar.session import register_module_by_value

register_module_by_value(__name__)


def _to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    # Centre the data to avoid catastrophic cancellation when all points are nearly identical.
    centre = targets.mean(axis=0)
    points = points - centre
    targets = targets - centre
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (targets**2).sum(axis=1)
        - 2 * points @ targets.T,
        0,
    )


def fit_huber_line(bins: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Fit a Huber regression to a crop's histogram (``ano``, ``y``, ``n``) by iteratively reweighted least squares."""
    base_year = bins.ano.min()
    design = np.column_stack([np.ones(len(bins)), bins.ano - base_year])
    y, counts = bins.y.to_numpy(), bins.n.to_numpy()
    weights = counts
    coefs = np.full(2, np.inf)
    loss = np.inf
    step = np.inf
    while step >= 1e-12:
        prev_coefs = coefs
        coefs = np.linalg.solve((design.T * weights) @ design, design.T @ (weights * y))
        errors = np.abs(y - design @ coefs)
        clipped_errors = np.minimum(errors, threshold)
        new_loss = counts @ (clipped_errors * (errors - clipped_errors / 2))
        new_step = np.abs(coefs - prev_coefs).max()
        # Each iteration should reduce the loss. If neither loss nor step size decreases, only rounding error remains.
        if not (new_loss < loss or new_step < step):
            break
        loss = min(loss, new_loss)
        step = min(step, new_step)
        weights = counts * threshold / np.maximum(errors, threshold)
    return (
        bins[["produto"]]
        .head(1)
        .assign(base_year=base_year, level=coefs[0], growth=coefs[1])
    )


def solve_year_effects(equations: pd.DataFrame, years: list[int]) -> pd.DataFrame:
    """Solve one crop's normal equations (one row per year) for the minimum-norm year effects."""
    overlap = _to_matrix(equations.overlap)[:, np.searchsorted(years, equations.ano)]
    np.fill_diagonal(overlap, 0)
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.linalg.lstsq(laplacian, equations.deviation.to_numpy(), rcond=1e-12)[0]
    return equations[["produto", "ano"]].assign(year_effect=effects)


def assign_nearest_centroids(mixes: pd.Series, centroids: np.ndarray) -> pd.DataFrame:
    """Return the index of each mix's nearest centroid as ``cluster``, and the squared distance to it as ``cost``."""
    points = _to_matrix(mixes)
    # Compute distances row by row so that identical mixes get identical results regardless of batching.
    costs = np.stack(
        [
            np.einsum("ij,ij->i", diffs := points - centroid, diffs)
            for centroid in centroids
        ]
    )
    return pd.DataFrame({"cluster": costs.argmin(axis=0), "cost": costs.min(axis=0)})


def fit_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: list[int]
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ to convergence and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while (
        len(centroids) < k
        and (
            point_costs := weights
            * ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        ).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=point_costs / point_costs.sum())]
        )
    cost = np.inf
    while True:
        sq_distances = _squared_distances(points, centroids)
        prev_cost, cost, labels = (
            cost,
            weights @ sq_distances.min(axis=1),
            sq_distances.argmin(axis=1),
        )
        if cost >= prev_cost:
            return cost, centroids
        cluster_masks = (labels == cluster for cluster in np.unique(labels))
        centroids = np.stack(
            [
                np.average(points[mask], axis=0, weights=weights[mask])
                for mask in cluster_masks
            ]
        )


def route_to_pivots(
    points: pd.DataFrame, pivots: pd.DataFrame, k: int, reach: float
) -> pd.DataFrame:
    """Route each point to its nearest pivot's cell and to cells within its search radius, scaled by ``reach``.

    The distance to the hyperplane bisecting a cell's pivot and the point's nearest pivot is a lower bound on the
    distance to any member of that cell.
    """
    pivot_vectors = _to_matrix(pivots.mix)
    sq_distances = _squared_distances(_to_matrix(points.mix), pivot_vectors)
    distances = np.sqrt(sq_distances)
    nearest_idx = sq_distances.argmin(axis=1)
    radius = points.radius.to_numpy()
    if len(pivots) >= k:
        radius = np.minimum(radius, np.partition(distances, k - 1, axis=1)[:, k - 1])
    pivot_spacing = np.sqrt(
        _squared_distances(pivot_vectors[nearest_idx], pivot_vectors)
    )
    plane_distances = (
        sq_distances - sq_distances.min(axis=1, keepdims=True)
    ) / np.maximum(2 * pivot_spacing, 1e-150)
    probe_mask = (plane_distances < reach * radius[:, None]) | (
        (distances <= radius[:, None]) & (radius[:, None] > 0)
    )
    probe_mask[np.arange(len(points)), nearest_idx] = True
    point_idx, pivot_idx = np.nonzero(probe_mask)
    return points.iloc[point_idx].assign(
        cell=pivots.id.to_numpy()[pivot_idx], radius=radius[point_idx]
    )


def nearest_members(
    points: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each point's ``k`` nearest neighbours among one cell's members, with exact distances."""
    queries = _to_matrix(points.mix)
    targets = _to_matrix(members.mix)
    k = min(k, len(members))
    nearest_idx = np.argpartition(_squared_distances(queries, targets), k - 1, axis=1)[
        :, :k
    ]
    return pd.DataFrame(
        {
            "id": points.id.to_numpy().repeat(k),
            "neighbour": members.id.to_numpy()[nearest_idx].ravel(),
            "distance": np.linalg.norm(
                queries[:, None] - targets[nearest_idx], axis=2
            ).ravel(),
        }
    )

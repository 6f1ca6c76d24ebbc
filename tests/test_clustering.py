"""Test clustering results against reference computations on the full dataset."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tallymill.plans import loyalty
from tallymill.plans.subscribers import MEASURES
from tests.support import connect_duckdb, compute_z_scores, write_tables


def compute_squared_distances(a, b):
    return ((a[:, None] - b) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_best_kmeans_cost(points, k, num_restarts=40):
    """Return the lowest within-cluster sum of squares across random k-means restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(25):
            centroids = compute_centroids(
                points, compute_squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_near_optimal_clusters(points, labels, k):
    assert set(labels) == set(range(k))
    distances = compute_squared_distances(points, compute_centroids(points, labels))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.05 * compute_best_kmeans_cost(points, k)


def load_subscriber_features(data_dir):
    subscribers_pdf = (
        connect_duckdb(data_dir).sql("FROM subscribers ORDER BY subscriber_id").df()
    )
    return subscribers_pdf, compute_z_scores(subscribers_pdf, MEASURES).to_numpy()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_clusters(spark, data_dir, tmp_path):
    result = loyalty.customer_rfm_clusters(spark, data_dir, str(tmp_path)).toPandas()
    points = compute_z_scores(
        np.log1p(result[list(loyalty.RFM)].astype(float)), loyalty.RFM
    )
    assert_near_optimal_clusters(points.to_numpy(), result.cluster_no.to_numpy(), 4)
    profiles = pd.read_parquet(tmp_path / "cluster_profiles").sort_values("cluster_no")
    assert profiles.member_share.tolist() == approx(
        result.groupby("cluster_no").ever_member.mean()
    )


@pytest.fixture(scope="module")
def three_groups(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    centroids = [(20, 0), (60, 0), (40, 90)]
    points = rng.integers(-4, 5, (600, 2)) + np.repeat(
        centroids, [100, 200, 300], axis=0
    )
    rows = [
        {"subscriber_id": n, "age": age, "tenure_months": tenure}
        for n, (age, tenure) in enumerate(points.tolist())
    ]
    return write_tables(tmp_path_factory.mktemp("groups"), subscribers=rows)

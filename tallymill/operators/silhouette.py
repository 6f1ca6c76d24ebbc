"""Silhouette scores for groups of standardised points, without computing pairwise distances.

A point's mean squared distance to a group equals its squared distance to the centroid plus the
group's scatter, so squared Euclidean silhouettes follow exactly from each group's ``centre_of``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pandas_udf,
    pmod,
    sequence,
    when,
)

from tallymill.operators.features import prepared
from tallymill.operators.points import centre_of, coordinates, squared_distances
from tallymill.sources.scratch import pin

POINTS_PER_BLOCK = 100_000
CENTRES_PER_BLOCK = 2048

# Squared distances below this are floating-point error between identical points.
ZERO_DISTANCE_TOLERANCE = 1e-20


def _silhouette_score(intra_dist: Column, inter_dist: Column) -> Column:
    """Compute a point's silhouette from its mean distances to the rest of its group and the nearest other group."""
    max_dist = greatest(intra_dist, inter_dist)
    score = when(
        intra_dist.isNull() | (max_dist < ZERO_DISTANCE_TOLERANCE), 0.0
    ).otherwise((inter_dist - intra_dist) / max_dist)
    return when(inter_dist.isNotNull(), score)


def cluster_silhouette(features: Sequence[str], clusters: Sequence[Row]) -> Column:
    """Compute each point's silhouette from a few k-means cluster summaries; null with fewer than two clusters."""
    distances_to_centres = squared_distances([row.centre for row in clusters])
    cluster_ids, scatter = (
        np.array([row[name] for row in clusters]) for name in ("cluster_no", "scatter")
    )
    leave_one_out_scale = np.array(
        [n / (n - 1) if (n := row.members) > 1 else np.nan for row in clusters]
    )

    @pandas_udf("own double, other double")
    def compute_mean_distances(
        cluster_id: pd.Series, *coords: pd.Series
    ) -> pd.DataFrame:
        mean_dists = distances_to_centres(coords) + scatter
        is_assigned = cluster_id.to_numpy()[:, None] == cluster_ids
        intra_dists = np.where(is_assigned, mean_dists * leave_one_out_scale, np.nan)
        inter_dists = np.where(is_assigned, np.nan, mean_dists)
        return pd.DataFrame(
            {
                "own": np.fmin.reduce(intra_dists, axis=1),
                "other": np.fmin.reduce(inter_dists, axis=1),
            }
        )

    mean_dists = compute_mean_distances("cluster_no", *coordinates(features))
    return _silhouette_score(mean_dists["own"], mean_dists["other"])


def compute_mean_silhouettes(
    points: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    """Compute the mean ``silhouette`` per group; null with fewer than two groups.

    Scales to any number of groups by cogrouping bounded blocks of points with bounded blocks of
    centroids, then taking each point's minimum distances. Group labels must not be null.
    """
    feature_cols = [prepared(name) for name in features]
    centres = pin(points.groupBy(group_col).agg(*centre_of(features)))
    num_groups, num_points = centres.agg(count("*"), F.sum("members")).first()
    num_point_blocks = (num_points or 0) // POINTS_PER_BLOCK + 1
    num_centre_blocks = num_groups // CENTRES_PER_BLOCK + 1

    def compute_block_distances(
        point_block: pa.Table, centre_block: pa.Table
    ) -> pa.Table:
        coords = np.array([point_block[name].to_numpy() for name in feature_cols])
        centre_indices = pd.Index(centre_block[group_col].to_pandas()).get_indexer(
            point_block[group_col].to_pandas()
        )
        intra_dist, inter_dist = np.full((2, len(point_block)), np.nan)
        for i, row in enumerate(centre_block.to_pylist()):
            mean_dist = (
                np.square(coords - np.array(row["centre"])[:, None]).sum(axis=0)
                + row["scatter"]
            )
            np.fmin(inter_dist, mean_dist, out=inter_dist, where=centre_indices != i)
            if row["members"] > 1:
                np.multiply(
                    mean_dist,
                    row["members"] / (row["members"] - 1),
                    out=intra_dist,
                    where=centre_indices == i,
                )
        point_block = point_block.append_column(
            "own", pa.array(intra_dist, from_pandas=True)
        )
        return point_block.append_column(
            "other", pa.array(inter_dist, from_pandas=True)
        )

    def hash_to_block(num_blocks: int, *keys: Column | str) -> Column:
        return pmod(F.hash(*keys), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    distinct_points = points.groupBy(group_col, *feature_cols).agg(
        count("*").alias("copies")
    )
    point_blocks = distinct_points.select(
        "*",
        hash_to_block(num_point_blocks, group_col, *feature_cols).alias("p"),
        explode_block_ids(num_centre_blocks).alias("c"),
    )
    centre_blocks = centres.select(
        "*",
        explode_block_ids(num_point_blocks).alias("p"),
        hash_to_block(num_centre_blocks, group_col).alias("c"),
    )
    return (
        point_blocks.groupBy("p", "c")
        .cogroup(centre_blocks.groupBy("p", "c"))
        .applyInArrow(
            compute_block_distances,
            f"{point_blocks.schema.toDDL()}, own double, other double",
        )
        .groupBy(*distinct_points.columns)
        .agg(_silhouette_score(F.min("own"), F.min("other")).alias("score"))
        .groupBy(group_col)
        .agg(
            (F.sum(col("score") * col("copies")) / F.sum("copies")).alias("silhouette")
        )
    )

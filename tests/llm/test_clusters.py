"""Test k-means with drift bounds against a reference implementation of Lloyd's algorithm."""

import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortlake.llm import clusters, spheres
from cohortlake.llm.clusters import assign_to_clusters, cluster_embeddings
from cohortlake.llm.queries import embedding_clusters
from tests.llm.corpus import sample_folder, with_colliding_columns


def _reference_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int = 0, scale: int = 1024
) -> tuple:
    points = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]

    def sampling_key(point: tuple) -> tuple:
        return (
            point[0] is None,
            sha256(f"{seed}:{point[0]}".encode()).hexdigest(),
            point[1],
        )

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        squared_distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (distance, cluster) for cluster, distance in enumerate(squared_distances)
        )[::-1]

    centroids = [vector for _, vector in sorted(points, key=sampling_key)[:k]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in points:
            groups[find_nearest(vector)[0]].append(vector)
        means = ([sum(axis) // len(group) for axis in zip(*group)] for group in groups)
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return [(vec_id, *find_nearest(vector)) for vec_id, vector in points], centroids


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")


def _assert_matches_reference_kmeans(
    result: clusters.Clustering, rows: list[tuple], **options
) -> None:
    members, centroids = _reference_kmeans(rows, **options)
    assert sorted(map(tuple, result.members.collect()), key=repr) == sorted(
        members, key=repr
    )
    cluster_distances = [
        [distance for _, cluster, distance in members if cluster == i]
        for i in range(len(centroids))
    ]
    assert list(map(tuple, result.clusters.collect())) == [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(cluster_distances)
    ]


def test_distance_decrease_bound_holds_within_sphere_and_is_tighter_than_drift():
    rng, ratios = np.random.default_rng(1), []
    for _ in range(400):
        dimensions = rng.integers(1, 5)
        centre = rng.normal(size=dimensions) * 3
        radius = rng.choice([0, 0.1, 1, 5])
        old = rng.normal(size=(6, dimensions)) * 3
        new = old + rng.normal(size=old.shape) * rng.choice([0, 0.1, 4], size=(6, 1))
        offsets = rng.normal(size=(500, dimensions))
        offsets *= (
            np.minimum(rng.random((500, 1)) * 3, 1)
            / np.linalg.norm(offsets, axis=1)[:, None]
        )
        points = (centre + radius * offsets)[:, None]
        decreases = np.linalg.norm(points - old, axis=2) - np.linalg.norm(
            points - new, axis=2
        )
        bound = spheres.max_distance_decrease(centre, radius, old, new)
        drift = np.linalg.norm(new - old, axis=1)
        assert (decreases.max(axis=0) <= bound).all() and (
            bound <= drift * 1.00001
        ).all()
        ratios += list(bound[drift > 0] / drift[drift > 0])
    assert np.mean(ratios) < 0.6


def test_reassignment_with_bounds_finds_nearest_centroid_despite_ties():
    rng = np.random.default_rng(2)
    for _ in range(200):
        vectors = rng.integers(-4, 5, (80, 2))
        centroids = rng.integers(-4, 5, (5, 2))
        bounds = spheres.scan(vectors, centroids)
        for _ in range(6):
            radii = [
                bounds.upper[bounds.cluster == cluster].max(initial=0)
                for cluster in range(5)
            ]
            old_centroids = centroids
            centroids = centroids + rng.choice([-1, 0, 0, 0, 1], (5, 2))
            drift = spheres.compute_drift(old_centroids, centroids, radii)
            spheres.reassign(vectors, centroids, bounds, drift)
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            assert (bounds.cluster == squared_distances.argmin(axis=1)).all()


def test_clustering_skewed_blobs_matches_lloyd_with_few_scans(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_COMPONENTS_PER_BLOCK", 300)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(6, 3))[rng.integers(0, 6, 1500)]
    points += rng.normal(size=points.shape) * 0.1
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result = cluster_embeddings(_table(spark, rows), k=5, dimensions=3, rounds=5)
    _assert_matches_reference_kmeans(result, rows, k=5, rounds=5)
    assert result.scanned[0] == 1500 and result.scanned[-1] < 300
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("blocks_")
    ]


def test_handles_edge_case_rows_and_distances_beyond_double_precision(spark):
    large_rows = [(7, [1e6, -1e6]), (8, [1e6 + 0.001, -1e6]), (9, [-1e6, 0.3])]
    rows = [
        (None, [0.5, 0.5]),
        (1, [0.0, -0.0001]),
        (1, [0.0, -0.0001]),
        (1, [-2.0, 1.0]),
        *large_rows,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    df = with_colliding_columns(
        _table(spark, rows + list(enumerate(invalid_vectors, 20)))
    )
    _assert_matches_reference_kmeans(
        cluster_embeddings(df, 3, 2, rounds=2), rows, k=3, rounds=2
    )
    _assert_matches_reference_kmeans(
        cluster_embeddings(df, 9, 2, rounds=1), rows, k=9, rounds=1
    )
    _assert_matches_reference_kmeans(
        cluster_embeddings(df, 1, 2, rounds=1), rows, k=1, rounds=1
    )


def test_returns_no_rows_without_valid_vectors_and_raises_on_overflow(spark):
    result = cluster_embeddings(_table(spark, [(1, None)]), 3, 2)
    assert (result.members.columns, result.members.count()) == (
        ["id", "cluster", "distance"],
        0,
    )
    assert cluster_embeddings(_table(spark, []), 3, 2).clusters.count() == 0
    with pytest.raises(Exception, match="lower the scale"):
        cluster_embeddings(_table(spark, [(1, [1e30, 0.0])]), 3, 2)


def test_stops_early_when_centroids_converge(spark):
    rows = list(enumerate([[0.0, 0.0], [0.0, 1.0], [9.0, 0.0], [9.0, 2.0], [9.0, 1.0]]))
    result = cluster_embeddings(_table(spark, rows), k=2, dimensions=2, rounds=1_000)
    _assert_matches_reference_kmeans(result, rows, k=2, rounds=1_000)
    assert len(result.scanned) <= 4
    assignments = assign_to_clusters(_table(spark, rows), result.clusters)
    assert sorted(assignments.collect()) == sorted(result.members.collect())


def test_assigns_new_vectors_to_nearest_stored_cluster(spark):
    stored_clusters = spark.createDataFrame(
        [(7, [4, 0]), (2, [0, 0])], "cluster INT, centroid ARRAY<LONG>"
    )
    rows = [
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (None, [3.9, -0.5]),
        (3, None),
        (4, [math.nan, 0.0]),
    ]
    result = assign_to_clusters(
        with_colliding_columns(_table(spark, rows)), stored_clusters, scale=1
    )
    assert list(map(tuple, result.collect())) == [(1, 2, 4), (1, 2, 4), (None, 7, 2)]
    assert assign_to_clusters(_table(spark, []), stored_clusters).collect() == []
    with pytest.raises(ValueError, match="no cluster"):
        assign_to_clusters(_table(spark, rows), stored_clusters.limit(0))


def test_bucketed_join_of_blocks_and_bounds_avoids_shuffle(spark):
    blocks, state = (
        clusters._write_bucketed(spark.range(9).toDF("block"), 4) for _ in range(2)
    )
    joined = blocks.join(state.hint("shuffle_hash"), "block")
    assert len(joined.collect()) == 9
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_query_matches_lloyd_on_sample_data(spark):
    table = pq.read_table(f"{sample_folder()}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    members, centroids = _reference_kmeans(rows, k=8, rounds=10, seed=3)
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == i)
        for i in range(8)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert sorted(
        map(tuple, embedding_clusters(spark, sample_folder()).collect())
    ) == sorted(
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, cluster, distance in members
    )

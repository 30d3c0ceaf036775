"""K-means over all embeddings, using integer arithmetic so results do not depend on partitioning.

Vectors are packed into blocks and written once, bucketed by block. Each round joins them with the
previous round's distance bounds, which use the same bucketing, so vectors are never reshuffled or
rewritten. A vector is compared with all centroids only if its bounds cannot confirm its cluster
(see :mod:`cohortlake.llm.spheres`). The driver holds the centroids and per-cluster totals.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.columns import column, id_column
from cohortlake.llm.spheres import (
    Bounds,
    Drift,
    compute_drift,
    reassign,
    scan,
    squared_distances,
)
from cohortlake.operators.frames import (
    aggregate,
    checkpoint_with_metrics,
    project,
    rewritten,
)
from cohortlake.session import get_shared_folder

_COMPONENTS_PER_BLOCK = 1 << 17
_BUCKET_BYTES = 128 << 20
# Rows are wide and readers load a whole row group at once, so keep row groups small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}

_BLOCK_SCHEMA = pa.schema(
    {"ids": pa.list_(pa.int64()), "width": pa.int32(), "vectors": pa.binary()}
)
# One block's delta to a cluster's count and sums, plus an upper bound on its members' distances.
_CLUSTER_DELTA_TYPE = pa.struct(
    dict(
        cluster=pa.int32(),
        size=pa.int64(),
        sums=pa.list_(pa.int64()),
        radius=pa.float64(),
    )
)
_BOUND_TYPES = {"cluster": np.int32, "upper": np.float64, "lower": np.float64}
_STATE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "scanned": pa.int64(),
        "changes": pa.list_(_CLUSTER_DELTA_TYPE),
    }
    | dict.fromkeys(_BOUND_TYPES, pa.binary())
)
_MEMBER_SCHEMA = pa.schema(
    {"id": pa.int64(), "cluster": pa.int32(), "distance": pa.int64()}
)
_CLUSTER_SCHEMA = "cluster INT, centroid ARRAY<LONG>, size LONG, inertia DECIMAL(38, 0)"


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`cluster_embeddings`.

    Attributes:
        members: The ``id``, ``cluster`` and squared ``distance`` of each valid vector.
        clusters: Each ``cluster`` with its integer ``centroid``, ``size`` and ``inertia``
            (the sum of its members' squared distances).
        scanned: The number of vectors compared with all centroids in each executed round.
    """

    members: DataFrame
    clusters: DataFrame
    scanned: list[int]


def _quantise_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """Quantise valid vectors to integers, failing the job if distances could overflow 64 bits."""
    max_abs = isqrt((2**63 - 1) // dimensions) // 2 - 1
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    overflow_sql = (
        f"raise_error('a component times the scale exceeds {max_abs}; lower the scale')"
    )
    quantise_sql = (
        f"if(abs(x * {scale}) <= {max_abs}, floor(x * {scale}), {overflow_sql})"
    )
    vector = column(vector_col).cast("array<double>").alias("vector")
    vectors = embeddings.select(id_column(id_col), vector)
    valid_vectors = vectors.where(f"array_size(vector) = {dimensions} AND {is_finite}")
    return project(
        valid_vectors, "id", vector=f"transform(vector, x -> {quantise_sql})"
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_COMPONENTS_PER_BLOCK // dimensions, 1)
    for batch in batches:
        for chunk in (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        ):
            values = chunk["vector"].flatten().to_numpy()
            downcast = values.astype(np.min_scalar_type(-int(np.abs(values).max()) - 1))
            block = [chunk["id"]], [downcast.itemsize], [downcast.tobytes()]
            yield pa.record_batch(list(block), schema=_BLOCK_SCHEMA)


def _write_bucketed(df: DataFrame, n_buckets: int) -> DataFrame:
    """Write rows to the shared folder, bucketed by ``block`` so joins on it avoid a shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = df.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, "block").options(**_SMALL_ROW_GROUP_OPTIONS)
    writer.saveAsTable(
        name, format="parquet", path=f"{get_shared_folder(spark)}/{name}"
    )
    try:
        return spark.table(name).select("*")
    finally:
        spark.sql(f"DROP TABLE {name}")


@dataclass(frozen=True)
class _AssignmentStep:
    """One assignment pass over the blocks. If ``drift`` is None, no bounds exist yet."""

    centroids: np.ndarray
    drift: Drift | None = None

    def _assigned(self, block: pa.StructScalar) -> tuple[np.ndarray, Bounds, int]:
        flat = np.frombuffer(block["vectors"].as_py(), f"<i{block['width'].as_py()}")
        vectors = flat.reshape(-1, self.centroids.shape[1])
        if self.drift is None:
            return vectors, scan(vectors, self.centroids), len(vectors)
        stored = (
            np.frombuffer(block[name].as_py(), dtype)
            for name, dtype in _BOUND_TYPES.items()
        )
        bounds = Bounds(*map(np.copy, stored))
        return vectors, bounds, reassign(vectors, self.centroids, bounds, self.drift)

    def _changes(
        self, vectors: np.ndarray, before: np.ndarray, bounds: Bounds
    ) -> list[tuple]:
        """Return cluster deltas and radii, summing only reassigned vectors. -1 means unassigned."""
        reassigned = np.flatnonzero(before != bounds.cluster)
        labels = np.concatenate([bounds.cluster[reassigned], before[reassigned]])
        signs = np.repeat([1, -1], len(reassigned))
        affected, inverse = np.unique(labels, return_inverse=True)
        sums = np.zeros((len(affected), vectors.shape[1]), np.int64)
        np.add.at(sums, inverse, vectors[np.tile(reassigned, 2)] * signs[:, None])
        sizes = np.bincount(inverse, signs, len(affected)).astype(int).tolist()
        deltas = dict(zip(affected.tolist(), zip(sizes, sums)))

        radii = np.zeros(len(self.centroids))
        np.maximum.at(radii, bounds.cluster, bounds.upper)
        clusters = np.union1d(affected[affected >= 0], bounds.cluster).tolist()
        return [
            (cluster, *deltas.get(cluster, (0, None)), radii[cluster])
            for cluster in clusters
        ]

    def state(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's updated bounds and its deltas to the cluster totals."""
        for block in (block for batch in batches for block in batch.to_struct_array()):
            vectors, bounds, scanned = self._assigned(block)
            previous_labels = np.full(len(vectors), -1)
            if self.drift is not None:
                previous_labels = np.frombuffer(block["cluster"].as_py(), np.int32)
            row = {name: getattr(bounds, name).tobytes() for name in _BOUND_TYPES} | {
                "block": block["block"].as_py(),
                "scanned": scanned,
                "changes": self._changes(vectors, previous_labels, bounds),
            }
            yield pa.RecordBatch.from_pylist([row], _STATE_SCHEMA)

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each vector's cluster and exact squared distance to its centroid."""
        for block in (block for batch in batches for block in batch.to_struct_array()):
            vectors, bounds, _ = self._assigned(block)
            distances = squared_distances(vectors, self.centroids[bounds.cluster])
            yield pa.record_batch(
                [block["ids"].values, bounds.cluster, distances], schema=_MEMBER_SCHEMA
            )


class _ClusterTotals:
    """Running vector counts and sums per cluster, stored as arbitrary-precision integers."""

    def __init__(self, n_clusters: int, dimensions: int) -> None:
        self._sizes = np.zeros(n_clusters, object)
        self._sums = np.zeros((n_clusters, dimensions), object)
        self.scanned: list[int] = []

    def next_assignment(
        self, previous: _AssignmentStep, state: DataFrame
    ) -> _AssignmentStep:
        """Apply a round's deltas and move each non-empty cluster's centroid to its mean."""
        changes = project(state, "scanned", "posexplode(changes) AS (place, change)")
        # Axis -1 holds the per-cluster scalars: size, radius and scan count.
        axis_deltas = project(
            changes,
            "change.cluster",
            "change.radius",
            "posexplode(array_prepend(nvl(change.sums, array()), change.size)) AS (slot, amount)",
            scanned="if(place = 0, scanned, 0)",
        )
        summed = aggregate(
            project(axis_deltas, "*", axis="slot - 1"),
            ["cluster", "axis"],
            amount="sum(CAST(amount AS DECIMAL(28, 0)))",
            radius="max(radius)",
            scanned="sum(scanned)",
        )
        radii, scanned = np.zeros(len(self._sizes)), 0
        for row in summed.collect():
            if row.axis >= 0:
                self._sums[row.cluster, row.axis] += int(row.amount)
            else:
                self._sizes[row.cluster] += int(row.amount)
                radii[row.cluster], scanned = row.radius, scanned + row.scanned
        self.scanned.append(scanned)

        centroids = previous.centroids.copy()
        non_empty = self._sizes > 0
        centroids[non_empty] = self._sums[non_empty] // self._sizes[non_empty, None]
        return _AssignmentStep(
            centroids, compute_drift(previous.centroids, centroids, radii)
        )


def _init_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    sort_key = F.expr(f"sha2(concat('{seed}:', id), 256)").asc_nulls_last()
    return np.array(
        [row.vector for row in vectors.orderBy(sort_key, "vector").take(k)], np.int64
    )


def cluster_embeddings(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    *,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clustering:
    """Cluster all vectors, exactly matching Lloyd's algorithm on integers.

    Each component x is quantised to ``floor(scale * x)``. The initial centroids are the ``k``
    vectors with the smallest SHA-256 of ``seed:id``, in that order. Each round assigns every vector
    to its nearest centroid (the first on a tie) and moves each centroid to the floor of its
    members' mean; empty clusters keep their centroid. All vectors are reassigned after the last
    round. Iteration stops early once no centroid moves, since further rounds would be identical.

    Vectors that are null, have the wrong length or contain a null, NaN or infinity are dropped.
    Duplicate rows are all counted, and null ids are kept. During initialisation, equal ids are
    ordered by vector and null ids sort last. With fewer than ``k`` vectors, each becomes a
    centroid; with none, the result is empty. A component too large for 64-bit distances raises an
    error. Only ``id_col`` and ``vector_col`` are read.
    """
    if min(k, dimensions, scale) < 1 or rounds < 0:
        raise ValueError(
            "k, dimensions and scale must be positive, and rounds not negative"
        )
    spark = embeddings.sparkSession
    vectors = _quantise_embeddings(embeddings, dimensions, scale, id_col, vector_col)
    assignment = _AssignmentStep(_init_centroids(vectors, k, seed))
    if not len(assignment.centroids):
        schemas = from_arrow_schema(_MEMBER_SCHEMA), _CLUSTER_SCHEMA
        return Clustering(
            *(spark.createDataFrame([], schema) for schema in schemas), []
        )

    packed = vectors.mapInArrow(
        partial(_pack_blocks, dimensions=dimensions), from_arrow_schema(_BLOCK_SCHEMA)
    )
    # A retried task may generate different block ids, so checkpoint them before use.
    numbered, metrics = checkpoint_with_metrics(
        project(packed, "*", block="monotonically_increasing_id()"),
        blocks="count(*)",
        size="sum(octet_length(vectors))",
    )
    parallelism = min(spark.sparkContext.defaultParallelism, metrics["blocks"])
    n_buckets = max(parallelism, ceil(metrics["size"] / _BUCKET_BYTES))
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    step_input = blocks = _write_bucketed(
        numbered.repartition(n_buckets, "block"), n_buckets
    )

    totals = _ClusterTotals(*assignment.centroids.shape)
    for _ in range(rounds):
        state = _write_bucketed(
            step_input.mapInArrow(assignment.state, from_arrow_schema(_STATE_SCHEMA)),
            n_buckets,
        )
        assignment = totals.next_assignment(assignment, state)
        step_input = blocks.join(
            state.select("block", *_BOUND_TYPES).hint("shuffle_hash"), "block"
        )
        if not assignment.drift.own.any():
            break
    members = rewritten(
        step_input.mapInArrow(assignment.members, from_arrow_schema(_MEMBER_SCHEMA))
    )

    inertia_sql = "sum(CAST(distance AS DECIMAL(28, 0)))"
    stats_rows = aggregate(
        members, ["cluster"], size="count(*)", inertia=inertia_sql
    ).collect()
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_rows}
    cluster_rows = [
        (cluster, centroid, *stats_by_cluster.get(cluster, (0, None)))
        for cluster, centroid in enumerate(assignment.centroids.tolist())
    ]
    clusters = spark.createDataFrame(cluster_rows, _CLUSTER_SCHEMA).fillna(0, "inertia")
    return Clustering(members, clusters, totals.scanned)


def assign_to_clusters(
    embeddings: DataFrame,
    clusters: DataFrame,
    *,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Assign new vectors to the stored ``clusters`` of a :class:`Clustering` in a single scan.

    Returns ``id``, ``cluster`` and ``distance``. ``scale`` must match the value used to fit the
    clusters. Ties and invalid rows are handled as in :func:`cluster_embeddings`. Raises
    ``ValueError`` if ``clusters`` is empty.
    """
    cluster_rows = clusters.select("cluster", "centroid").orderBy("cluster").collect()
    if not cluster_rows:
        raise ValueError("there is no cluster to assign to")
    labels, centroids = (np.array(values) for values in zip(*cluster_rows))
    dimensions = centroids.shape[1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            nearest = scan(vectors, centroids).cluster
            distances = squared_distances(vectors, centroids[nearest])
            yield pa.record_batch(
                [batch["id"], labels[nearest], distances], schema=_MEMBER_SCHEMA
            )

    vectors = _quantise_embeddings(embeddings, dimensions, scale, id_col, vector_col)
    return vectors.mapInArrow(assign_batches, from_arrow_schema(_MEMBER_SCHEMA))

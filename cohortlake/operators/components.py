"""Connected components for graphs with long paths and very high-degree nodes.

The graph is stored as links from each node to a smaller node, and two steps alternate until each
component is a star centred on its smallest node. They follow the small-star and large-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves
the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.operators.frames import (
    aggregate,
    checkpoint_with_metrics,
    project,
    rewritten,
    union_all,
)
from cohortlake.operators.joins import join_skewed_lookup, join

_LINKS_IN_MEMORY = 1_000_000


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map nodes ``0 .. count - 1`` of an in-memory graph to their component's smallest node."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Contract ``links`` so each non-root node points to its local component's smallest node."""
    node_ids = pc.unique(
        pa.chunked_array(links["node"].chunks + links["parent"].chunks)
    ).sort()
    left, right = (
        pc.index_in(links[column], node_ids).to_numpy() for column in ("node", "parent")
    )
    roots = find_component_roots(len(node_ids), left, right)
    leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.table(
        {"node": node_ids.take(leaves), "parent": node_ids.take(roots[leaves])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the links of a partition in chunks to bound memory use."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _LINKS_IN_MEMORY:
            stars = _contract_to_stars(pa.Table.from_batches(buffer)).cast(batch.schema)
            # The last node's links may continue in the next batch and must be contracted together.
            is_last_node = pc.equal(stars["node"], batch["node"][-1])
            yield from stars.filter(pc.invert(is_last_node)).to_batches()
            buffer = stars.filter(is_last_node).to_batches()
            buffered_rows = 1
    if buffered_rows:
        yield from _contract_to_stars(pa.Table.from_batches(buffer)).to_batches()


def _link_to_roots(links: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its component.

    The iteration converges once no node has a grandparent or more than one distinct parent.
    """
    # The first iteration partitions by both endpoints, spreading a high-degree node across all
    # partitions. That leaves at most one link per node per partition, so it is then safe to
    # partition by node.
    partitioned = links.distinct()
    node_type = dict(links.dtypes)["node"]
    while True:
        stars = rewritten(
            partitioned.mapInArrow(
                _contract_partition, f"node {node_type}, parent {node_type}"
            )
        )
        parents = aggregate(
            stars, ["node"], lowest="min(parent)", highest="max(parent)"
        )
        grandparents = project(parents, parent="node", grandparent="lowest")
        reparented = project(
            join_skewed_lookup(stars, grandparents, ["parent"]),
            "node",
            parent="coalesce(grandparent, parent)",
            is_open="grandparent IS NOT NULL",
        )
        parent_conflicts = project(parents.filter("lowest != highest"), is_open="true")
        links, metrics = checkpoint_with_metrics(
            union_all([reparented, parent_conflicts]), open="count_if(is_open)"
        )
        if not metrics["open"]:
            return project(parents, "node", root="lowest")
        links = links.select("node", "parent").dropna()
        partitioned = links.repartition("node").sortWithinPartitions("node")


def _find_roots(edges: DataFrame) -> DataFrame:
    links = project(
        edges.filter("node != other"), "greatest(node, other)", "least(node, other)"
    )
    return _link_to_roots(links.toDF("node", "parent"))


def _join_group_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return project(
        join(nodes, roots, "node", "left"), "node", group_id="coalesce(root, node)"
    )


def assign_group_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group_id``, the smallest node in its connected component.

    ``nodes`` must hold unique string or integer ids. ``edges`` has the columns ``node`` and
    ``other``; direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    return _join_group_ids(nodes, _find_roots(edges))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the result of :func:`assign_group_ids` with each component's ``group_size``."""
    roots = _find_roots(edges)
    group_sizes = aggregate(
        project(roots, group_id="root"), ["group_id"], members="count(*) + 1"
    )
    nodes_with_sizes = join_skewed_lookup(
        _join_group_ids(nodes, roots), group_sizes, ["group_id"]
    )
    return project(
        nodes_with_sizes, "node", "group_id", group_size="coalesce(members, 1)"
    )

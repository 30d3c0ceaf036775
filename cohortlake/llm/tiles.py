"""Partition the candidate pairs of a prefix-filtered similarity join into bounded-size tasks.

Sets are grouped by *anchor*. A shingle's anchor is the smallest id whose shortest prefix contains
it, so near-duplicates are compared at a few anchors instead of once per shingle. Each anchor's sets
are split into *blocks*, and each task compares one pair of blocks, called a *tile*. A *stop* is a
routing row that assigns a set to the tiles pairing its own ``block`` with blocks ``first`` through
``last``, modulo the anchor's block count, ``blocks``.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlake.operators.frames import aggregate, checkpoint, project
from cohortlake.operators.joins import join_skewed_lookup, join

TILE_KEYS = ("anchor", "low", "high")

_MAX_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the similarity join. They never affect the result.

    A block holds about ``block_sets`` sets or ``block_shingles`` shingles. An anchor with more than
    ``crowded_above`` blocks is treated as skewed and flagged ``is_crowded``.
    """

    block_sets: int = 512
    block_shingles: int = 250_000
    crowded_above: int = 8

    def __post_init__(self) -> None:
        if min(self.block_sets, self.block_shingles) < 1 or self.crowded_above < 2:
            raise ValueError(
                "blocks need a positive size, and a crowd more than two of them"
            )

    def _blocks(self, condition: str = "true") -> str:
        set_count = f"count_if({condition})"
        shingle_count = f"sum(if({condition}, weight, 0))"
        required_blocks = f"greatest({set_count} / {self.block_sets}, {shingle_count} / {self.block_shingles})"
        return f"least({set_count}, ceil({required_blocks}))"

    def all_stops(self, prefixed_sets: DataFrame, threshold: Fraction) -> DataFrame:
        """Return stops that pair every block of an anchor with every other block.

        A set is pruned from an anchor if it has too few shared shingles to reach the threshold
        even with the smallest set there.
        """
        numerator, denominator = threshold.as_integer_ratio()
        prefix_expr = "explode(slice(shingles, 1, shortest))"
        postings = project(
            prefixed_sets,
            "id",
            "n_shingles",
            weight="size(shingles)",
            shingle=prefix_expr,
        )
        anchors = aggregate(
            postings,
            ["shingle"],
            anchor="min(id)",
            holders="count(*)",
            smallest="min(n_shingles)",
        )
        anchored_postings = join_skewed_lookup(
            postings, anchors.filter("holders > 1"), ["shingle"], "inner"
        ).filter(
            f"weight * {numerator + denominator}L >= (n_shingles + smallest) * {numerator}"
        )
        set_anchors = anchored_postings.select("id", "weight", "anchor").distinct()
        anchor_sizes = aggregate(
            set_anchors, ["anchor"], blocks=self._blocks(), sets="count(*)"
        )
        return project(
            join_skewed_lookup(
                set_anchors, anchor_sizes.filter("sets > 1"), ["anchor"], "inner"
            ),
            "*",
            block="pmod(xxhash64(id), blocks)",
            first="0L",
            last="blocks - 1",
            is_crowded=f"blocks > {self.crowded_above}",
        )

    def neighbour_stops(self, stops: DataFrame) -> DataFrame:
        """Restrict the stops of skewed anchors to their own block and the two adjacent blocks."""
        return project(
            stops,
            "* EXCEPT (first, last)",
            first="if(is_crowded, block - 1, first)",
            last="if(is_crowded, block + 1, last)",
        )

    def stray_stops(self, stops: DataFrame, groups: DataFrame) -> DataFrame:
        """Return stops pairing a skewed anchor's sets outside its largest group with all its sets.

        ``groups`` holds the current ``group_id`` of each ``id`` that has a known match.
        """
        skewed_stops = join(stops.filter("is_crowded"), groups, "id", "left")
        labelled = checkpoint(
            project(
                skewed_stops,
                "id",
                "weight",
                "anchor",
                group_id="coalesce(group_id, id)",
            )
        )
        group_sizes = aggregate(labelled, ["anchor", "group_id"], members="count(*)")
        largest_groups = aggregate(
            group_sizes, ["anchor"], main="max(struct(members, group_id)).group_id"
        )
        flagged = project(
            join_skewed_lookup(labelled, largest_groups, ["anchor"]),
            "*",
            is_stray="group_id != main",
        )
        block_counts = aggregate(
            flagged,
            ["anchor"],
            strays=self._blocks("is_stray"),
            rest=self._blocks("NOT is_stray"),
        )
        return project(
            join_skewed_lookup(
                flagged, block_counts.filter("strays > 0"), ["anchor"], "inner"
            ),
            "*",
            blocks="strays + rest",
            block="if(is_stray, pmod(xxhash64(id), strays), strays + pmod(xxhash64(id), rest))",
            first="0L",
            last="strays + if(is_stray, rest, 0) - 1",
        )


def fill_tiles(prefixed_sets: DataFrame, stops: DataFrame) -> DataFrame:
    """Replicate each set to every tile that its stops assign it to, keyed by :data:`TILE_KEYS`."""
    route_expr = "collect_list(struct(anchor, blocks, block, first, last))"
    routed_sets = join(prefixed_sets, aggregate(stops, ["id"], route=route_expr), "id")
    return project(
        project(
            project(routed_sets, "*", "inline(route)"),
            "*",
            step="explode(sequence(first, last))",
        ),
        *"id n_shingles copies shingles matches anchor block".split(),
        prefix_length="shortest + matches - 1",
        earlier_anchors="filter(route.anchor, other -> other < anchor)",
        low="least(block, pmod(step, blocks))",
        high="greatest(block, pmod(step, blocks))",
    )


def _intersection_sizes(
    sets: pa.ChunkedArray, pairs: np.ndarray, prefix_lengths: np.ndarray | None = None
) -> np.ndarray:
    """Return each pair's intersection size, truncating the sets to ``prefix_lengths`` if given."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    if not len(overlaps):
        return overlaps
    sizes = pc.list_value_length(sets).to_numpy()
    values = pc.list_flatten(sets).to_numpy()
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    if prefix_lengths is not None:
        in_prefix = (
            np.arange(len(row_indices))
            < (np.cumsum(sizes) - sizes + prefix_lengths)[row_indices]
        )
        values = values[in_prefix]
        row_indices = row_indices[in_prefix]
    unique_values, bit_indices = np.unique(values, return_inverse=True)
    bitsets = np.zeros((len(sets), len(unique_values) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_indices, bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).astype(np.uint64),
    )
    batch_size = max(1, _MAX_WORDS_PER_BATCH // bitsets.shape[1])
    for start in range(0, len(overlaps), batch_size):
        left, right = pairs[:, start : start + batch_size]
        overlaps[start : start + batch_size] = np.bitwise_count(
            bitsets[left] & bitsets[right]
        ).sum(axis=1)
    return overlaps


def links_in(tile: pa.Table, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's matching pairs as a 2 x N array of row indices, and their Jaccard scores.

    A pair is verified only if it passes the length filter, shares no smaller anchor, and has a
    prefix overlap of at least the smaller of its two ``matches`` values.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes, min_overlaps, prefix_lengths, block, low, high = (
        tile[name].to_numpy()
        for name in ("n_shingles", "matches", "prefix_length", "block", "low", "high")
    )
    order_key = np.arange(len(tile)) if low[0] == high[0] else block
    length_mask = sizes[:, None] * denominator >= sizes * numerator
    pairs = np.array(
        np.nonzero((order_key[:, None] < order_key) & length_mask & length_mask.T)
    )
    pairs = pairs[:, _intersection_sizes(tile["earlier_anchors"], pairs) == 0]
    pairs = pairs[
        :,
        _intersection_sizes(tile["shingles"], pairs, prefix_lengths)
        >= min_overlaps[pairs].min(axis=0),
    ]
    overlaps = _intersection_sizes(tile["shingles"], pairs)
    union_sizes = sizes[pairs].sum(axis=0) - overlaps
    is_match = overlaps * denominator >= union_sizes * numerator
    return pairs[:, is_match], (overlaps / union_sizes)[is_match]

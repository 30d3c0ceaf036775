"""Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Order all shingles from rare to frequent. If a set of ``n`` shingles has similarity of at least
``t`` with another, their first ``k`` common shingles lie among its first ``n - ceil(t * n) + k``.
Each document's ``k`` is chosen by estimated cost, and a pair is verified only if the two prefixes
share at least as many shingles as the smaller ``k``. See Wang, Li and Feng, "Can we beat the
prefix filtering?" (2012).

1. Group identical sets into an equivalence *class*, represented by its smallest id.
2. Prune classes with too many unshared shingles (:mod:`cohortlake.llm.shingles`).
3. Sort each remaining class's shingles by frequency and choose its prefix.
4. Compare the classes in tiles of bounded size (:mod:`cohortlake.llm.tiles`).

No step drops a matching pair. Shingles are compared as 64-bit hashes, so the probability of a hash
collision within a pair of documents is about ``n * n / 2**64``.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlake.llm.columns import select_id_and_text
from cohortlake.llm.decisions import join_decisions, exclude_ids
from cohortlake.llm.shingles import Shingler
from cohortlake.llm.tiles import TILE_KEYS, TilingConfig, fill_tiles, links_in
from cohortlake.operators.components import assign_group_ids, find_component_roots
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.operators.joins import join_skewed_lookup, join


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and partitioning settings for the similarity join.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if the Jaccard similarity of their sets is at least ``threshold``.

    ``max_matches`` caps the shared shingles that a prefix can require. It only affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    tiling: TilingConfig = TilingConfig()

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and both counts must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly on it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def least_overlap(self) -> str:
        """SQL expression for the minimum number of shingles a set must share with any match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"((n_shingles * {numerator} + {denominator - 1}) DIV {denominator})"


def _classes(shingle_stats: DataFrame) -> DataFrame:
    """Return one row per document, with its ``class_id`` and the class size as ``copies``."""
    largest_sets = aggregate(
        shingle_stats, ["id"], own="max(struct(n_shingles, digest, n_screened))"
    )
    documents = largest_sets.select("id", "own.*")
    classes = aggregate(
        documents.filter("n_shingles > 0"),
        ["digest"],
        smallest="min(id)",
        members="count(*)",
    )
    return project(
        join_skewed_lookup(documents, classes.filter("members > 1"), ["digest"]),
        *documents.columns,
        class_id="coalesce(smallest, id)",
        copies="coalesce(members, 1)",
    )


def _rank_shingles_by_rarity(sets: DataFrame) -> DataFrame:
    """Collect each id's shingles that also occur in other sets into ``ranked``, rarest first."""
    postings = project(sets, "id", shingle="explode(shingles)")
    counts = aggregate(postings, ["shingle"], others="count(*) - 1").filter(
        "others > 0"
    )
    # As in join_skewed_lookup, a derived join key lets a skewed shingle's partition be split.
    # A plain numeric key sorts fastest.
    with_counts = join(
        project(postings, "id", shingle="~shingle"),
        project(counts, "others", shingle="~shingle"),
        "shingle",
    )
    ranked_expr = "sort_array(collect_list(struct(others, shingle)))"
    return aggregate(with_counts.repartition("id"), ["id"], ranked=ranked_expr)


def choose_prefixes(ranked: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Choose the prefix with the lowest estimated cost for each set.

    Adds ``shortest``, the number of ranked shingles in the single-match prefix, and ``matches``,
    the chosen number of required matches ``k``.

    Requiring ``k`` matches extends the prefix by ``k - 1`` shingles. Each prefix shingle produces
    one hit for every other set that contains it. At most one in ``k`` hits yields a candidate,
    which costs ``n_shingles`` to verify, so a prefix grows until it reaches frequent shingles.
    Sets with no shared shingle in their shortest prefix cannot match and are dropped.
    """
    min_overlap = similarity.least_overlap
    hits_expr = "aggregate(slice(ranked, 1, shortest + k - 1), 0D, (sum, one) -> sum + one.others)"
    costs_expr = f"""transform(
        sequence(1, int(least({similarity.max_matches}, {min_overlap}))),
        k -> struct({hits_expr} * (1 + n_shingles / k) AS cost, k AS matches))"""
    with_min_prefix = project(
        ranked, "*", shortest=f"int(size(ranked) - {min_overlap} + 1)"
    )
    return project(
        with_min_prefix.filter("shortest > 0"),
        "*",
        matches=f"array_min({costs_expr}).matches",
    )


def _prepare_shingle_sets(
    rows: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its class, and the ordered shingle sets of candidate classes."""
    rows = rows.filter("id IS NOT NULL")
    shingler = Shingler(similarity.shingle_words, similarity.ratio)
    shingle_stats, input_metrics = checkpoint_with_metrics(
        shingler.describe(rows),
        rows="count(*)",
        screened="coalesce(sum(n_screened), 0)",
    )
    members, member_metrics = checkpoint_with_metrics(
        _classes(shingle_stats), rows="count(*)"
    )
    classes = members.filter("id = class_id AND n_shingles > 0")
    candidates = join(
        classes, shingler.screen(rows, input_metrics["screened"]), "id", "left"
    ).filter(
        f"n_screened - coalesce(met, 0) <= n_shingles - {similarity.least_overlap}"
    )
    sets = shingler.sets(
        join_decisions(rows, candidates.select("id", "digest"), ["id"], "inner")
    )
    sets = checkpoint(
        sets.dropDuplicates(["id"])
        if input_metrics["rows"] > member_metrics["rows"]
        else sets
    )
    ranked = join(
        _rank_shingles_by_rarity(sets),
        classes.select("id", "n_shingles", "copies"),
        "id",
    )
    prefixed = project(
        choose_prefixes(ranked, similarity), "*", shingles="ranked.shingle"
    )
    return members, checkpoint(prefixed.drop("ranked"))


def _build_star_edges(
    prefixed: DataFrame, stops: DataFrame, threshold: Fraction
) -> DataFrame:
    """Per tile, emit an edge from each linked set to the smallest id in its local component.

    ``links`` holds the set's link count within that tile.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        pairs, _ = links_in(tile, threshold)
        ids = tile["id"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(
            link_counts, pairs.ravel(), tile["copies"].to_numpy()[pairs[::-1].ravel()]
        )
        roots = ids[find_component_roots(len(tile), *pairs)]
        return pa.table({"node": ids, "other": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    tiles = fill_tiles(prefixed, stops).groupBy(*TILE_KEYS)
    return checkpoint(
        tiles.applyInArrow(build_tile_edges, "node LONG, other LONG, links LONG")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return assign_group_ids(edges.select("node").distinct(), edges).withColumnRenamed(
        "node", "id"
    )


def _find_components_with_pruning(
    prefixed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find connected components in up to two passes to avoid redundant comparisons.

    Comparing adjacent blocks connects most sets in an oversized bucket. Only the remaining sets
    are then compared against the whole bucket.
    """
    tiling = similarity.tiling
    threshold = similarity.ratio
    stops, metrics = checkpoint_with_metrics(
        tiling.all_stops(prefixed, threshold), crowds="bool_or(is_crowded)"
    )
    groups = _find_components(
        _build_star_edges(prefixed, tiling.neighbour_stops(stops), threshold)
    )
    if not metrics["crowds"]:
        return groups
    groups = checkpoint(groups)
    extra_edges = _build_star_edges(
        prefixed, tiling.stray_stops(stops, groups), threshold
    )
    return _find_components(extra_edges.select("node", "other").union(groups))


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-class mapping.

    The first DataFrame has ``class_id``, the larger ``other_class_id`` and ``jaccard``. The second
    has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set. Edge cases
    are handled as in :func:`find_near_duplicate_groups`.
    """
    threshold = similarity.ratio

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        pairs, jaccard = links_in(tile, threshold)
        smaller_ids, larger_ids = np.sort(tile["id"].to_numpy()[pairs], axis=0)
        return pa.table(
            {"class_id": smaller_ids, "other_class_id": larger_ids, "jaccard": jaccard}
        )

    members, prefixed = _prepare_shingle_sets(
        select_id_and_text(docs, id_col, text_col), similarity
    )
    tiles = fill_tiles(
        prefixed, similarity.tiling.all_stops(prefixed, threshold)
    ).groupBy(*TILE_KEYS)
    pairs = tiles.applyInArrow(
        find_tile_pairs, "class_id LONG, other_class_id LONG, jaccard DOUBLE"
    )
    return pairs, project(members, "id AS doc_id", "n_shingles", "class_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    component.

    Each tile emits one row per set rather than per pair. In large clusters of near duplicates,
    sets that are already connected are not compared further. ``count_links`` adds ``n_links``, the
    number of directly linked documents, which requires checking every pair in a cluster.

    Null or blank text has no shingles and never matches. Texts are never truncated. Rows that share
    an id count as one document, using the largest of their sets. Rows with a null id cannot be
    referenced and are omitted. The threshold is inclusive. Empty input produces no groups, and
    other columns are not read.
    """
    members, prefixed = _prepare_shingle_sets(
        select_id_and_text(docs, id_col, text_col), similarity
    )
    columns = {"component_id": "coalesce(group_id, class_id)"}
    if count_links:
        stops = similarity.tiling.all_stops(prefixed, similarity.ratio)
        edges = _build_star_edges(prefixed, stops, similarity.ratio)
        link_counts = aggregate(
            project(edges, "links", id="node"), ["id"], links="sum(links)"
        )
        groups, columns["n_links"] = (
            join(_find_components(edges), link_counts, "id"),
            "nvl(links, 0) + copies - 1",
        )
    else:
        groups = _find_components_with_pruning(prefixed, similarity)
    grouped = join_skewed_lookup(
        members, groups.withColumnRenamed("id", "class_id"), ["class_id"]
    )
    return project(grouped, "id AS doc_id", "n_shingles", **columns)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, and all rows with a null id."""
    groups = find_near_duplicate_groups(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    return exclude_ids(
        docs, id_col, groups.filter("doc_id != component_id").select("doc_id")
    )

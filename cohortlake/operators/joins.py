"""Skew-tolerant joins that broadcast based on measured rather than estimated size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.sql import struct
from cohortlake.operators.frames import aggregate, checkpoint_with_metrics, project

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Upper bound on the broadcast size of a row with a few fixed-width columns.
NARROW_ROW_BYTES = 64

# Each row of the id bitmap filter holds 64 words of 64 bits, for at most 64 MiB in total.
_FILTER_ROWS = 131_072


def join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, broadcasting a side only if its measured size is small.

    Broadcasting is left to :func:`broadcast_if_small` or adaptive query execution (AQE). Spark can
    also auto-broadcast based on compressed file size, but marks and payloads compress about 50x, so
    it would send millions of rows to every executor. If auto-broadcast is enabled, a merge hint
    prevents this.
    """
    auto_broadcast_enabled = (
        left.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (left.hint("merge") if auto_broadcast_enabled else left).join(
        right, keys, how
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join to a lookup table on potentially skewed keys.

    AQE splits a skewed partition across tasks only if both sides are shuffled for the join. A
    lookup that was just aggregated by the join key is already partitioned by it, which silently
    disables that optimisation. Joining on a struct of the keys forces a shuffle on both sides.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    left = project(rows, "*", _key=struct(keys))
    right = project(lookup, *value_cols, _key=struct(keys))
    return join(left, right, "_key", how).drop("_key")


def broadcast_size_expr(key: str) -> str:
    """Build a SQL aggregate that bounds the broadcast size of narrow rows with one string column."""
    return f"coalesce(sum(octet_length({key}) + {NARROW_ROW_BYTES}), 0)"


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is small, to avoid shuffling the other join side."""
    return F.broadcast(df) if measured_bytes <= MAX_BROADCAST_BYTES else df


def checkpoint_and_broadcast_if_small(
    df: DataFrame, extra_bytes: str = "0"
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its measured size is small.

    ``extra_bytes`` is a SQL expression for the size of a row beyond a few fixed-width columns.
    """
    size_expr = f"coalesce(sum({NARROW_ROW_BYTES} + coalesce({extra_bytes}, 0)), 0)"
    checkpointed, metrics = checkpoint_with_metrics(df, size=size_expr)
    return broadcast_if_small(checkpointed, metrics["size"])


def flag_candidate_rows(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add an ``is_suspect`` flag that is true for every row whose integer ``key`` is in ``ids``.

    ``rows`` is not shuffled. The ids are broadcast as a bitmap, indexed by id modulo its size, so
    very large inputs can yield false positives. Follow up with an exact join on the flagged rows.
    """
    row_expr = f"pmod(shiftright({key}, 12), {_FILTER_ROWS})"
    word_expr = f"int(shiftright({key}, 6) & 63)"
    mask_expr = f"shiftleft(1L, int({key} & 63))"
    positions = project(ids, key, _row=row_expr, _word=word_expr)
    words = aggregate(positions, ["_row", "_word"], _bits=f"bit_or({mask_expr})")
    sparse_bitmap = aggregate(
        words, ["_row"], _used="map_from_entries(collect_list(struct(_word, _bits)))"
    )
    dense_bitmap = project(
        sparse_bitmap,
        "_row",
        _words="transform(sequence(0, 63), at -> nvl(_used[at], 0))",
    )
    joined = project(rows, "*", _row=row_expr).join(
        F.broadcast(dense_bitmap), "_row", "left"
    )
    return project(
        joined,
        *rows.columns,
        is_suspect=f"(nvl(_words[{word_expr}], 0) & {mask_expr}) != 0",
    )

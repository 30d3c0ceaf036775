"""Running aggregates and row numbers over groups of any size.

A standard window sorts an entire group in one task. These functions instead range-partition the
input into equal-sized slices, one per shuffle partition. The window is evaluated within each slice
and combined with the group's totals from preceding slices. The ordering must be unique within a
group. Each function samples its input's last stage for range bounds and checkpoints the slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.sql import struct
from cohortlake.operators.frames import aggregate, checkpoint_with_metrics, project
from cohortlake.operators.joins import join_skewed_lookup

# Expressions that combine a slice's local aggregate with the carry-over from preceding slices.
_COMBINE_EXPRS = {
    "sum": "coalesce(_local, 0) + coalesce(_carried, 0)",
    "max": "greatest(_local, _carried)",
}


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame_clause})"


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    value_expr: str,
) -> DataFrame:
    """Add ``_earlier``, the result of ``agg_func(value_expr)`` over the group's preceding rows."""
    slice_keys = [*keys, "_slice"]
    local_expr = (
        f"{agg_func}({value_expr}) {_preceding_rows_window(slice_keys, order_by)}"
    )
    partitioned = df.repartitionByRange(*(F.expr(expr) for expr in (*keys, *order_by)))
    # Range bounds are sampled, so checkpoint the slices to keep them stable across both reads.
    sliced, metrics = checkpoint_with_metrics(
        project(partitioned, "*", _slice="spark_partition_id()"),
        several="min(_slice) < max(_slice)",
    )
    if not metrics["several"]:
        partial_aggs = project(sliced, "*", _local=local_expr, _carried="NULL")
    else:
        slice_totals = aggregate(sliced, slice_keys, _total=f"{agg_func}({value_expr})")
        preceding_totals = project(
            slice_totals,
            *slice_keys,
            _carried=f"{agg_func}(_total) {_preceding_rows_window(keys, ['_slice'])}",
        ).filter("_carried IS NOT NULL")
        partial_aggs = join_skewed_lookup(
            project(sliced, "*", _local=local_expr), preceding_totals, slice_keys
        )
    return project(partial_aggs, "*", _earlier=_COMBINE_EXPRS[agg_func]).drop(
        "_slice", "_local", "_carried"
    )


def with_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_expr`` over the group's preceding rows; zero on its first row."""
    return _with_preceding_aggregate(
        df, keys, order_by, "sum", value_expr
    ).withColumnRenamed("_earlier", output_col)


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_expr`` over the group's preceding rows; null on its first row."""
    return _with_preceding_aggregate(
        df, keys, order_by, "max", value_expr
    ).withColumnRenamed("_earlier", output_col)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    counted = _with_preceding_aggregate(df, keys, order_by, "sum", "1")
    return project(counted, "*", **{output_col: "_earlier + 1"}).drop("_earlier")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_expr`` from the group's previous row, like ``lag``; null on its first row."""
    lagged = _with_preceding_aggregate(
        df, keys, order_by, "max", struct([*order_by, f"{value_expr} AS _value"])
    )
    return project(lagged, "*", **{output_col: "_earlier._value"}).drop("_earlier")

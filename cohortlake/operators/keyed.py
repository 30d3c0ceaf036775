"""Deduplicate to one row per key. Partial aggregation reduces skewed keys before the shuffle.

Key comparison is null-safe: nulls in the same key column are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlake.functions.sql import struct
from cohortlake.operators.frames import aggregate, project


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    from_first: Sequence[str] = (),
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``, preserving its null values.

    The ``from_first`` columns are taken from the key's first row instead.
    """
    from_last = [name for name in df.columns if name not in (*keys, *from_first)]
    cols_by_agg = {"max_by": from_last, "min_by": from_first}
    agg_exprs = {
        agg_func: f"{agg_func}({struct(cols)}, {struct(order_by)})"
        for agg_func, cols in cols_by_agg.items()
    }
    select_exprs = {
        name: f"{agg_func}.{name}"
        for agg_func, cols in cols_by_agg.items()
        for name in cols
    }
    aggregated = aggregate(df, keys, **agg_exprs)
    return project(
        aggregated, **{name: select_exprs.get(name, name) for name in df.columns}
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return last_per_key(
        df, keys, order_by, [name for name in df.columns if name not in keys]
    )

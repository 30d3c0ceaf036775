"""Join per-document decisions back to a corpus without shuffling the whole corpus.

Operators compute decisions from ids and hashes, then join them back to the text. Small decision
tables are broadcast. For larger ones, only a bitmap filter with one bit per id is broadcast, and
just the rows that pass it are shuffled for the exact join.
"""

from typing import Literal

from pyspark.sql import DataFrame

from cohortlake.llm.columns import id_column, row_struct
from cohortlake.operators.frames import checkpoint_with_metrics, project, union_all
from cohortlake.operators.joins import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    join,
    flag_candidate_rows,
)

# Above this many ids, over half the filter's bits are set and it is no longer worth the scan.
MAX_FILTERED_IDS = 400_000_000


def join_decisions(
    rows: DataFrame,
    decisions: DataFrame,
    keys: list[str],
    how: Literal["inner", "left_semi", "left", "left_anti"],
    *,
    filter_by: str = "id",
    extra_bytes: str = "0",
    may_be_few: bool = True,
) -> DataFrame:
    """Equi-join wide ``rows`` with narrow ``decisions`` that match only a subset of them.

    ``filter_by`` is an integer SQL expression over the join keys, used for the bitmap filter.
    ``extra_bytes`` is an expression for a decision's size beyond a few numeric fields. Set
    ``may_be_few`` to false to skip the broadcast attempt and go straight to the filter. The result
    matches a plain join at any size. Left and anti joins may scan ``rows`` twice.
    """
    size_expr = f"coalesce(sum({NARROW_ROW_BYTES} + coalesce({extra_bytes}, 0)), 0)"
    checkpointed, metrics = checkpoint_with_metrics(
        decisions, rows="count(*)", size=size_expr
    )
    maybe_broadcast = (
        broadcast_if_small(checkpointed, metrics["size"])
        if may_be_few
        else checkpointed
    )
    if maybe_broadcast is not checkpointed or metrics["rows"] > MAX_FILTERED_IDS:
        return join(rows, maybe_broadcast, keys, how)

    filter_key = f"coalesce({filter_by}, 0)"
    flagged = flag_candidate_rows(
        project(rows, "*", _bit=filter_key),
        project(checkpointed, _bit=filter_key),
        "_bit",
    )
    joined = join(
        flagged.filter("is_suspect").select(rows.columns), checkpointed, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, flagged.filter("NOT is_suspect").select(rows.columns)])


def exclude_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Drop rows whose id is in the single-column ``ids``. Rows with a null id are kept."""
    rows = docs.select(row_struct(), id_column(id_col))
    return join_decisions(rows, ids.toDF("id"), ["id"], "left_anti").select("row.*")

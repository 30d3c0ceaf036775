"""Mixing sources to weights that change over the course of training.

A source's *schedule* gives its weight at some moments from 0, the start, to 1, the end, and is
linear between them. Its integral decides the source's share of the token budget, and its running
integral is the source's cumulative demand. A source lays its documents end to end in a seeded
order, epoch after epoch, and closes the last with documents that fit. A document is due at the
moment when the demand reaches its middle token, and its *position* is the number of tokens that all
sources have demanded by then.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.columns import column, id_column, text_column, row_struct
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.operators.joins import (
    join_skewed_lookup,
    broadcast_if_small,
    broadcast_size_expr,
)
from cohortlake.operators.running import with_row_number, with_sum_before

type Source = str | None
type Schedule = Sequence[tuple[float, float]]
type Schedules = Mapping[Source, Schedule] | Callable[
    [list[Source]], Mapping[Source, Schedule]
]

_WORD = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["id", "source", "version"]
_SAMPLING_ORDER = ["draw", "id", "version"]
_CURVE_TYPE = "STRUCT<before DOUBLE, rate DOUBLE, growth DOUBLE>"
_DEMAND_SCHEMA = (
    f"schedule LONG, phases ARRAY<STRUCT<own {_CURVE_TYPE}, total {_CURVE_TYPE}>>"
)


@dataclass(frozen=True)
class RoundRobinSchedules:
    """Schedules that are dealt to the sorted sources in turn, however many those are."""

    schedules: Sequence[Schedule]

    def __call__(self, sources: list[Source]) -> dict[Source, Schedule]:
        return dict(zip(sources, cycle(self.schedules)))


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Share a budget by weight, and share again what exceeds a cap until nothing does."""
    targets = np.zeros(len(weights))
    is_open = weights > 0
    while is_open.any():
        left = budget - targets[~is_open].sum()
        targets[is_open] = left * weights[is_open] / weights[is_open].sum()
        over = targets > caps
        if not over.any():
            break
        targets[over], is_open[over] = caps[over], False
    return targets


def _build_demand_curves(
    opening: np.ndarray, closing: np.ndarray
) -> list[dict[str, float]]:
    """Demand by phase: at the share ``u`` of one, ``before + rate * u + growth * u * u / 2``."""
    demand = (opening + closing) / 2
    parts = zip(np.concatenate([[0], np.cumsum(demand)]), opening, closing - opening)
    return [
        {"before": before, "rate": rate, "growth": growth}
        for before, rate, growth in parts
    ]


def _create_lookup_table(beside: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """Configuration as a table to join."""
    table = pa.Table.from_pylist(rows)
    frame = beside.sparkSession.createDataFrame(table if rows else [], schema)
    return broadcast_if_small(frame, 2 * table.nbytes)


def _assign_schedules(
    sources: DataFrame, schedules: Schedules
) -> tuple[DataFrame, Sequence[Schedule]]:
    """Add each source's ``schedule``, which is null or a place in the returned list."""
    if isinstance(schedules, RoundRobinSchedules):
        ranked = with_row_number(sources, [], ["isnull(source)", "source"], "turn")
        place = f"try_mod(turn - 1, {len(schedules.schedules)})"
        return project(ranked, *sources.columns, schedule=place), schedules.schedules
    if callable(schedules):
        names = sources.select("source").toArrow()["source"].to_pylist()
        schedules = schedules(sorted(names, key=lambda name: (name is None, name)))
    named = [
        name for name, own in schedules.items() if own and isinstance(name, str | None)
    ]
    entries = [{"source": name, "entry": at} for at, name in enumerate(named)]
    listed = _create_lookup_table(sources, entries, "source STRING, entry LONG")
    present = join_skewed_lookup(sources, listed, ["source"], "inner")
    places, rows = {}, []
    for at in sorted(present.select("entry").toArrow()["entry"].to_pylist()):
        own = tuple(map(tuple, schedules[named[at]]))
        rows.append(
            {"source": named[at], "schedule": places.setdefault(own, len(places))}
        )
    lookup = _create_lookup_table(sources, rows, "source STRING, schedule LONG")
    return join_skewed_lookup(sources, lookup, ["source"]), list(places)


def _compute_phase_rates(schedules: Sequence[Schedule]) -> np.ndarray:
    """Each schedule's opening and closing rate in the phases between the moments of them all."""
    knots = [sorted(own or [(0, 0)]) for own in schedules]
    if not all(
        0 <= at <= 1 and 0 <= weight < np.inf for own in knots for at, weight in own
    ):
        raise ValueError(
            "a schedule needs moments from 0 to 1 and finite weights of 0 or more"
        )
    moments = np.unique([0, 1, *(at for own in knots for at, _ in own)])
    weights = np.array([np.interp(moments, *zip(*own)) for own in knots]).reshape(
        -1, len(moments)
    )
    return np.stack([weights[:, :-1], weights[:, 1:]], axis=1) * np.diff(moments)


def _allocate_budget(
    sources: DataFrame, integrals: np.ndarray, budget: float
) -> tuple[float, np.ndarray]:
    """The target per weight of the sources below their caps, and the sum of targets by schedule.

    A schedule's sources form two pools, the full ones and the others. The budget is shared between
    the pools again until no further source fills up.
    """
    level = 0.0
    full = None
    sums = np.zeros(len(integrals))
    while True:
        is_full = F.col("cap") <= F.col("weight") * level
        marked = sources.filter("weight > 0").withColumn("is_full", is_full)
        pooled = aggregate(
            marked, ["schedule", "is_full"], members="count(*)", cap="sum(cap)"
        )
        if not (pools := sorted(pooled.collect())):
            return level, sums
        places, are_full, members, caps = map(np.array, zip(*pools))
        if members[are_full].sum() == full:
            return level, sums
        full = members[are_full].sum()
        weights = members * integrals[places]
        targets = allocate_capped_targets(
            weights, np.where(are_full, caps, np.inf), budget
        )
        level = max(level, float((targets / weights).max()))
        sums = np.bincount(places, targets, len(integrals))


def _compute_demands(
    totals: DataFrame, schedules: Schedules, budget: float | None, max_epochs: int
) -> tuple[DataFrame, DataFrame]:
    """Each source's target and schedule, and each schedule's demand by phase for a target of 1."""
    scheduled, distinct = _assign_schedules(totals, schedules)
    rates = _compute_phase_rates(distinct)
    integrals = rates.sum(axis=(1, 2)) / 2
    weights = [
        {"schedule": at, "weight": weight} for at, weight in enumerate(integrals)
    ]
    lookup = _create_lookup_table(totals, weights, "schedule LONG, weight DOUBLE")
    sources, found = checkpoint_with_metrics(
        project(
            join_skewed_lookup(scheduled, lookup, ["schedule"]),
            "*",
            cap=f"source_size * {max_epochs}D",
        ),
        tokens="coalesce(sum(source_size), 0)",
        size=broadcast_size_expr("coalesce(source, '')"),
    )
    level, sums = _allocate_budget(
        sources, integrals, found["tokens"] if budget is None else budget
    )
    target = F.when(
        F.col("weight") > 0, F.least("cap", F.col("weight") * level)
    ).otherwise(0.0)
    targets = sources.select(
        "source", "source_size", "schedule", target.alias("target")
    )

    rates /= np.where(integrals > 0, integrals, 1)[:, None, None]
    overall = _build_demand_curves(*(rates * sums[:, None, None]).sum(axis=0))
    demands = [
        {
            "schedule": at,
            "phases": [
                {"own": a, "total": b}
                for a, b in zip(_build_demand_curves(*own), overall)
            ],
        }
        for at, own in enumerate(rates)
    ]
    return broadcast_if_small(targets, found["size"]), _create_lookup_table(
        totals, demands, _DEMAND_SCHEMA
    )


def _token_position(token: Column) -> Column:
    """Invert a source's demand at one of its tokens, and give the total demand at that moment."""
    reached = token / F.col("target")

    def within(phase: Column) -> Column:
        own, total = phase["own"], phase["total"]
        ahead = reached - own["before"]
        root = F.sqrt(
            F.greatest(own["rate"] ** 2 + 2 * own["growth"] * ahead, F.lit(0))
        )
        share = F.least(F.try_divide(2 * ahead, own["rate"] + root), F.lit(1))
        return (
            total["before"]
            + total["rate"] * share
            + total["growth"] * share * share / 2
        )

    begun = F.filter("phases", lambda phase: phase["own"]["before"] < reached)
    return F.transform(F.slice(begun, -1, 1), within)[0]


def _select_filler_documents(cut: DataFrame) -> DataFrame:
    """The documents that fill the gap before a source's target, each with its ``filling_token``.

    The gap is shorter than the first document that did not fit, which bounds the number of sizes
    that a source has to weigh. The longest that fit go first. Then the shortest that is left over
    follows, if that comes nearer to the target.
    """
    at_cut = cut.filter("before <= rest AND rest < before + size")
    gaps = project(at_cut, "source", gap="rest - before")
    later = join_skewed_lookup(
        cut.filter("size > 0 AND before + size > rest"), gaps, ["source"], "inner"
    )
    spare = with_row_number(
        later.filter("size < 2 * gap"), ["source", "size"], _SAMPLING_ORDER, "rank"
    )
    counted = aggregate(spare, ["source", "gap", "size"], copies="count(*)")
    longest_first = "sort_array(collect_list(struct(size, copies)), false)"
    fitting = "least(next.copies, floor(done.room / next.size))"
    pick = "STRUCT<size LONG, skipped LONG, picked LONG, room DOUBLE>"
    picks = f"""reduce(
        {longest_first},
        cast(struct(gap, array(), NULL) AS STRUCT<room DOUBLE, picks ARRAY<{pick}>, spare {pick}>),
        (done, next) -> struct(
            done.room - {fitting} * next.size,
            if({fitting} = 0, done.picks, array_append(
                done.picks, cast(struct(next.size, 0, {fitting}, done.room) AS {pick}))),
            if({fitting} = next.copies, done.spare,
               cast(struct(next.size, {fitting}, 1, 0) AS {pick}))),
        done -> if(done.spare.size < 2 * done.room, array_append(
            done.picks, cast(struct(done.spare.size, done.spare.skipped, 1, done.room) AS {pick})),
            done.picks))"""
    chosen = project(
        aggregate(counted, ["source", "gap"], picks=picks), "source", "inline(picks)"
    )
    return project(
        join_skewed_lookup(spare, chosen, ["source", "size"], "inner").filter(
            "rank - skipped BETWEEN 1 AND picked"
        ),
        *_DOCUMENT_KEY,
        filling_token="target - room + (rank - skipped - 0.5D) * size",
    )


def _document_key_columns(id_col: str, text_col: str, source_col: str) -> list[Column]:
    source = column(source_col).cast("string").alias("source")
    return [
        id_column(id_col),
        source,
        F.xxhash64(text_column(text_col)).alias("version"),
    ]


def plan_curriculum(
    docs: DataFrame,
    schedules: Schedules,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    size_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``schedules`` maps sources to schedules, or makes that mapping from the list of sources, sorted
    by code point with null last. A source without a schedule gives nothing. Sizes are words unless
    ``size_col`` holds token counts. The sources share ``budget``, by default the size of the
    corpus, and none gives more than ``max_epochs`` times its own size. Documents are taken whole,
    so a source misses its target by at most half the shortest document that it could have added.

    There may be any number of sources. With a mapping or :class:`InTurn` they stay in a table; any
    other function needs the list of their names, which is then brought to the application.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, what is ``taken`` of the
    document, its ``source``, its ``positions``, one per epoch, and a hash of its text as
    ``version``. The result depends on the rows and the seed, not on their order or partitions.

    Null is a source and an id like any other. A null or blank text has size 0 and is never taken.
    Rows that are equal in id, source and text give one row, with the sum of their sizes. Texts of
    any length count whole, an empty table has an empty plan, and other columns are not read.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    size = (
        column(size_col)
        if size_col
        else F.regexp_count(text_column(text_col), F.lit(_WORD))
    )
    rows = docs.select(
        *_document_key_columns(id_col, text_col, source_col),
        size.cast("long").alias("size"),
    )
    sized = checkpoint(aggregate(rows, _DOCUMENT_KEY, size="sum(greatest(size, 0))"))

    totals = aggregate(sized, ["source"], source_size="sum(size)")
    targets, demands = _compute_demands(totals, schedules, budget, max_epochs)

    drawn = project(sized, "*", draw=f"xxhash64({int(seed)}, id, version)")
    laid_out = with_sum_before(drawn, ["source"], _SAMPLING_ORDER, "size", "before")
    epochs = "nvl(floor(try_divide(target, source_size)), 0)"
    aimed = join_skewed_lookup(laid_out, targets, ["source"], "inner")
    cut = checkpoint(
        project(aimed, "*", epochs=epochs, rest=f"target - {epochs} * source_size")
    )
    due = F.expr("""array_compact(transform(
            sequence(0, epochs),
            epoch -> if(size > 0 AND (epoch < epochs OR before + size <= rest),
                        epoch * source_size + before + size / 2, filling_token)))""")
    placed = join_skewed_lookup(
        join_skewed_lookup(cut, _select_filler_documents(cut), _DOCUMENT_KEY),
        demands,
        ["schedule"],
    )
    return project(
        placed.withColumn("positions", F.transform(due, _token_position)),
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
        "version",
    )


def sort_in_training_order(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows that a plan takes, once per ``epoch``, range-sorted by their ``position``.

    Written out, the files hold the curriculum in the order of their names. Ties go by id. Other
    columns are untouched, whatever their names, except that the two added ones replace namesakes.
    """
    taken = project(
        plan.filter("taken > 0"), "doc_id AS id", "source", "version", "positions"
    )
    rows = docs.select(
        row_struct(), *_document_key_columns(id_col, text_col, source_col)
    )
    repeated = project(
        join_skewed_lookup(rows, taken, _DOCUMENT_KEY, "inner"),
        "*",
        "posexplode(positions) AS (epoch, position)",
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    return (
        repeated.orderBy("position", *_DOCUMENT_KEY)
        .select(row.alias("row"))
        .select("row.*")
    )

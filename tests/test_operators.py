"""Tests comparing the generic operators with brute-force references on skewed inputs."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from cohortlake.errors import ConfigurationError
from cohortlake.operators import components, sliding_limit
from cohortlake.operators.frames import aggregate, checkpoint_with_metrics
from cohortlake.operators.joins import join_skewed_lookup, flag_candidate_rows
from cohortlake.operators.keyed import first_per_key, last_per_key
from cohortlake.operators.running import with_previous, with_row_number, with_sum_before
from cohortlake.operators.sliding_limit import SlidingWindowRateLimiter
from tests.builders import at
from tests.by_hand import ReferenceRateLimiter, sort_by_arrival
from tests.compare import values


def test_first_and_last_per_key_select_whole_rows(spark):
    rows = [
        ("a", 1, "x", 10),
        ("a", 2, None, 20),
        (None, 3, "y", 30),
        (None, 4, "z", 40),
    ]
    df = spark.createDataFrame(rows, "key string, seq int, text string, seen int")
    assert values(last_per_key(df, ["key"], ["seq"])) == [rows[1], rows[3]]
    assert values(first_per_key(df, ["key"], ["seq"])) == [rows[0], rows[2]]
    with_first_seen_df = last_per_key(df, ["key"], ["seq"], from_first=["seen"])
    assert values(with_first_seen_df) == [("a", 2, None, 10), (None, 4, "z", 30)]


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_skewed_lookup(df, aggregate(df, ["key"], size="count(*)"), ["key"])
    regrouped_df = aggregate(joined_df, ["key"], size="max(size + id - id)").filter(
        "size > 1"
    )
    assert [tuple(row) for row in regrouped_df.collect()] == [(0, 20_000)]
    assert "skew=true" in regrouped_df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_metrics_for_empty_dataframe(spark):
    empty_df = spark.range(5).filter("id < 0").join(spark.range(5), "id")
    df, metrics = checkpoint_with_metrics(empty_df, rows="count(*)", last="max(id)")
    assert (df.count(), metrics) == (0, {"rows": 0, "last": None})


@pytest.fixture(params=["false", "true"], ids=["many slices", "one slice"])
def slicing(request, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": request.param})
    return request.param


def test_running_aggregates_carry_across_partitions(spark, slicing):
    rng = Random(slicing)
    keys = ["hot"] * 5 + [None, *"abcdefgh"]
    rows = [
        (rng.choice(keys), seq, rng.choice([None, -2, 5]))
        for seq in rng.sample(range(999), 300)
    ]
    expected = {"number": [], "total": [], "previous": []}
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), lambda row: row[0]
    ):
        prior_amounts = []
        for _, seq, amount in group:
            expected["number"].append((seq, len(prior_amounts) + 1))
            expected["total"].append((seq, sum(filter(None, prior_amounts))))
            expected["previous"].append(
                (seq, prior_amounts[-1] if prior_amounts else None)
            )
            prior_amounts.append(amount)

    args = (
        spark.createDataFrame(rows, "key string, seq int, amount int"),
        ["key"],
        ["-seq"],
    )
    results = {
        "number": with_row_number(*args, "number"),
        "total": with_sum_before(*args, "amount", "total"),
        "previous": with_previous(*args, "amount", "previous"),
    }
    for column, df in results.items():
        assert df.columns == ["key", "seq", "amount", column]
        assert values(df, "seq", column) == sorted(expected[column])


def test_row_numbers_without_partition_key(spark, slicing):
    numbered_df = with_row_number(
        spark.range(0, 500, numPartitions=7), [], ["-id"], "place"
    )
    assert values(numbered_df) == [(n, 500 - n) for n in range(500)]


def _reference_connected_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for edge in edges:
        if None not in edge:
            merged = members[edge[0]] | members[edge[1]]
            members |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component)) for node, component in members.items()
    )


@pytest.mark.parametrize("is_scattered", [False, True])
def test_components_of_chain_star_and_random_edges(
    spark, configure, monkeypatch, is_scattered
):
    if is_scattered:
        monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 20)
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            }
        )
    rng = Random(3)
    nodes = [f"{n}é" for n in rng.sample(range(5_000), 900)]
    chain = nodes[:300]
    star = nodes[300:600]
    rest = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (rest[0], None),
    ]
    edges += [tuple(rng.choices(rest, k=2)) for _ in range(130)] * 2
    components_df = components.connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "node string, other string"),
    )
    assert values(components_df) == _reference_connected_components(nodes, edges)
    size_estimate = (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(size_estimate)) < 50, "the estimate grows from pass to pass"


def test_components_without_edges(spark):
    nodes_df = spark.createDataFrame([("a",)], "node string")
    components_df = components.connected_components(
        nodes_df, nodes_df.selectExpr("node", "node AS other")
    )
    assert values(components_df) == [("a", "a", 1)]


def _rate_limited_request_ids(spark, limit, *request_batches):
    schema = "key string, received_at timestamp, request_id string"
    dfs = (spark.createDataFrame(batch, schema) for batch in request_batches)
    return [request_id for (request_id,) in values(limit.refused(*dfs))]


def _arrivals(*seconds):
    return [{"key": "k", "received_at": at(s), "request_id": f"{s}"} for s in seconds]


def test_rate_limit_window_is_inclusive_and_ignores_rejected_requests(spark):
    assert _rate_limited_request_ids(
        spark, SlidingWindowRateLimiter(2, 60), _arrivals(0, 1, 2, 60, 61)
    ) == ["2", "60"]
    assert _rate_limited_request_ids(
        spark, SlidingWindowRateLimiter(1, 300), _arrivals(0, 300, 301)
    ) == ["300"]
    assert (
        _rate_limited_request_ids(
            spark, SlidingWindowRateLimiter(1, 300), _arrivals(0, 300.000001, 900)
        )
        == []
    )


@pytest.mark.parametrize(("limit", "seconds"), [(1, 5), (3, 10), (25, 7)])
def test_rate_limiter_matches_reference(spark, configure, limit, seconds):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    rng = Random(limit)
    patterns = {
        "flood": (0.25, 400),
        "ties": (9, 20),
        "bursts": (1, 900),
        "calm": (7, 9_000),
    }
    requests = [
        {
            "key": key,
            "received_at": at(step * rng.randrange(num_steps)),
            "request_id": f"{rng.random()}",
        }
        for key, (step, num_steps) in patterns.items()
        for _ in range(600)
    ]
    limiter = ReferenceRateLimiter(limit, seconds)
    rejected = [
        req for req in sort_by_arrival(requests) if not limiter.admits(req["key"], req)
    ]
    assert len(Counter(req["key"] for req in rejected)) >= 2
    expected = sorted(req["request_id"] for req in rejected)
    assert (
        _rate_limited_request_ids(
            spark, SlidingWindowRateLimiter(limit, seconds), requests
        )
        == expected
    )


def test_rate_limiter_matches_reference_when_hot_key_is_chunked(spark, monkeypatch):
    monkeypatch.setattr(sliding_limit, "_ARRIVALS_PER_LEG", 700)
    rng = Random(1)
    requests = [
        {
            "key": "hot" if i % 3 == 0 else f"{i % 50}",
            "received_at": at(rng.randrange(2_000) / 10),
            "request_id": f"{i}",
        }
        for i in range(6_000)
    ]
    limiter = ReferenceRateLimiter(7, 10)
    rejected = [
        req for req in sort_by_arrival(requests) if not limiter.admits(req["key"], req)
    ]
    expected = sorted(req["request_id"] for req in rejected)
    assert (
        _rate_limited_request_ids(spark, SlidingWindowRateLimiter(7, 10), requests)
        == expected
    )


def test_late_request_is_accepted_only_if_every_window_has_capacity(spark):
    rng = Random(2)
    accepted_times = list(range(0, 600, 7))
    expected = []
    prior_requests = _arrivals(*accepted_times)
    late_times = sorted(rng.sample(range(-30, 630), 300))
    for now in late_times:
        windows = (range(start, start + 21) for start in range(now - 20, now + 1))
        has_capacity = all(
            sum(ts in window for ts in accepted_times) < 5 for window in windows
        )
        (accepted_times if has_capacity else expected).append(now)
    rejected = _rate_limited_request_ids(
        spark, SlidingWindowRateLimiter(5, 20), _arrivals(*late_times), prior_requests
    )
    assert (
        0 < len(expected) < len(late_times) and sorted(map(int, rejected)) == expected
    )


def test_flags_all_listed_ids_as_candidates_with_few_false_positives(spark):
    ids = [-(2**63), -1, 0, 7, 32_768, 2**40 + 3]
    ids_df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    flagged_df = flag_candidate_rows(
        spark.range(-9, 40_000).union(ids_df).distinct(), ids_df, "id"
    )
    assert values(flagged_df.filter("is_suspect"), "id") == sorted(
        (row_id,) for row_id in [*ids, 3]
    )


def test_rate_limit_must_be_positive():
    with pytest.raises(ConfigurationError):
        SlidingWindowRateLimiter(0, 60)

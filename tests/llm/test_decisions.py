from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlake.llm import decisions
from cohortlake.llm.decisions import join_decisions, exclude_ids
from tests.llm.corpus import make_documents

# IDs that differ by a multiple of 2**29 map to the same filter bit, and null collides with 0.
IDS = [None, 0, 1, 1, 2, 1 + 2**29, -1, -(2**63), 2**63 - 1]
DECISIONS = [(None, "a"), (1, "b"), (1, "c"), (-1, "d"), (2**63 - 1, "e"), (77, "f")]


def row_counts(df):
    return Counter(map(tuple, df.collect()))


def count_shuffled_text_rows(node):
    """Count the rows an executed plan wrote to shuffles that include a text column."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(node.plan())
    children = node.children()
    child_total = sum(
        count_shuffled_text_rows(children.apply(i)) for i in range(children.size())
    )
    if node.nodeName() == "Exchange" and "text" in node.schema().catalogString():
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()
    return child_total


@pytest.mark.parametrize("how", ["inner", "left_semi", "left", "left_anti"])
def test_prefilter_does_not_change_join_result(spark, as_if_large, how):
    docs = make_documents(spark, [(doc_id, "text") for doc_id in IDS]).toDF(
        "id", "text"
    )
    decisions_df = make_documents(spark, DECISIONS).toDF("id", "verdict")
    expected = row_counts(docs.join(decisions_df, "id", how))
    assert row_counts(join_decisions(docs, decisions_df, ["id"], how)) == expected


@pytest.mark.parametrize(("max_ids", "shuffled"), [(500, 500), (499, 50_000)])
def test_shuffles_only_matching_rows_unless_prefilter_limit_is_exceeded(
    spark, as_if_large, monkeypatch, max_ids, shuffled
):
    monkeypatch.setattr(decisions, "MAX_FILTERED_IDS", max_ids)
    docs = spark.range(50_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    result = exclude_ids(docs, "doc_id", spark.range(0, 50_000, 100))
    assert sorted(row.doc_id for row in result.collect()) == [
        i for i in range(50_000) if i % 100
    ]
    assert (
        count_shuffled_text_rows(result._jdf.queryExecution().executedPlan())
        == shuffled
    )

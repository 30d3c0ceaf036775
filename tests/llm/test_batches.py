import pyarrow as pa
import pytest

from cohortlake.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)
from cohortlake.llm.jaccard import find_near_duplicate_groups
from cohortlake.llm.lines import drop_repeated_lines
from tests.llm.corpus import collect_by_id, make_documents, random_text


@pytest.fixture
def session(spark):
    return spark.newSession()


def batch_sizes(session, num_rows, text_length):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [sum(len(text.as_py()) for text in batch["text"])]}
            )

    docs = session.range(num_rows, numPartitions=1).selectExpr(
        f"rpad(id, {text_length}, 'x') AS text"
    )
    return [row.size for row in docs.mapInArrow(measure_batches, "size LONG").collect()]


def test_limits_arrow_batch_size_without_splitting_long_texts(session):
    session.conf.unset(BATCH_BYTES_CONFIG_KEY)
    limit_arrow_batch_size(session)
    sizes = batch_sizes(session, 200, 100_000)
    assert sum(sizes) == 200 * 100_000 and max(sizes) <= BATCH_BYTES + 100_000
    assert batch_sizes(session, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_preserves_configured_batch_size(session):
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"


def test_detects_duplicates_across_single_row_batches(session):
    session.conf.set(BATCH_BYTES_CONFIG_KEY, 1)
    footer = random_text(8, 0)
    body = random_text(100, 1)
    texts = [
        f"{body}\n{footer}",
        f"{body} more\n{footer}",
        f"{random_text(100, 2)}\n{footer}",
    ]
    docs = make_documents(session, texts, parts=1)
    groups = collect_by_id(find_near_duplicate_groups(docs))
    lines = collect_by_id(drop_repeated_lines(docs))
    assert [groups[doc_id].component_id for doc_id in range(3)] == [0, 0, 2]
    assert [lines[doc_id].n_dropped for doc_id in range(3)] == [0, 1, 1]

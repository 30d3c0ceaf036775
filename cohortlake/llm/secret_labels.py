"""Generate labelled findings from a corpus when few manual labels are available.

Heuristic rules label only unambiguous candidates. A random forest trained on these labels, ideally
combined with manual ones, then classifies the rest using patterns learned from the same corpus.
"""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.arrays import split_batches
from cohortlake.llm.columns import valid_utf8_column
from cohortlake.llm.secret_features import (
    CONTEXT_CHARS,
    find_candidate_spans,
    detect_role,
)
from cohortlake.operators.frames import rewritten

# Published key formats for common cloud, code hosting, chat and payment providers.
_PROVIDER_KEY = re.compile(
    r"(AKIA|ASIA)(?=.*\d)[0-9A-Z]{16}|AIza[\w-]{35}|gh[pousr]_\w{36}|glpat-[\w-]{20}"
    r"|xox[abprs]-[\w-]{20,}|[sr]k_live_\w{24,}"
)
_PLACEHOLDER = re.compile(
    r"(?i)example|placeholder|changeme|redacted|dummy|your[_-]|(.)\1{7}"
)
_PLAIN_WORDS = re.compile(r"[A-Z_]+|[a-z_/-]+")
_GENERATED_TOKEN = re.compile(r"(?=.*[a-zA-Z]\d)(?=.*\d[a-zA-Z])[a-zA-Z0-9+/=]{20,}")

_ROWS_PER_BATCH = 4096
_FINDING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "text": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_secret": pa.bool_(),
    }
)


def _classify_candidate(value: str, role: str | None) -> bool | None:
    if _PLACEHOLDER.search(value):
        return False
    if _PROVIDER_KEY.fullmatch(value) or (
        role == "credential" and _GENERATED_TOKEN.fullmatch(value)
    ):
        return True
    if role == "identifier" or (role != "credential" and _PLAIN_WORDS.fullmatch(value)):
        return False
    return None


def _label_candidates(path: str, text: str) -> Iterator[dict]:
    for start, end in find_candidate_spans(text):
        if (
            label := _classify_candidate(text[start:end], detect_role(text, start))
        ) is not None:
            offset = max(start - CONTEXT_CHARS, 0)
            excerpt = text[offset : end + CONTEXT_CHARS]
            yield dict(
                zip(
                    _FINDING_SCHEMA.names,
                    (path, excerpt, start - offset, end - offset, label),
                )
            )


def auto_label_findings(
    docs: DataFrame, *, text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Label unambiguous candidates and return them as findings for ``train_secret_model``.

    Keys in a provider's published format and generated values assigned to a credential name are
    labelled as secrets. Placeholders, values named as a hash or id, and plain words are labelled as
    non-secrets.

    Each text is scanned once in full, regardless of length, and only an excerpt around each finding
    is stored. Null or empty texts and empty input produce no findings, and a null path becomes an
    empty string. Duplicate rows produce duplicate findings. Other columns are not read.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for chunk in batched(
            (finding for row in rows for finding in _label_candidates(**row)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(chunk, _FINDING_SCHEMA)

    texts = docs.select(
        valid_utf8_column(path_col).alias("path"),
        valid_utf8_column(text_col).alias("text"),
    )
    return rewritten(
        texts.mapInArrow(label_batches, from_arrow_schema(_FINDING_SCHEMA))
    )

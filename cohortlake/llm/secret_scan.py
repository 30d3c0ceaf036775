"""Scan for credentials, using a random forest to filter out false positives.

High-recall patterns generate candidates, including commit hashes, identifiers and placeholders. A
random forest trained on manually labelled findings then scores each candidate on its length,
character transitions, dictionary coverage, document path and neighbouring words. The scan is a
single pass with no shuffle.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlake.llm.arrays import split_batches
from cohortlake.llm.columns import id_column, valid_utf8_column
from cohortlake.llm.secret_features import (
    CODE_WORDS,
    LONGEST_WORD,
    NUM_SHAPE_FEATURES,
    SHORTEST_WORD,
    find_candidate_spans,
    describe,
)
from cohortlake.operators.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    project,
)
from cohortlake.session import get_shared_folder

_CONTEXT_VOCAB_SIZE = 96
_ROWS_PER_BATCH = 4096
_CANDIDATE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "hint": pa.string(),
        "shape": pa.list_(pa.float64()),
        "path_words": pa.list_(pa.string()),
        "neighbours": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and its dictionary. If ``forest`` is None, all candidates are flagged."""

    forest: PipelineModel | None
    dictionary: frozenset[str]


def _extract_features(df: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Extract features for each row's ``start``/``end`` span if given, else for all its candidates."""
    has_spans = "start" in df.columns

    def featurize_row(row: dict) -> Iterator[dict]:
        text = row["text"]
        for start, end in (
            [(row["start"], row["end"])] if has_spans else find_candidate_spans(text)
        ):
            hint = text[start : start + min((end - start) // 5, 4)]
            candidate = {"id": row["id"], "start": start, "end": end, "hint": hint}
            yield candidate | describe(row["path"], text, start, end, dictionary)

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for chunk in batched(
            (record for row in rows for record in featurize_row(row)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(chunk, _CANDIDATE_SCHEMA)

    features = df.mapInArrow(featurize_batches, from_arrow_schema(_CANDIDATE_SCHEMA))
    size_hint = VectorSizeHint(inputCol="shape", size=NUM_SHAPE_FEATURES)
    return size_hint.transform(features.withColumn("shape", array_to_vector("shape")))


def train_secret_model(
    findings: DataFrame,
    *,
    max_findings: int = 20_000,
    dictionary_words: int = 10_000,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings with ``path``, ``text``, ``start``, ``end`` and ``is_secret``.

    Spans are code point offsets into ``text``, which can be just an excerpt around the finding. The
    forest is fitted on at most ``max_findings`` distinct findings, sampled by lowest hash. The
    dictionary is the ``dictionary_words`` most frequent words around them, plus ``CODE_WORDS``.

    Findings with no label or no valid span within their text are skipped. Training requires both
    classes; if the sample lacks either, the returned model has no forest.
    """
    valid_findings = findings.select(
        F.col("is_secret").cast("boolean").cast("long").alias("id"),
        *(valid_utf8_column(name).alias(name) for name in ("path", "text")),
        *(F.col(name).cast("long") for name in ("start", "end")),
    ).where("id IS NOT NULL AND 0 <= start AND start < end AND end <= length(text)")
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *valid_findings.columns), F.lit(2**52))
    # Compute the sampling cutoff from hashes alone to avoid shuffling the text of unsampled rows.
    lowest_hashes = (
        valid_findings.select(row_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_findings)
    )
    cutoff = aggregate(lowest_hashes, [], draw="max(draw)").first().draw
    selected = (
        valid_findings.where(row_hash <= F.lit(cutoff))
        .distinct()
        .orderBy(row_hash)
        .limit(max_findings)
    )
    sample, metrics = checkpoint_with_metrics(selected, both="min(id) < max(id)")
    if not metrics["both"]:
        return SecretModel(None, frozenset(CODE_WORDS))

    context_expr = "lower(left(text, start) || ' ' || substring(text, end + 1))"
    pattern = rf"r'\b[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}\b'"
    words = project(
        sample, word=f"explode(regexp_extract_all({context_expr}, {pattern}, 0))"
    )
    word_counts = aggregate(words, ["word"], uses="count(*)").orderBy(
        F.desc("uses"), "word"
    )
    dictionary = frozenset(
        [*CODE_WORDS, *(row.word for row in word_counts.take(dictionary_words))]
    )

    context_cols = ["path_words", "neighbours"]
    vectorizers = [
        CountVectorizer(
            inputCol=name,
            outputCol=f"has_{name}",
            vocabSize=_CONTEXT_VOCAB_SIZE,
            binary=True,
        )
        for name in context_cols
    ]
    assembler = VectorAssembler(
        inputCols=["shape", *(f"has_{name}" for name in context_cols)],
        outputCol="features",
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    training_data = checkpoint(
        _extract_features(sample, dictionary).withColumnRenamed("id", "label")
    )
    pipeline_model = Pipeline(stages=[*vectorizers, assembler, forest]).fit(
        training_data
    )

    # A newly fitted forest references its training session, which cannot be serialised for tasks.
    # Saving and reloading the model drops that reference.
    path = f"{get_shared_folder(findings.sparkSession)}/forest-{uuid.uuid4().hex}"
    pipeline_model.stages[-1].save(path)
    stages = [*pipeline_model.stages[:-1], RandomForestClassificationModel.load(path)]
    return SecretModel(PipelineModel(stages), dictionary)


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
) -> DataFrame:
    """Find and score candidate secrets, returning one row per candidate.

    The columns are ``doc_id``, ``start``, ``end``, ``hint``, ``probability`` and ``is_secret``.
    Spans are code point offsets, and the hint is a short prefix, never the whole value. The
    threshold is inclusive.

    Texts are scanned in full, regardless of length. A null or empty text has no candidates, a null
    path has no words, and null ids are preserved. Duplicate rows produce duplicate findings, and
    empty input produces none. Other columns are not read.
    """
    texts = docs.select(
        id_column(id_col),
        valid_utf8_column(path_col).alias("path"),
        valid_utf8_column(text_col).alias("text"),
    )
    candidates = _extract_features(texts, model.dictionary)
    probability = F.lit(1.0)
    if model.forest:
        candidates = model.forest.transform(candidates)
        probability = vector_to_array("probability")[1]
    return candidates.select(
        F.col("id").alias("doc_id"),
        "start",
        "end",
        "hint",
        probability.alias("probability"),
        (probability >= threshold).alias("is_secret"),
    )

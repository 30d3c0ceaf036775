"""A five-stage pipeline that turns raw documents into an ordered training mix.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is the input directory, containing ``documents.parquet`` (doc_id, text, lang, source,
n_chars) and ``benchmark.parquet`` (item_id, text). Each stage takes the Spark session, the previous
stage's output and the input directory. All stages except the last preserve their input columns,
including extra ones. Empty input produces empty output, and long texts are never truncated.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.batches import limit_arrow_batch_size
from cohortlake.llm.columns import column
from cohortlake.llm.contamination import drop_contaminated
from cohortlake.llm.curriculum import plan_curriculum, sort_in_training_order
from cohortlake.llm.jaccard import drop_near_duplicates
from cohortlake.llm.language import filter_by_language_score, train_language_model
from cohortlake.llm.lines import drop_repeated_lines
from cohortlake.llm.queries import read_table, rotating_schedules
from cohortlake.session import build_session, get_shared_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. Only the text is scored, so null labels
    are allowed. If no document is labelled, the input is returned unchanged. Texts that tie between
    a few languages are kept, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(docs)
    return filter_by_language_score(docs, model) if model.languages else docs


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate lines found in three or more documents and recompute ``n_chars``.

    Each such line is kept only in the first document. A document that loses more than half its
    text, or is left with only whitespace, is dropped: it was mostly duplicated content, and
    near-duplicate detection could not distinguish the remainder from an original. Null and empty
    texts are kept. Duplicate rows count as one document and are rewritten identically.
    """
    limit_arrow_batch_size(spark)
    passthrough_struct = F.struct(*map(column, docs.drop("text").columns)).alias(
        "others"
    )
    packed_df = docs.select(
        "doc_id", "text", passthrough_struct, F.length("text").alias("length_before")
    )
    retains_enough_text = r"2 * length(text) >= length_before AND text RLIKE r'\S'"
    deduplicated_df = drop_repeated_lines(packed_df).filter(
        f"n_dropped = 0 OR {retains_enough_text}"
    )
    unpacked_df = deduplicated_df.select("others.*", "text").select(
        *map(column, docs.columns)
    )
    return unpacked_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Uses five-word shingles and a Jaccard similarity threshold of 0.8. Rows with no words or a null
    ID are kept, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with numbers and names changed.

    Rows with no text or a null ID are kept, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{input_dir}/benchmark.parquet"))


def order_for_training(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Mix sources using 5:2:1 weights that are assigned in rotation and shift during training.

    Returns the selected documents, once per ``epoch``, sorted by ``position`` and then by ID. A
    null source is treated as a separate source, and texts with no words are excluded. Duplicate
    rows are selected together. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    return sort_in_training_order(docs, plan_curriculum(docs, rotating_schedules))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("curriculum_mix", order_for_training),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``input_dir`` and return the training mix.

    Each stage writes Parquet to a directory named after it, which the next stage reads back, so
    losing an executor never recomputes an earlier stage. The directories are created under
    ``output_dir``, or under ``spark.checkpoint.dir`` by default. Reading the last stage's files in
    filename order yields the mix in training order.
    """
    output_dir = output_dir or f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, input_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    tables, stages = sys.argv[1:]
    run(build_session(), tables, stages)

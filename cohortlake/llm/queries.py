"""Convenience queries that each apply a corpus operator to a full table in a data folder."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.sql import is_in
from cohortlake.llm import warc
from cohortlake.llm.articles import extract_articles
from cohortlake.llm.batches import limit_arrow_batch_size
from cohortlake.llm.chats import format_chats
from cohortlake.llm.clusters import cluster_embeddings
from cohortlake.llm.contamination import flag_contaminated
from cohortlake.llm.curriculum import RoundRobinSchedules, plan_curriculum
from cohortlake.llm.exact import find_exact_duplicate_groups, without_white_space
from cohortlake.llm.jaccard import find_near_duplicate_groups
from cohortlake.llm.language import identify_language, train_language_model
from cohortlake.llm.licenses import find_license_notices
from cohortlake.llm.lines import drop_repeated_lines
from cohortlake.llm.repeats import find_periodic_runs
from cohortlake.llm.warc_files import CorruptArchiveError
from cohortlake.operators.frames import evaluate_once, project, spread
from cohortlake.session import get_shared_folder

# Source weight schedules: decaying, peaking halfway and ramping up. Mean weights are 5, 2 and 1.
_SCHEDULES = (
    [(0, 7), (1, 3)],
    [(0, 1), (0.5, 3), (1, 1)],
    [(0, 0), (1, 2)],
)
rotating_schedules = RoundRobinSchedules(_SCHEDULES)

_CAPTURED_AT = datetime(2026, 9, 30, tzinfo=UTC)

# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and limit the session's Arrow batch size for text data."""
    limit_arrow_batch_size(spark)
    return spread(spark.read.parquet(f"{folder}/{name}.parquet"))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's curriculum allocation and positions, ordered by first use.

    Sources are assigned mean weights of 5, 2 and 1 round-robin and share a word budget equal to
    the corpus size. No source is repeated more than three times.
    """
    plan = plan_curriculum(read_table(spark, folder, "documents"), rotating_schedules)
    return plan.drop("version").orderBy(
        F.get("positions", 0).asc_nulls_last(), "doc_id"
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and retained-text digest.

    Lines shared by three or more documents are kept only in the one with the largest id.
    """
    deduped = drop_repeated_lines(read_table(spark, folder, "documents"), keep="last")
    digest = "sha2(coalesce(text, ''), 256)"
    return project(deduped, "doc_id", "n_lines", "n_dropped", kept_sha256=digest)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_articles(read_table(spark, folder, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping duplicates and partial snapshots."""
    return format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with numbers and names changed."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return flag_contaminated(read_table(spark, folder, "documents"), benchmark)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    docs = read_table(spark, folder, "documents")
    return find_exact_duplicate_groups(
        docs, normalise=without_white_space, prefer=F.length
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make them splittable, and read each record back by offset.

    The last of each set of duplicate pages is the response record. Size and digest are computed
    from the payload for responses and taken from the headers for revisits.
    """
    temp_dir = f"{get_shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    raw_dir = f"{temp_dir}/whole"
    splittable_dir = f"{temp_dir}/members"
    pages = read_table(spark, folder, "pages")
    warc.write_archives(pages, raw_dir, captured_at=_CAPTURED_AT, original="last")
    if (
        corrupt := warc.normalise_archives(spark, raw_dir, splittable_dir)
        .dropna(subset="damage")
        .first()
    ):
        raise CorruptArchiveError(f"{corrupt.source}: {corrupt.damage}")

    headers, payload = F.col("warc"), F.col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    size = F.when(is_revisit, F.col("http")["content-length"].cast("long"))
    digest = F.when(
        is_revisit, F.substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return warc.read_records(warc.read_index(spark, splittable_dir)).select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        size.otherwise(F.octet_length(payload)).alias("payload_bytes"),
        digest.otherwise(warc.payload_digest(payload)).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model fitted on an 80% training split."""
    docs = project(
        read_table(spark, folder, "documents"),
        "doc_id",
        "text",
        "lang",
        held_out="crc32(string(doc_id)) % 5 = 0",
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of runs and collapsed text.

    A run spans at least six words and four periods. Ties on exponent go to the first run.
    """
    has_higher_exponent = "run.length * best.period > best.length * run.period"
    with_runs = evaluate_once(
        find_periodic_runs(docs.select("doc_id", "text")),
        best=f"reduce(runs, get(runs, 0), (best, run) -> if({has_higher_exponent}, run, best))",
    )
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    normalised_text = (
        r"trim(regexp_replace(coalesce(collapsed, ''), r'\s{2,}|[\t-\r]', ' '))"
    )
    return project(
        with_runs,
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        exponent_milli="1000 * best.length DIV best.period",
        runs_sha256=f"sha2(array_join({run_lines}, ''), 256)",
        collapsed_sha256=f"sha2({normalised_text}, 256)",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, with the highest similarity as ``score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise the exact matches of
    ``BASE_PHRASES``.
    """

    def join_labels(notices_col: str) -> str:
        return f"array_join(array_sort(array_distinct({notices_col}.label)), ',')"

    is_base_match = f"own.edits = 0 AND {is_in('own.phrase', BASE_PHRASES)}"
    with_notices = find_license_notices(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return project(
        evaluate_once(with_notices, base=f"filter(notices, own -> {is_base_match})"),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.word)",
        last_word="array_max(base.word)",
        base_labels=join_labels("base"),
        labels=join_labels("notices"),
        score="coalesce(array_max(notices.similarity), 0)",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster assignment (k=8, ten iterations) and the final inertia."""
    result = cluster_embeddings(
        read_table(spark, folder, "embeddings"), k=8, dimensions=64, seed=3
    )
    inertia = result.clusters.agg(F.sum("inertia")).first()[0]
    clusters = project(
        result.clusters,
        "cluster",
        cluster_inertia="try_cast(inertia AS LONG)",
        inertia=f"try_cast({inertia or 0} AS LONG)",
        centroid_sha256="sha2(array_join(centroid, ','), 256)",
    )
    assignments = result.members.join(F.broadcast(clusters), "cluster")
    return project(assignments, "id AS vec_id", "* EXCEPT (id)")

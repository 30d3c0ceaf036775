"""Item-to-item course recommendations based on students' enrollment sequences.

Two courses are neighbours when a student enrolled in them consecutively. This produces at most
one link per enrollment, whereas counting all pairs of a student's courses would be quadratic.
"""

from pyspark.sql import DataFrame

from cohortlake.functions.times import timestamp_to_date
from cohortlake.operators.frames import aggregate, checkpoint, project
from cohortlake.operators.joins import join_skewed_lookup, join
from cohortlake.operators.running import with_previous, with_row_number

# Smoothing pseudocount added to each course's link total, so a single link cannot score highly.
_PRIOR_LINKS = 10


def _rank_neighbours(sequences: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank each course's neighbours by link count, keeping only neighbours in the catalogue."""
    bidirectional_pairs = "array(struct(bundle_id AS a, before AS b), struct(before AS a, bundle_id AS b))"
    transitions = sequences.filter("before IS NOT NULL")
    links = project(
        transitions, f"inline({bidirectional_pairs}) AS (because_of, bundle_id)"
    )
    link_counts = aggregate(links, ["because_of", "bundle_id"], links="count(*)")
    link_counts = join_skewed_lookup(link_counts, catalogue, ["bundle_id"], "inner")
    return with_row_number(
        link_counts, ["because_of"], ["-links", "bundle_id"], "place"
    )


def recommend(enrollments: DataFrame, courses: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend up to ``top_n`` catalogue courses per student, excluding existing enrollments.

    A candidate is scored by its strongest association with one of the student's enrolled courses,
    reported in ``because_of``. Neighbour lists are truncated, but the result is exact: at rank
    ``top_n`` plus the student's course count, enough better candidates have already been found.
    Each link is evaluated at most once per student, so the cost stays linear even for a student
    enrolled in every course.
    """
    enrollment_day = f"coalesce(enrollment_day, {timestamp_to_date('enrollment_date')})"
    keys = ["user_id", "bundle_id"]
    first_enrollments = aggregate(
        enrollments.dropna(subset=keys), keys, day=f"min({enrollment_day})"
    )
    sequences = with_previous(
        first_enrollments, ["user_id"], ["day", "bundle_id"], "bundle_id", "before"
    )
    catalogue = aggregate(courses, ["bundle_id"], course_name="min(course_name)")
    neighbours = checkpoint(_rank_neighbours(sequences, catalogue))

    enrolled = project(sequences, "user_id", because_of="bundle_id")
    course_counts = aggregate(enrolled, ["user_id"], own_courses="count(*)")
    degrees = aggregate(
        neighbours, ["because_of"], degree="count(*)", all_links="sum(links)"
    )
    top_ranks = project(
        join_skewed_lookup(
            join_skewed_lookup(enrolled, course_counts, ["user_id"]),
            degrees,
            ["because_of"],
            "inner",
        ),
        "user_id",
        "because_of",
        "all_links",
        place=f"explode(sequence(1L, least(degree, own_courses + {top_n - 1})))",
    )
    candidates = project(
        join_skewed_lookup(top_ranks, neighbours, ["because_of", "place"], "inner"),
        "*",
        score=f"links / (all_links + {_PRIOR_LINKS})",
    )
    scored = aggregate(
        candidates,
        [*keys, "course_name"],
        score="max(score)",
        because_of="min(struct(-score, because_of)).because_of",
    )
    not_enrolled = join(scored, sequences, keys, "left_anti")
    # Spark applies the per-student rank limit within each task before shuffling for this window.
    rank = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, bundle_id) AS rank"
    return project(not_enrolled, "user_id", rank, "* EXCEPT (user_id)").filter(
        f"rank <= {top_n}"
    )

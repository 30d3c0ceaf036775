"""Format logged conversations as training text, removing partial snapshots.

A chat service logs the full history with every request, so a ten-turn conversation also appears
with two, four, six and eight turns. Each conversation prefix gets a rolling hash. A conversation
whose full hash matches a proper prefix of another is a snapshot and is dropped by an anti-join.

A prefix hash is the sum of the 96-bit hashes of its numbered turns, so it can be computed as a
running sum across slices of an arbitrarily long conversation. Only hashes are shuffled until
deduplication is complete.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.columns import text_column
from cohortlake.operators.frames import aggregate, checkpoint, project, union_all
from cohortlake.operators.joins import join_skewed_lookup, flag_candidate_rows
from cohortlake.operators.running import with_row_number, with_sum_before

UNKNOWN_ROLE = "unknown"

_TURN_KEY = ["conv_id", "turn", "digest"]
_HASH_TERM_SQL = """cast(
    cast(xxhash64(position, digest) AS DECIMAL(19, 0)) * 4294967296 + hash(position, digest)
    AS DECIMAL(29, 0))"""


@dataclass(frozen=True)
class ChatTemplate:
    """Template for one turn: ``before_role``, role, ``after_role``, text, ``after_text``.

    Defaults to ChatML. Any ``reserved`` marker in a role or text is escaped with a space, so a
    user cannot inject a turn. The loss covers the text and ``after_text`` of ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def defused(self, text: Column) -> Column:
        """Escape each reserved marker by inserting a space after its first character."""
        return reduce(
            lambda acc, marker: F.replace(
                acc, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
            ),
            self.reserved,
            text,
        )


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = F.nullif(F.lower(F.trim(text_column("role"))), F.lit(""))
    cleaned = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(role, F.lit(UNKNOWN_ROLE)).alias("role"),
        text_column("text").alias("text"),
    )
    return project(
        cleaned, "*", digest="unhex(sha2(concat(length(role), ':', role, text), 256))"
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return distinct turns with ``position``, hash ``term`` and prior-turns hash ``before``."""
    order = ["turn IS NULL", "turn", "digest"]
    numbered = with_row_number(
        turns.select(*_TURN_KEY).distinct(), ["conv_id"], order, "position"
    )
    terms = project(numbered, "*", term=_HASH_TERM_SQL)
    return with_sum_before(terms, ["conv_id"], ["position"], "term", "before")


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    full_hashes = aggregate(prefixes, ["conv_id"], n_turns="count(*)", hash="sum(term)")
    keys = ["n_turns", "hash"]
    deduped = aggregate(full_hashes, keys, conv_id="min(conv_id)", n_copies="count(*)")
    proper_prefixes = project(
        prefixes.filter("position > 1"), n_turns="position - 1", hash="before"
    )
    return join_skewed_lookup(
        deduped, proper_prefixes.distinct(), keys, "left_anti"
    ).drop("hash")


def _with_part(turns: DataFrame, prefixes: DataFrame, turns_per_row: int) -> DataFrame:
    """Add each turn's ``part``. The lookup only shuffles turns of long conversations."""
    filter_key = {"_bit": "xxhash64(conv_id)"}
    long_conversations = project(
        prefixes.filter(f"position = {turns_per_row + 1}"), **filter_key
    )
    flagged = flag_candidate_rows(
        project(turns, "*", **filter_key), long_conversations, "_bit"
    )
    overflow_turns = prefixes.filter(f"position > {turns_per_row}").select(
        *_TURN_KEY, "position"
    )
    joined = join_skewed_lookup(flagged.filter("is_suspect"), overflow_turns, _TURN_KEY)
    all_turns = union_all([joined, flagged.filter("NOT is_suspect")])
    return project(all_turns, "*", part=f"nvl(position - 1, 0) DIV {turns_per_row}")


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find the conversations that are not a prefix of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has ``conv_id``,
    ``n_turns`` and ``n_copies``. Turns are equal if their texts match exactly and their roles match
    after trimming and lowercasing. Turn numbers are only used for ordering. Among duplicate
    conversations, the smallest id is kept.

    Null text is treated as empty, a null role as "unknown", and null ids as one conversation.
    Duplicate rows count once. Null turn numbers sort last, and the turn's hash breaks ties. Empty
    input gives an empty result, and other columns are not read.
    """
    return _filter_maximal_conversations(
        _compute_prefix_hashes(_clean_turns(turns))
    ).select("conv_id", "n_turns", "n_copies")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render the conversations from :func:`find_maximal_conversations` without truncation.

    Returns ``conv_id``, ``part``, the part's ``n_turns``, ``n_copies``, ``text`` and
    ``loss_spans``, the ``start`` and ``end`` code point offsets of the text to train on. A
    conversation with at most ``turns_per_row`` turns has only part 0. A longer one is split into
    several parts, whose texts concatenate in order to the full conversation.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    cleaned = _clean_turns(turns)
    prefixes = checkpoint(_compute_prefix_hashes(cleaned))
    role, text = (template.defused(F.col(name)) for name in ("role", "text"))
    rendered_turns = _with_part(cleaned, prefixes, int(turns_per_row)).select(
        "conv_id",
        "part",
        F.struct(
            F.isnull("turn"),
            "turn",
            "digest",
            F.concat(
                F.lit(template.before_role), role, F.lit(template.after_role)
            ).alias("head"),
            F.concat(text, F.lit(template.after_text)).alias("body"),
            F.col("role").isin(*template.trained_roles).alias("trained"),
        ).alias("piece"),
    )
    # Match maximal conversations to their turns in the same shuffle that groups the turns.
    part_sql = f"explode(sequence(0, (n_turns - 1) DIV {int(turns_per_row)}))"
    maximal = project(
        _filter_maximal_conversations(prefixes), "conv_id", "n_copies", part=part_sql
    )
    parts = aggregate(
        union_all([rendered_turns, maximal]),
        ["conv_id", "part"],
        n_copies="max(n_copies)",
        pieces="sort_array(collect_set(piece))",
    ).filter("n_copies IS NOT NULL")
    loss_spans_sql = """aggregate(
        transform(pieces, own -> struct(length(own.head) AS head, length(own.body) AS body,
                                        own.trained)),
        struct(0 AS at, cast(array() AS ARRAY<STRUCT<start INT, end INT>>) AS spans),
        (done, own) -> struct(
            done.at + own.head + own.body AS at,
            if(own.trained,
               array_append(done.spans, struct(done.at + own.head AS start,
                                               done.at + own.head + own.body AS end)),
               done.spans) AS spans),
        done -> done.spans)"""
    return project(
        parts,
        "conv_id",
        "part",
        "bigint(size(pieces)) AS n_turns",
        "n_copies",
        text="array_join(transform(pieces, own -> own.head || own.body), '')",
        loss_spans=loss_spans_sql,
    )

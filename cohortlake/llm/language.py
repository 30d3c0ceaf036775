"""Language identification by cross-parsing.

A text is parsed into the fewest phrases that occur in a language's reference text. Encoding a
phrase costs ``log2(reference length)`` bits, which makes references of different lengths comparable
and estimates the cross entropy (Ziv and Merhav, 1993). The predicted language is the one that needs
the fewest bits. Prediction requires no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.arrays import iter_text_slices, mix64, split_batches, to_utf8_buffer
from cohortlake.llm.automaton import Automaton, PhraseParser, build_automaton
from cohortlake.llm.columns import column, valid_utf8_column, with_struct_fields
from cohortlake.operators.frames import aggregate, checkpoint_with_metrics, project
from cohortlake.operators.joins import broadcast_if_small, join, broadcast_size_expr

UNDETERMINED = "und"

_SPACE = ord(" ")
# This byte never occurs in valid UTF-8, so no phrase can span it.
_END_OF_TEXT = 0xFF
# Much longer than a typical phrase, so few phrases are lost at excerpt boundaries.
_EXCERPT_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in sorted order, each with its automaton and reference length."""

    languages: tuple[str, ...]
    automata: tuple[Automaton, ...]
    reference_bytes: tuple[int, ...]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of lowercased texts, each ending in a terminator, and their offsets.

    Each run of ASCII digits, punctuation and whitespace is collapsed to a single space.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), ending="  ")
    keep_mask = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    data = np.where(keep_mask, data, np.uint8(_SPACE))
    keep_mask[1:] |= keep_mask[:-1].copy()
    data[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = _END_OF_TEXT, True
    data = data[keep_mask]
    return data, np.concatenate([[0], np.flatnonzero(data == _END_OF_TEXT) + 1])


def _sample_excerpts(text: bytes, max_bytes: int) -> bytes:
    """Sample up to ``max_bytes``, taking one excerpt per equal segment at a hash-based offset."""
    if not 0 < max_bytes < len(text):
        return text[:max_bytes]
    count = ceil(max_bytes / _EXCERPT_BYTES)
    sampled, skipped = (
        np.arange(count + 1) * total // count
        for total in (max_bytes, len(text) - max_bytes)
    )
    hashes = mix64(
        np.arange(count, dtype=np.uint64) + np.uint64(zlib.crc32(text))
    ).view(np.int64)
    starts = sampled[:-1] + skipped[:-1] + hashes % (np.diff(skipped) + 1)
    return b"".join(
        text[start:end] for start, end in zip(starts, starts + np.diff(sampled))
    )


def _build_reference(texts: list[bytes], max_bytes: int) -> bytes:
    """Build a reference of up to ``max_bytes``, sampling texts as evenly as their lengths allow."""
    reference = b""
    for i, text in enumerate(sorted(texts, key=lambda x: (len(x), x))):
        reference += _sample_excerpts(
            text, (max_bytes - len(reference)) // (len(texts) - i)
        )
    return reference


def _compute_sampling_thresholds(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return a ``draw`` cutoff per language for ``sample_size`` distinct hashes, or slightly more.

    Using per-bucket minimums instead of a sort lets large languages be aggregated map-side.
    """
    bucketed = project(rows, "lang", "draw", slot=f"pmod(draw, {4 * sample_size})")
    bucket_minimums = aggregate(bucketed, ["lang", "slot"], draw="min(draw)")
    threshold_expr = (
        f"coalesce(get(sort_array(collect_list(draw)), {sample_size - 1}), {2**63 - 1})"
    )
    return aggregate(bucket_minimums, ["lang"], highest=threshold_expr)


def train_language_model(
    labelled: DataFrame,
    *,
    sample_documents: int = 256,
    reference_bytes: int = 48_000,
    total_reference_bytes: int = 2_400_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build one automaton per language, each in a separate task.

    Each language is trained on the ``sample_documents`` distinct texts with the lowest hashes,
    which together contribute up to ``reference_bytes``. Texts longer than their quota are sampled
    at hash-based offsets across their full length, so the model is independent of row order and
    duplicates. Every label is included. If the references would exceed ``total_reference_bytes``
    in total, all get the same reduced limit, which bounds the model size at 36 times that total.
    Rows with a null label or no letters are ignored.
    """
    rows = labelled.select(
        column(lang_col).cast("string").alias("lang"),
        valid_utf8_column(text_col).alias("text"),
    )
    rows = rows.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    rows = project(rows, "*", draw="xxhash64(text)")
    thresholds, metrics = checkpoint_with_metrics(
        _compute_sampling_thresholds(rows, sample_documents),
        languages="count(*)",
        size=broadcast_size_expr("lang"),
    )
    if not metrics["languages"]:
        return LanguageModel((), (), ())
    reference_bytes = min(
        reference_bytes, ceil(total_reference_bytes / metrics["languages"])
    )

    def downsample_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Normalise texts and cap each at ``reference_bytes`` to bound per-language task size."""
        for batch in split_batches(batches):
            data, offsets = _normalise_texts(batch["text"])
            texts = (
                data[start : end - 1].tobytes() for start, end in pairwise(offsets)
            )
            excerpts = pa.array(
                [_sample_excerpts(text, reference_bytes) for text in texts], pa.binary()
            )
            yield batch.select(["lang", "draw"]).append_column("letters", excerpts)

    def train_automaton(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["letters"][:sample_documents]
        reference = _build_reference(texts.to_pylist(), reference_bytes)
        edges = np.array(build_automaton(reference)).tobytes()
        return pa.table(
            {"lang": sample["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    with_thresholds = join(
        rows, broadcast_if_small(thresholds, metrics["size"]), "lang"
    )
    sampled_docs = with_thresholds.filter("draw <= highest").distinct()
    sample = sampled_docs.mapInArrow(
        downsample_texts, "lang STRING, draw LONG, letters BINARY"
    )
    schema = "lang STRING, size LONG, edges BINARY"
    model_table = sample.groupBy("lang").applyInArrow(train_automaton, schema).toArrow()
    languages, sizes, edges = model_table.sort_by("lang").to_pydict().values()
    automata = (
        Automaton(*np.frombuffer(buffer, np.int32).reshape(3, -1)) for buffer in edges
    )
    return LanguageModel(tuple(languages), tuple(automata), tuple(sizes))


def _count_phrases(
    chunks: list[tuple[np.ndarray, np.ndarray]], automaton: Automaton
) -> np.ndarray:
    """Count the phrases needed to parse each text with one language's automaton."""
    phrase_starts = PhraseParser(automaton).phrase_starts
    counts = [
        np.add.reduceat(phrase_starts(data), offsets[:-1], dtype=int)
        for data, offsets in chunks
    ]
    return np.concatenate(counts) - 1


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    schema = "lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0), F.lit(None)).cast(
            f"STRUCT<{schema}>"
        )
    automata = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in model.automata]
    )
    languages = np.array(model.languages, dtype=object)
    phrase_bits = np.log2(np.maximum(model.reference_bytes, 2))
    mean_phrase_bits = phrase_bits.mean()
    letter_bits = np.log2(
        len(
            np.unique(
                np.concatenate([automaton.labels for automaton in model.automata])
            )
        )
    )

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            _normalise_texts(texts[row_slice]) for row_slice in iter_text_slices(texts)
        ]
        sizes = np.concatenate([np.diff(offsets) - 1 for _, offsets in chunks])
        min_bits = np.full(len(texts), np.inf)
        best_indices = np.zeros(len(texts), int)
        log_normaliser = -sizes * letter_bits / mean_phrase_bits
        for i, automaton in enumerate(automata.value):
            bits = _count_phrases(chunks, automaton) * phrase_bits[i]
            best_indices[bits < min_bits] = i
            min_bits = np.minimum(min_bits, bits)
            log_normaliser = np.logaddexp(log_normaliser, -bits / mean_phrase_bits)
        score = np.exp(-min_bits / mean_phrase_bits - log_normaliser)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(has_letters, languages[best_indices], UNDETERMINED)
        fields = {
            "lang_pred": pa.array(predictions, pa.string()),
            "score": np.minimum(score, 1) * has_letters,
            "bits_per_byte": pa.array(
                min_bits / np.maximum(sizes, 1), mask=~has_letters
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return predict(valid_utf8_column(text_col))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1 and ``bits_per_byte``.

    Predictions depend only on the full text, so duplicate rows get the same result. Ties go to the
    language that sorts first. The score is the predicted language's softmax probability, where each
    extra phrase divides the odds by e. The softmax includes a letter-by-letter encoding baseline,
    so text in an unknown language scores near 0. Text that is null or has no letters is labelled
    "und" with score 0, as is all text if the model has no languages. Empty input produces empty
    output. The three output columns overwrite any with the same name; all others are preserved.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text_col))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language score exceeds ``min_score``, which excludes "und" rows.

    The default threshold keeps text that is an even mix of a few known languages.
    """
    return docs.filter(_predict_language(docs, model, text_col)["score"] > min_score)

"""Fuzzy detection of license notices, tolerant of typos, OCR errors and line wrapping.

A phrase that allows k edits is split into k + 1 seeds, so every match contains one seed unchanged.
A single Aho-Corasick pass finds the seeds of all phrases. The ``regex`` library then verifies
candidates with a bounded edit distance, only around seed hits. Texts are scanned within their input
partitions, so there is no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortlake.llm.columns import valid_utf8_column, with_struct_fields
from cohortlake.llm.notices import NOTICES, Notice

# Words consist of ASCII alphanumerics and any non-ASCII characters. Only A-Z is lowercased.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_CONTEXT_CACHE_SIZE = 16_384

_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_FINDING_TYPE)}
)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class _Match(NamedTuple):
    """A word-aligned span of normalised text and its edit distance from a phrase."""

    start: int
    end: int
    edits: int


class _PhraseMatcher:
    """Fuzzy matcher for one notice, with a compiled pattern for each allowed edit distance."""

    def __init__(self, notice: Notice, chars_per_edit: int, max_edits: int) -> None:
        self.label = notice.label
        self.text = b" ".join(_tokenize(notice.phrase.encode())).decode()
        if not self.text:
            raise ValueError(f"a notice of {notice.label} has no words")
        self._fixed = {word.decode() for word in _tokenize(notice.fixed.encode())}
        self._edits = min(len(self.text) // chars_per_edit, max_edits)
        self._patterns = [
            regex.compile(f"(?:{regex.escape(self.text)}){{e<={edits}}}")
            for edits in range(self._edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into near-equal seeds, each with the offset of its last character."""
        n_seeds = self._edits + 1
        bounds = [len(self.text) * i // n_seeds for i in range(n_seeds + 1)]
        return ((self.text[start:end], end - 1) for start, end in pairwise(bounds))

    def matches(self, normalised: str, anchors: set[int]) -> Iterator[_Match]:
        """Yield the matches near ``anchors``, the phrase start offsets implied by seed hits.

        When matches overlap, the one with the fewest edits is kept. Exact matches are always kept.
        """
        verified = set()
        for anchor in anchors:
            offset = max(anchor - self._edits - 1, 0)
            context = normalised[offset : anchor + len(self.text) + self._edits + 1]
            for start, end, edits in self._verified_near(context, anchor - offset):
                verified.add((edits, offset + start, offset + end))
        covered = bytearray(len(normalised) if verified else 0)
        for edits, start, end in sorted(verified):
            if not edits or covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                yield _Match(start, end, edits)

    @lru_cache(_CONTEXT_CACHE_SIZE)
    def _verified_near(self, context: str, anchor: int) -> list[_Match]:
        """Return verified matches near ``anchor``. Cached because boilerplate contexts recur."""
        results = (
            self._verify(context, *span) for span in self._spans_near(context, anchor)
        )
        return list(filter(None, results))

    def _spans_near(self, normalised: str, anchor: int) -> Iterator[tuple[int, int]]:
        """Yield word-aligned candidate spans whose endpoints are within the edit budget."""
        for start in range(max(anchor - self._edits, 1), anchor + self._edits + 1):
            if normalised[start - 1 : start] == " ":
                expected_end = anchor + len(self.text)
                slack = self._edits - abs(start - anchor)
                for end in range(
                    max(expected_end - slack, start + 1), expected_end + slack + 1
                ):
                    if normalised[end : end + 1] == " ":
                        yield start, end

    def _verify(self, normalised: str, start: int, end: int) -> _Match | None:
        candidate = normalised[start:end]
        if not self._fixed.issubset(candidate.split(" ")):
            return None
        edit_counts = (
            edits
            for edits, pattern in enumerate(self._patterns)
            if pattern.fullmatch(candidate)
        )
        return next((_Match(start, end, edits) for edits in edit_counts), None)


class _NoticeScanner:
    def __init__(self, matchers: Sequence[_PhraseMatcher]) -> None:
        self._phrases = matchers
        postings_by_seed = defaultdict(list)
        for phrase_idx, matcher in enumerate(matchers):
            for seed, seed_end in matcher.seeds():
                postings_by_seed[seed].append((phrase_idx, seed_end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and the notices found in it."""
        words = _tokenize(text)
        normalised = f" {b' '.join(words).decode()} "
        anchors_by_phrase = defaultdict(set)
        for hit_end, postings in self._seeds.iter(normalised):
            for phrase_idx, seed_end in postings:
                anchors_by_phrase[phrase_idx].add(hit_end - seed_end)
        matches = sorted(
            (match, phrase_idx)
            for phrase_idx, anchors in anchors_by_phrase.items()
            for match in self._phrases[phrase_idx].matches(normalised, anchors)
        )
        return len(words), (
            list(self._findings(text, normalised, matches)) if matches else []
        )

    def _findings(
        self, text: bytes, normalised: str, matches: list[tuple[_Match, int]]
    ) -> Iterator[tuple]:
        """Yield findings, using word indices to map match offsets back to the original text."""
        word_spans = [word.span() for word in _WORD.finditer(text.decode())]
        first_word, cursor = 0, 1
        for (start, end, edits), phrase_idx in matches:
            first_word = first_word + normalised.count(" ", cursor, start)
            cursor = start
            last_word = first_word + normalised.count(" ", start, end)
            matcher = self._phrases[phrase_idx]
            location = first_word, word_spans[first_word][0], word_spans[last_word][1]
            yield matcher.label, matcher.text, *location, edits, 1 - edits / len(
                matcher.text
            )


def find_license_notices(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    *,
    chars_per_edit: int = 10,
    max_edits: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's word count as ``n_words`` and its matches, in text order, as ``notices``.

    Texts are normalised to words joined by single spaces, ignoring ASCII case and punctuation. A
    word-aligned span matches a phrase if it contains the phrase's fixed words and differs by at
    most one insertion, deletion or substitution per ``chars_per_edit`` characters, capped at
    ``max_edits``. Each finding has the ``label`` and ``phrase``, the zero-based index of its first
    ``word``, its ``start`` and ``end`` as code point offsets in the original text, the number of
    ``edits`` and a ``similarity`` of at most 1.

    Every exact match is reported. Overlapping fuzzy matches of the same phrase are resolved by
    fewest edits, then earliest start, then shortest span. Null and empty texts have no words or
    findings, and long texts are never truncated. Rows are processed independently, so duplicates
    are preserved and empty input gives empty output. Existing ``n_words`` and ``notices`` columns
    are overwritten; all other columns are unchanged.
    """
    if not notices or chars_per_edit < 2 or max_edits < 0:
        raise ValueError(
            "there must be a notice, and fewer edits than half its characters"
        )
    scanner = _NoticeScanner(
        [_PhraseMatcher(notice, chars_per_edit, max_edits) for notice in notices]
    )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
        )

    return with_struct_fields(
        docs, find_notices(valid_utf8_column(text_col).cast("binary"))
    )

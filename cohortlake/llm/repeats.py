"""Detect periodic runs of words in text, as found in spam and degenerate model output.

Runs of any period are computed from Lyndon arrays (see :mod:`cohortlake.llm.lyndon`). Each text is
first split at word n-grams that occur in it only once, since no run can contain one, and the arrays
are built for the remaining segments. Texts are processed within their partition, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortlake.llm.arrays import (
    WHITE_SPACE,
    iter_text_slices,
    hash_spans,
    hash_windows,
    mix64,
    to_utf8_buffer,
)
from cohortlake.llm.columns import column, valid_utf8_column, with_struct_fields
from cohortlake.llm.lyndon import PeriodicRun, runs_of

_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])
_WORD = re.compile(rb"\S+")

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in PeriodicRun._fields])
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


@dataclass(frozen=True)
class _RunFinder:
    min_length: int
    min_exponent: Fraction

    @property
    def window(self) -> int:
        """The largest window size, in words, for which every window in a run recurs in that run."""
        return min(
            max(self.min_length, ceil(self.min_exponent * period)) - 2 * period + 1
            for period in range(1, self.min_length + 1)
        )

    def pieces(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the word ranges in which every window occurs more than once in its text.

        Hash collisions can only make a range longer than necessary.
        """
        width = self.window
        window_hashes = hash_windows(hashes, width)
        window_hashes += mix64(text_indices[: len(window_hashes)].view(np.uint64))
        order = np.argsort(window_hashes)
        duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
        is_repeated = np.zeros(len(window_hashes), bool)
        is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
        is_repeated &= text_indices[: len(window_hashes)] == text_indices[width - 1 :]

        positions = np.flatnonzero(is_repeated)
        gapped_positions = positions + text_indices[positions]
        starts = positions[np.diff(gapped_positions, prepend=-2) > 1]
        ends = positions[np.diff(gapped_positions, append=2**62) > 1] + width
        meets_min_length = ends - starts >= self.min_length
        return zip(starts[meets_min_length].tolist(), ends[meets_min_length].tolist())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_buffer(texts, " ")
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

        runs_by_text: dict[int, list[PeriodicRun]] = defaultdict(list)
        for start_word, end_word in self.pieces(
            hash_spans(data, starts, ends), text_indices
        ):
            words, vocab = (
                data[starts[start_word] : ends[end_word - 1]].tobytes().split(),
                {},
            )
            word_ids = [vocab.setdefault(word, len(vocab)) for word in words]
            text_idx = int(text_indices[start_word])
            offset = start_word - int(word_offsets[text_idx])
            for start, length, period in runs_of(
                word_ids, self.min_length, self.min_exponent
            ):
                runs_by_text[text_idx].append(
                    PeriodicRun(offset + start, length, period)
                )

        runs = [[]] * len(texts)
        collapsed = [None] * len(texts)
        for text_idx, text_runs in runs_by_text.items():
            runs[text_idx] = sorted(text_runs, key=lambda run: (run.start, run.period))
            text = data[
                text_offsets[text_idx] : text_offsets[text_idx + 1] - 1
            ].tobytes()
            collapsed[text_idx] = _collapse_runs(text, text_runs)
        fields = np.diff(word_offsets), runs, collapsed
        arrays = [
            pa.array(values, field.type) for values, field in zip(fields, _RESULT_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, _RESULT_TYPE.names)


def _collapse_runs(text: bytes, runs: list[PeriodicRun]) -> str:
    """Remove each run's words after its first period, along with their leading whitespace."""
    word_ends = [match.end() for match in _WORD.finditer(text)]
    segments, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        segments.append(text[cursor : word_ends[start - 1]])
        cursor = max(cursor, word_ends[end - 1])
    return b"".join([*segments, text[cursor:]]).decode()


def find_periodic_runs(
    docs: DataFrame,
    *,
    min_length: int = 6,
    min_exponent: float = 4,
    text_col: str = "text"
) -> DataFrame:
    """Find periodic runs in each text and add ``n_words``, ``runs`` and ``collapsed`` columns.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run has a ``start``,
    a ``length`` and a minimal ``period``, all in words. It is maximal and spans at least
    ``min_length`` words and ``min_exponent`` periods. All runs are returned, including nested and
    overlapping ones, sorted by the unique key (start, period). Collapsing removes every word that
    lies in a run after its first period, and preserves the other words and their spacing.

    A null or empty text has no words or runs and collapses to itself. There is no limit on text or
    period length. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with the three output names are overwritten; all other
    columns are unchanged.
    """
    if min_exponent < 2 or min_length < 1:
        raise ValueError("a run has at least two periods and one word")
    finder = _RunFinder(min_length, Fraction(str(min_exponent)))

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [finder(texts[rows]) for rows in iter_text_slices(texts)]
        )

    # Texts without runs are not sent back from Python, so fall back to the input column.
    result = find_runs(valid_utf8_column(text_col))
    collapsed = F.coalesce(result["collapsed"], column(text_col).cast("string"))
    return with_struct_fields(docs, result.withField("collapsed", collapsed))

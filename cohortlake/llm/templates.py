"""Convert texts to templates, replacing numbers, units and names with typed placeholders.

A token is a sequence of letters, a number such as ``1,250.5``, or a single ideograph. Comparison
ignores case and punctuation. No single rule detects all names, so each text has three variants:

0. Lexicon-based: a word is a name if it is always capitalised in the benchmark, or if it is absent
   from the benchmark and is capitalised or next to a known word. This matches copies in any case.
1. Case-based: a word is a name if it is capitalised in this text, independently of other items.
2. Merged: like case-based, but a multi-word name or number is one placeholder, so "Mary Ann" can
   match "Tom" and "twenty five" can match "12".
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortlake.llm.arrays import counts_to_offsets, hash_spans, hash_windows, mix64

WORD, NUMBER, UNIT, NAME, _UNKNOWN = range(5)

# Benchmark words are keyed by these low bits of their hashes, which caps the lexicon size.
LEXICON_MASK = np.uint64(2**23 - 1)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""

# Units of length, mass, volume, time, speed, money and proportion. Recognised only after a number.
UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer
    kilometers metre metres kilometre kilometres inch inches ft foot feet yd yard yards mi mile
    miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years mph kph knots cent cents dollar dollars euro euros rupee rupees yen usd eur gbp inr
    percent degree degrees"""

# Common English sentence starters, never treated as names even if they are always capitalised.
OPENING_WORDS = """a an the this that these those each every some all there it he she they we you
    i his her their how what when where which who why if after before in on at for from to with
    and but so then is are was were do does did can find calculate compute solve suppose given"""

_LETTER, _DIGIT, _IDEOGRAPH = 1, 2, 3
_PLANE = 0x10000
_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))


class Tokens(NamedTuple):
    """Tokens for a batch of texts: hash, kind, text index, line index and code point span."""

    values: np.ndarray
    kinds: np.ndarray
    rows: np.ndarray
    lines: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tokenizer:
    """Tokenizes texts using lookup tables. A token's kind depends only on its own characters."""

    def __init__(self) -> None:
        chars = np.arange(_PLANE, dtype=np.uint32).view("U1")
        self._capital = np.strings.isupper(chars)
        self._classes = np.zeros(_PLANE, np.uint8)
        self._classes[np.strings.isalpha(chars)] = _LETTER
        self._classes[np.strings.isdecimal(chars)] = _DIGIT
        self._classes[0x3040:0xA000] = _IDEOGRAPH
        self._folded = np.arange(_PLANE, dtype=np.uint16)
        for code_point in np.flatnonzero(
            self._capital | np.strings.islower(chars)
        ).tolist():
            self._folded[code_point] = ord(chr(code_point).casefold()[0])

    def __call__(self, texts: list[str]) -> Tokens:
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        classes = self._classes.take(code_points, mode="clip")
        digits = np.flatnonzero(classes == _DIGIT)
        between_digits = digits[:-1][np.diff(digits) == 2] + 1
        classes[
            between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
        ] = _DIGIT
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _IDEOGRAPH))
            + 1
        )
        start_indices = np.flatnonzero(classes[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]

        # Expand the sharp s to "ss" so it matches its two-letter uppercase form.
        folded = self._folded.take(code_points, mode="clip")
        sharp_s_positions = np.flatnonzero(
            (code_points == ord("ß")) | (code_points == ord("ẞ"))
        )
        folded = np.insert(folded, sharp_s_positions, ord("s")).view(np.uint8)
        spans = (
            2 * (offsets + np.searchsorted(sharp_s_positions, offsets))
            for offsets in (starts, ends)
        )

        kinds = np.where(self._capital[code_points[starts]], NAME, WORD).astype(
            np.uint8
        )
        kinds[classes[starts] == _DIGIT] = NUMBER
        text_offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        text_starts = text_offsets[rows]
        line_breaks = np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        lines = (
            rows + np.cumsum(np.bincount(line_breaks, minlength=len(starts) + 1))[:-1]
        )
        values = hash_spans(folded, *spans)
        return Tokens(
            values, kinds, rows, lines, starts - text_starts, ends - text_starts
        )


def _joined(tokens: Tokens, is_mergeable: np.ndarray) -> Tokens:
    """Merge each mergeable token into the previous one if they share the same kind and text."""
    matches_prev = (tokens.kinds[1:] == tokens.kinds[:-1]) & (
        tokens.rows[1:] == tokens.rows[:-1]
    )
    continuations = np.flatnonzero(matches_prev & is_mergeable[1:]) + 1
    group_starts = np.delete(np.arange(len(is_mergeable)), continuations)
    values = tokens.values[group_starts]
    group_ids = continuations - np.arange(len(continuations)) - 1
    offsets = (continuations - group_starts[group_ids]).view(np.uint64)
    np.add.at(values, group_ids, mix64(tokens.values[continuations] + offsets))
    group_fields = (
        field[group_starts]
        for field in (tokens.kinds, tokens.rows, tokens.lines, tokens.starts)
    )
    return Tokens(values, *group_fields, np.delete(tokens.ends, continuations - 1))


def _with_token_kinds(tokens: Tokens, kinds: np.ndarray) -> Tokens:
    """Apply ``kinds`` to the tokens, treating units that do not follow a number as plain words."""
    units = np.flatnonzero(kinds == UNIT)
    has_prev_token = (units > 0) & (tokens.rows[units - 1] == tokens.rows[units])
    kinds[units[~has_prev_token | (kinds[units - 1] != NUMBER)]] = WORD
    return tokens._replace(kinds=kinds)


class Templater:
    """Classifies tokens using a benchmark lexicon, given as masked word hashes and their kinds."""

    def __init__(self, word_hashes: np.ndarray, kinds: np.ndarray) -> None:
        self._tokenize = Tokenizer()
        builtin_tokens = self._tokenize([OPENING_WORDS, NUMBER_WORDS, UNIT_WORDS])
        self._listed = pd.Index(builtin_tokens.values)
        self._listed_kinds = np.array([WORD, NUMBER, UNIT, _UNKNOWN], np.uint8)[
            [*builtin_tokens.rows, -1]
        ]
        self._lexicon = np.full(LEXICON_MASK + 1, _UNKNOWN, np.uint8)
        self._lexicon[word_hashes] = kinds

    def __call__(self, texts: pa.Array) -> tuple[Tokens, Tokens, Tokens]:
        """Return the lexicon-based, case-based and merged token variants of the texts."""
        tokens = self._tokenize(texts.to_pylist())
        is_numeral = tokens.kinds == NUMBER
        fixed_kinds = self._listed_kinds[self._listed.get_indexer(tokens.values)]
        fixed_kinds[is_numeral] = NUMBER
        is_fixed = fixed_kinds != _UNKNOWN

        lexicon_kinds = np.where(
            is_fixed, fixed_kinds, self._lexicon[tokens.values & LEXICON_MASK]
        )
        is_known = np.pad(lexicon_kinds != _UNKNOWN, 1)
        fallback_kinds = np.where(
            is_known[:-2] | is_known[2:], np.uint8(NAME), tokens.kinds
        )
        by_lexicon = _with_token_kinds(
            tokens, np.where(is_known[1:-1], lexicon_kinds, fallback_kinds)
        )
        by_case = _with_token_kinds(
            tokens, np.where(is_fixed, fixed_kinds, tokens.kinds)
        )
        is_mergeable = (by_case.kinds == NAME) | (
            (by_case.kinds == NUMBER) & ~is_numeral
        )
        return by_lexicon, by_case, _joined(by_case, is_mergeable)


def line_windows(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and value hash of each line with exactly ``width`` tokens."""
    line_starts = np.flatnonzero(np.diff(tokens.lines, prepend=-1))
    starts = line_starts[np.diff(line_starts, append=len(tokens.lines)) == width]
    values = tokens.values[(starts[:, None] + np.arange(width)).ravel()]
    return starts, mix64(hash_windows(values, width)[::width]).view(np.int64)


def template_windows(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first token index and template hash of each window within a single text.

    A placeholder-only window would match any table of numbers at every offset. Instead, it is
    emitted up to three times: hashed by its values, and by its template combined with the nearest
    plain word before it or after it. This lets a match span any number of placeholders.
    """
    is_word = tokens.kinds == WORD
    hashes = hash_windows(
        np.where(is_word, tokens.values, _PLACEHOLDER_HASHES[tokens.kinds]), width
    )
    within_text = tokens.rows[: len(hashes)] == tokens.rows[width - 1 :]
    words_before = counts_to_offsets(is_word)
    has_word = words_before[width:] > words_before[: len(hashes)]
    with_words = np.flatnonzero(within_text & has_word)
    placeholder_only = np.flatnonzero(within_text & ~has_word)
    starts = [with_words]
    templates = [hashes[with_words]]
    if len(placeholder_only):
        starts.append(placeholder_only)
        templates.append(hash_windows(tokens.values, width)[placeholder_only])
        word_indices = np.concatenate([[-1], np.flatnonzero(is_word), [-1]])
        for nearest in (
            word_indices[words_before[placeholder_only]],
            word_indices[words_before[placeholder_only] + 1],
        ):
            has_anchor = (nearest >= 0) & (
                tokens.rows[nearest] == tokens.rows[placeholder_only]
            )
            windows = placeholder_only[has_anchor]
            anchors = nearest[has_anchor]
            starts.append(windows)
            templates.append(
                hashes[windows]
                + mix64(tokens.values[anchors] + (anchors - windows).view(np.uint64))
            )
    return np.concatenate(starts), np.concatenate(templates).view(np.int64)

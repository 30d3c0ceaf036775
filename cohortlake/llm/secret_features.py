"""Find candidate credentials and extract features that separate secrets from false positives."""

import re
from collections import Counter
from itertools import pairwise
from math import log2

# Words commonly used in placeholders, identifiers and configuration.
CODE_WORDS = (
    """access account admin application auth bearer change client config configuration
    connection credential data database default demo dummy enter environ environment example factory
    fake file handler here host insert local manager name none null pass password path placeholder
    private production provider public redacted replace request response sample secret server
    service session settings string test todo token user value version your""".split()
)

SHORTEST_WORD, LONGEST_WORD = 4, 14

_LONG_TOKEN = re.compile(r"(?<![\w+/-])[\w+/-]{16,}(?:\.[\w+/-]{16,})*={0,2}", re.ASCII)
_PLAIN_TOKEN = re.compile(r"[A-Z]?[a-z]+|[\d+/-]+")
_ASSIGNED_VALUE = re.compile(r"""[:=](?=[ \t]*["']?([^\s"',;=:]{6,}))""")
_SECRET_NAME = re.compile(
    r"""(?i)(key|token|secret|pass|pwd|credential)\w*["']?[ \t]*$"""
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]+:([^\s/@]{3,})@")
_CONTEXT_TOKEN = re.compile(r"""[A-Z]?[a-z]+|[A-Z]+|[=:"'@(]""")
CONTEXT_CHARS = 60

# Patterns that infer a value's role from the preceding text; the first match wins. Grouping
# keywords by role lets the random forest generalise to keywords it did not see in training.
_ROLE_PATTERNS = {
    "credential": re.compile(
        r"""(?i)((key|token|secret|pass|pwd|credential)\w*["']?[ \t]*[:=][ \t]*["']?"""
        r"|\b(bearer|authorization: \w+) |://[^\s:/@]+:)$"
    ),
    "identifier": re.compile(
        r"(?i)(?<![a-z])(sha\d*|md5|hash|checksum|digest|fingerprint|integrity|commit|revision"
        r"""|etag|trace|uuid|guid|id)[ \t:="']{1,4}$"""
    ),
    "address": re.compile(r"(://|;base64,)\S*$"),
}

# Six summary statistics, the transitions between four character classes, and the one-hot role.
NUM_SHAPE_FEATURES = 6 + 4 * 4 + len(_ROLE_PATTERNS)


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans of candidate secrets in the text, merging any that overlap.

    A candidate is a long token that is not a plain word or number, a value assigned to a name such
    as "password", or a password embedded in a URL.
    """
    spans = [
        match.span()
        for match in _LONG_TOKEN.finditer(text)
        if not _PLAIN_TOKEN.fullmatch(match[0])
    ]
    spans += (match.span(1) for match in _URL_PASSWORD.finditer(text))
    spans += (
        match.span(1)
        for match in _ASSIGNED_VALUE.finditer(text)
        if _SECRET_NAME.search(
            text, max(match.start() - CONTEXT_CHARS, 0), match.start()
        )
    )
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            prev_start, prev_end = merged.pop()
            start, end = prev_start, max(end, prev_end)
        merged.append((start, end))
    return merged


def _classify_char(char: str) -> int:
    return char.islower() + 2 * char.isupper() or 3 * char.isdigit()


def dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    lowered = value.lower()
    covered = 0
    covered_end = 0
    for start in range(len(lowered)):
        ends = range(
            min(start + LONGEST_WORD, len(lowered)), start + SHORTEST_WORD - 1, -1
        )
        covered_end = max(
            covered_end,
            next((end for end in ends if lowered[start:end] in dictionary), 0),
        )
        covered += start < covered_end
    return covered / len(lowered)


def _extract_shape_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage and character transition features."""
    length = len(value)
    num_pairs = max(len(value) - 1, 1)
    entropy = -sum(
        count / length * log2(count / length) for count in Counter(value).values()
    )
    transitions = Counter(pairwise(map(_classify_char, value)))
    code_point_deltas = Counter(ord(curr) - ord(prev) for prev, curr in pairwise(value))
    return [
        length,
        entropy,
        entropy / log2(length + 1),
        dictionary_coverage(value, dictionary),
        code_point_deltas[0] / num_pairs,
        code_point_deltas[1] / num_pairs,
        *(
            transitions[prev, curr] / num_pairs
            for prev in range(4)
            for curr in range(4)
        ),
    ]


def _tokenize_context(text: str) -> list[str]:
    return [token.lower() for token in _CONTEXT_TOKEN.findall(text)]


def _get_line_prefix(text: str, start: int) -> str:
    return text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]


def detect_role(text: str, start: int) -> str | None:
    """Classify a value by its preceding text as 'credential', 'identifier', 'address' or None."""
    prefix = _get_line_prefix(text, start)
    return next(
        (role for role, pattern in _ROLE_PATTERNS.items() if pattern.search(prefix)),
        None,
    )


def describe(
    path: str, text: str, start: int, end: int, dictionary: frozenset[str]
) -> dict:
    """Extract the ``shape``, ``path_words`` and ``neighbours`` features for one candidate."""
    prefix = _get_line_prefix(text, start)
    role = detect_role(text, start)
    suffix = text[end : end + CONTEXT_CHARS].partition("\n")[0]
    return {
        "shape": _extract_shape_features(text[start:end], dictionary)
        + [float(name == role) for name in _ROLE_PATTERNS],
        "path_words": _tokenize_context(path),
        "neighbours": _tokenize_context(prefix)[-4:] + _tokenize_context(suffix)[:2],
    }

"""Lyndon array construction and detection of runs (maximal repetitions) in a sequence.

A Lyndon word is lexicographically smaller than all its proper suffixes. Under either the alphabet
order or its reverse, every run has a root that is the longest Lyndon word starting at its position
(Bannai et al., "The 'Runs' Theorem", 2017). Two Lyndon arrays therefore cover all candidates.
"""

from collections import defaultdict
from fractions import Fraction
from typing import NamedTuple


class PeriodicRun(NamedTuple):
    """A span that repeats its first ``period`` items and cannot be extended in either direction."""

    start: int
    length: int
    period: int


def lyndon_array(symbols: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word starting at each position.

    Symbols must be small non-negative integers.

    This is the first phase of Baier's algorithm ("Linear-time Suffix Sorting", 2016). Positions are
    grouped by context, initially one symbol, and groups are processed in descending order. Each
    processed context is appended to that of the nearest preceding unprocessed position, which then
    moves to a new group directly above its old one. The suffixes themselves are never sorted.
    """
    group = max(symbols, default=-1)
    members: list[list[int]] = [[] for _ in range(group + 1)]
    for pos, symbol in enumerate(symbols):
        members[symbol].append(pos)
    prev_group = list(range(-1, group))
    next_group = list(range(1, group + 2))
    group_of = list(symbols)
    context_lengths = [1] * len(symbols)
    start_by_end = list(range(-1, len(symbols)))

    while group >= 0:
        append_counts: dict[int, int] = {}
        for pos in members[group]:
            if group_of[pos] == group:
                parent = start_by_end[pos + context_lengths[pos]] = start_by_end[pos]
                if parent >= 0:
                    context_lengths[parent] += context_lengths[pos]
                    append_counts[parent] = append_counts.get(parent, 0) + 1
        subgroups = defaultdict(list)
        for parent, count in append_counts.items():
            subgroups[count, group_of[parent]].append(parent)
        # Sort descending: more appends give a larger context, and the first new group ranks highest.
        for (_, old_group), positions in sorted(subgroups.items(), reverse=True):
            new_group = len(members)
            successor = next_group[old_group]
            members.append(positions)
            prev_group.append(old_group)
            next_group.append(successor)
            prev_group[successor] = next_group[old_group] = new_group
            for parent in positions:
                group_of[parent] = new_group
        group = prev_group[group]
    return context_lengths


def longest_common_extension(symbols: list[int], left: int, right: int) -> int:
    """Return the common prefix length of the suffixes at ``left`` and ``right`` (``left < right``).

    Uses galloping search: the step doubles until a mismatch and then halves, so the cost is
    proportional to the match length.
    """
    matched, step, is_growing = 0, 1, True
    while step:
        probe = matched + step
        if (
            symbols[left + matched : left + probe]
            == symbols[right + matched : right + probe]
        ):
            matched = probe
        else:
            is_growing = False
        step = step * 2 if is_growing else step // 2
    return matched


def runs_of(
    symbols: list[int], min_length: int, min_exponent: Fraction
) -> set[PeriodicRun]:
    """Find runs of at least ``min_length`` symbols and ``min_exponent`` periods (must be >= 2)."""
    size = len(symbols)
    max_symbol = max(symbols, default=0)
    reversed_symbols = symbols[::-1]
    numerator, denominator = min_exponent.as_integer_ratio()
    runs = set()
    for ranks in (symbols, [max_symbol - symbol for symbol in symbols]):
        end_by_period: dict[int, int] = {}
        for root, period in enumerate(lyndon_array(ranks)):
            end = root + period
            if period * numerator > size * denominator or end <= end_by_period.get(
                period, 0
            ):
                continue
            start = root - longest_common_extension(
                reversed_symbols, size - end, size - root
            )
            end = end_by_period[period] = end + longest_common_extension(
                symbols, root, end
            )
            if (
                end - start >= min_length
                and (end - start) * denominator >= period * numerator
            ):
                runs.add(PeriodicRun(start, end - start, period))
    return runs

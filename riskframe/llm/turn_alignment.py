"""Find the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

The turns are aligned with the unique valid role sequence of each feasible length (Wagner and
Fischer, 1974). The best cost so far prunes most lengths and restricts the rest to a diagonal band
(Ukkonen, 1985). Traceback produces an *edit script* (``audit``) with one letter per edit. Ties on
cost are broken by choosing the lexicographically smallest script.

This takes cubic time, so longer conversations are aligned in segments. A segment depends on earlier
ones only through their *state*, the last role they emitted. Each segment is aligned for every pair
of states, and the minimum-cost path through these *transitions* equals the global alignment.

A *pattern* has one letter per turn: the role's initial (``s``, ``u`` or ``a``) or ``OTHER``,
uppercased if the turn is truncated, or ``DOOMED`` if the turn must be deleted.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

OTHER, DOOMED = "o", "x"

# The initial state, and the terminal state of a well-formed conversation.
START, END = "^", "$"
STATES = START + "sua"

SEGMENT_TURNS = 16

# Lower bound on the cost that each off-diagonal step adds to an alignment.
_DETOUR_COST = min(COSTS[INSERT], COSTS[DELETE] - TRUNCATED_COST)
_ALIGNMENT_CACHE_SIZE = 1 << 16


class Alignment(NamedTuple):
    cost: float
    audit: str


class Transition(NamedTuple):
    """Minimum cost of a segment between two states. Transition lists are sorted by edit script."""

    before: str
    after: str
    cost: int


_INFEASIBLE_ALIGNMENT = Alignment(math.inf, "")


def align_whole(pattern: str, before: str = START, after: str = END) -> Alignment:
    """Return the optimal alignment between two states, with infinite cost if none exists.

    An insertion belongs to the turn it precedes, so trailing insertions are only allowed when
    ``after`` is ``END``.
    """
    turns = pattern.replace(DOOMED, "")
    best = _INFEASIBLE_ALIGNMENT
    base_cost = TRUNCATED_COST * sum(map(str.isupper, turns))
    # Consecutive insertions are never optimal, which bounds the target length.
    for length in sorted(range(2 * len(turns) + 2), key=lambda n: abs(n - len(turns))):
        slack = best.cost - base_cost - _DETOUR_COST * abs(length - len(turns))
        if slack < 0:
            break
        if (target := _get_target_roles(before, after, length)) is not None:
            margin = int(min(slack / (2 * _DETOUR_COST), len(turns)))
            best = min(best, _wagner_fischer(turns, target, margin, after == END))
    return (
        best
        if best == _INFEASIBLE_ALIGNMENT
        else _restore_forced_deletions(best, pattern)
    )


class Aligner:
    """Aligns patterns of any length in linear time, caching segment alignments."""

    def __init__(self, segment_turns: int = SEGMENT_TURNS):
        self._segment_turns = segment_turns
        self._align = lru_cache(_ALIGNMENT_CACHE_SIZE)(align_whole)

    def align(self, pattern: str, before: str = START, after: str = END) -> Alignment:
        """Return the same result as :func:`align_whole`. A feasible alignment must exist."""
        segments = self._segments(pattern)
        if len(segments) == 1:
            return self._align(pattern, before, after)
        states = find_boundary_states(
            self._crossings_of_each(segments, after == END), before, after
        )
        alignments = list(map(self._align, segments, states, states[1:]))
        return Alignment(
            sum(cost for cost, _ in alignments),
            "".join(edits for _, edits in alignments),
        )

    def crossings(self, pattern: str, is_last: bool) -> list[Transition]:
        """Return transitions for part of a conversation. If ``is_last``, all lead to ``END``."""
        return compose_transitions(
            self._crossings_of_each(self._segments(pattern), is_last)
        )

    def _segments(self, pattern: str) -> list[str]:
        size = self._segment_turns
        return [
            pattern[start : start + size] for start in range(0, len(pattern) or 1, size)
        ]

    def _crossings_of_each(
        self, segments: list[str], is_last: bool
    ) -> Iterator[list[Transition]]:
        for segment_number, segment in enumerate(segments, 1):
            end_states = END if is_last and segment_number == len(segments) else STATES
            candidates = [
                (self._align(segment, a, b), a, b) for a in STATES for b in end_states
            ]
            candidates.sort(key=lambda candidate: candidate[0].audit)
            yield [
                Transition(a, b, best.cost)
                for best, a, b in candidates
                if best != _INFEASIBLE_ALIGNMENT
            ]


def compose_transitions(
    segment_transitions: Iterable[Sequence[Transition]],
) -> list[Transition]:
    """Combine the transitions of consecutive segments into end-to-end transitions."""
    return [
        Transition(states[0], states[-1], cost)
        for states, cost in _find_min_cost_paths(segment_transitions)
    ]


def find_boundary_states(
    segment_transitions: Iterable[Sequence[Transition]], before: str, after: str
) -> str:
    """Return each segment's start state in the optimal alignment, followed by the final state."""
    paths = _find_min_cost_paths(segment_transitions)
    return next(
        states for states, _ in paths if (states[0], states[-1]) == (before, after)
    )


def apply_edits(
    pattern: str, edits: str, before: str
) -> list[tuple[int | None, str | None]]:
    """Apply an edit script and return each output turn's pattern index and new role, if any."""
    indices = iter(range(len(pattern)))
    state = before
    turns = []
    for edit in edits:
        index = None if edit == INSERT else next(indices)
        if edit != DELETE:
            role = None if edit == KEEP else "assistant" if state == "u" else "user"
            state = (role or pattern[index].lower())[0]
            turns.append((index, role))
    return turns


def _get_target_roles(before: str, after: str, length: int) -> str | None:
    """Return the unique valid sequence of ``length`` roles between two states, or ``None``."""
    for prefix in {START: ("", "s"), "u": ("a",)}.get(before, ("",)):
        roles = (prefix + "ua" * length)[:length]
        if (before + roles)[-1] in (START + "a" if after == END else after):
            return roles
    return None


def _wagner_fischer(
    turns: str, target: str, margin: int, allow_append: bool
) -> Alignment:
    """Return the best alignment within ``margin`` diagonals of the band the lengths require.

    The DP table is filled backwards, so each cell stores the cost and *first* edit of the remaining
    suffix. Breaking ties alphabetically in each cell gives the lexicographically smallest script.
    """
    n, m = len(turns), len(target)
    low = min(m - n, 0) - margin
    high = max(m - n, 0) + margin
    table = [[_INFEASIBLE_ALIGNMENT] * (m + 2) for _ in range(n + 1)]
    table[n][m] = 0, ""
    for j in range(m if allow_append else 0):
        table[n][j] = (m - j) * COSTS[INSERT], INSERT
    for i in reversed(range(n)):
        role = turns[i].lower()
        penalty = TRUNCATED_COST * turns[i].isupper()
        row, next_row = table[i], table[i + 1]
        for j in range(min(i + high, m), max(i + low, 0) - 1, -1):
            edit = KEEP if target[j : j + 1] == role else REROLE
            cost = (
                math.inf
                if edit == REROLE and target[j : j + 1] == "s"
                else COSTS[edit] + penalty
            )
            row[j] = min(
                (next_row[j][0] + COSTS[DELETE], DELETE),
                (row[j + 1][0] + COSTS[INSERT], INSERT),
                (next_row[j + 1][0] + cost, edit),
            )
    if table[0][0][0] == math.inf:
        return _INFEASIBLE_ALIGNMENT
    edits, i, j = "", 0, 0
    while edit := table[i][j][1]:
        edits = edits + edit
        i = i + (edit != INSERT)
        j = j + (edit != DELETE)
    return Alignment(table[0][0][0], edits)


def _restore_forced_deletions(alignment: Alignment, pattern: str) -> Alignment:
    """Add a deletion per ``DOOMED`` turn, before any adjacent insertion since ``D`` sorts first."""
    edits, remaining = "", alignment.audit
    for turn in pattern:
        n_edits = (
            0 if turn == DOOMED else len(remaining) - len(remaining.lstrip(INSERT)) + 1
        )
        edits = edits + (remaining[:n_edits] or DELETE)
        remaining = remaining[n_edits:]
    return Alignment(
        alignment.cost + COSTS[DELETE] * pattern.count(DOOMED), edits + remaining
    )


def _find_min_cost_paths(
    segment_transitions: Iterable[Sequence[Transition]],
) -> list[tuple[str, int]]:
    """Return the best path and its cost for each (start, end) state pair, sorted by edit script.

    No edit script of a segment is a prefix of another, so paths are ordered by the first segment
    in which they differ.
    """
    paths = [(state, 0) for state in STATES]
    for transitions in segment_transitions:
        best: dict[tuple[str, str], tuple[str, int]] = {}
        for states, path_cost in paths:
            for before, after, cost in transitions:
                endpoints = states[0], after
                if (
                    before == states[-1]
                    and path_cost + cost < best.get(endpoints, ("", math.inf))[1]
                ):
                    best.pop(endpoints, None)
                    best[endpoints] = states + after, path_cost + cost
        paths = list(best.values())
    return paths

"""Linear-time suffix array by Lyndon-prefix groups.

Suffixes start in groups by their first symbol.  Groups are taken from the highest
down.  For each member, the nearest suffix before it in a lower group is looked up;
that suffix's known prefix is followed by the member's, so it moves to a new group
just above its old one.  In the end each group holds the suffixes with one longest
Lyndon prefix, and the array is read off from the left: a suffix is placed as soon
as the suffix that follows its prefix is.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a sequence of integers, in lexicographic order; shorter ones first."""
    size = len(symbols)
    if not size:
        return np.empty(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    values = symbols[order]
    edges = np.append(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])), size)
    ranked = order.tolist()
    members = [ranked[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    group = np.empty(size, np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(edges))
    group = group.tolist()
    count = np.diff(edges).tolist()  # members that have not moved on
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    done = bytearray(size)
    lower = list(range(-1, size - 1))  # nearest suffix before that is in a lower group

    now, final = len(members) - 1, []
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        for i in own:
            done[i] = 1
        repeats: dict[int, int] = {}
        for i in own:
            at = lower[i]
            while at >= 0 and done[at]:
                at = lower[at]
            lower[i] = at
            if at >= 0 and count[group[at]] > 1:
                repeats[at] = repeats.get(at, 0) + 1
        if repeats:
            # A prefix followed by more copies of the member's prefix is higher.
            moves: dict[tuple[int, int], list[int]] = {}
            for at, times in repeats.items():
                moves.setdefault((-times, group[at]), []).append(at)
            for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
                if len(moved) == count[old]:
                    continue
                new = len(members)
                members.append(moved)
                count.append(len(moved))
                count[old] -= len(moved)
                for at in moved:
                    group[at] = new
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
        final.append(own)
        now = below[now]

    place = [0] * len(members)
    filled = 0
    for own in reversed(final):
        if own:
            place[group[own[0]]] = filled
            filled += len(own)
    result, placed = [0] * size, bytearray(size)
    at = size - 1
    for i in range(-1, size):
        if i >= 0:
            at = result[i] - 1
        while at >= 0 and not placed[at]:
            placed[at] = 1
            home = group[at]
            result[place[home]] = at
            place[home] += 1
            at = lower[at]
    return np.array(result, np.int64)

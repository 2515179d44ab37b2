"""Suffix arrays in linear time by sorting groups of suffixes instead of renaming.

A group holds the suffixes that share the part read so far. Groups are taken in
descending order; by then their common part is a Lyndon word, the longest one that starts there.
Each suffix in the group hands it on to the nearest suffix before it in a smaller
group, which thereby moves up into a new group right above its old one. Once all groups
are known, one ascending pass puts the suffixes of every group in order.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order; a prefix sorts first."""
    n = len(text)
    if not n:
        return []
    symbols = sorted(set(text))
    number = {c: g for g, c in enumerate(symbols)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    smaller, done = [-1] * n, [False] * n

    top = len(symbols) - 1
    ascending = []
    while top != -1:
        own = [i for i in members[top] if group[i] == top]
        members[top] = own
        reached: dict[int, int] = {}
        for i in own:
            done[i] = True
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        if reached:
            new: dict[tuple[int, int], list[int]] = {}
            for j, times in reached.items():
                new.setdefault((-times, group[j]), []).append(j)
            for key in sorted(new) if len(new) > 1 else new:
                old, fresh = key[1], len(members)
                members.append(new[key])
                for j in new[key]:
                    group[j] = fresh
                below.append(old)
                above.append(above[old])
                below[above[old]] = fresh
                above[old] = fresh
        ascending.append(top)
        top = below[top]

    place, at = [0] * len(members), 0
    for g in reversed(ascending):
        place[g] = at
        at += len(members[g])
    order, set_ = [0] * n, [False] * n

    def put(before: int) -> None:
        """Place the suffixes whose common part ends where the suffix after ``before`` starts."""
        j = before
        while j >= 0 and not set_[j]:
            set_[j] = True
            order[place[group[j]]] = j
            place[group[j]] += 1
            j = smaller[j]

    put(n - 1)
    for r in range(n):
        put(order[r] - 1)
    return order

"""Suffix order of a sequence by groups of suffixes with the same Lyndon prefix."""

from __future__ import annotations


def suffix_order(text: list[int]) -> list[int]:
    """The starts of all suffixes of `text` in ascending order; a proper prefix comes first.

    First phase: suffixes are grouped by their first symbol and the groups are
    gone through from the highest. Each member points to the nearest suffix
    before it that lies in a lower group; suffixes pointed to are moved into a new
    group right above their own, higher the more members point to them. In the
    end a group holds the suffixes that share one Lyndon prefix.

    Second phase: the order is written from the lowest suffix on. Each suffix
    written settles those whose Lyndon prefix ends where it starts, at the next
    free place of their group. Nothing is renamed and sorted again.
    """
    text = [*text, -1]
    n = len(text)
    members: dict[int, list[int]] = {}
    for at, symbol in enumerate(text):
        members.setdefault(symbol, []).append(at)
    symbols = sorted(members)
    groups = [members[s] for s in symbols]          # may hold suffixes that have moved on
    group = [0] * n
    for g, found in enumerate(groups):
        for at in found:
            group[at] = g
    below = list(range(-1, len(groups) - 1))
    above = [*range(1, len(groups)), -1]
    passed = [False] * n
    previous = [-1] * n
    current = len(groups) - 1
    while current >= 0:
        here = sorted(s for s in groups[current] if group[s] == current)
        groups[current] = here
        for s in here:
            passed[s] = True
        pointed: dict[int, int] = {}
        for s in here:
            p = s - 1
            while p >= 0 and passed[p]:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moved.setdefault((-times, group[p]), []).append(p)
        for (_, old), found in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = len(groups)
            groups.append(found)
            for p in found:
                group[p] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
        current = below[current]

    place, free = 0, [0] * len(groups)
    current = group[n - 1]
    while below[current] >= 0:
        current = below[current]
    while current >= 0:
        free[current] = place
        place += sum(1 for s in groups[current] if group[s] == current)
        current = above[current]
    order = [-1] * n
    written = [False] * n
    order[0] = n - 1
    written[n - 1] = True
    for k in range(n):
        s = order[k] - 1
        while s >= 0 and not written[s]:
            g = group[s]
            order[free[g]] = s
            free[g] += 1
            written[s] = True
            s = previous[s]
    return order[1:]

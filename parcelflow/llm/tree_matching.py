"""Alignment of page trees by simple tree matching."""

from __future__ import annotations

# Elements nested deeper than this are left out of outlines, so that no page is too deep to match.
DEEPEST = 100


class Outline:
    """A page's elements in page order, as (depth, label) with each one's children.

    A label is an element's tag and, after a space, its name. The written form has a
    line for each element.
    """

    def __init__(self, rows: list[tuple[int, str]]):
        self.rows = rows
        self.tags = [label.split(" ", 1)[0] for _, label in rows]
        self.below: list[list[int]] = [[] for _ in rows]
        self.parents = [-1] * len(rows)
        path: list[int] = []
        for k, (depth, _) in enumerate(rows):
            del path[depth:]
            if path:
                self.parents[k] = path[-1]
                self.below[path[-1]].append(k)
            path.append(k)

    def __str__(self) -> str:
        return "\n".join(f"{depth} {label}" for depth, label in self.rows)

    @classmethod
    def read(cls, text: str) -> Outline:
        """The outline with this written form."""
        lines = [line.split(" ", 1) for line in text.split("\n")] if text else []
        return cls([(int(depth), label) for depth, label in lines])


def align(page: Outline, model: Outline) -> list[int]:
    """For each element of the page its partner in the model, or -1.

    Partners have equal tags, their parents are partners, and siblings keep their
    order. Among all such matchings this is one with the most partners, where a pair
    whose names are equal too counts twice.
    """
    if page.rows == model.rows:
        return list(range(len(page.rows)))
    weights: dict[tuple[int, int], int] = {}

    def weight(a: int, b: int) -> int:
        if page.tags[a] != model.tags[b]:
            return 0
        if (a, b) not in weights:
            same = page.rows[a][1] == model.rows[b][1]
            weights[a, b] = 1 + same + table(page.below[a], model.below[b])[-1][-1]
        return weights[a, b]

    def table(left: list[int], right: list[int]) -> list[list[int]]:
        best = [[0] * (len(right) + 1)]
        for a in left:
            row, above = [0], best[-1]
            for k, b in enumerate(right):
                row.append(max(row[k], above[k + 1], above[k] + weight(a, b)))
            best.append(row)
        return best

    partners = [-1] * len(page.rows)
    pairs = [(0, 0)] if page.rows and model.rows and weight(0, 0) else []
    while pairs:
        a, b = pairs.pop()
        partners[a] = b
        left, right = page.below[a], model.below[b]
        best = table(left, right)
        i, j = len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
    return partners

"""Hiding further cells of a table, so that its totals don't reveal the small ones.

Rows and columns, the totals among them, are the nodes of a graph, and each hidden
cell joins its row and its column.  A hidden cell can be worked out exactly if
taking it away parts the graph.  So each small cell must lie on a cycle of hidden
ones.
"""

from __future__ import annotations

from typing import Hashable, Iterable

Cell = tuple[Hashable, Hashable]


def revealed(hidden: Iterable[Cell]) -> set[Cell]:
    """The hidden cells that adding and subtracting along rows and columns gives away."""
    joined: dict[tuple, list[tuple]] = {}
    for row, column in hidden:
        joined.setdefault((0, row), []).append((1, column))
        joined.setdefault((1, column), []).append((0, row))
    reached, lowest, found = {}, {}, set()
    for start in joined:
        if start in reached:
            continue
        reached[start] = lowest[start] = len(reached)
        path = [(start, None, iter(joined[start]))]
        while path:
            node, came_from, others = path[-1]
            other = next(others, None)
            if other is None:
                path.pop()
                if came_from is not None:
                    lowest[came_from] = min(lowest[came_from], lowest[node])
                    if lowest[node] > reached[came_from]:  # no other way leads back
                        found.add((node[1], came_from[1]) if node[0] == 0 else (came_from[1], node[1]))
            elif other not in reached:
                reached[other] = lowest[other] = len(reached)
                path.append((other, node, iter(joined[other])))
            elif other != came_from:
                lowest[node] = min(lowest[node], reached[other])
    return found


def further_hidden(small: set[Cell], others: Iterable[Cell]) -> set[Cell]:
    """Which of the other cells to hide too, so that no small one can be worked out.

    Others are shown again one by one, in the given order, wherever that reveals no
    small cell; so the first ones are most likely to be shown, and none is hidden
    needlessly.  A small cell that even hiding all others would not protect is
    left as it is.
    """
    extra = dict.fromkeys(others)
    lost = revealed(small | extra.keys()) & small
    for cell in [*extra]:
        del extra[cell]
        if revealed(small | extra.keys()) & small != lost:
            extra[cell] = None
    return set(extra)

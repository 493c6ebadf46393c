"""Binary labelling of graph nodes by minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize the total capacity of the terminal and pairwise edges that are cut.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node to
    the sink. Flow is pushed along shortest augmenting paths until none remain, and nodes still reachable from the
    source are labelled true. Ties are broken in favour of the labelling with the fewest true labels.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_reachable = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_reachable[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, is_reachable
            )
            if end is None:
                # No later augmenting path can leave these nodes either, so later searches can skip them.
                for node in predecessors:
                    is_reachable[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return is_reachable


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict[int, int]], is_closed: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not is_closed[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None

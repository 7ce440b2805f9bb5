"""Primal-dual minimum-cost maximum flow solver, used for data mixing.

Each phase computes shortest-path distances once and then saturates all shortest paths. The number of phases
depends on the number of distinct path costs and lengths rather than on the number of paths.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow from ``source`` to ``sink``."""
    network = _ResidualNetwork(arcs)
    while sink in (distances := network.distances_from(source)):
        network.fill_shortest_paths(source, sink, distances)
    return network.room[1::2]


class _ResidualNetwork:
    """Residual graph where arc 2i is input arc i and 2i + 1 is its reverse. Lengths order paths by cost, then hop count."""

    def __init__(self, arcs: Sequence[Arc]):
        residual_arcs = [
            residual_arc
            for arc in arcs
            for residual_arc in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
        ]
        self.room = [arc.capacity for arc in residual_arcs]
        self._heads = [arc.head for arc in residual_arcs]
        self._lengths = [arc.cost * len(residual_arcs) + 1 for arc in residual_arcs]
        self._leaving = defaultdict(list)
        for arc_id, arc in enumerate(residual_arcs):
            self._leaving[arc.tail].append(arc_id)

    def distances_from(self, source: Hashable) -> dict[Hashable, int]:
        distances = {source: 0}
        queue = deque([(source, 0)])
        while queue:
            node, distance = queue.popleft()
            if distance > distances[node]:
                continue
            for arc_id in self._open_arcs(node):
                head = self._heads[arc_id]
                new_distance = distance + self._lengths[arc_id]
                if new_distance < distances.get(head, float("inf")):
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    def fill_shortest_paths(
        self, source: Hashable, sink: Hashable, distances: Mapping[Hashable, int]
    ) -> None:
        """Push a blocking flow along shortest paths by depth-first search, pruning saturated and dead-end arcs."""
        admissible_arcs = {
            node: deque(
                arc_id
                for arc_id in self._open_arcs(node)
                if distance + self._lengths[arc_id] == distances[self._heads[arc_id]]
            )
            for node, distance in distances.items()
        }
        path = []
        while admissible_arcs[source]:
            node = self._heads[path[-1]] if path else source
            if node == sink:
                self._push(path)
                path = []
            elif not admissible_arcs[node]:
                admissible_arcs[self._heads[path.pop() ^ 1]].popleft()
            elif self.room[admissible_arcs[node][0]]:
                path.append(admissible_arcs[node][0])
            else:
                admissible_arcs[node].popleft()

    def _open_arcs(self, node: Hashable) -> list[int]:
        return [arc_id for arc_id in self._leaving[node] if self.room[arc_id]]

    def _push(self, path: Sequence[int]) -> None:
        bottleneck = min(self.room[arc_id] for arc_id in path)
        for arc_id in path:
            self.room[arc_id] -= bottleneck
            self.room[arc_id ^ 1] += bottleneck

"""Minimum-cost maximum flow for networks with a few arcs per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge that carries up to ``capacity`` units of flow at ``cost`` per unit."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Compute the flow on each arc using successive shortest paths. Costs must be non-negative.

    All shortest paths are saturated after each search, so the number of searches scales with the number of
    distinct path costs rather than the size of the network.
    """
    # Residual arc 2n is the forward arc of arc n, and 2n + 1 is its reverse.
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    residual_capacity = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    outgoing = defaultdict(list)
    for index in range(len(heads)):
        outgoing[heads[index ^ 1]].append(index)

    def find_shortest_path_arcs() -> dict[Hashable, list[int]]:
        """Return each node's incoming arcs on shortest paths, comparing paths by cost and then hop count."""
        distance = {source: (0, 0)}
        incoming = {}
        queue = deque([(source, (0, 0))])
        while queue:
            node, (cost, hops) = queue.popleft()
            if distance[node] != (cost, hops):
                continue
            for index in filter(residual_capacity.__getitem__, outgoing[node]):
                head = heads[index]
                new_distance = (cost + costs[index], hops + 1)
                if head not in distance or new_distance < distance[head]:
                    distance[head], incoming[head] = new_distance, []
                    queue.append((head, new_distance))
                if new_distance == distance[head]:
                    incoming[head].append(index)
        return incoming

    while sink in (incoming := find_shortest_path_arcs()):
        path: list[int] = []
        while incoming[sink]:
            node = heads[path[-1] ^ 1] if path else sink
            if node == source:
                bottleneck = min(residual_capacity[index] for index in path)
                for index in path:
                    residual_capacity[index] -= bottleneck
                    residual_capacity[index ^ 1] += bottleneck
                path.clear()
            elif not incoming[node]:
                incoming[heads[path.pop()]].pop()
            elif residual_capacity[incoming[node][-1]]:
                path.append(incoming[node][-1])
            else:
                incoming[node].pop()
    return residual_capacity[1::2]

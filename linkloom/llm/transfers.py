"""Plan byte transfers from old shards to new shards as a minimum-cost flow problem.

The network has only a few arcs per shard and is independent of the row count, so it is solved locally.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transfer(NamedTuple):
    """A block of bytes assigned from an old shard to a new one. No data moves if the shard indices are equal."""

    old: int
    new: int
    size: int


@dataclass(eq=False)
class _ResidualArc:
    head: Hashable
    room: int
    cost: int
    back: _ResidualArc | None = None

    @property
    def flow(self) -> int:
        return self.back.room


class _MinCostFlowNetwork:
    """Successive shortest paths solver that pushes a blocking flow after each search."""

    def __init__(self) -> None:
        self._arcs: dict[Hashable, list[_ResidualArc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> _ResidualArc:
        arc = _ResidualArc(head, capacity, cost)
        arc.back = _ResidualArc(tail, 0, -cost, arc)
        self._arcs[tail].append(arc)
        self._arcs[head].append(arc.back)
        return arc

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        while sink in (distances := self._distances(source)):
            level_graph = {
                node: [
                    a
                    for a in reversed(self._arcs[node])
                    if distances.get(a.head) == (cost + a.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            self._push(source, sink, math.inf, level_graph)

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node in the residual graph, and the fewest hops at that cost."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            cost, hops = distances[node := queue.popleft()]
            for arc in self._arcs[node]:
                if arc.room and (cost + arc.cost, hops + 1) < distances.get(
                    arc.head, (math.inf, 0)
                ):
                    distances[arc.head] = cost + arc.cost, hops + 1
                    queue.append(arc.head)
        return distances

    def _push(
        self,
        node: Hashable,
        sink: Hashable,
        limit: float,
        level_graph: dict[Hashable, list[_ResidualArc]],
    ) -> int:
        if node == sink:
            return limit
        flow, arcs = 0, level_graph[node]
        while arcs and flow < limit:
            arc = arcs[-1]
            pushed = self._push(
                arc.head, sink, min(arc.room, limit - flow), level_graph
            )
            arc.room, arc.back.room, flow = (
                arc.room - pushed,
                arc.back.room + pushed,
                flow + pushed,
            )
            if flow < limit:
                arcs.pop()
        return flow


def plan_min_cost_transfers(
    sizes: Sequence[int], capacities: Sequence[tuple[int, int]]
) -> list[Transfer]:
    """Return the transfers that move the fewest bytes while keeping each new shard within its ``(min_size, max_size)``.

    New shard i replaces old shard i. The plan has at most two transfers per shard, counting old and new. If
    there are too few bytes to meet every ``min_size``, no shard receives more than its minimum.
    """
    total_size = sum(sizes)
    network = _MinCostFlowNetwork()
    if total_size > sum(max_size for _, max_size in capacities):
        raise ValueError("the new shards cannot hold the old ones")
    local_arcs = {}
    outgoing_arcs = {}
    incoming_arcs = {}
    for old, size in enumerate(sizes):
        network.connect("source", ("old", old), size)
        # Every move costs the same, so a single junction node replaces the arcs between all pairs of shards.
        outgoing_arcs[old] = network.connect(("old", old), "junction", size, cost=1)
        if old < len(capacities):
            local_arcs[old] = network.connect(("old", old), ("new", old), size)
    for new, (min_size, max_size) in enumerate(capacities):
        incoming_arcs[new] = network.connect("junction", ("new", new), total_size)
        network.connect(("new", new), "sink", min_size)
        # Costs more than a move, so every shard reaches its minimum size before any shard exceeds its own.
        network.connect(("new", new), "sink", max_size - min_size, cost=2)
    network.saturate("source", "sink")

    transfers = [
        Transfer(shard, shard, arc.flow)
        for shard, arc in local_arcs.items()
        if arc.flow
    ]
    demands = deque((new, arc.flow) for new, arc in incoming_arcs.items() if arc.flow)
    for old, arc in outgoing_arcs.items():
        remaining = arc.flow
        while remaining:
            new, size = demands.popleft()
            transfers.append(Transfer(old, new, min(size, remaining)))
            if size > remaining:
                demands.appendleft((new, size - remaining))
            remaining -= min(size, remaining)
    return transfers

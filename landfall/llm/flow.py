"""Shard rebalancing as a minimum-cost flow of bytes from old shards to new shards with given capacities.

The network has a few nodes per shard and none per document. Bytes leaving a shard are routed through a hub for its
zone, and through a backbone hub between zones, which avoids an edge for every pair of shards.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

SOURCE = "source"
SINK = "sink"
BACKBONE = "backbone"


class Transfer(NamedTuple):
    origin: int
    destination: int
    size: int


@dataclass(eq=False)
class _Edge:
    head: Hashable
    cost: int
    room: float
    flow: int = 0
    reverse: "_Edge | None" = None


class _FlowNetwork:
    def __init__(self):
        self._leaving: dict[Hashable, list[_Edge]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, cost: int = 0, capacity: float = math.inf
    ) -> None:
        edge = _Edge(head, cost, capacity)
        reverse = _Edge(tail, -cost, 0)
        edge.reverse, reverse.reverse = reverse, edge
        self._leaving[tail].append(edge)
        self._leaving[head].append(reverse)

    def saturate(self) -> None:
        """Augment the flow along successive shortest paths until no augmenting path remains."""
        while SINK in (distance := self._distances()):

            def is_admissible(tail: Hashable, edge: _Edge) -> bool:
                cost, hops = distance[tail]
                return edge.room > 0 and distance.get(edge.head) == (
                    cost + edge.cost,
                    hops + 1,
                )

            for path in self._paths(is_admissible):
                self._send(path, min(edge.room for edge in path))

    def drain(self) -> Iterator[tuple[list[_Edge], int]]:
        """Decompose the flow into (path, amount) pairs, removing it from the network."""
        for path in self._paths(lambda _, edge: edge.flow > 0):
            amount = min(edge.flow for edge in path)
            self._send(path, -amount)
            yield path, amount

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return each node's minimum (cost, hops) from the source in the residual network (Bellman-Ford)."""
        distance = {SOURCE: (0, 0)}
        queue = deque([SOURCE])
        while queue:
            tail = queue.popleft()
            cost, hops = distance[tail]
            for edge in self._leaving[tail]:
                if edge.room > 0 and (cost + edge.cost, hops + 1) < distance.get(
                    edge.head, (math.inf, 0)
                ):
                    distance[edge.head] = cost + edge.cost, hops + 1
                    queue.append(edge.head)
        return distance

    def _paths(
        self, is_admissible: Callable[[Hashable, _Edge], bool]
    ) -> Iterator[list[_Edge]]:
        """Yield source-to-sink paths over admissible edges, which must form an acyclic graph.

        The caller must make at least one edge of each path inadmissible before requesting the next.
        """
        unexplored = defaultdict(
            list, {tail: edges[::-1] for tail, edges in self._leaving.items()}
        )
        path = []
        while unexplored[SOURCE]:
            tail = path[-1].head if path else SOURCE
            if tail == SINK:
                yield path
                path = []
            elif not unexplored[tail]:
                unexplored[path.pop().reverse.head].pop()
            elif is_admissible(tail, unexplored[tail][-1]):
                path.append(unexplored[tail][-1])
            else:
                unexplored[tail].pop()

    @staticmethod
    def _send(path: list[_Edge], amount: int) -> None:
        for edge in path:
            edge.room, edge.flow = edge.room - amount, edge.flow + amount
            edge.reverse.room, edge.reverse.flow = (
                edge.reverse.room + amount,
                edge.reverse.flow - amount,
            )


def plan_min_cost_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = 2,
) -> list[Transfer]:
    """Plan minimum-cost transfers from old to new shards. Unmoved bytes appear as a transfer from a shard to itself.

    Unmoved bytes cost nothing. Moving a byte costs 1 within a zone and `cross_zone_cost` between zones, so without
    `zones` the plan moves the fewest bytes possible.

    :raises ValueError: if the total size exceeds the total capacity.
    """
    if sum(capacities.values()) < sum(sizes.values()):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit a capacity of {sum(capacities.values())}"
        )
    if cross_zone_cost < 2:
        raise ValueError("a move between zones must cost more than one within a zone")
    network, zones = _FlowNetwork(), zones or {}
    for shard, size in sorted(sizes.items()):
        network.connect(SOURCE, ("old", shard), capacity=size)
        network.connect(("old", shard), ("new", shard))
        network.connect(("old", shard), ("zone", zones.get(shard)), cost=1)
    for shard, capacity in sorted(capacities.items()):
        network.connect(("zone", zones.get(shard)), ("new", shard))
        network.connect(("new", shard), SINK, capacity=capacity)
    for zone in dict.fromkeys(
        zones.get(shard) for shard in sorted({*sizes, *capacities})
    ):
        network.connect(("zone", zone), BACKBONE, cost=cross_zone_cost - 1)
        network.connect(BACKBONE, ("zone", zone))
    network.saturate()

    bytes_by_route = Counter()
    for path, amount in network.drain():
        (_, origin), (_, destination) = path[0].head, path[-2].head
        bytes_by_route[origin, destination] += amount
    return [Transfer(*route, size) for route, size in sorted(bytes_by_route.items())]

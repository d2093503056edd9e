"""Minimum-cost flow for small networks, such as one with a node per shard."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow from source to sink. Costs must be non-negative.

    Uses the successive shortest path algorithm, saturating all equally short paths after each search.
    """
    # Residual arc 2i is input arc i, and arc 2i + 1 is its reverse.
    residual_arcs = [
        residual
        for arc in arcs
        for residual in (arc, Arc(arc.head, arc.tail, 0, -arc.cost))
    ]
    residual_capacity = [arc.capacity for arc in residual_arcs]
    outgoing_arcs = defaultdict(list)
    for index, arc in enumerate(residual_arcs):
        outgoing_arcs[arc.tail].append(index)

    def get_distance_via(index: int) -> tuple[int, int]:
        cost, hops = distance[residual_arcs[index].tail]
        return cost + residual_arcs[index].cost, hops + 1

    def push_flow(node: Hashable, flow_limit: int) -> int:
        if node == sink:
            return flow_limit
        remaining = flow_limit
        while remaining and pending_arcs[node]:
            index = pending_arcs[node][-1]
            if residual_capacity[index] and distance.get(
                residual_arcs[index].head
            ) == get_distance_via(index):
                pushed = push_flow(
                    residual_arcs[index].head, min(remaining, residual_capacity[index])
                )
                residual_capacity[index] -= pushed
                residual_capacity[index ^ 1] += pushed
                remaining -= pushed
            if remaining:
                pending_arcs[node].pop()
        return flow_limit - remaining

    while True:
        distance, queue = {source: (0, 0)}, deque([source])
        while queue:
            for index in outgoing_arcs[queue.popleft()]:
                head = residual_arcs[index].head
                if residual_capacity[index] and (
                    head not in distance or get_distance_via(index) < distance[head]
                ):
                    distance[head] = get_distance_via(index)
                    queue.append(head)
        if sink not in distance:
            return residual_capacity[1::2]
        pending_arcs = {node: indices[::-1] for node, indices in outgoing_arcs.items()}
        push_flow(
            source, sum(residual_capacity[index] for index in outgoing_arcs[source])
        )

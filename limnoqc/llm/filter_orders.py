"""Represent all orderings of a set of filters as paths through their subset lattice.

A state is a bitmask of the filters applied so far, and an edge applies one more. The rows a filter
removes depend only on the state, not on the path to it, so the n! orderings share at most
n * 2^(n-1) edges.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# The edges are broadcast, so cap their number. This limit allows at most 114,688 edges.
MAX_FILTERS = 14


class Edge(NamedTuple):
    """A step applying filter `name` (mask `bit`) in `state`, shared by `orders` orderings."""

    state: int
    bit: int
    name: str
    orders: int


class OrderLattice:
    """The lattice of valid orderings for a set of named filters.

    Args:
        precedence: Pairs of filters where the first must be applied before the second.

    Attributes:
        edges: All edges used by at least one valid ordering.
        order_count: The number of valid orderings.
    """

    def __init__(
        self, names: Sequence[str], precedence: Iterable[tuple[str, str]] = ()
    ) -> None:
        if not 0 < len(set(names)) == len(names) <= MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {MAX_FILTERS} different filters")
        self.bits = {name: 1 << index for index, name in enumerate(names)}
        prerequisites = dict.fromkeys(names, 0)
        for earlier, later in precedence:
            prerequisites[later] |= self.bits[earlier]
        self._all = 2 ** len(names) - 1
        transitions = [
            (state, bit, name)
            for state in range(self._all)
            for name, bit in self.bits.items()
            if not state & bit and not prerequisites[name] & ~state
        ]
        # A transition only sets a bit, so ascending states are in topological order.
        paths_to = Counter({0: 1})
        paths_from = Counter({self._all: 1})
        for state, bit, _ in transitions:
            paths_to[state | bit] += paths_to[state]
        for state, bit, _ in reversed(transitions):
            paths_from[state] += paths_from[state | bit]
        self.order_count = paths_from[0]
        if not self.order_count:
            raise ValueError("the precedence of the filters runs in a circle")
        edges = (
            Edge(src, bit, name, paths_to[src] * paths_from[src | bit])
            for src, bit, name in transitions
        )
        self.edges = [edge for edge in edges if edge.orders]

    def paths(self) -> Iterator[tuple[Edge, ...]]:
        """Yield each valid ordering as a tuple of edges, from the first step to the last."""
        outgoing_edges = defaultdict(list)
        for edge in self.edges:
            outgoing_edges[edge.state].append(edge)

        def iter_paths_from(state: int) -> Iterator[tuple[Edge, ...]]:
            if state == self._all:
                yield ()
            for edge in outgoing_edges[state]:
                yield from ((edge, *rest) for rest in iter_paths_from(state | edge.bit))

        return iter_paths_from(0)

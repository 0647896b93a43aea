"""Shortest paths through a lattice using the auction algorithm (Bertsekas, 1991).

A lattice is a sequence of layers over the same small set of states. For each state, a layer lists the outgoing
arcs as (next state, integer cost) pairs in priority order. Ties between equal-cost paths go to the path that
takes the earlier arc at the first layer where they differ.
"""

from collections.abc import Sequence
from math import inf

Layer = Sequence[Sequence[tuple[int, int]]]


class AuctionSolver:
    """Find shortest paths to the state `goal` after the last layer by maintaining a price for each node.

    A node's price never exceeds an outgoing arc's cost plus the price of that arc's target, so it is a lower bound
    on the remaining cost. Searches from different origins share the prices, so each reuses earlier work.
    """

    def __init__(self, layers: Sequence[Layer], goal: int):
        self._layers = layers
        states = range(len(layers[0]))
        # Initialize each price to the sum of the remaining layers' minimum arc costs, or infinity for a dead end.
        lower_bound, reachable = 0, {goal}
        self.prices = [[0 if state == goal else inf for state in states]]
        for layer in reversed(layers):
            arcs = [
                (state, cost)
                for state in states
                for target, cost in layer[state]
                if target in reachable
            ]
            lower_bound, reachable = lower_bound + min(
                (cost for _, cost in arcs), default=0
            ), {state for state, _ in arcs}
            self.prices.append(
                [lower_bound if state in reachable else inf for state in states]
            )
        self.prices.reverse()

    def cheapest(self, origin: int) -> list[int] | None:
        """Return the states on the shortest path from `origin`, including both ends, or None if there is no path.

        The path contains only tight arcs, whose cost equals the price difference of their endpoints. Each step
        extends it by the first tight arc of its last node. If there is none, that node's price rises to its best
        offer and the path contracts. Prices never decrease, so a skipped arc is still slack when the goal is
        reached. Every shortest path is tight by then, so none of them can take an earlier arc.
        """
        path, prices = [origin], self.prices
        while prices[0][origin] < inf and (depth := len(path)) <= len(self._layers):
            state = path[-1]
            next_prices = prices[depth]
            best_offer = inf
            best_target = None
            for target, cost in self._layers[depth - 1][state]:
                if cost + next_prices[target] < best_offer:
                    best_offer = cost + next_prices[target]
                    best_target = target
            if prices[depth - 1][state] == best_offer:
                path.append(best_target)
            else:
                prices[depth - 1][state] = best_offer
                if depth > 1:
                    path.pop()
        return path if prices[0][origin] < inf else None


def choices(layers: Sequence[Layer], path: Sequence[int]) -> list[int]:
    """Return the index of the outgoing arc that `path` takes in each layer."""
    return [
        [target for target, _ in layer[src]].index(dst)
        for layer, src, dst in zip(layers, path, path[1:])
    ]


def merge_layers(layers: Sequence[Layer]) -> Layer:
    """Merge consecutive layers into one whose arcs are the end-to-end shortest paths, in priority order."""
    states = range(len(layers[0]))
    paths_by_origin = [[] for _ in states]
    for goal in states:
        solver = AuctionSolver(layers, goal)
        for origin in states:
            if path := solver.cheapest(origin):
                paths_by_origin[origin].append(
                    (choices(layers, path), goal, solver.prices[0][origin])
                )
    return [
        [(goal, cost) for _, goal, cost in sorted(paths)] for paths in paths_by_origin
    ]

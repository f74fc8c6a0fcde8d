"""In-memory graph searches that run on a single tile inside a Spark task."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The nodes of a path and the cumulative cost at each.
Path = tuple[tuple[int, ...], tuple[float, ...]]

PATH_FIELDS = (("nodes", pa.list_(pa.int64())), ("costs", pa.list_(pa.float64())))

# Searches are batched so that the search-by-node cost matrix has about this many cells.
_CELLS_PER_BATCH = 2**22
_EDGES_PER_STRIDE = 2
# Search slightly past the goals, because the next-best paths pass through those nodes.
_OVERSHOOT_FACTOR = 1.1


class SearchSpec(NamedTuple):
    """A search from ``seeds`` (node to initial cost) until ``limit`` or all ``goals`` are hit."""

    seeds: dict[int, float]
    goals: Collection[int] = ()
    limit: float = inf


class NodeCosts(dict[int, float]):
    """A search result: a lazy mapping from node id to minimum cost, capped at ``limit``."""

    def __init__(self, node_indices: dict[int, int], costs: np.ndarray, limit: float):
        super().__init__()
        self._places = node_indices
        self.found = costs
        self.limit = limit

    def __missing__(self, node: int) -> float:
        self[node] = cost = min(self.found.item(self._places[node]), self.limit)
        return cost


class AdjacencyList(dict[int, list[tuple[int, float]]]):
    """A lazy mapping from node id to its (neighbour, edge cost) pairs, sorted by neighbour id."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, costs: np.ndarray):
        super().__init__()
        order = np.lexsort([dst, src])
        self._starts, self._ends, self._costs = (
            a[order].tolist() for a in (src, dst, costs)
        )

    def __missing__(self, node: int) -> list[tuple[int, float]]:
        edges = slice(bisect_left(self._starts, node), bisect_right(self._starts, node))
        self[node] = neighbours = list(
            zip(self._ends[edges], self._costs[edges], strict=True)
        )
        return neighbours


class Tile:
    """One tile's subgraph: ``streets``, sorted ``nodes`` and their boundary mask ``is_gate``."""

    def __init__(self, edges: pa.Table):
        endpoints = np.stack([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        self.nodes, node_indices = np.unique(endpoints, return_inverse=True)
        self._ends = node_indices.reshape(endpoints.shape)
        self._costs = edges["cost"].to_numpy()
        self._places = {node: idx for idx, node in enumerate(self.nodes.tolist())}
        self.is_gate = np.zeros(len(self.nodes), bool)
        self.is_gate[self._ends] = [
            edges[f"{end}_is_gate"].to_numpy() for end in ("src", "dst")
        ]
        self.gates = set(self.nodes[self.is_gate].tolist())

    def __contains__(self, node: int) -> bool:
        return node in self._places

    @cached_property
    def streets(self) -> AdjacencyList:
        """The outgoing edges of each node."""
        return AdjacencyList(*self.nodes[self._ends], self._costs)

    @cached_property
    def gate_costs(self) -> tuple[NodeCosts, NodeCosts]:
        """Each node's minimum cost to, and from, any boundary node."""
        searches = [SearchSpec(dict.fromkeys(self.gates, 0.0))]
        return next(self.least_costs(searches, backwards=True)), next(
            self.least_costs(searches)
        )

    @cached_property
    def _edge_orders(self) -> np.ndarray:
        return np.argsort(self._ends)

    def least_costs(
        self, searches: Sequence[SearchSpec], backwards: bool = False
    ) -> Iterator[NodeCosts]:
        """Yield the minimum costs for each search, ignoring seeds and goals outside the tile.

        Searches are vectorized as rows of one array. Each iteration relaxes the edges of updated
        nodes within ``delta`` of their search's minimum, as in Meyer and Sanders' delta-stepping.
        """
        # The extra last column is an unreachable sentinel goal for searches that have no goals.
        num_cols = len(self.nodes) + 1
        src, dst = self._ends[::-1] if backwards else self._ends
        order = self._edge_orders[int(backwards)]
        dst_offsets = (dst - src)[order]
        edge_costs = self._costs[order]
        degrees = np.bincount(src, minlength=num_cols)
        cumulative_degrees = np.cumsum(degrees)
        delta = _EDGES_PER_STRIDE * edge_costs.sum() / max(len(edge_costs), 1)

        def relax_edges(distances: np.ndarray, active_cells: np.ndarray) -> np.ndarray:
            node_idx = active_cells % num_cols
            degree = degrees[node_idx]
            src_cells = np.repeat(active_cells, degree)
            edge_idx = np.repeat(
                cumulative_degrees[node_idx] - np.cumsum(degree), degree
            ) + np.arange(src_cells.size)
            dst_cells = src_cells + dst_offsets[edge_idx]
            new_costs = distances[src_cells] + edge_costs[edge_idx]
            improved = np.flatnonzero(new_costs < distances[dst_cells])
            np.minimum.at(distances, dst_cells[improved], new_costs[improved])
            return dst_cells[improved]

        batch_size = _CELLS_PER_BATCH // num_cols + 1
        for batch_start in range(0, len(searches), batch_size):
            batch = searches[batch_start : batch_start + batch_size]
            distances, goal_cells, goal_offsets = self._lay_out(batch, num_cols)
            limits = np.array([search.limit for search in batch])
            frontier = np.flatnonzero(distances < inf)
            while frontier.size:
                max_goal_costs = np.maximum.reduceat(
                    distances[goal_cells], goal_offsets
                )
                limits = np.minimum(
                    limits, np.floor(max_goal_costs * _OVERSHOOT_FACTOR)
                )
                row = frontier // num_cols
                costs = distances[frontier]
                min_costs = np.full(len(batch), inf)
                np.minimum.at(min_costs, row, costs)
                within_limit = costs <= limits[row]
                in_bucket = costs <= min_costs[row] + delta
                updated_cells = relax_edges(
                    distances, frontier[within_limit & in_bucket]
                )
                frontier = np.sort(
                    np.concatenate([updated_cells, frontier[within_limit & ~in_bucket]])
                )
                frontier = frontier[np.diff(frontier, prepend=-1) > 0]
            for row_costs, limit in zip(
                distances.reshape(-1, num_cols), limits.tolist(), strict=True
            ):
                yield NodeCosts(self._places, row_costs[:-1], limit)

    def _lay_out(
        self, batch: Sequence[SearchSpec], num_cols: int
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened cost matrix, the goal cells and each search's offset into those."""
        distances = np.full(len(batch) * num_cols, inf)
        goal_cells = []
        goal_offsets = []
        for row, search in enumerate(batch):
            for seed in search.seeds.keys() & self._places.keys():
                distances[row * num_cols + self._places[seed]] = search.seeds[seed]
            goal_indices = [self._places[goal] for goal in search.goals if goal in self]
            goal_offsets.append(len(goal_cells))
            goal_cells += [
                row * num_cols + idx for idx in goal_indices or [num_cols - 1]
            ]
        return distances, np.array(goal_cells), np.array(goal_offsets)


def group_rows(rows: Iterable[dict], keys: Sequence[str]) -> list[list[dict]]:
    """Group a task's rows by ``keys``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def a_star_search(
    streets: AdjacencyList, prefixes: Iterable[Path], to_go: NodeCosts
) -> Iterator[tuple[float, Path]]:
    """Run A*, yielding the best loopless extension of ``prefixes`` to each node with its estimate.

    The estimate is the cumulative cost plus the heuristic ``to_go``. Paths are ordered by estimate
    and then by node ids, so the first path to reach a node also wins any tie.
    """
    heap = [
        (costs[-1] + to_go[nodes[-1]], nodes, costs[:-1], costs[-1])
        for nodes, costs in prefixes
    ]
    heapify(heap)
    visited = set()
    while heap and heap[0][0] < inf:
        estimate, nodes, costs, cost = heappop(heap)
        node = nodes[-1]
        if node in visited or nodes.count(node) > 1:
            continue
        visited.add(node)
        costs += (cost,)
        yield estimate, (nodes, costs)
        for neighbour, edge_cost in streets[node]:
            if neighbour not in visited:
                heappush(
                    heap,
                    (
                        cost + edge_cost + to_go[neighbour],
                        (*nodes, neighbour),
                        costs,
                        cost + edge_cost,
                    ),
                )


def _complete_path(
    streets: AdjacencyList, prefix: Path, destination: int, to_go: NodeCosts
) -> Path | None:
    """Return the best loopless path to ``destination`` that starts with ``prefix``, or ``None``.

    Following ``to_go`` greedily is usually enough. Falls back to A* on a cycle or dead end.
    """
    nodes, costs = map(list, prefix)
    visited = set(nodes)
    while (current := nodes[-1]) != destination:
        for neighbour, edge_cost in streets[current]:
            if (
                neighbour not in visited
                and edge_cost + to_go[neighbour] == to_go[current]
            ):
                break
        else:
            candidates = (path for _, path in a_star_search(streets, [prefix], to_go))
            return next(
                (path for path in candidates if path[0][-1] == destination), None
            )
        visited.add(neighbour)
        nodes.append(neighbour)
        costs.append(costs[-1] + edge_cost)
    return tuple(nodes), tuple(costs)


def iter_deviations(
    streets: AdjacencyList, path: Path, min_prefix_len: int, to_go: NodeCosts
) -> Iterator[tuple[float, int, int, float]]:
    """Yield each deviation from ``path`` after its first ``min_prefix_len`` nodes.

    A deviation is a tuple of (estimate, prefix length, next node, cumulative cost at that node).
    """
    nodes, costs = path
    visited = set(nodes[:min_prefix_len])
    for prefix_len in range(min_prefix_len, len(nodes)):
        visited.add(nodes[prefix_len])
        for neighbour, edge_cost in streets[nodes[prefix_len - 1]]:
            if neighbour not in visited and to_go[neighbour] < inf:
                cost = costs[prefix_len - 1] + edge_cost
                yield cost + to_go[neighbour], prefix_len, neighbour, cost


def paths_by_rank(
    streets: AdjacencyList, origin: int, destination: int, to_go: NodeCosts
) -> Iterator[Path]:
    """Yield all loopless paths between two nodes, best first, using the Yen-Lawler algorithm.

    ``to_go`` holds the costs of a backward search from the destination. Deviations from yielded
    paths are queued by the resulting lower bound, and completed only once they could rank next.
    """
    paths, deviations = [], []
    if to_go[origin] < inf:
        deviations.append((to_go[origin], 0, origin, 0.0, (), ()))
    while paths or deviations:
        if deviations and (not paths or deviations[0][0] <= paths[0][0]):
            _, prefix_len, next_node, cost, nodes, costs = heappop(deviations)
            prefix = (*nodes[:prefix_len], next_node), (*costs[:prefix_len], cost)
            if path := _complete_path(streets, prefix, destination, to_go):
                heappush(paths, (path[1][-1], *path, prefix_len + 1))
            continue
        _, nodes, costs, min_prefix_len = heappop(paths)
        yield nodes, costs
        for deviation in iter_deviations(
            streets, (nodes, costs), min_prefix_len, to_go
        ):
            heappush(deviations, (*deviation, nodes, costs))

"""Single-machine reference implementations of the graph algorithms, written for clarity."""

import heapq
from collections import Counter, defaultdict
from itertools import combinations


def edge_endpoints(edges):
    return {vertex for edge in edges for vertex in edge[:2]}


def pagerank(edges, vertices=(), iterations=10, reset=0.15, start=0.15):
    """Compute weighted PageRank over ``(src, dst, weight)`` edges."""
    ranks = dict.fromkeys(edge_endpoints(edges) | set(vertices), start)
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    for _ in range(iterations):
        contributions = Counter()
        for src, dst, weight in edges:
            contributions[dst] += ranks[src] * weight / out_weights[src]
        ranks = {
            vertex: reset + (1 - reset) * contributions[vertex] for vertex in ranks
        }
    return ranks


def weak_components(edges, vertices=()):
    return strong_components([*edges, *((dst, src) for src, dst in edges)], vertices)


def strong_components(edges, vertices=()):
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
        predecessors[dst].add(src)
    labels = {}
    for vertex in sorted(edge_endpoints(edges) | set(vertices)):
        if vertex not in labels:
            labels |= dict.fromkeys(
                _find_reachable(vertex, successors, labels)
                & _find_reachable(vertex, predecessors, labels),
                vertex,
            )
    return labels


def triangle_counts(edges, vertices=()):
    adjacency = {vertex: set() for vertex in edge_endpoints(edges) | set(vertices)}
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return {
        v: sum(b in adjacency[a] for a, b in combinations(neighbours, 2))
        for v, neighbours in adjacency.items()
    }


def shortest_paths(edges, source):
    """Return ``(distance, hops)`` per reachable vertex, using Dijkstra's algorithm on ``(src, dst, cost)`` edges."""
    out_edges = defaultdict(list)
    for src, dst, cost in edges:
        if cost is not None and cost >= 0:
            out_edges[src].append((dst, cost))
    shortest, queue = {}, [(0, 0, source)]
    while queue:
        distance, hops, vertex = heapq.heappop(queue)
        if vertex not in shortest:
            shortest[vertex] = (distance, hops)
            for dst, cost in out_edges[vertex]:
                heapq.heappush(queue, (distance + cost, hops + 1, dst))
    return shortest


def _find_reachable(start, adjacency, excluded):
    seen, stack = {start}, [start]
    while stack:
        for vertex in adjacency[stack.pop()] - seen:
            if vertex not in excluded:
                seen.add(vertex)
                stack.append(vertex)
    return seen

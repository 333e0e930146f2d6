"""The few algorithms that run in Python inside a task, each on an input of bounded size."""

import sys
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import takewhile
from operator import eq

from pyspark import cloudpickle

# Ship these functions with each task, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ITEMS = 2**14


def _build_adjacency_list(edges: Iterable[Sequence]) -> dict[Hashable, list]:
    successors = defaultdict(list)
    for source, target, *_ in edges:
        successors[source].append(target)
    return successors


def _levels(start: Hashable, successors: dict, seen: set) -> Iterator[set]:
    """The nodes not yet `seen` at 0, 1, 2, ... edges from `start`, which are then seen."""
    level = {start} - seen
    while level:
        seen |= level
        yield level
        level = {target for node in level for target in successors.get(node, ())} - seen


def shortest_paths(edges: list[tuple]) -> Iterator[tuple]:
    """(origin, node, distance) for edges (source, target, whether the source is an origin)."""
    successors = _build_adjacency_list(edges)
    for origin in {source for source, _, is_origin in edges if is_origin}:
        for distance, level in enumerate(_levels(origin, successors, set())):
            yield from ((origin, node, distance) for node in level if distance)


def nearest_origins(edges: list[tuple]) -> Iterator[tuple]:
    """(node, least of its nearest origins, distance) for edges as in `shortest_paths`."""
    successors = _build_adjacency_list(edges)
    level = {source: source for source, _, is_origin in edges if is_origin}
    seen, distance = set(), 0
    while level:
        yield from ((node, origin, distance) for node, origin in level.items())
        seen.update(level)
        offers = (
            (origin, target)
            for node, origin in level.items()
            for target in successors[node]
        )
        level = {
            target: origin
            for origin, target in sorted(offers)[::-1]
            if target not in seen
        }
        distance += 1


def longest_paths(edges: list[tuple]) -> Iterator[tuple]:
    """(node, length) for each node with outgoing edges; None if it can reach a cycle."""
    predecessors = _build_adjacency_list((target, source) for source, target in edges)
    waiting = Counter(source for source, _ in edges)
    length = Counter()
    settled = [node for node in predecessors if node not in waiting]
    while settled:
        target = settled.pop()
        for source in predecessors.get(target, ()):
            length[source] = max(length[source], length[target] + 1)
            waiting[source] -= 1
            if not waiting[source]:
                settled.append(source)
    return ((node, None if count else length[node]) for node, count in waiting.items())


def _find_strong_components(starts: Iterable, successors: dict) -> Iterator[tuple]:
    """(node, least node of its group) for each new group of several that a start reaches."""
    seen = set()
    for start in starts:
        group = set().union(*_levels(start, successors, seen))
        if len(group) > 1:
            least = min(group)
            yield from ((node, least) for node in group)


def connected_components(edges: list[tuple]) -> Iterator[tuple]:
    """(node, least node of its component), ignoring the direction of edges."""
    neighbours = _build_adjacency_list(
        edges + [(target, source) for source, target in edges]
    )
    return _find_strong_components(neighbours, neighbours)


def cycle_groups(edges: list[tuple]) -> Iterator[tuple]:
    """(node, least node of its strong component) for nodes on cycles, by Kosaraju's algorithm."""
    successors = _build_adjacency_list(edges)
    finished, seen = [], set()
    stack = [(None, iter(successors))]
    while stack:
        node, targets = stack[-1]
        unseen = next((target for target in targets if target not in seen), None)
        if unseen is None:
            finished.append(node)
            stack.pop()
        else:
            seen.add(unseen)
            stack.append((unseen, iter(successors.get(unseen, ()))))
    return _find_strong_components(
        reversed(finished),
        _build_adjacency_list((target, source) for source, target in edges),
    )


def common_subsequence_length(first: Sequence[str], second: Sequence[str]) -> int:
    """The length of a longest common subsequence, by Hyyrö's bit-parallel method (2004).

    A common head and tail count directly. Of the rest, one integer holds a block of a row of the
    usual table, as a 0 wherever the row steps up, and a block hands the next one carry per row, so
    memory stays linear.
    """
    shared = set(first) & set(second)
    first, second = (
        [item for item in items if item in shared] for items in (first, second)
    )
    length = 0
    for _ in ("head", "tail"):
        same = sum(takewhile(bool, map(eq, first, second)))
        first, second, length = first[same:][::-1], second[same:][::-1], length + same
    carries = bytearray(len(second))
    for start in range(0, len(first), BLOCK_ITEMS):
        block = first[start : start + BLOCK_ITEMS]
        positions = defaultdict(int)
        for position, item in enumerate(block):
            positions[item] |= 1 << position
        row = every = (1 << len(block)) - 1
        for step, item in enumerate(second):
            if carries[step] or item in positions:
                matches = row & positions.get(item, 0)
                total = row + matches + carries[step]
                row, carries[step] = (total | (row - matches)) & every, total >> len(
                    block
                )
        length += len(block) - row.bit_count()
    return length

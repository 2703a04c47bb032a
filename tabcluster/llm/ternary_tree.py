"""A ternary search tree (Bentley and Sedgewick, 1997) over the conversations of one shard.

Conversations are sequences of turn ids. A node's children in the trie form a binary search tree keyed by turn id and
rooted at its ``equal`` link. All traversals are iterative, so a conversation may have any number of turns.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class SubtreeStats(NamedTuple):
    """Each node's position in the trie and its subtree aggregates, indexed by node id."""

    parent: list[int]
    depth: list[int]
    conv_id: list[int]
    n_convs: list[int]
    n_children: list[int]
    n_leaves: list[int]
    saved_tokens: list[int]


class TernaryTree:
    """A ternary search tree stored as parallel lists. The root has no turn, and ``ROOT`` doubles as the null link."""

    def __init__(self, paths: Sequence[Sequence[int]]):
        """Build the tree from distinct, sorted paths, inserting medians first to keep it balanced."""
        self.turns = [-1]
        self.lower = [ROOT]
        self.equal = [ROOT]
        self.higher = [ROOT]
        self.ends = [ROOT] * len(paths)
        stack = [(0, len(paths))]
        while stack:
            start, end = stack.pop()
            if start < end:
                median = (start + end) // 2
                self.ends[median] = self._insert(paths[median])
                stack += [(start, median), (median + 1, end)]

    def _insert(self, path: Sequence[int]) -> int:
        node = ROOT
        for turn in path:
            links = self.equal
            while links[node] != ROOT and self.turns[links[node]] != turn:
                node = links[node]
                links = self.lower if turn < self.turns[node] else self.higher
            if links[node] == ROOT:
                links[node] = len(self.turns)
                self.turns.append(turn)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(ROOT)
            node = links[node]
        return node

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield every non-root node with its parent in the trie. Parents come before their children."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != ROOT:
                yield node, parent
                stack += [
                    (self.higher[node], parent),
                    (self.equal[node], node),
                    (self.lower[node], parent),
                ]

    def subtotals(
        self, conv_ids_by_path: Sequence[Sequence[int]], turn_sizes: Sequence[int]
    ) -> SubtreeStats:
        """Aggregate subtree statistics bottom-up from each path's ascending conversation ids and each turn's size."""
        stats = SubtreeStats(*([0] * len(self.turns) for _ in SubtreeStats._fields))
        parents, depths, min_conv_ids, n_convs, n_children, n_leaves, saved_tokens = (
            stats
        )
        for node, conv_ids in zip(self.ends, conv_ids_by_path):
            min_conv_ids[node], n_convs[node] = conv_ids[0], len(conv_ids)
        edges = list(self.walk())
        for node, parent in edges:
            parents[node], depths[node] = parent, depths[parent] + 1
        for node, parent in reversed(edges):
            n_leaves[node] = n_leaves[node] or 1
            saved_tokens[node] += (n_convs[node] - 1) * turn_sizes[self.turns[node]]
            min_conv_ids[parent] = (
                min(min_conv_ids[parent], min_conv_ids[node])
                if n_convs[parent]
                else min_conv_ids[node]
            )
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_tokens[parent] += saved_tokens[node]
        n_leaves[ROOT] = n_leaves[ROOT] or 1
        return stats

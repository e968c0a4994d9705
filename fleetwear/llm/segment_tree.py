"""An array-backed sum segment tree that can be serialized to a binary column."""

from collections.abc import Sequence

import numpy as np


class SegmentTree:
    """Node 1 is the root, node n has children 2n and 2n + 1, and the second half of the array holds the leaves.

    Every node stores the same fixed set of measures. Leaves may be empty.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        level_size = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * level_size, leaves.shape[1]), "<i4")
        nodes[level_size : level_size + len(leaves)] = leaves
        while level_size > 1:
            nodes[level_size // 2 : level_size] = (
                nodes[level_size : 2 * level_size : 2]
                + nodes[level_size + 1 : 2 * level_size : 2]
            )
            level_size //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes, num_measures: int) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, num_measures).copy())

    def to_bytes(self) -> bytes:
        return self.nodes.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[len(self.nodes) // 2 :]

    def total(self, measure: int) -> int:
        return self.nodes.item(1, measure)

    def locate(self, measure: int, offset: int) -> int:
        """Return the index of the leaf containing the zero-based `offset` along `measure`."""
        node, first_leaf = 1, len(self.nodes) // 2
        while node < first_leaf:
            node *= 2
            if offset >= (left_sum := self.nodes.item(node, measure)):
                node, offset = node + 1, offset - left_sum
        return node - first_leaf

    def before(self, measure: int, leaf: int) -> int:
        """Return the prefix sum of `measure` up to, but excluding, `leaf`."""
        node, total = leaf + len(self.nodes) // 2, 0
        while node > 1:
            total += self.nodes.item(node - 1, measure) if node % 2 else 0
            node //= 2
        return total

    def replace(self, start: int, stop: int, leaves: Sequence[Sequence[int]]) -> None:
        """Replace leaves `[start, stop)` and update their ancestors, or rebuild the tree if the leaf count changes."""
        if len(leaves) != stop - start:
            self.nodes = self.over(
                np.concatenate([self.leaves[:start], leaves, self.leaves[stop:]])
            ).nodes
        elif len(leaves):
            nodes = self.nodes
            start = start + len(nodes) // 2
            stop = stop + len(nodes) // 2
            nodes[start:stop] = leaves
            while start > 1:
                start, stop = start // 2, (stop + 1) // 2
                nodes[start:stop] = (
                    nodes[2 * start : 2 * stop : 2]
                    + nodes[2 * start + 1 : 2 * stop : 2]
                )

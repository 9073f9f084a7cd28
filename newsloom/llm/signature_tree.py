"""Signature trees over the sets in one tile, and a dual-tree traversal that finds similar pairs.

A leaf stores a set's bitmap and size; an internal node stores the OR and AND of its children's bitmaps and their size
range. Bits are assigned per tile, one to each token that occurs in at least two of its sets. No two tokens share a
bit, so the upper bound on the overlap of two nodes is exact when both are leaves. If a tile has too many shared tokens,
the rarest are left out of the bitmap. Internal nodes then track only their count, and leaves intersect them directly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# Maximum total size of a tile's leaf bitmaps, in bits.
TILE_BITS = 1 << 28


@dataclass(slots=True)
class Node:
    """A tree node. ``label`` is its first leaf's label; ``united`` means all its leaves are known to be connected.

    Every leaf has the ``in_all`` bits, at most ``n_optional`` other tokens, and at most ``n_rare`` outside the bitmap.
    """

    bits: int
    in_all: int
    smallest: int
    largest: int
    n_optional: int
    n_rare: int
    label: int
    rare: np.ndarray | None = None
    children: tuple["Node", ...] = ()
    n_leaves: int = 1
    united: bool = True


def make_leaves(
    labels: Sequence[int], sets: Sequence[np.ndarray], tile_bits: int = TILE_BITS
) -> list[Node]:
    """Build one leaf per array of distinct tokens in ``sets``. The most frequent token gets the highest bit."""
    _, token_indices, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_ranks = np.empty_like(set_counts)
    token_ranks[np.argsort(-set_counts, kind="stable")] = np.arange(len(token_ranks))
    n_shared = np.count_nonzero(set_counts > 1)
    width = min(n_shared, tile_bits // len(sets))
    leaves = []
    for label, ranks in zip(
        labels, np.split(token_ranks[token_indices], np.cumsum(list(map(len, sets))))
    ):
        flags = np.zeros(width, bool)
        flags[ranks[ranks < width]] = True
        bits = int.from_bytes(np.packbits(flags).tobytes())
        rare = ranks[(ranks >= width) & (ranks < n_shared)]
        leaves.append(
            Node(
                bits,
                bits,
                len(ranks),
                len(ranks),
                len(ranks) - bits.bit_count(),
                len(rare),
                label,
                rare,
            )
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree. Leaves are sorted by bitmap so that adjacent ones agree on the most frequent tokens."""
    level = sorted(leaves, key=lambda leaf: (leaf.bits, leaf.smallest, leaf.label))
    while len(level) > 1:
        level = [
            *map(_make_parent, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def _make_parent(a: Node, b: Node) -> Node:
    common_bits = a.in_all & b.in_all
    min_size = min(a.smallest, b.smallest)
    max_size = max(a.largest, b.largest)
    counts = (
        min_size,
        max_size,
        max_size - common_bits.bit_count(),
        max(a.n_rare, b.n_rare),
    )
    is_connected = a.united and b.united and a.label == b.label
    return Node(
        a.bits | b.bits,
        common_bits,
        *counts,
        a.label,
        None,
        (a, b),
        a.n_leaves + b.n_leaves,
        is_connected,
    )


class Traversal:
    """Dual-tree traversal that finds the leaf pairs (edges) with a Jaccard similarity of at least ``threshold``.

    With ``spanning``, node pairs already connected by earlier edges are also pruned. The remaining edges produce the
    same connected components, and a dense cluster takes linear instead of quadratic time.
    """

    def __init__(self, threshold: Fraction, spanning: bool):
        self._above, self._below = threshold.as_integer_ratio()
        self._spanning = spanning
        self._merged_into: dict[int, int] = {}
        self.visited = 0

    def within(self, node: Node) -> Iterator[tuple[Node, Node, int]]:
        """Yield the similar leaf pairs within one tree, each with its overlap."""
        if node.children and not (self._spanning and node.united):
            left, right = node.children
            yield from self.within(left)
            yield from self.within(right)
            yield from self.between(left, right)
            node.united = self._connected(left, right)

    def between(self, left: Node, right: Node) -> Iterator[tuple[Node, Node, int]]:
        """Yield the similar leaf pairs across two trees, each with its overlap."""
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            self.visited += 1
            if self._spanning and self._connected(a, b):
                continue
            if not self._may_link(a, b, a.n_optional + (a.in_all & b.bits).bit_count()):
                continue
            if not self._may_link(a, b, b.n_optional + (b.in_all & a.bits).bit_count()):
                continue
            overlap = (a.bits & b.bits).bit_count()
            max_rare_overlap = min(a.n_rare, b.n_rare)
            if not self._may_link(a, b, overlap + max_rare_overlap):
                continue
            if a.n_leaves < b.n_leaves:
                a, b = b, a
            if a.children:
                stack += [(child, b) for child in a.children]
                continue
            overlap += max_rare_overlap and len(
                np.intersect1d(a.rare, b.rare, assume_unique=True)
            )
            if self._may_link(a, b, overlap):
                min_root, max_root = sorted(
                    (self.lowest(a.label), self.lowest(b.label))
                )
                self._merged_into[max_root] = min_root
                yield a, b, overlap

    def lowest(self, label: int) -> int:
        """Return the union-find root of ``label``: the lowest label connected to it by the edges found so far."""
        while (parent := self._merged_into.get(label, label)) != label:
            self._merged_into[label] = self._merged_into.get(parent, parent)
            label = parent
        return label

    def _may_link(self, a: Node, b: Node, max_overlap: int) -> bool:
        return (
            max_overlap * self._below
            >= (a.smallest + b.smallest - max_overlap) * self._above
        )

    def _connected(self, a: Node, b: Node) -> bool:
        return a.united and b.united and self.lowest(a.label) == self.lowest(b.label)

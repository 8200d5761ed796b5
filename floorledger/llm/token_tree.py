"""A segment tree of token counts that supports edits without re-encoding the full text."""

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import regex

# Pre-tokenization pattern for byte-level BPE. Each pre-token is encoded independently.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that depend only on the two adjacent characters.
_SEGMENT_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=[ \t\r\n])|(?<=[\p{L}\p{N}])(?=\p{P})"
)


def split_into_segments(text: str, min_len: int) -> list[str]:
    """Split text at pre-token boundaries into segments of at least ``min_len`` characters, or return one segment."""
    bounds = [0]
    while (
        match := _SEGMENT_BOUNDARY.search(text, bounds[-1] + min_len)
    ) and match.start() + min_len <= len(text):
        bounds.append(match.start())
    return [text[start:end] for start, end in pairwise([*bounds, len(text)])]


class TokenTree:
    """Segment tree with text segments as leaves. Node ``n`` stores the sums of nodes ``2n`` and ``2n + 1``.

    The root is node 1. Unused leaves are empty. ``encoded`` counts the characters this instance has encoded.
    """

    def __init__(
        self,
        text: str,
        chars: Sequence[int],
        tokens: Sequence[int],
        count: Callable[[str], int],
        segment_length: int,
    ):
        self.chars = list(chars)
        self.tokens = list(tokens)
        self.encoded = 0
        self._count = count
        self._segment_length = segment_length
        offsets = accumulate(self.chars[len(chars) // 2 :], initial=0)
        self._segments = [text[start:end] for start, end in pairwise(offsets)]

    @classmethod
    def of(
        cls, text: str, count: Callable[[str], int], segment_length: int
    ) -> "TokenTree":
        """Build a tree by encoding the full text."""
        tree = cls("", [0, 0], [0, 0], count, segment_length)
        tree.replace(0, 0, text)
        return tree

    @property
    def text(self) -> str:
        """The current text, with all edits applied."""
        return "".join(self._segments)

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters in ``[start, end)``, clamping both bounds to the text.

        Segments that overlap the range are re-encoded, as are those containing the character on either side,
        because changing a character next to a segment boundary can invalidate that boundary.
        """
        length = self.chars[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first_leaf, offset = self._leaf_at(max(start - 1, 0))
        last_leaf, _ = self._leaf_at(max(min(end, length - 1), 0))
        region = "".join(self._segments[first_leaf : last_leaf + 1])
        region = region[: start - offset] + replacement + region[end - offset :]
        self.encoded += len(region)

        segments = split_into_segments(region, self._segment_length)
        n_unused = last_leaf + 1 - first_leaf - len(segments)
        if n_unused < 0:
            self._regrow(first_leaf, last_leaf, segments)
        else:
            for leaf, segment in enumerate(segments + [""] * n_unused, first_leaf):
                self._set(leaf, segment)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while node < len(self._segments):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - len(self._segments), offset

    def _set(self, leaf: int, segment: str) -> None:
        self._segments[leaf] = segment
        node = len(self._segments) + leaf
        self.chars[node], self.tokens[node] = len(segment), self._count(segment)
        while node := node // 2:
            self._add_up(node)

    def _regrow(self, first_leaf: int, last_leaf: int, segments: list[str]) -> None:
        """Rebuild the tree when ``segments`` outnumber the leaves they replace, reusing the other leaves' counts."""
        leaves = list(zip(self._segments, self.tokens[len(self._segments) :]))
        leaves[first_leaf : last_leaf + 1] = [
            (segment, self._count(segment)) for segment in segments
        ]
        leaves = [(segment, count) for segment, count in leaves if segment]
        capacity = 1 << (len(leaves) - 1).bit_length()
        leaves += [("", 0)] * (capacity - len(leaves))
        self._segments = [segment for segment, _ in leaves]
        self.chars = [0] * capacity + [len(segment) for segment in self._segments]
        self.tokens = [0] * capacity + [count for _, count in leaves]
        for node in reversed(range(1, capacity)):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

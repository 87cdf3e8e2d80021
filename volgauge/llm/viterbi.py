"""Streaming Viterbi segmentation of characters into pieces, emitting results while the input is still being read."""

from collections.abc import Callable, Iterable, Iterator
from math import inf

# A boundary (lattice node) is a list: [position, best path score, last piece on that path, backpointer].
_POSITION, _SCORE, _PIECE, _BACK = range(4)
_MAX_CACHED_GAINS = 1 << 19


class _TrieNode:
    """A node in the vocabulary trie. For a complete piece, ``gains`` caches its scores keyed by the previous piece."""

    __slots__ = ("text", "gains")

    def __init__(self, text: str) -> None:
        self.text = text
        self.gains: dict[str, float] | None = {} if len(text) == 1 else None


class StreamingViterbi:
    """Online Viterbi decoder. Every single character is also a valid piece.

    ``gain(previous, piece)`` returns the transition score, or negative infinity to disallow the transition.
    """

    def __init__(
        self, pieces: Iterable[str], gain: Callable[[str, str], float]
    ) -> None:
        self._gain = gain
        self._root = _TrieNode("")
        self._learned = []
        # Edges are indexed by character, since a dictionary per node would dominate the trie's memory usage.
        self._edges: dict[str, dict[_TrieNode, _TrieNode]] = {}
        for piece in pieces:
            node = self._root
            for character in piece:
                node = self._edges.setdefault(character, {}).setdefault(
                    node, _TrieNode(node.text + character)
                )
            node.text, node.gains = piece, {}

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the highest-scoring path, breaking ties in favour of the longer last piece.

        The window holds the start boundaries of active trie matches, so its size never exceeds the length of the
        longest piece. When their backpointers converge on a common ancestor, the pieces up to that point are final,
        so they are yielded and released.
        """
        committed = latest = [0, 0.0, "", None]
        window, root, edges, no_edges = [], self._root, self._edges, {}
        for position, character in enumerate(characters, 1):
            children = edges.get(character, no_edges)
            window = [
                (start, child)
                for start, node in window
                if (child := children.get(node))
            ]
            window.append((latest, children.get(root) or _TrieNode(character)))
            ancestor, best_score = window[0][0], -inf
            for start, node in window:
                if (gains := node.gains) is not None:
                    if (gain := gains.get(start[_PIECE])) is None:
                        gain = self._learn(start[_PIECE], node)
                    if (score := start[_SCORE] + gain) > best_score:
                        best_score = score
                        latest = [position, score, node.text, start]
                while start is not ancestor:
                    if start[_POSITION] > ancestor[_POSITION]:
                        start = start[_BACK]
                    else:
                        ancestor = ancestor[_BACK]
            if ancestor is not committed:
                yield from _path(ancestor)
                committed, ancestor[_BACK] = ancestor, None
        yield from _path(latest)

    def _learn(self, previous: str, node: _TrieNode) -> float:
        if len(self._learned) == _MAX_CACHED_GAINS:
            while self._learned:
                self._learned.pop().clear()
        self._learned.append(node.gains)
        return node.gains.setdefault(previous, self._gain(previous, node.text))


def _path(boundary: list) -> list[str]:
    """Return the pieces from the last committed boundary to ``boundary``."""
    pieces = []
    while boundary[_BACK] is not None:
        pieces.append(boundary[_PIECE])
        boundary = boundary[_BACK]
    return pieces[::-1]

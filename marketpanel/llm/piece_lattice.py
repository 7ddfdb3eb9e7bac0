"""Probabilities of words under a unigram model of subword pieces.

A word's probability is the sum over all ways to cut it into pieces of the product of the pieces'
probabilities. Many words are worked on at once: their characters lie in one array, a sorted trie
finds every piece that starts at each character, and the forward recursion goes from left to right
through all words together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_START = "▁"
SHIFT = 21  # bits of a code point


@dataclass
class PieceTrie:
    """``edges`` holds node and character of each child, sorted; ``piece`` is -1 where no piece ends."""

    edges: np.ndarray
    children: np.ndarray
    piece: np.ndarray
    size: int

    @classmethod
    def build(cls, pieces: list[str]) -> PieceTrie:
        nodes: dict[tuple[int, int], int] = {}
        ends = {0: -1}
        for number, piece in enumerate(pieces):
            node = 0
            for char in piece:
                node = nodes.setdefault((node, ord(char)), len(nodes) + 1)
                ends.setdefault(node, -1)
            ends[node] = number
        order = sorted(nodes)
        return cls(
            np.array([n << SHIFT | c for n, c in order] or [-1], np.int64),
            np.array([nodes[k] for k in order] or [0], np.int64),
            np.array([ends[k] for k in range(len(ends))], np.int64),
            len(pieces),
        )

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The children reached, -1 for none."""
        wanted = node << SHIFT | char
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[at] == wanted, self.children[at], -1)


class Lattice:
    """All pieces in a list of words: arc k spans characters ``start[k]`` to ``end[k]``.

    A character that is no piece is spelled by its UTF-8 bytes, of which a run of 1 to 4 counts as
    the pieces ``trie.size`` to ``trie.size + 3``.
    """

    def __init__(self, words: list[str], trie: PieceTrie):
        marked = [WORD_START + w for w in words]
        lengths = np.array([len(w) for w in marked])
        chars = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        first = np.cumsum(lengths) - lengths
        last = np.repeat(first + lengths, lengths)
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        starts, ends, pieces = [], [], []
        single = np.zeros(len(chars), bool)
        width = 0
        while len(at):
            node = trie.step(node, chars[at + width])
            at, node = at[node >= 0], node[node >= 0]
            width += 1
            whole = trie.piece[node] >= 0
            starts.append(at[whole])
            ends.append(at[whole] + width)
            pieces.append(trie.piece[node[whole]])
            if width == 1:
                single[at[whole]] = True
            inside = at + width < last[at]
            at, node = at[inside], node[inside]
        spelled = np.flatnonzero(~single)
        size = 1 + (chars[spelled] > 0x7F) + (chars[spelled] > 0x7FF) + (chars[spelled] > 0xFFFF)
        start = np.concatenate([*starts, spelled])
        end = np.concatenate([*ends, spelled + 1])
        piece = np.concatenate([*pieces, trie.size + size - 1])
        self.words, self.first, self.lengths = len(words), first + np.arange(len(words)), lengths
        word = owner[start]
        # a word has one place more than characters
        self.source, self.target, self.piece, self.word = start + word, end + word, piece, word
        self.depth_from, self.depth_to = start - first[word], end - first[word]

    def _sweep(self, weights, depth, into, out_of, origin) -> np.ndarray:
        """Log sums over all paths from ``origin``, in steps of growing ``depth``."""
        value = np.full(int(self.lengths.sum()) + self.words, -np.inf)
        value[origin] = 0.0
        order = np.lexsort((into, depth))
        steps = np.flatnonzero(np.diff(depth[order], prepend=-1))
        for a, b in zip(steps, [*steps[1:], len(order)]):
            arcs = order[a:b]
            heads = np.flatnonzero(np.diff(into[arcs], prepend=-1))
            value[into[arcs[heads]]] = np.logaddexp.reduceat(value[out_of[arcs]] + weights[arcs], heads)
        return value

    def forward(self, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word its log probability; and the forward values."""
        value = self._sweep(log_weights[self.piece], self.depth_to, self.target, self.source, self.first)
        return value[self.first + self.lengths], value

    def expected_counts(self, log_weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all their cuts."""
        total, ahead = self.forward(log_weights)
        left = self.lengths[self.word] - self.depth_from
        behind = self._sweep(log_weights[self.piece], left, self.source, self.target, self.first + self.lengths)
        used = np.exp(ahead[self.source] + log_weights[self.piece] + behind[self.target] - total[self.word])
        return np.bincount(self.piece, used, minlength=len(log_weights))

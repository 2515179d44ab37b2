"""Subword lattices: all ways to write a word as pieces of an existing vocabulary."""

from __future__ import annotations

import math

import ahocorasick
import numpy as np

SPACE = "▁"

def unigram_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities.

    The file ranks its pieces by merge order, most frequent first; by Zipf's law the piece of
    rank r gets a probability in proportion to 1 / r. Pieces that cross a word start
    are left out, as are control, byte and unused ones.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    ranked = sorted(
        (-file.get_score(i), file.id_to_piece(i))
        for i in range(file.get_piece_size())
        if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))
        and SPACE not in file.id_to_piece(i)[1:]
    )
    total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
    return [(piece, -math.log(r + 1) - total) for r, (_, piece) in enumerate(ranked)]


class Lattice:
    """Finds the pieces in a text with an Aho-Corasick automaton.

    The last piece number, one above the given ones, stands for a character that is no
    piece by itself.
    """

    def __init__(self, pieces: list[str]):
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i << 8 | len(piece))
        if pieces:
            self.automaton.make_automaton()
        self.single = {p for p in pieces if len(p) == 1}
        self.unknown = len(pieces)

    def edges(self, text: str) -> list[tuple[int, int]]:
        """(last character, piece << 8 | length) by last character, longest piece first."""
        found = list(self.automaton.iter(text)) if self.single else []
        if not self.single.issuperset(text):
            found += [(i, self.unknown << 8 | 1) for i, c in enumerate(text) if c not in self.single]
            found.sort(key=lambda e: e[0])
        return found


class WordLattices:
    """The lattices of many words at once, each word beginning with the space mark."""

    def __init__(self, lattice: Lattice, words: list[str], scores: np.ndarray):
        text, sizes = "".join(words), np.array(list(map(len, words)), "i8")
        found = np.array(lattice.edges(text), "i8").reshape(-1, 2)
        last, self.piece, length = found[:, 0], found[:, 1] >> 8, found[:, 1] & 255
        # A word of n characters has n + 1 nodes, one before each character and one at the end.
        word = np.repeat(np.arange(len(words)), sizes)[last]
        self.first = np.cumsum(sizes) - sizes + np.arange(len(words))
        self.final = self.first + sizes
        self.end, self.start = last + 1 + word, last + 1 + word - length
        self.repeat = np.ones(len(last))
        for i in np.flatnonzero(self.piece == lattice.unknown):
            self.repeat[i] = len(text[last[i]].encode("utf-8", "surrogatepass"))
        self.weight = scores[self.piece] * self.repeat
        self.depth = self.end - self.first[word], self.start - self.first[word]

    def _sum(self, begin: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Log-space recursion from the ``begin`` nodes along the edges, one depth at a time."""
        total = np.full(int(self.final[-1]) + 1 if len(self.final) else 0, -np.inf)
        total[begin] = 0.0
        order = np.lexsort((target, depth))
        source, target, weight = source[order], target[order], self.weight[order]
        bounds = np.flatnonzero(np.r_[True, np.diff(depth[order]) != 0, True]) if len(order) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            new = np.flatnonzero(np.r_[True, np.diff(target[a:b]) != 0])
            total[target[a:b][new]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], new)
        return total

    def marginal(self) -> np.ndarray:
        """Log-probability of each word, summed over all its segmentations."""
        self.before = self._sum(self.first, self.start, self.end, self.depth[0])
        return self.before[self.final]

    def expected(self) -> np.ndarray:
        """How often each piece is expected, given the words."""
        whole = self.marginal()
        after = self._sum(self.final, self.end, self.start, -self.depth[1])
        of = np.searchsorted(self.first, self.start, "right") - 1
        share = np.exp(np.minimum(self.before[self.start] + self.weight + after[self.end] - whole[of], 0))
        return np.bincount(self.piece, share * self.repeat)

"""A linear-chain conditional random field over the shapes of words.

A word's shape tells capitals, small letters, digits and marks apart and drops
repeats, so ``(361) 555-8283`` is ``(d) d-d``.  Weights for a word's own shape,
its neighbours' shapes and its number of digits are learnt from labelled lines;
texts are decoded by Viterbi over many stretches at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelwise.llm.shingles import mix

#: Rows of each feature's weight table; shapes are hashed into them.
BUCKETS = 1 << 12


def _classes() -> np.ndarray:
    """Class of each ASCII character: 0 white space, 1 capital, 2 small letter,
    3 digit, otherwise a class of its own; what lies beyond ASCII is class 2."""
    kinds = np.arange(128) + 4
    kinds[list(b" \t\n\v\f\r")] = 0
    kinds[65:91], kinds[97:123], kinds[48:58] = 1, 2, 3
    return np.r_[kinds, 2]


CLASSES = _classes()
#: A word that separates texts searched together: it has shape 0 and no tag.
BREAK = "\0"


def words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (in code points) of each word, and its feature rows:
    own shape, shape before, shape after, digits with length."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kind = CLASSES[np.minimum(codes, 128)]
    space = np.r_[True, kind == 0, True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros((0, 4), np.int64)
    change = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]] & (kind > 0))  # first letters of equal runs
    of = np.searchsorted(starts, change, "right") - 1
    first = np.searchsorted(change, starts)
    part = mix((kind[change] + 256 * np.minimum(np.arange(len(change)) - first[of], 31)).astype(np.uint64))
    shape = (mix(np.add.reduceat(part, first)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    shape[(codes[starts] == 0) & (ends - starts == 1)] = 0
    digits = np.diff(np.r_[0, np.cumsum(kind == 3)][np.c_[starts, ends]], axis=1)[:, 0]
    size = np.minimum(digits, 31) * 32 + np.minimum(ends - starts, 31)
    return starts, ends, np.c_[shape, np.r_[0, shape[:-1]], np.r_[shape[1:], 0], size]


@dataclass
class Field:
    """``weights``: (feature, bucket, tag); ``moves``: (tag, next tag).  Tag 0
    is the outside."""

    tags: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = sum(self.weights[f][features[:, f]] for f in range(features.shape[1]))
        total[features[:, 0] == 0, 1:] = -1e6
        return total

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tag of each word of a text.

        Where the outside beats every tag by more than the moves to and from
        that tag could make up for, it is the answer whatever surrounds the
        word, so only the stretches between such words are searched, all of
        them side by side.
        """
        score = self.scores(features)
        tags = np.zeros(len(score), np.int64)
        gain = (self.moves - self.moves[:, :1]).max(0) + (self.moves - self.moves[:1]).max(1)
        open_ = (score[:, :1] - score[:, 1:] <= gain[1:]).any(1)
        edges = np.flatnonzero(np.diff(np.r_[False, open_, False]))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        by_size = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[by_size], sizes[by_size]
        if not len(starts):
            return tags
        best, back = self.moves[0] + score[starts], []
        for step in range(1, int(sizes[0])):
            n = int((sizes > step).sum())
            through = best[:n, :, None] + self.moves
            back.append(through.argmax(1))
            best[:n] = through.max(1) + score[starts[:n] + step]
        at = (best + self.moves[:, 0]).argmax(1)
        for step in range(int(sizes[0]) - 1, -1, -1):
            n = int((sizes > step).sum())
            tags[starts[:n] + step] = at[:n]
            if step:
                at[:n] = back[step - 1][np.arange(n), at[:n]]
        return tags


def fit(lines: list[tuple[np.ndarray, np.ndarray]], tags: list[str], rounds: int = 300, rate: float = 0.2,
        decay: float = 0.003, moves_decay: float = 3.0) -> Field:
    """Fit a field to lines of (features, tags) by maximum likelihood (gradient
    steps scaled per weight), all lines side by side.  Moves are held back more
    than shapes, which keeps the stretches that :meth:`Field.decode` searches
    short."""
    k, width = len(tags), 4
    longest = max((len(t) for _, t in lines), default=0)
    rows = np.zeros((len(lines), longest, width), np.int64)
    gold, real = np.zeros((len(lines), longest), np.int64), np.zeros((len(lines), longest), bool)
    for i, (f, t) in enumerate(lines):
        rows[i, :len(t)], gold[i, :len(t)], real[i, :len(t)] = f, t, True
    field = Field(tags, np.zeros((width, BUCKETS, k)), np.zeros((k, k)))
    sums = [np.full_like(field.weights, 1e-6), np.full_like(field.moves, 1e-6)]
    total = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
    for _ in range(rounds if longest else 0):
        score = sum(field.weights[f][rows[:, :, f]] for f in range(width))
        score[~real] = 0
        score[~real, 1:] = -50  # after its end a line stays outside
        ahead, behind = [field.moves[0] + score[:, 0]], [np.broadcast_to(field.moves[:, 0], (len(lines), k))]
        for t in range(1, longest):
            ahead.append(total(ahead[-1][:, :, None] + field.moves, 1) + score[:, t])
            behind.append(total(field.moves + (behind[-1] + score[:, longest - t])[:, None], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        all_ = total(ahead[:, -1] + field.moves[:, 0], 1)
        slope = np.eye(k)[gold] - np.exp(ahead + behind - all_[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + field.moves + (score + behind)[:, 1:, None] - all_[:, None, None, None])
        inside = real[:, 1:]
        moves = -pairs[inside].sum(0)
        np.add.at(moves, (gold[:, :-1][inside], gold[:, 1:][inside]), 1)
        weights = np.zeros_like(field.weights)
        for f in range(width):
            np.add.at(weights[f], rows[:, :, f][real], slope[real])
        for value, step, s, pull in ((field.weights, weights, sums[0], decay), (field.moves, moves, sums[1], moves_decay)):
            step -= pull * value
            s += step**2
            value += rate * step / np.sqrt(s)
    field.weights = field.weights.astype(np.float32)
    return field

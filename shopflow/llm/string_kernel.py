"""Support vector machine over stretches of text with a subsequence string kernel.

Two strings are similar if they share subsequences of three characters, gaps
allowed; a wide gap counts less. So "idxiot" stays close to "idiot". The kernel
is approximated from a few landmark strings (Nyström), on which a linear machine
is trained. A string's value is linear in its kernel with the landmarks, and that
kernel is a dot product over hashed subsequences, so the trained machine folds
into one weight per subsequence.

Texts are read through overlapping windows of neighbouring words. White space and
punctuation are gaps that cost nothing, so "i . d . i . o . t" has the window
"idiot". Sums over subsequences are kept from the start of the text, and a
window's value is the difference of two of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Gaps of a subsequence from its first character: positions (0, i, j).
SHAPES = tuple((i, j) for i in range(1, 4) for j in range(i + 1, 5))
DECAY = 0.6                 # per skipped character
BUCKETS = 1 << 18
BLOCK_WORDS = 10_000        # handled at a time
PAD = "\x02"                # marks both ends of a string
WINDOW = 24                 # letters of a window at most
PIECE = WINDOW // 2         # longer words are cut into pieces, which windows join again
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Whether a character is a gap; all from the last one on are not.
GAPS = np.array([chr(c).isspace() or chr(c) in MARKS or c == 0 for c in range(0x3001)] + [False])


def _buckets(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    mix = first * np.uint64(0x9E3779B97F4A7C15) + second
    mix = mix * np.uint64(0xC2B2AE3D27D4EB4F) + third
    return ((mix * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - 18)).astype(np.int64)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Root of the kernel of a string with itself, if no subsequence comes twice."""
    squares = sum(np.maximum(lengths + 2 - j, 0) * DECAY ** (2 * (j - 2)) for _, j in SHAPES)
    return np.sqrt(np.maximum(squares, 1e-12))


@dataclass
class StringMachine:
    """weights: per hashed subsequence; bias: of the decision value."""

    weights: np.ndarray
    bias: float

    def values(self, words: list[str]) -> np.ndarray:
        """Decision values; above zero speaks for the positive class."""
        if len(words) > BLOCK_WORDS:
            return np.concatenate([self.values(words[i:i + BLOCK_WORDS]) for i in range(0, len(words), BLOCK_WORDS)])
        index, weight, owner = subsequences(words)
        dots = np.bincount(owner, self.weights[index] * weight, len(words))
        return dots / _norms(np.fromiter(map(len, words), np.int64, len(words))) + self.bias

    def worst_windows(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """The highest value among each text's windows, and that window's letters; -1 and "" without any."""
        codes = np.frombuffer("\0".join([*texts, ""]).lower().encode("utf-32-le", "replace"), "<u4")
        kept = ~GAPS[np.minimum(codes, len(GAPS) - 1)]
        begins = kept & ~np.r_[False, kept[:-1]]
        text_of = np.cumsum(codes == 0)[begins]
        letters = codes[kept].astype(np.uint64)
        start = (np.cumsum(kept) - 1)[begins]
        values, windows = np.full(len(texts), -1.0), [""] * len(texts)
        if not len(start):
            return values, windows
        pieces = -(-np.diff(np.r_[start, len(letters)]) // PIECE)       # of each word
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, text_of = np.repeat(start, pieces) + within * PIECE, np.repeat(text_of, pieces)
        end = np.r_[start[1:], len(letters)]
        value, length = self._best_from(letters, start, end, text_of)
        order = np.lexsort((value, text_of))
        top = order[np.flatnonzero(np.r_[text_of[order][1:] != text_of[order][:-1], True])]
        for k in top:
            text = text_of[k]
            values[text] = value[k]
            windows[text] = "".join(map(chr, letters[start[k]:start[k] + length[k]].tolist()))
        return values, windows

    def _best_from(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray,
                   text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value and length of the best window that begins with each word."""
        n, pad = len(letters), np.array([ord(PAD)], np.uint64)
        padded = np.r_[np.zeros(4, np.uint64), letters, np.zeros(4, np.uint64)]
        by_first, by_last = np.zeros(n + 4), np.zeros(n + 4)
        opening, closing = np.zeros(len(start)), np.zeros(len(start))
        for i, j in SHAPES:
            decay = DECAY ** (j - 2)
            own = self.weights[_buckets(letters, padded[4 + i:4 + i + n], padded[4 + j:4 + j + n])] * decay
            by_first[:n] += own
            by_last[j:n] += own[:n - j] if n > j else 0
            opening += self.weights[_buckets(pad, padded[start + 3 + i], padded[start + 3 + j])] * decay
            closing += self.weights[_buckets(padded[end + 4 - j], padded[end + 4 - j + i], pad)] * decay
        opening -= np.r_[0, np.cumsum(by_first)][start]
        closing += np.r_[0, np.cumsum(by_last)][end]
        norms = _norms(np.arange(WINDOW + 1))
        best, length = np.full(len(start), -np.inf), np.zeros(len(start), np.int64)
        at = np.arange(len(start))
        for more in range(WINDOW):              # words after the first
            at = at[at + more < len(start)]
            size = end[at + more] - start[at]
            fits = (size <= WINDOW) & (text_of[at + more] == text_of[at])
            at, size = at[fits], size[fits]
            if not len(at):
                break
            value = (opening[at] + closing[at + more]) / norms[size]
            for short in range(1, 4):           # here both ends fall into one subsequence
                few = np.flatnonzero(size == short)
                value[few] = self._short(padded, start[at[few]] + 4, short) / norms[short]
            better = value > best[at]
            best[at[better]], length[at[better]] = value[better], size[better]
        return best + self.bias, length

    def _short(self, padded: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        pad = np.full(len(start), ord(PAD), np.uint64)
        chars = [pad, *(padded[start + k] for k in range(size)), pad]
        return sum((self.weights[_buckets(chars[k], chars[k + i], chars[k + j])] * DECAY ** (j - 2)
                    for i, j in SHAPES for k in range(size + 2 - j)), np.zeros(len(start)))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, weight, word number) of every gapped subsequence of the padded words."""
    text = "".join(f"{PAD}{w}{PAD}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    index, weight, owners = [], [], []
    for i, j in SHAPES:
        at = np.flatnonzero(np.arange(len(codes)) + j < ends)
        index.append(_buckets(codes[at], codes[at + i], codes[at + j]))
        weight.append(np.full(len(at), DECAY ** (j - 2)))
        owners.append(owner[at])
    return np.concatenate(index), np.concatenate(weight), np.concatenate(owners)


def _features(words: list[str]) -> np.ndarray:
    """Dense unit vectors over the buckets that occur, and those buckets."""
    index, weight, owner = subsequences(words)
    used, column = np.unique(index, return_inverse=True)
    dense = np.zeros((len(words), len(used)), np.float32)
    np.add.at(dense, (owner, column), weight)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-6), used


def train(words: list[str], positive: np.ndarray, weight: np.ndarray, landmarks: int = 200,
          penalty: float = 1e-4, steps: int = 300) -> StringMachine:
    """Fit on labelled words; `weight` says how much each word's label counts.

    Half of the landmarks come from either class, the heaviest words first.
    """
    positive = np.asarray(positive, bool)
    if positive.all() or not positive.any():
        return StringMachine(np.zeros(BUCKETS, np.float32), 1.0 if len(words) and positive.all() else -1.0)
    order = np.argsort(-weight, kind="stable")
    chosen = np.concatenate([order[positive[order]][:landmarks // 2],
                             order[~positive[order]][:landmarks // 2]])
    marks, buckets = _features([words[i] for i in chosen])
    spread = np.zeros(BUCKETS, np.int64) - 1
    spread[buckets] = np.arange(len(buckets))
    index, value, owner = subsequences(words)
    norms = _norms(np.fromiter(map(len, words), np.int64, len(words)))
    kernel = np.zeros((len(words), len(chosen)), np.float32)
    for at in range(0, len(words), 2000):       # a block of words at a time
        block = (owner >= at) & (owner < at + 2000) & (spread[index] >= 0)
        dense = np.zeros((min(2000, len(words) - at), len(buckets)), np.float32)
        np.add.at(dense, (owner[block] - at, spread[index[block]]), value[block])
        kernel[at:at + 2000] = dense @ marks.T / norms[at:at + 2000, None]
    eigen, vectors = np.linalg.eigh(marks @ marks.T)
    root = vectors / np.sqrt(np.maximum(eigen, 1e-3)) @ vectors.T
    inputs = np.hstack([kernel @ root, np.ones((len(words), 1))]).astype(np.float64)
    sign, cost = np.where(positive, 1.0, -1.0), weight / weight.sum()
    beta = np.zeros(inputs.shape[1])
    ridge = np.full(len(beta), penalty)
    ridge[-1] = 1e-9
    for _ in range(steps):                      # Newton steps on the squared hinge loss
        active = sign * (inputs @ beta) < 1
        x = inputs[active]
        new = np.linalg.solve(x.T @ (x * cost[active, None]) + np.diag(ridge),
                              x.T @ (sign[active] * cost[active]))
        if np.allclose(new, beta, atol=1e-7):
            break
        beta = beta + 0.7 * (new - beta)
    folded = np.zeros(BUCKETS, np.float32)
    folded[buckets] = marks.T @ (root @ beta[:-1])
    return StringMachine(folded, float(beta[-1]))

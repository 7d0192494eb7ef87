"""Semi-Markov conditional random field over runs of digit groups.

Texts hold numbers side by side: "+1 (017) 555-7713 4111 1111 1111 1111". Where
one entity ends and the next begins is only clear from whole spans. So every
span of neighbouring digit groups that could be an entity is a candidate, its
features look at the whole span, and a dynamic program over the groups picks the
best set of spans that don't overlap. An entity has at most MAX_GROUPS groups,
which keeps the program linear in the length of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

KINDS = ("ip", "card", "phone")
MAX_GROUPS = 8
GROUP = re.compile("[0-9]+")
#: What a span of each kind must look like from end to end.
SHAPES = {"ip": re.compile(r"[0-9]+(\.[0-9]+){3}"), "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
          "phone": re.compile(r"(?:\+[0-9]|\([0-9]|[0-9])[ ().0-9-]*[0-9]")}
DIGITS = {"ip": range(4, 13), "card": range(13, 20), "phone": range(9, 16)}
FEATURES = 20       # per kind


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_valid(kind: str, span: str) -> bool:
    """Whether a span of the right shape has a number that the kind allows."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in span.split("."))
    digits = "".join(GROUP.findall(span))
    return len(digits) in DIGITS[kind] and (kind != "card" or passes_luhn(digits))


@dataclass
class Candidate:
    first: int          # digit groups that it covers
    last: int
    kind: str
    start: int          # characters
    end: int
    features: np.ndarray


def candidates(text: str, groups: list[tuple[int, int]]) -> list[Candidate]:
    """Every span of neighbouring groups that may be an entity of a kind and touches no letter.

    The kinds compete: digits may be a card or a phone number without a country code.
    """
    found = []
    for i, (start, _) in enumerate(groups):
        plus = start > 0 and text[start - 1] == "+"
        opened = start > 0 and text[start - 1] == "("
        for j in range(i, min(i + MAX_GROUPS, len(groups))):
            end = groups[j][1]
            if end - start > 40:
                break
            for kind in ("phone",) if plus or opened else KINDS:
                at = start - (plus or opened)
                span = text[at:end]
                if not SHAPES[kind].fullmatch(span) or not is_valid(kind, span):
                    continue
                before, after = text[at - 1:at], text[end:end + 1]
                if before.isalnum() or after.isalnum():
                    continue
                found.append(Candidate(i, j, kind, at, end, _features(kind, span, before, after, text, end)))
    return found


def _features(kind: str, span: str, before: str, after: str, text: str, end: int) -> np.ndarray:
    """What a whole span looks like, in the block of its kind."""
    sizes = [len(g) for g in GROUP.findall(span)]
    marks = set(re.sub("[0-9+]", "", span))
    own = [1, len(sizes) == 1, len(sizes) == 4, len(sizes) > 5, len(set(sizes)) == 1, max(sizes) >= 13,
           len(marks) <= 1, span.count("(") == span.count(")"), sum(sizes) in (11, 16), min(sizes) == 1,
           before in ("", " ", "\n"), after in ("", " ", "\n"), after in (".", "-") and text[end + 1:end + 2].isdigit(),
           before in (".", "-"), sizes[-1] == 4, sizes[-1] < 3,
           span[0] == "+", span[0] == "(", span[0] == "0", sizes[0] == 4]
    out = np.zeros(FEATURES * len(KINDS))
    at = KINDS.index(kind) * FEATURES
    out[at:at + FEATURES] = own
    return out


def _by_last(found: list[Candidate], n: int) -> list[list[int]]:
    ending = [[] for _ in range(n)]
    for k, c in enumerate(found):
        ending[c.last].append(k)
    return ending


def decode(found: list[Candidate], n: int, weights: np.ndarray) -> list[Candidate]:
    """The best-scoring set of candidates that don't overlap, among n groups."""
    best, back, ending = [0.0], [], _by_last(found, n)
    for j in range(n):
        score, chosen = best[j], None
        for k in ending[j]:
            own = best[found[k].first] + float(weights @ found[k].features)
            if own > score:
                score, chosen = own, k
        best.append(score)
        back.append(chosen)
    out, j = [], n
    while j:
        k = back[j - 1]
        if k is None:
            j -= 1
        else:
            out.append(found[k])
            j = found[k].first
    return out[::-1]


def _expected(found: list[Candidate], n: int, weights: np.ndarray) -> np.ndarray:
    """Probability of each candidate, summed over all ways to cut the groups."""
    scores = [float(weights @ c.features) for c in found]
    ending = _by_last(found, n)
    ahead = [0.0]
    for j in range(n):
        ahead.append(np.logaddexp.reduce([ahead[j]] + [ahead[found[k].first] + scores[k] for k in ending[j]]))
    behind = [0.0] * (n + 1)
    starting = [[] for _ in range(n)]
    for k, c in enumerate(found):
        starting[c.first].append(k)
    for i in reversed(range(n)):
        behind[i] = np.logaddexp.reduce([behind[i + 1]] + [behind[found[k].last + 1] + scores[k] for k in starting[i]])
    return np.exp([ahead[c.first] + s + behind[c.last + 1] - ahead[n] for c, s in zip(found, scores, strict=True)])


def train(examples: list[tuple[list[Candidate], int, set[tuple[str, int, int]]]], steps: int = 40,
          penalty: float = 0.01) -> np.ndarray:
    """Weights from (candidates, number of groups, true spans), by gradient steps on the likelihood."""
    weights = np.zeros(FEATURES * len(KINDS))
    seen = np.full(len(weights), 1e-6)
    for _ in range(steps):
        slope = -penalty * weights
        for found, n, true in examples:
            is_true = np.array([(c.kind, c.start, c.end) in true for c in found], float)
            slope += (is_true - _expected(found, n, weights)) @ np.array([c.features for c in found]) / len(examples)
        seen += slope ** 2
        weights = weights + 0.5 * slope / np.sqrt(seen)
    return weights

"""A semi-Markov conditional random field over short token sequences.

A labelling cuts a sequence into segments: entities of up to MAX_TOKENS tokens with a type,
and single tokens outside any. A segment's score is a weight per type for each feature that
holds for its whole span; the field is trained on the likelihood of correct labellings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Above the longest written-out forms: an address of five names with its signs in spaced
#: brackets has 17 tokens, a card number in single digits up to 19.
MAX_TOKENS = 20
#: Tokens whose spans are scored at once, which bounds the memory of long sequences.
BLOCK = 256

#: (first token, token after the last, type); type 0 is "no entity".
Segment = tuple[int, int, int]


class SemiMarkovField:
    """``spans(tokens, low, high)`` gives the candidates (first token, token after the last) whose
    last token is one of ``low`` to ``high - 1``, by end and then start, and their features.
    Every single token is a candidate; of longer spans, only those that can be an entity."""

    def __init__(self, types: int, spans: Callable[[list[str], int, int], tuple[list[tuple[int, int]], np.ndarray]], size: int):
        self.spans = spans
        self.weights = np.zeros((size, types + 1))

    def _scores(self, spans: list[tuple[int, int]], active: np.ndarray) -> np.ndarray:
        scores = active @ self.weights
        scores[[j - i > 1 for i, j in spans], 0] = -np.inf
        return scores

    def best(self, tokens: list[str]) -> list[Segment]:
        """The entities of the highest-scoring labelling, found by dynamic programming."""
        value, back = [0.0] + [-np.inf] * len(tokens), [(0, 0)] * (len(tokens) + 1)
        for low in range(0, len(tokens), BLOCK):
            spans, active = self.spans(tokens, low, min(low + BLOCK, len(tokens)))
            scores = self._scores(spans, active)
            for (i, j), score, label in zip(spans, scores.max(axis=1), scores.argmax(axis=1)):
                if value[i] + score > value[j]:
                    value[j], back[j] = value[i] + score, (i, int(label))
        found, j = [], len(tokens)
        while j:
            i, label = back[j]
            if label:
                found.append((i, j, label))
            j = i
        return found[::-1]

    def slope(self, spans: list[tuple[int, int]], active: np.ndarray, truth: list[Segment], n: int) -> np.ndarray:
        """How the log likelihood of ``truth`` (its entities) changes with the weights."""
        scores = self._scores(spans, active)
        total = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for (i, j), score in zip(spans, total):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + score)
        for (i, j), score in zip(reversed(spans), total[::-1]):
            behind[i] = np.logaddexp(behind[i], behind[j] + score)
        first, last = np.array(spans).T
        chance = np.exp(ahead[first][:, None] + scores + behind[last][:, None] - ahead[n])
        outside = set(range(n)) - {k for i, j, _ in truth for k in range(i, j)}
        own = np.zeros_like(chance)
        at = {span: k for k, span in enumerate(spans)}
        for i, j, label in [*truth, *((k, k + 1, 0) for k in outside)]:
            own[at[i, j], label] = 1
        return active.T @ (own - chance)

    def train(self, examples: list[tuple[list[str], list[Segment]]], rounds: int = 6, rate: float = 0.3) -> None:
        """Adaptive-rate gradient ascent, with a slight pull of every weight to zero."""
        ready = [(*self.spans(tokens, 0, len(tokens)), truth, len(tokens)) for tokens, truth in examples]
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            for spans, active, truth, n in ready:
                slope = self.slope(spans, active, truth, n) - 1e-4 * self.weights
                squares += slope**2
                self.weights += rate * slope / np.sqrt(squares)

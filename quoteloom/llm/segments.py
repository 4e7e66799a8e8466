"""Find all maximal-scoring segments in a sequence of scores and estimate their statistical significance."""

from dataclasses import dataclass
from math import exp, expm1, log
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    """A segment, its prefix sums before and after, and the index of the nearest earlier one with a smaller ``low``."""

    start: int
    stop: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find the top-scoring segment and, recursively, those on either side, in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start = i
        low = prefix_sums[i]
        high = prefix_sums[i + 1]
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            prev = candidates[prev_idx]
            del candidates[prev_idx:]
            start = prev.start
            low = prev.low
            prev_idx = prev.lower
        candidates.append(_Candidate(start, i + 1, low, high, prev_idx))
    return [
        Segment(candidate.start, candidate.stop, float(candidate.high - candidate.low))
        for candidate in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model in which ``n`` background tokens have ``rate * n * exp(-decay * s)`` expected segments scoring >= ``s``.

    The maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(
        cls, n_tokens: int, n_segments: int, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to background text by maximum likelihood, adding one pseudo-segment of score 1 so a fit always exists."""
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log p-value of a segment scoring at least ``score`` in ``n_tokens`` of background text."""
        log_expected = log(self.rate * n_tokens) - self.decay * score
        # Far in the tail the p-value equals the expected count, so stay in log space to avoid underflow.
        return -log_expected if log_expected < -40 else -log(-expm1(-exp(log_expected)))

"""NumPy ranking and NDCG for a batch of complete requests within a task."""

from __future__ import annotations

import numpy as np


class RankingGroups:
    """Query group layout for deduplicated offers sorted by request, then by variant.

    ``request`` holds contiguous 0-based request indices. Ranking only permutes offers within a
    request, so ``request``, ``place`` (0-based rank) and ``starts`` are valid for any ranking.
    """

    def __init__(self, request_idx: np.ndarray, is_deal: np.ndarray) -> None:
        self.request, self.deal = request_idx, is_deal
        self.deals = np.bincount(request_idx[is_deal], minlength=request_idx[-1] + 1)
        self.starts = np.flatnonzero(np.diff(request_idx, prepend=-1))
        self.place = np.arange(len(request_idx)) - self.starts[request_idx]

    def best_first(self, scores: np.ndarray) -> np.ndarray:
        """Return indices that sort each request by descending score, then ascending variant."""
        # Complex numbers sort by real part first, and sorting them is much faster than lexsort.
        sort_key = np.empty(len(scores), complex)
        sort_key.real, sort_key.imag = self.request, -scores
        return np.argsort(sort_key, kind="stable")

    def ideal(self, cutoff: int) -> np.ndarray:
        """Return each request's ideal DCG, which is positive even for requests without deals."""
        return np.cumsum(dcg_discounts(cutoff)).take(self.deals - 1, mode="clip")

    def ndcg(self, ranked_labels: np.ndarray, k: int) -> np.ndarray:
        """Compute each request's NDCG@k from labels in ranked order; 0 if it has no deals."""
        deal_idx = np.flatnonzero(ranked_labels)
        gains = dcg_discounts(k).take(self.place[deal_idx], mode="clip")
        return np.bincount(self.request[deal_idx], gains, len(self.deals)) / self.ideal(
            k
        )


def dcg_discounts(cutoff: int) -> np.ndarray:
    """Return the DCG discount for each rank up to the cutoff, then a 0 for all later ranks."""
    return np.append(1 / np.log2(np.arange(cutoff) + 2), 0)

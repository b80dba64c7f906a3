"""The best few of many scored rows, kept up to date while more rows are scored."""

from __future__ import annotations

import numpy as np


def keep_best(best: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rows of each line of ``best`` and ``scores``, by score and then smallest id, as many as ``best`` has.

    ``ids`` belongs to the columns of ``scores`` and is sorted. Minus infinity stands for no row. ``scores`` is used up.
    """
    lines, found, found_ids = np.arange(len(scores)), [best], [best_ids]
    for _ in range(min(best.shape[1], scores.shape[1])):
        at = scores.argmax(axis=1)  # the first of equal ones
        found.append(scores[lines, at][:, None])
        found_ids.append(ids[at][:, None])
        scores[lines, at] = -np.inf
    both, both_ids = np.hstack(found), np.hstack(found_ids)
    order = np.lexsort((both_ids, -both), axis=-1)[:, :best.shape[1]]
    return np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)

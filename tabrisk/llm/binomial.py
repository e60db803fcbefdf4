"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np


def _binomial_log_cdf(successes: int, trials: int, success_prob: float) -> np.ndarray:
    """Return log P(X <= k) for each k from 0 to ``successes``, inclusive."""
    k = np.arange(successes + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))]
    )
    return np.logaddexp.accumulate(
        log_coefficients
        + k * math.log(success_prob)
        + (trials - k) * math.log1p(-success_prob)
    )


def min_successes_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest number of successes that is reached with probability at least ``1 - alpha``."""
    if success_prob >= 1:
        return trials
    return int(
        np.searchsorted(
            _binomial_log_cdf(trials, trials, success_prob),
            math.log(alpha),
            side="right",
        )
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    while successes < trials and high - low > 1e-12:
        mid = (low + high) / 2
        if _binomial_log_cdf(successes, trials, mid)[-1] > math.log(alpha):
            low = mid
        else:
            high = mid
    return high

"""Good-Turing discounting, which reserves probability mass for unseen n-grams."""

from collections.abc import Sequence

import numpy as np

# Katz's threshold: higher counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5

# Discount reliable counts slightly, so a context with only such counts does not give unseen words zero probability.
_RELIABLE_DISCOUNT = 0.01


def good_turing_discounts(count_of_counts: Sequence[int]) -> list[float]:
    """Return the discount for each count from 0 to ``MAX_DISCOUNTED_COUNT``, followed by one for all higher counts.

    ``count_of_counts[r]`` is the number of n-grams seen r times, for r up to the threshold plus one. The threshold is
    lowered until every discounted count is positive and below its original value. If no threshold qualifies, low
    counts fall back to absolute discounting.
    """
    for threshold in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if all(count_of_counts[1 : threshold + 2]):
            correction = (
                (threshold + 1) * count_of_counts[threshold + 1] / count_of_counts[1]
            )
            counts = range(1, threshold + 1)
            raw_discounts = [
                count
                - (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
                for count in counts
            ]
            if all(
                0 < discount < count * (1 - correction)
                for count, discount in zip(counts, raw_discounts, strict=True)
            ):
                reliable_discounts = [_RELIABLE_DISCOUNT] * (
                    MAX_DISCOUNTED_COUNT + 1 - threshold
                )
                return [
                    0.0,
                    *(discount / (1 - correction) for discount in raw_discounts),
                    *reliable_discounts,
                ]
    absolute_discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return [0.0, *[absolute_discount] * MAX_DISCOUNTED_COUNT, _RELIABLE_DISCOUNT]


def discounted_mass(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Return the mass that discounting subtracts from each count."""
    return np.take(discounts, counts, mode="clip")

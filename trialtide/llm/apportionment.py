"""Budget allocation across sources: capped real-valued targets and integer Sainte-Lague apportionment."""

import heapq

import numpy as np


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, redistributing any excess over a cap to the uncapped sources.

    If every source with a nonzero weight is capped, the targets sum to less than the budget.
    """
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        budget_per_weight = (
            (budget - caps[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, caps, weights * budget_per_weight)
        if (targets <= caps).all():
            return targets
        is_capped |= targets > caps


def sainte_lague(votes: np.ndarray, num_seats: int, limits: np.ndarray) -> np.ndarray:
    """Assign each seat to the party with the highest quotient votes / (2 * allocated seats + 1), up to its limit.

    Ties go to the lowest party index. Increasing `num_seats` never reduces an allocation (house monotonicity), so
    the differences between results for increasing totals are quotas that do not accumulate rounding error.
    """
    # Use a common divisor to bulk-allocate the seats that the quotients would assign first.
    seats_per_vote = (
        max(0, num_seats - len(votes)) / votes.sum() if votes.any() else 0.0
    )
    allocated = np.minimum(
        np.floor(votes * seats_per_vote + 0.5).astype(np.int64), limits
    )
    quotient_heap = [
        (-votes[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero((allocated < limits) & (votes > 0))
    ]
    heapq.heapify(quotient_heap)
    for _ in range(num_seats - allocated.sum()):
        if not quotient_heap:
            break
        _, party = heapq.heappop(quotient_heap)
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * allocated[party] + 1), party)
            )
    return allocated

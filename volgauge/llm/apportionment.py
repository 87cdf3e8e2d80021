"""Budget allocation across sources: capped fractional shares and integer Sainte-Laguë apportionment."""

import heapq
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def sainte_lague(votes: Sequence[int], seats: int) -> list[int]:
    """Allocate seats by highest quotient ``votes / (2 * seats won + 1)``, breaking ties by lowest party index.

    Increasing ``seats`` never reduces a party's allocation. Quotients above a conservative divisor are awarded in
    bulk, so the running time does not grow with the number of seats.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    bulk_seats = max(0, seats - len(votes))
    allocation = [
        (2 * party_votes * bulk_seats + total_votes) // (2 * total_votes)
        for party_votes in votes
    ]

    def make_heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * allocation[party] + 1), party

    heap = sorted(map(make_heap_entry, range(len(votes))))
    for _ in range(seats - sum(allocation)):
        _, party = heap[0]
        allocation[party] += 1
        heapq.heapreplace(heap, make_heap_entry(party))
    return allocation

"""A grouping genetic algorithm for bin packing, based on Falkenauer (1996).

Each gene is a whole bin. Items of equal length are interchangeable, so a bin is represented by its pattern (a tuple of
item lengths) and a packing maps each pattern to a bin count. The size of a packing therefore depends on the capacity
rather than on the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from random import Random

import numpy as np

Bin = tuple[int, ...]
Packing = Counter[Bin]

INJECTED_KINDS = 12
MUTATED_KINDS = 6


def fitness(packing: Packing) -> tuple[int, int]:
    """Score by bin count (lower is better). Ties favour uneven fill, as a nearly empty bin is easier to eliminate."""
    return packing.total(), -sum(
        n * sum(pattern) ** 2 for pattern, n in packing.items()
    )


def best_fit(
    packing: Packing, item_counts: Mapping[int, int], capacity: int
) -> Packing:
    """Add `item_counts` (length to count) by best-fit decreasing: longest item first, into the fullest bin it fits."""
    bins_by_slack: dict[int, list[tuple[Bin, int]]] = defaultdict(list)
    slack_mask = 0  # Bit r is set while some bin has a remaining capacity of exactly r.

    def add_bins(pattern: Bin, n: int) -> None:
        nonlocal slack_mask
        if pattern and n:
            slack = capacity - sum(pattern)
            bins_by_slack[slack].append((pattern, n))
            slack_mask |= 1 << slack

    for pattern, n in packing.items():
        add_bins(pattern, n)
    for length, n_remaining in sorted(item_counts.items(), reverse=True):
        while n_remaining:
            if feasible_mask := slack_mask >> length:
                slack = length + (feasible_mask & -feasible_mask).bit_length() - 1
                pattern, n_bins = bins_by_slack[slack].pop()
                if not bins_by_slack[slack]:
                    slack_mask ^= 1 << slack
            else:
                slack, pattern, n_bins = capacity, (), n_remaining
            items_per_bin = min(slack // length, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            add_bins(pattern, n_bins - n_filled)
            add_bins(
                tuple(sorted(pattern + (length,) * items_per_bin, reverse=True)),
                n_filled,
            )
            n_remaining -= items_per_bin * n_filled
    packed = Counter()
    for bins in bins_by_slack.values():
        for pattern, n in bins:
            packed[pattern] += n
    return packed


def build_full_bins(
    item_counts: Mapping[int, int], capacity: int, rng: Random
) -> tuple[Packing, Counter[int]]:
    """Fill bins exactly with the longest items plus up to two others. Return the bins and the leftover items."""
    available = np.zeros(capacity + 1, np.int64)
    available[list(item_counts)] = list(item_counts.values())
    packing, leftovers = Counter(), Counter()
    for longest in sorted(item_counts, reverse=True):
        while available[longest]:
            base = (longest,) * min(
                int(available[longest]), max(1, capacity // longest - 1)
            )
            slack = capacity - sum(base)
            available[longest] -= len(base)
            complement = _find_complement(available, slack, rng)
            available[longest] += len(base)
            if complement is None:
                leftovers[longest], available[longest] = int(available[longest]), 0
                break
            pattern = tuple(sorted(base + complement, reverse=True))
            n_bins = min(
                int(available[length]) // pattern.count(length)
                for length in set(pattern)
            )
            packing[pattern] += n_bins
            np.subtract.at(available, list(pattern), n_bins)
    return packing, leftovers


def _find_complement(available: np.ndarray, slack: int, rng: Random) -> Bin | None:
    """Return up to two available lengths that sum to `slack`, or None. Pair sampling is weighted by availability."""
    if slack == 0 or available[slack]:
        return (slack,) if slack else ()
    shorter = np.arange(1, slack // 2 + 1)
    cum_weights = np.cumsum(
        np.minimum(available[shorter], available[slack - shorter])
        // (1 + (2 * shorter == slack))
    )
    if not cum_weights.any():
        return None
    sampled_length = int(
        shorter[np.searchsorted(cum_weights, rng.randrange(cum_weights[-1]), "right")]
    )
    return slack - sampled_length, sampled_length


def crossover(receiver: Packing, donor: Packing, capacity: int, rng: Random) -> Packing:
    """Inject some of the donor's fullest bins, unpack bins that duplicate their items, and best-fit the freed items."""
    donor_only = donor - receiver
    fullest = sorted(donor_only, key=lambda pattern: (-sum(pattern), rng.random()))[
        : (len(donor_only) + 1) // 2
    ]
    selected = rng.sample(fullest, min(len(fullest), rng.randint(1, INJECTED_KINDS)))
    injected = Counter(
        {pattern: rng.randint(1, donor_only[pattern]) for pattern in selected}
    )

    child = receiver.copy()
    surplus = _count_items(injected)
    overlapping = [
        pattern for pattern in child if not surplus.keys().isdisjoint(pattern)
    ]
    for pattern in sorted(overlapping, key=sum):
        n_needed = max(
            -(-surplus[length] // pattern.count(length)) for length in set(pattern)
        )
        if (n_removed := min(n_needed, child[pattern])) > 0:
            child[pattern] -= n_removed
            surplus.subtract(_count_items({pattern: n_removed}))
    child.update(injected)
    return best_fit(child, -surplus, capacity)


def mutate(packing: Packing, capacity: int, rng: Random) -> Packing:
    """Remove the emptiest bins and a random sample of underfilled bins, then repack their items."""
    underfilled = sorted(
        (pattern for pattern in packing if sum(pattern) < capacity), key=sum
    )
    selected = underfilled[:1] + rng.sample(
        underfilled, min(len(underfilled), MUTATED_KINDS)
    )
    removed_bins = Counter({pattern: packing[pattern] for pattern in selected})
    full_bins, leftovers = build_full_bins(_count_items(removed_bins), capacity, rng)
    return best_fit(packing - removed_bins + full_bins, leftovers, capacity)


def _count_items(packing: Mapping[Bin, int]) -> Counter[int]:
    item_counts = Counter()
    for pattern, n in packing.items():
        for length in pattern:
            item_counts[length] += n
    return item_counts


def init_population(
    item_counts: Mapping[int, int], capacity: int, size: int, rng: Random
) -> list[Packing]:
    """Build the initial population. It includes best-fit decreasing, so the result is never worse than that baseline."""
    randomized = (
        best_fit(*build_full_bins(item_counts, capacity, rng), capacity)
        for _ in range(size - 1)
    )
    return [best_fit(Counter(), item_counts, capacity), *randomized]


def evolve(
    population: list[Packing], capacity: int, size: int, n_offspring: int, rng: Random
) -> list[Packing]:
    """Generate `n_offspring` children using tournament selection and return the `size` fittest packings, best first."""
    by_fitness = {fitness(packing): packing for packing in population}
    for _ in range(n_offspring):
        scores = sorted(by_fitness)[:size]
        by_fitness = {score: by_fitness[score] for score in scores}
        child = crossover(
            by_fitness[min(rng.choices(scores, k=2))],
            by_fitness[rng.choice(scores)],
            capacity,
            rng,
        )
        if rng.random() < 0.5:
            child = mutate(child, capacity, rng)
        by_fitness.setdefault(fitness(child), child)
    return [by_fitness[score] for score in sorted(by_fitness)[:size]]

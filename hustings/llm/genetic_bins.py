"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. An island evolves a small population of packings of the same items.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from itertools import chain

# A bin is a (load, item indexes) tuple. A packing is a list of bins sorted by ascending load.
Bin = tuple[int, tuple[int, ...]]
Packing = list[Bin]

_INJECTED_BINS = 4
_DISSOLVED_BINS = 6
_REFILLED_BINS = 150


class Island:
    """A population of packings for items with the given ``lengths``, each at most ``capacity``."""

    def __init__(self, lengths: Sequence[int], capacity: int, seed: str):
        self.lengths, self.capacity = lengths, capacity
        self.population: list[Packing] = []
        self._random = random.Random(seed)
        n_large_items = sum(2 * length > capacity for length in lengths)
        self.fewest_possible = max(-(-sum(lengths) // capacity), n_large_items)

    def _bin(self, items: Iterable[int]) -> Bin:
        items = tuple(sorted(items))
        return sum(map(self.lengths.__getitem__, items)), items

    def _longest_first(self, items: Iterable[int]) -> list[int]:
        return sorted(items, key=self.lengths.__getitem__, reverse=True)

    def best_fit(self, bins: Iterable[Bin], items: Iterable[int]) -> Packing:
        """Place each item in the fullest bin with enough space, opening a new bin if needed."""
        packing = sorted(bins)
        for item in items:
            length = self.lengths[item]
            n_feasible = bisect_left(packing, (self.capacity - length + 1,))
            load, bin_items = packing.pop(n_feasible - 1) if n_feasible else (0, ())
            insort(packing, (load + length, tuple(sorted((*bin_items, item)))))
        return packing

    def _fullest_bin(self, items: list[int]) -> tuple[Bin, list[int]]:
        """Return the fullest bin by subset sum, preferring long items, and the remaining items."""
        items = self._longest_first(items)
        capacity_mask = (2 << self.capacity) - 1
        reachable = [1]
        for item in items:
            reachable.append(
                (reachable[-1] | reachable[-1] << self.lengths[item]) & capacity_mask
            )
            if reachable[-1] >> self.capacity:
                break
        remaining_load = reachable.pop().bit_length() - 1
        selected = []
        for index in reversed(range(len(reachable))):
            if not reachable[index] >> remaining_load & 1:
                selected.append(items.pop(index))
                remaining_load -= self.lengths[selected[-1]]
        return self._bin(selected), items

    def crossover(
        self, recipient: Packing, donor: Packing
    ) -> tuple[Packing, list[int]]:
        """Inject some of the donor's fullest bins, dropping recipient bins that share their items.

        Returns the child's bins and the items displaced from the dropped bins.
        """
        recipient_genes = set(recipient)
        new_genes = [
            gene for gene in donor[len(donor) // 2 :] if gene not in recipient_genes
        ]
        child = self._random.sample(new_genes, min(len(new_genes), _INJECTED_BINS))
        injected = set(chain.from_iterable(items for _, items in child))
        displaced = []
        for gene in recipient:
            if injected.isdisjoint(gene[1]):
                child.append(gene)
            else:
                displaced += [item for item in gene[1] if item not in injected]
        return sorted(child), displaced

    def mutate(
        self, bins: Packing, unassigned: list[int]
    ) -> tuple[list[Bin], list[int]]:
        """Unpack the least-loaded bins, then refill others by swapping with unassigned items."""
        n_open = bisect_left(bins, (self.capacity,))
        n_removed = min(n_open, self._random.randint(1, _DISSOLVED_BINS))
        unassigned = [
            *unassigned,
            *chain.from_iterable(items for _, items in bins[:n_removed]),
        ]
        bins, n_open = bins[n_removed:], n_open - n_removed
        for index in self._random.sample(range(n_open), min(n_open, _REFILLED_BINS)):
            bins[index], unassigned = self._fullest_bin([*bins[index][1], *unassigned])
        return bins, unassigned

    def admit(self, bins: Iterable[Iterable[int]]) -> None:
        """Add a packing from an earlier epoch or from another island."""
        self._rank(sorted(map(self._bin, bins)))

    def _rank(self, packing: Packing) -> None:
        """Insert a new packing by rank: fewer bins, then uneven loads (closer to freeing a bin)."""
        if packing not in self.population:
            insort(
                self.population,
                packing,
                key=lambda p: (len(p), -sum(b[0] ** 2 for b in p)),
            )

    def found(self, population_size: int) -> None:
        """Initialize the population with best-fit decreasing and slightly perturbed item orders."""
        for i in range(population_size):
            perturbed = [
                n * self._random.uniform(1, 1 + 0.05 * i) for n in self.lengths
            ]
            order = sorted(
                range(len(perturbed)), key=perturbed.__getitem__, reverse=True
            )
            self._rank(self.best_fit([], order))

    def evolve(self, population_size: int, n_children: int) -> None:
        """Add offspring one at a time, keeping the fittest; stop at the bin count's lower bound."""
        for _ in range(n_children):
            if len(self.population[0]) == self.fewest_possible:
                break
            ranks = range(len(self.population))
            recipient = self.population[min(self._random.choices(ranks, k=len(ranks)))]
            bins, unassigned = self.mutate(
                *self.crossover(recipient, self._random.choice(self.population))
            )
            self._rank(self.best_fit(bins, self._longest_first(unassigned)))
            del self.population[population_size:]

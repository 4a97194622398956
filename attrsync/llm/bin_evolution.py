"""A single island of an island-model grouping genetic algorithm for bin packing, where each gene is a whole bin.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A *packing* is an array that maps
each item to its bin ID. Bin IDs are consecutive and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_DISPLACED = -1
_INJECTED_BINS = 4
_DISSOLVED_BINS = 3


class Island:
    """Evolves a population of packings. Item ``lengths`` must be sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, which are closer to eliminating a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_possible(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        ascending = self.lengths[::-1]
        prefix_sums = np.append(0, ascending.cumsum())
        thresholds = np.append(0, np.unique(ascending[2 * ascending <= self.capacity]))
        start = np.searchsorted(ascending, thresholds)
        stop = np.searchsorted(ascending, self.capacity - thresholds, "right")
        volume_bounds = (
            len(ascending)
            - stop
            - (prefix_sums[start] - prefix_sums[stop]) // self.capacity
        )
        return int(
            max(volume_bounds.max(), np.count_nonzero(2 * ascending > self.capacity))
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from one best-fit decreasing packing and others that favour exact fills.

        Including best-fit decreasing guarantees that the final result is no worse than that baseline.
        """
        unassigned = np.full(len(self.lengths), _DISPLACED, np.int32)
        return [
            self.best_fit(unassigned),
            *(self._exact_fills() for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the top ``population_size`` packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_possible()
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population_size]
            if costs[0][0] <= lower_bound:
                break
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            *tournament, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                packings_by_cost[costs[min(tournament)]],
                packings_by_cost[costs[donor_rank]],
            )
            for packing in (child, self.mutate(child)):
                packings_by_cost[self.cost(packing)] = packing
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop overlapping ``receiver`` bins, and reinsert the displaced items."""
        donor_loads = self.fills(donor)
        # A donor bin is only worth injecting if it is fuller than every receiver bin that it overlaps.
        max_overlap_loads = np.zeros(len(donor_loads), np.int64)
        np.maximum.at(max_overlap_loads, donor, self.fills(receiver)[receiver])
        candidate_bins = np.flatnonzero(donor_loads > max_overlap_loads)
        sampled = self.random.permutation(candidate_bins)[: 2 * _INJECTED_BINS]
        is_injected = np.isin(
            donor,
            sampled[np.argsort(-donor_loads[sampled], kind="stable")[:_INJECTED_BINS]],
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), _DISPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._repair(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random bins weighted by free space, then reinsert their items."""
        free_space = self.capacity - self.fills(packing)
        sampled = np.argsort(free_space * self.random.random(len(free_space)))[
            -_DISSOLVED_BINS:
        ]
        return self._repair(
            np.where(
                np.isin(packing, [free_space.argmax(), *sampled]), _DISPLACED, packing
            )
        )

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Swap displaced items with shorter ones where this gives a tighter fit, then assign the rest by best fit."""
        is_used = np.append(np.bincount(packing + 1)[1:] > 0, False)
        packing = np.where(is_used, is_used.cumsum() - 1, _DISPLACED).astype(np.int32)[
            packing
        ]
        free_space = np.append(self.capacity - self.fills(packing), 0)
        for item in np.flatnonzero(packing == _DISPLACED):
            while True:
                load_increase = self.lengths[item] - self.lengths[item:]
                remaining = free_space[packing[item:]] - load_increase
                candidates = np.flatnonzero((load_increase > 0) & (remaining >= 0))
                if not len(candidates):
                    break
                best_offset = candidates[remaining[candidates].argmin()]
                free_space[packing[item + best_offset]] = remaining[best_offset]
                packing[item], packing[item + best_offset] = (
                    packing[item + best_offset],
                    _DISPLACED,
                )
                item += best_offset
        return self.best_fit(packing)

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each displaced item, longest first, to the fullest bin with enough space, or to a new bin."""
        free_space = self.capacity - self.fills(packing)
        displaced = np.flatnonzero(packing == _DISPLACED)
        usable_bins = np.flatnonzero(
            free_space >= self.lengths[displaced].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        for item, length in zip(displaced.tolist(), self.lengths[displaced].tolist()):
            index = bisect_left(open_bins, (length,))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        return packing

    def _exact_fills(self) -> np.ndarray:
        """Start each bin with the longest remaining item, then add the one or two items that minimize free space.

        Remaining lengths are stored in a bitset and its reverse, so one bitwise AND finds all pairs with a given sum.
        """
        capacity = self.capacity
        items_by_length = defaultdict(list)
        for item, length in enumerate(self.lengths.tolist()):
            items_by_length[length].append(item)
        bitset = sum(1 << length for length in items_by_length)
        reversed_bitset = sum(1 << capacity - length for length in items_by_length)
        packing = np.empty(len(self.lengths), np.int32)
        bin_id = 0
        remaining = capacity
        tolerance = int(self.random.integers(capacity // 128 + 1))
        while bitset:
            length = (bitset % (2 << remaining)).bit_length() - 1
            if length < 0:
                bin_id, remaining = bin_id + 1, capacity
                continue
            if remaining < capacity:
                min_length = (bitset & -bitset).bit_length() - 1
                for pair_sum in range(
                    min(remaining, 2 * length),
                    max(length + tolerance, 2 * min_length - 1),
                    -1,
                ):
                    if pair_mask := (
                        bitset & reversed_bitset >> capacity - pair_sum
                    ) % (2 << pair_sum // 2):
                        length = pair_mask.bit_length() - 1
                        break
            packing[items_by_length[length].pop()], remaining = (
                bin_id,
                remaining - length,
            )
            if not items_by_length[length]:
                bitset = bitset ^ 1 << length
                reversed_bitset = reversed_bitset ^ 1 << capacity - length
        return packing

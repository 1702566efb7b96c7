"""A single island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, with bins numbered consecutively from 0. Genes
are whole bins rather than items, so offspring inherit which items are packed together.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

MAX_INJECTED_BINS = 12
MAX_DISSOLVED_BINS = 4
ORDER_NOISE = 0.15


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random generator, so each island searches differently."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``packings``, or a new population if empty, and return up to ``size``, best first.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        population = self._survivors(packings, size) or [self._first_packing(noise=0)]
        for _ in range(generations):
            if self.cost(population[0])[0] <= self.fewest_bins():
                break
            population += [
                self._first_packing(ORDER_NOISE) for _ in range(size - len(population))
            ]
            recipients = self.random.integers(size, size=(size, 2)).min(axis=1)
            donors = self.random.integers(size, size=size)
            children = [
                self.crossover(population[r], population[d])
                for r, d in zip(recipients, donors)
            ]
            population = self._survivors(population + children, size)
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favoring fewer bins, then uneven loads (closer to emptying a bin)."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count, from total size and items over half capacity."""
        size_bound = -(-int(self.sizes.sum()) // self.capacity)
        return max(size_bound, int((2 * self.sizes > self.capacity).sum()))

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the recipient.

        Recipient bins that contain any injected item are removed, along with a few underfilled bins
        as a mutation. The displaced items are reinserted by best fit.
        """
        is_injected = np.isin(donor, self._well_filled_bins(donor, recipient))
        removed_bins = np.concatenate(
            [recipient[is_injected], self._loose_bins(recipient)]
        )
        child = np.where(is_injected, donor + recipient.max() + 1, recipient)
        is_placed = is_injected | ~np.isin(recipient, removed_bins)
        is_bin_used = np.bincount(child[is_placed], minlength=1) > 0
        child[is_placed] = (np.cumsum(is_bin_used) - 1)[child[is_placed]]
        return self._best_fit(child, is_placed, ORDER_NOISE * self.random.random())

    def _well_filled_bins(self, donor: np.ndarray, recipient: np.ndarray) -> np.ndarray:
        """Sample from the donor's fuller bins, favoring items in underfilled recipient bins."""
        loads = self._fills(donor)
        recipient_slack = np.bincount(
            donor, (self.capacity - self._fills(recipient))[recipient]
        )
        return self._draw(
            (loads >= np.median(loads)) * (recipient_slack + 1), MAX_INJECTED_BINS
        )

    def _loose_bins(self, packing: np.ndarray) -> np.ndarray:
        return self._draw(
            self.capacity - self._fills(packing) + 1e-3, MAX_DISSOLVED_BINS
        )

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        num_samples = self.random.integers(1, max_samples + 1)
        return self.random.choice(len(weights), num_samples, p=weights / weights.sum())

    def _first_packing(self, noise: float) -> np.ndarray:
        is_placed = np.zeros(len(self.sizes), bool)
        return self._best_fit(np.zeros(len(self.sizes), np.int64), is_placed, noise)

    def _best_fit(
        self, packing: np.ndarray, is_placed: np.ndarray, noise: float
    ) -> np.ndarray:
        """Assign the unplaced items by best-fit decreasing, with noise added to the sort order."""
        slack = self.capacity - np.bincount(
            packing[is_placed], self.sizes[is_placed]
        ).astype(np.int64)
        open_bin_ids = np.flatnonzero(slack)
        open_bins = sorted(zip(slack[open_bin_ids].tolist(), open_bin_ids.tolist()))
        num_bins = len(slack)
        items = np.flatnonzero(~is_placed)
        noisy_sizes = self.sizes[items] * self.random.normal(1, noise, len(items))
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        for item, size in zip(items.tolist(), self.sizes[items].tolist()):
            best_idx = bisect_left(open_bins, (size, 0))
            if best_idx == len(open_bins):
                open_bins.append((self.capacity, num_bins))
                num_bins += 1
            free_space, bin_id = open_bins.pop(best_idx)
            packing[item] = bin_id
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes).astype(np.int64)

    def _survivors(self, packings: list[np.ndarray], size: int) -> list[np.ndarray]:
        """Select the fittest packings, deduplicated by cost to preserve population diversity."""
        by_cost = {self.cost(packing): packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

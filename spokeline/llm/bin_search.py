"""Bin packing for one bounded shard: best fit, then a local search that exchanges items between non-full bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations, groupby, islice

import numpy as np

from spokeline.llm.arrays import mix64, lengths_to_offsets, offsets_to_row_indices

Bins = list[list[int]]


def pack_shard(sizes: list[int], capacity: int) -> Bins:
    """Group the indices of `sizes` into as few bins as the heuristic can find.

    Best-fit decreasing works best for widely varying sizes, but packs items of about a third of the capacity
    in pairs instead of triples. If it exceeds the lower bound by more than one bin, a shuffled order is also tried.
    """
    bins = improve_packing(pack_best_fit(sizes, capacity), sizes, capacity)
    if len(bins) > _bin_count_lower_bound(sizes, capacity) + 1:
        shuffled_order = np.argsort(mix64(np.arange(len(sizes)))).tolist()
        bins = min(
            bins,
            improve_packing(
                pack_best_fit(sizes, capacity, shuffled_order), sizes, capacity
            ),
            key=len,
        )
    return bins


def pack_best_fit(
    sizes: list[int], capacity: int, order: list[int] | None = None
) -> Bins:
    """Assign each item to the bin where it leaves the least free space, largest items first by default."""
    bins: Bins = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, Bins] = defaultdict(list)
    for item in order or sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fit_idx = bisect_left(free_spaces, sizes[item])
        if fit_idx == len(free_spaces):
            free_space, items = capacity, []
            bins.append(items)
        else:
            free_space = free_spaces[fit_idx]
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_idx]
        items.append(item)
        free_space -= sizes[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(items)
    return bins


def improve_packing(bins: Bins, sizes: list[int], capacity: int) -> Bins:
    """Empty lightly loaded bins by exchanging items to increase the sum of squared bin loads.

    An exchange moves one or two items to another bin and takes up to two back. The search stops
    when the bin count reaches its lower bound or no exchange improves the objective.
    """
    while len(bins) > _bin_count_lower_bound(sizes, capacity):
        exchange_index = _ExchangeIndex(bins, sizes, capacity)
        num_exchanges = sum(
            exchange_index.drain(donor)
            for donor in np.argsort(exchange_index.fills, kind="stable")
        )
        bins = [items for items in bins if items]
        if not num_exchanges:
            break
    return bins


def _bin_count_lower_bound(sizes: list[int], capacity: int) -> int:
    return max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes))


class _ExchangeIndex:
    """Index of the exchangeable item subsets in each non-full bin, keyed by total size."""

    def __init__(self, bins: Bins, sizes: list[int], capacity: int):
        self._sizes, self._capacity = sizes, capacity
        self._bins = [items for items in bins if self._total(items) < capacity]
        self._offers = [self._offers_of(items) for items in self._bins]
        self._offered = np.array(
            [size for subsets in self._offers for size in subsets], np.int64
        )
        self._owners = offsets_to_row_indices(
            lengths_to_offsets(list(map(len, self._offers)))
        )
        self.fills = np.array(list(map(self._total, self._bins)), np.int64)

    def drain(self, donor: int) -> int:
        """Greedily apply exchanges that reduce the donor bin's load, and return how many were applied."""
        num_exchanges = 0
        while 0 < self.fills[donor] < self._capacity and (
            exchange := self._best_exchange(donor)
        ):
            outgoing, receiver, incoming = exchange
            for items, source, target in (
                (outgoing, donor, receiver),
                (incoming, receiver, donor),
            ):
                for item in items:
                    self._bins[source].remove(item)
                    self._bins[target].append(item)
            self._list(donor)
            self._list(receiver)
            num_exchanges += 1
        return num_exchanges

    def _best_exchange(
        self, donor: int
    ) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        """Return the donor's highest-gain exchange, or None if no exchange improves the objective.

        Gain grows with the net size moved, so each subset is matched with the largest donor subset that fits.
        """
        donor_sizes = np.sort(list(self._offers[donor]))
        loads = self.fills[self._owners]
        outgoing_sizes = donor_sizes[
            np.searchsorted(
                donor_sizes, self._offered + self._capacity - loads, "right"
            )
            - 1
        ]
        net_moved = np.maximum(outgoing_sizes - self._offered, 0)
        gains = (
            net_moved
            * (loads + net_moved - self.fills[donor])
            * (self._owners != donor)
        )
        best_idx = gains.argmax()
        if gains[best_idx] <= 0:
            return None
        receiver = self._owners[best_idx]
        return (
            self._offers[donor][outgoing_sizes[best_idx]],
            receiver,
            self._offers[receiver][self._offered[best_idx]],
        )

    def _list(self, bin_idx: int) -> None:
        """Reindex a bin after its items have changed."""
        subsets = self._offers_of(self._bins[bin_idx])
        self._offers[bin_idx], self.fills[bin_idx] = subsets, self._total(
            self._bins[bin_idx]
        )
        start, stop = np.searchsorted(self._owners, [bin_idx, bin_idx + 1])
        self._offered = np.concatenate(
            [self._offered[:start], list(subsets), self._offered[stop:]]
        )
        self._owners = np.concatenate(
            [self._owners[:start], [bin_idx] * len(subsets), self._owners[stop:]]
        )

    def _offers_of(self, items: list[int]) -> dict[int, tuple[int, ...]]:
        """Map each total size to one subset of up to two items. Two items of each size cover all possible totals."""
        get_size = self._sizes.__getitem__
        items = [
            item
            for _, group in groupby(sorted(items, key=get_size), get_size)
            for item in islice(group, 2)
        ]
        subsets_by_size: dict[int, tuple[int, ...]] = {}
        for subset in ((), *zip(items), *combinations(items, 2)):
            subsets_by_size.setdefault(self._total(subset), subset)
        return subsets_by_size

    def _total(self, items: list[int] | tuple[int, ...]) -> int:
        return sum(map(self._sizes.__getitem__, items))

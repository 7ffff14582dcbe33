"""Compute a bin packing plan from the length histogram alone, so that the plan size does not grow with the corpus.

Uses the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon
in linear time" (1981), and solves the configuration LP by column generation (Gilmore and Gomory, 1961).
"""

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

_TOLERANCE = 1e-7
_MAX_PIVOTS_PER_SIZE = 200

# The (length, count) pairs of large items that are rounded up to the same size, longest first.
Group = deque[list[int]]


@dataclass(frozen=True)
class Layout:
    """``count`` sequences with identical ``contents``, as (length, copies) pairs, and ``free`` remaining capacity."""

    count: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, copies: int, count: int) -> "Layout":
        """Return a layout for ``count`` of these sequences, each with ``copies`` more items of the given length."""
        return Layout(
            count, self.free - length * copies, (*self.contents, (length, copies))
        )


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, Group]:
    """Partition the items, longest first, into equal-count groups keyed by their maximum length."""
    items_per_group = -(-sum(histogram.values()) // n_groups)
    groups = defaultdict(deque)
    rounded_size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, items_per_group
            n_assigned = min(count, free_slots)
            groups[rounded_size].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it, by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index, (size, price) in enumerate(zip(sizes, dual_prices)):
        for _ in range(capacity // size):
            capacities = np.flatnonzero(
                best_value[:-size] + price > best_value[size:] + _TOLERANCE
            )
            best_value[capacities + size], last_item[capacities + size] = (
                best_value[capacities] + price,
                size_index,
            )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        size_indices = last_item[capacities[active_rows]]
        configurations[active_rows, size_indices] += 1
        capacities[active_rows] -= sizes[size_indices]
    return configurations


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and fractional counts that meet the demands with the fewest sequences.

    Uses the revised simplex method, starting from one item per sequence. Every iterate is feasible, so it is safe to
    stop early.
    """
    basis = np.eye(len(sizes))
    basis_inverse = np.eye(len(sizes))
    # Perturb the demands to prevent stalling, since equal demands would make most pivots degenerate.
    config_counts = demands + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    candidates = basis.copy()
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + 10 * _TOLERANCE:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
            if (candidates @ dual_prices).max() <= 1 + 10 * _TOLERANCE:
                break
        entering = candidates[np.argmax(candidates @ dual_prices)]
        direction = basis_inverse @ entering
        ratios = np.divide(
            config_counts,
            direction,
            out=np.full(len(config_counts), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = np.argmin(ratios)
        pivot_row = basis_inverse[leaving] / direction[leaving]
        config_counts -= ratios[leaving] * direction
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], basis_inverse[leaving], config_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return basis.astype(int), config_counts


def _assign_group_items(layout: Layout, group: Group) -> Iterator[Layout]:
    """Move one item from the group into each sequence of the layout, until the group is exhausted."""
    remaining = layout.count
    while remaining and group:
        length, available = group[0]
        n_assigned = min(remaining, available)
        yield layout.adding(length, 1, n_assigned)
        remaining, group[0][1] = remaining - n_assigned, available - n_assigned
        if n_assigned == available:
            group.popleft()
    if remaining:
        yield replace(layout, count=remaining)


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each item, longest first, to the fullest sequence that fits it. Identical sequences are filled in bulk."""
    by_free_space = attrgetter("free")
    layouts = sorted(
        [*layouts, Layout(sum(histogram.values()), capacity)], key=by_free_space
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = layouts.pop(bisect_left(layouts, length, key=by_free_space))
            copies = min(best_fit.free // length, remaining)
            count = min(best_fit.count, remaining // copies)
            insort(layouts, best_fit.adding(length, copies, count), key=by_free_space)
            if count < best_fit.count:
                insort(
                    layouts,
                    replace(best_fit, count=best_fit.count - count),
                    key=by_free_space,
                )
            remaining -= copies * count
    return [layout for layout in layouts if layout.contents]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_share: float, n_groups: int
) -> list[Layout]:
    """Return layouts holding exactly the histogram's items. Items over ``large_share`` of the capacity are large."""
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    groups = build_linear_groups(large_items, n_groups)
    sizes = np.array(list(groups), int)
    demands = np.array(
        [sum(count for _, count in group) for group in groups.values()], float
    )
    layouts = []
    for configuration, config_count in zip(
        *solve_configurations(sizes, demands, capacity)
    ):
        config_layouts = [Layout(int(config_count + 0.01), capacity)]
        for size in np.repeat(sizes, configuration):
            config_layouts = [
                extended
                for layout in config_layouts
                for extended in _assign_group_items(layout, groups[size])
            ]
        layouts += config_layouts
    # Large items left over from rounding down the LP solution are packed together with the small items.
    remaining_items = defaultdict(
        int,
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        },
    )
    for length, count in (entry for group in groups.values() for entry in group):
        remaining_items[length] += count
    return best_fit_decreasing(layouts, remaining_items, capacity)

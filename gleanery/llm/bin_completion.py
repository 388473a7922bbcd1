"""Bin packing on a histogram of lengths: best fit, improved by bin completion (Korf, AAAI 2002).

Items of equal length are interchangeable, so a packing is a list of bin patterns, each with a bin count.
Time and memory depend on the capacity and the search budget, not on the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np

# A pattern lists the item lengths in one bin, longest first. A run pairs it with the number of bins that use it.
BinPattern = tuple[int, ...]
PatternRun = tuple[BinPattern, int]

# Number of evenly spaced depths on the first dive at which best fit completes the partial packing.
_INCUMBENTS_PER_DIVE = 16

# One step of the search budget examines one length. Computing a node's bounds costs about this many steps.
_STEPS_PER_NODE = 64


def pack_lengths(
    histogram: Mapping[int, int], capacity: int, search_steps: int = 1_000_000
) -> list[PatternRun]:
    """Pack ``histogram[length]`` items of each length into as few bins as possible within ``search_steps``.

    Every item is packed, and the result never uses more bins than best-fit decreasing. It is optimal if the
    search finishes within its budget.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return _BranchAndBoundSearch(counts, search_steps).run()


def n_bins(runs: list[PatternRun]) -> int:
    """Return the number of bins in a packing."""
    return sum(n for _, n in runs)


def best_fit_decreasing(counts: np.ndarray) -> list[PatternRun]:
    """Pack ``counts[length]`` items of each length up to the capacity by best-fit decreasing, one run at a time."""
    capacity, runs_by_free_space = len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(runs_by_free_space, (length,))
            free_space, pattern, n = (
                runs_by_free_space.pop(idx)
                if idx < len(runs_by_free_space)
                else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            n_used = min(n, remaining // per_bin)
            insort(
                runs_by_free_space,
                (free_space - per_bin * length, pattern + (length,) * per_bin, n_used),
            )
            if pattern and n > n_used:
                insort(runs_by_free_space, (free_space, pattern, n - n_used))
            remaining -= per_bin * n_used
    return [(pattern, n) for _, pattern, n in runs_by_free_space]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count. Space beside long items that shorter ones cannot fill counts as waste."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    residuals = lengths[: (capacity + 1) // 2]
    waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return -(-int(lengths @ counts + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each branch completes the bin that holds the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int):
        self.counts = counts
        self.capacity = len(counts) - 1
        self.steps_left = max_steps

    def run(self) -> list[PatternRun]:
        incumbent = best_fit_decreasing(self.counts)
        lower_bound = bin_count_lower_bound(self.counts)
        n_best, n_used = n_bins(incumbent), 0
        interval = next_best_fit_depth = (
            np.count_nonzero(self.counts) // _INCUMBENTS_PER_DIVE + 1
        )
        # Store only the index of each branch taken, so that a deep path holds no suspended generators.
        path, branch_indices, branch_idx = [], [], 0
        while self.steps_left > 0 and n_best > lower_bound:
            self.steps_left -= _STEPS_PER_NODE
            if len(path) == next_best_fit_depth or not self.counts.any():
                incumbent = min(
                    incumbent, path + best_fit_decreasing(self.counts), key=n_bins
                )
                n_best = n_bins(incumbent)
                next_best_fit_depth = next_best_fit_depth + interval
            if run := next(
                islice(self._branches(n_best - 1 - n_used), branch_idx, None), None
            ):
                np.subtract.at(self.counts, list(run[0]), run[1])
                path.append(run)
                branch_indices.append(branch_idx)
                n_used, branch_idx = n_used + run[1], 0
            elif path:
                pattern, n = path.pop()
                np.add.at(self.counts, list(pattern), n)
                n_used = n_used - n
                branch_idx = branch_indices.pop() + 1
            else:
                break
        return incumbent

    def _branches(self, max_bins: int) -> Iterator[PatternRun]:
        """Yield the undominated patterns whose waste still allows a better packing, fullest first.

        Each is tried for as many bins as the remaining items allow, then for one bin, which keeps the search complete.
        """
        if not self.counts.any() or bin_count_lower_bound(self.counts) > max_bins:
            return
        max_waste = max_bins * self.capacity - int(
            np.arange(self.capacity + 1) @ self.counts
        )
        longest = int(np.flatnonzero(self.counts)[-1])
        other_counts = self.counts.copy()
        other_counts[longest] -= 1
        free_space = self.capacity - longest
        candidate_counts = {
            length: int(other_counts[length])
            for length in np.flatnonzero(other_counts[: free_space + 1]).tolist()
        }
        for completion in self._completions(candidate_counts, free_space, max_waste):
            pattern = (longest, *completion)
            max_repeats = min(
                int(self.counts[length]) // pattern.count(length)
                for length in set(pattern)
            )
            yield from ((pattern, n) for n in dict.fromkeys([max_repeats, 1]))

    def _completions(
        self, candidate_counts: dict[int, int], free_space: int, max_waste: int
    ) -> Iterator[BinPattern]:
        if free_space in candidate_counts:
            yield (free_space,)
            return
        # Subset-sum bitsets: bit s of reachable[i] is set if items of the i longest lengths can sum to s.
        lengths = sorted(candidate_counts, reverse=True)
        reachable = [1]
        for length in lengths:
            sums = reachable[-1]
            for _ in range(min(candidate_counts[length], free_space // length)):
                sums |= sums << length
            reachable.append(sums & (2 << free_space) - 1)
        self.steps_left -= len(lengths)

        def iter_subsets(total: int, n_lengths: int) -> Iterator[BinPattern]:
            """Yield subsets that sum to ``total``, largest minimum first, to save short items for the last bins."""
            if not total:
                yield ()
                return
            for i, length in enumerate(lengths[:n_lengths]):
                self.steps_left -= 1
                for n in range(1, min(candidate_counts[length], total // length) + 1):
                    if self.steps_left > 0 and reachable[i] >> total - n * length & 1:
                        yield from (
                            rest + (length,) * n
                            for rest in iter_subsets(total - n * length, i)
                        )

        for total in range(
            free_space, max(free_space - max_waste, *lengths[:1], 0) - 1, -1
        ):
            if reachable[-1] >> total & 1:
                subsets = iter_subsets(total, len(lengths))
                yield from (
                    subset
                    for subset in subsets
                    if not _is_dominated(subset, candidate_counts, free_space - total)
                )


def _is_dominated(
    completion: BinPattern, candidate_counts: dict[int, int], waste: int
) -> bool:
    """Return whether an excluded item could be added, or replace a shorter item or several no longer in total."""
    single_item_sums = multi_item_sums = 0
    for length in completion:
        multi_item_sums |= (multi_item_sums | single_item_sums) << length
        single_item_sums |= 1 << length
    excluded = sum(
        1 << length
        for length, n in candidate_counts.items()
        if n > completion.count(length)
    )
    gains = range(1, waste + 1)
    return bool(excluded & multi_item_sums) or any(
        excluded >> gain & (multi_item_sums | single_item_sums | 1) for gain in gains
    )

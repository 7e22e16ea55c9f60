"""Bin completion (Korf 2003): branch-and-bound bin packing that fills one bin at a time.

Each bin starts with the largest remaining item, and the search branches over its undominated
completions. Best-fit decreasing provides the initial incumbent. A branch is pruned once it wastes
more capacity than a packing with one bin fewer than the incumbent allows.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

Bin = tuple[int, ...]

# Each search first tries completions that waste at most this multiple of the average slack per remaining bin.
# Early choices determine the outcome of a long search, so one that hits the step limit restarts with the next value.
_SEARCH_TOLERANCES = (0, 1, 2, 4, 8)


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack positive lengths into as few bins as possible.

    The result is optimal unless every search stops after rejecting or revisiting `max_steps` completions.
    In that case it is the best packing found, which is never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    for tolerance in _SEARCH_TOLERANCES:
        best, is_optimal = _search_packings(
            lengths, capacity, best, min_bins, tolerance, max_steps
        )
        if is_optimal:
            break
    return best


def _search_packings(
    lengths: Sequence[int],
    capacity: int,
    best: list[Bin],
    min_bins: int,
    tolerance: int,
    max_steps: int,
) -> tuple[list[Bin], bool]:
    """Search depth-first to improve on `best`. Return the best packing and whether the search completed."""
    remaining = _RemainingItems(lengths)
    total_length = sum(lengths)
    path = []
    waste = num_tried = steps = 0
    while len(best) > min_bins and steps < max_steps:
        next_bin = None
        bins_left = len(best) - 1 - len(path)
        if not remaining.lengths:
            best = [items for items, _ in path]
        elif bins_left > 0:
            largest = remaining.lengths[-1]
            remaining.take((largest,))
            residual = capacity - largest
            slack = (len(best) - 1) * capacity - total_length - waste
            completions = remaining.fillings(
                residual,
                min(slack, residual),
                min(tolerance * slack // bins_left, slack, residual),
            )
            # Regenerate completions when backtracking to a bin, to keep memory usage low in deep searches.
            steps += num_tried
            for completion in islice(
                completions, num_tried, num_tried + max(max_steps - steps, 1)
            ):
                num_tried += 1
                if not remaining.can_improve(completion, residual - sum(completion)):
                    next_bin = (largest, *completion)
                    break
                steps += 1
            remaining.put_back((largest,))
        if next_bin:
            remaining.take(next_bin)
            path.append((next_bin, num_tried))
            waste = waste + capacity - sum(next_bin)
            num_tried = 0
        elif path:
            last_bin, num_tried = path.pop()
            remaining.put_back(last_bin)
            waste -= capacity - sum(last_bin)
        else:
            break
    return best, steps < max_steps


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, length)
        if idx < len(residuals):
            residual = residuals.pop(idx)
            items = bins_by_residual[residual].pop()
        else:
            residual, items = capacity, []
            bins.append(items)
        items.append(length)
        if residual > length:
            insort(residuals, residual - length)
            bins_by_residual[residual - length].append(items)
    return [tuple(items) for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on bins, from total size plus the unfillable space next to large items."""
    sorted_lengths = sorted(lengths)
    prefix_sums = [0, *accumulate(sorted_lengths)]
    residuals = [
        capacity - length
        for length in reversed(sorted_lengths)
        if 2 * length > capacity
    ]
    waste_bounds = (
        total - prefix_sums[bisect_right(sorted_lengths, residual)]
        for residual, total in zip(residuals, accumulate(residuals))
    )
    return -(-(prefix_sums[-1] + max([0, *waste_bounds])) // capacity)


class _RemainingItems:
    """Multiset of unpacked items. Subset sums are represented as integer bitsets with one bit per sum."""

    def __init__(self, lengths: Sequence[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, items: Bin) -> None:
        for length in items:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] += 1

    def fillings(
        self, residual: int, max_waste: int, preferred_waste: int
    ) -> Iterator[Bin]:
        """Yield the completions that waste at most `max_waste` of the residual capacity.

        Those within `preferred_waste` come first, saving small items for the last bins. The rest follow by increasing waste.
        """
        if max_waste < 0:
            return
        if self.counts[residual]:
            yield (residual,)
            return
        candidates = self.lengths[: bisect_right(self.lengths, residual)][::-1]
        # `reachable[k]` is the bitset of subset sums of the first k candidate lengths.
        reachable = [1]
        sums = 1
        capacity_mask = (2 << residual) - 1
        min_preferred_sum = max(residual - preferred_waste, 1)
        for length in candidates:
            sums_with_length, shifted = 0, sums
            for _ in range(min(self.counts[length], residual // length)):
                shifted = shifted << length & capacity_mask
                sums_with_length |= shifted
            sums |= sums_with_length
            while sums_with_length >> min_preferred_sum:
                target = sums_with_length.bit_length() - 1
                yield from self._ending_with(
                    len(reachable) - 1, target, candidates, reachable
                )
                sums_with_length ^= 1 << target
            reachable.append(sums)
        for target in range(min_preferred_sum - 1, residual - max_waste - 1, -1):
            if sums >> target & 1:
                yield from self._making(target, len(candidates), candidates, reachable)

    def can_improve(self, completion: Bin, waste: int) -> bool:
        """Return whether the completion is dominated: an unused item can be added or replace a subset that is no larger."""
        subset_sums, multi_item_sums = {0}, set()
        for length in completion:
            multi_item_sums |= {size + length for size in subset_sums if size}
            subset_sums |= {size + length for size in subset_sums}
        swap_ranges = [(size, size + waste) for size in (0, *multi_item_sums)] + [
            (size + 1, size + waste) for size in completion
        ]
        return any(
            self.counts[length] > completion.count(length)
            for low, high in swap_ranges
            for length in self.lengths[
                bisect_left(self.lengths, low) : bisect_right(self.lengths, high)
            ]
        )

    def _making(
        self,
        target: int,
        num_candidates: int,
        candidates: list[int],
        reachable: list[int],
    ) -> Iterator[Bin]:
        """Yield the combinations of the first `num_candidates` lengths that sum to `target`."""
        if target == 0:
            yield ()
            return
        min_candidates = bisect_left(reachable, 1, key=lambda sums: sums >> target & 1)
        for idx in range(min_candidates - 1, num_candidates):
            if candidates[idx] <= target:
                yield from self._ending_with(idx, target, candidates, reachable)

    def _ending_with(
        self, idx: int, target: int, candidates: list[int], reachable: list[int]
    ) -> Iterator[Bin]:
        """Yield the combinations that sum to `target` and have `candidates[idx]` as their smallest length."""
        length = candidates[idx]
        for copies in range(1, min(self.counts[length], target // length) + 1):
            remainder = target - copies * length
            if reachable[idx] >> remainder & 1:
                for larger_items in self._making(remainder, idx, candidates, reachable):
                    yield larger_items + (length,) * copies

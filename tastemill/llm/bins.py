"""Bin packing for one bounded batch: pair up the large items, then place small ones by best-fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence


class _SizeBuckets:
    """Entries bucketed by integer size. The number of distinct sizes is bounded by the bin capacity."""

    def __init__(self):
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, entry: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(entry)

    def take_largest(self, max_size: int) -> int | None:
        return self._take(bisect_right(self._sizes, max_size) - 1)

    def take_smallest(self, min_size: int) -> int | None:
        return self._take(bisect_left(self._sizes, min_size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        bucket = self._things[self._sizes[index]]
        if len(bucket) == 1:
            del self._sizes[index]
        return bucket.pop()


def pack(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's zero-based bin id and offset within the bin. Lengths must be between 1 and ``capacity``.

    A bin holds at most two items larger than a third of the capacity. The largest remaining one is paired with the
    largest that still fits, which maximises the number of pairs. The other items are placed largest first, each into
    the smallest gap that fits it, or into a new bin if there is none.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_sizes = []
    large_items = _SizeBuckets()
    bins_by_free_space = _SizeBuckets()

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_sizes)
            bin_sizes.append(0)
        bins[item], offsets[item] = bin_id, bin_sizes[bin_id]
        bin_sizes[bin_id] += lengths[item]
        return bin_id

    small_items = []
    for item, length in enumerate(lengths):
        if 3 * length > capacity:
            large_items.add(length, item)
        else:
            small_items.append(item)

    while (item := large_items.take_largest(capacity)) is not None:
        bin_id = assign_to_bin(item, None)
        if (
            paired_item := large_items.take_largest(capacity - bin_sizes[bin_id])
        ) is not None:
            assign_to_bin(paired_item, bin_id)
        bins_by_free_space.add(capacity - bin_sizes[bin_id], bin_id)

    for item in sorted(small_items, key=lengths.__getitem__, reverse=True):
        bin_id = assign_to_bin(item, bins_by_free_space.take_smallest(lengths[item]))
        bins_by_free_space.add(capacity - bin_sizes[bin_id], bin_id)
    return bins, offsets

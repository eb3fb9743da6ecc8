"""Best-fit decreasing bin packing over a histogram of chunk lengths.

Chunks are assigned, longest first, to the open sequence with the least free space that fits them,
found with a segment tree indexed by free space. Chunks of equal length are interchangeable, as are
sequences with equal free space, so one search places a whole batch with the same result as
searching for each chunk individually.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Sequence assignment for the chunks of one ``length`` ranked in ``[first_rank, end_rank)``.

    Starting at ``first_sequence``, each sequence gets ``per_sequence`` chunks at token offset
    ``filled``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    filled: int


class OpenSequences:
    """FIFO queues of sequence ID ranges, indexed by free space.

    Leaf ``r`` of the segment tree stores ``r`` if any sequence has that much free space, otherwise
    0. Each internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._n_leaves = 2 ** capacity.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: dict[int, deque[range]] = {}

    def tightest_room(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None, in one tree descent."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return self._tree[node]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space:
            self._by_room.setdefault(free_space, deque()).append(sequences)
            self._set_leaf(free_space, free_space)

    def take(self, free_space: int, max_count: int) -> range:
        """Remove and return up to ``max_count`` consecutive sequences with ``free_space`` left."""
        queue = self._by_room[free_space]
        sequences = queue.popleft()
        if remainder := sequences[max_count:]:
            queue.appendleft(remainder)
        if not queue:
            self._set_leaf(free_space, 0)
        return sequences[:max_count]

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        self._tree[node] = value
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for ``counts[length]`` chunks of each length from 1 to ``capacity``.

    A sequence that receives a chunk remains the best fit for that length until it runs out of
    space. Each length opens or splits at most two ranges, and filling a range at least halves its
    free space. This gives O(capacity * log(capacity)) placements regardless of the chunk count.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length, count in sorted(counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            free_space = open_sequences.tightest_room(length) or capacity
            per_sequence = min(free_space // length, n_remaining)
            if free_space < capacity:
                sequences = open_sequences.take(free_space, n_remaining // per_sequence)
            else:
                sequences = range(
                    n_sequences, n_sequences + n_remaining // per_sequence
                )
                n_sequences = sequences.stop
            end_rank = n_placed + per_sequence * len(sequences)
            yield Placement(
                length,
                n_placed,
                end_rank,
                sequences.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space - per_sequence * length, sequences)
            n_placed = end_rank

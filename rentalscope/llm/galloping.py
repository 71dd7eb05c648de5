"""Batched intersection of sorted list pairs using galloping search (Bentley and Yao, 1976).

Each value of the shorter list is looked up in the longer list, starting from the previous result,
by exponential search followed by binary search. The shorter list is split into lanes of bounded
length. All lanes advance in lockstep, so each step is a single vectorized operation.
"""

import numpy as np

from rentalscope.llm import arrays

_VALUES_PER_LANE = 64


class BoundaryIntersection:
    """The token boundaries shared by two tokenizations of the same texts.

    ``a_ends`` and ``b_ends`` are the token end offsets in the concatenated texts. ``a_counts`` and
    ``b_counts`` are the token counts per text.
    """

    def __init__(
        self,
        a_ends: np.ndarray,
        a_counts: np.ndarray,
        b_ends: np.ndarray,
        b_counts: np.ndarray,
    ) -> None:
        self._a_tokens = len(a_ends)
        self._b_tokens = len(b_ends)
        a_starts = arrays.lengths_to_offsets(a_counts)[:-1]
        b_starts = arrays.lengths_to_offsets(b_counts)[:-1] + len(a_ends)
        a_is_shorter = a_counts <= b_counts
        short_ranges = np.where(
            a_is_shorter, [a_starts, a_counts], [b_starts, b_counts]
        )
        long_ranges = np.where(a_is_shorter, [b_starts, b_counts], [a_starts, a_counts])
        probe_idx = arrays.concat_ranges(*short_ranges)
        match_idx = _search(
            np.concatenate([a_ends, b_ends]), *short_ranges, *long_ranges
        )[probe_idx]
        self._a_at = np.minimum(probe_idx, match_idx)
        self._b_at = np.maximum(probe_idx, match_idx) - len(a_ends)
        self._a_lead = a_ends[self._a_at] - b_ends[self._b_at]

    def closes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the A and B tokens that end on a shared boundary, and so end a group."""
        a_mask = np.zeros(self._a_tokens, bool)
        b_mask = np.zeros(self._b_tokens, bool)
        is_shared = self._a_lead == 0
        a_mask[self._a_at[is_shared]] = b_mask[self._b_at[is_shared]] = True
        return a_mask, b_mask

    def overlaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each A token, the half-open range of B tokens that overlap its bytes."""
        is_shared = self._a_lead == 0
        # The rank of an A token's end among B's ends is the index of the last B token it overlaps.
        rank, is_group_start = np.zeros((2, self._a_tokens + 1), np.int64)
        rank[self._a_at[is_shared] + 1] = self._b_at[is_shared] + 1
        np.maximum.at(rank, self._a_at, self._b_at + (self._a_lead > 0))
        rank = np.maximum.accumulate(rank)[:-1]
        is_group_start[self._a_at[is_shared] + 1] = 1
        return (np.concatenate([[0], rank]) + is_group_start)[:-1], rank + 1


def _search(
    values: np.ndarray,
    short_starts: np.ndarray,
    short_counts: np.ndarray,
    long_starts: np.ndarray,
    long_counts: np.ndarray,
) -> np.ndarray:
    """Map the index of each short-list value to the index of its lower bound in the long list."""
    lane_counts = -(-short_counts // _VALUES_PER_LANE)
    pair_idx = arrays.parent_indices(lane_counts)
    pos = short_starts[pair_idx] + _VALUES_PER_LANE * arrays.concat_ranges(
        0, lane_counts
    )
    end = (short_starts + short_counts)[pair_idx]
    cursor = long_starts[pair_idx]
    last = (long_starts + long_counts - 1)[pair_idx]
    lower_bounds = np.zeros(len(values), np.int64)
    for _ in range(_VALUES_PER_LANE):
        lower_bounds[pos] = cursor = _galloping_search(
            values, values[pos], cursor, last
        )
        has_next = pos + 1 < end
        pos = pos[has_next] + 1
        end = end[has_next]
        cursor = cursor[has_next]
        last = last[has_next]
    return lower_bounds


def _galloping_search(
    values: np.ndarray, targets: np.ndarray, cursor: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the first index in ``[cursor, last]`` with a value >= each target; one must exist."""
    low, high, stride = cursor - 1, cursor.copy(), 1
    unbounded = np.flatnonzero(values[high] < targets)
    while len(unbounded):
        low[unbounded] = high[unbounded]
        high[unbounded] = np.minimum(low[unbounded] + stride, last[unbounded])
        unbounded = unbounded[values[high[unbounded]] < targets[unbounded]]
        stride = 2 * stride
    active = np.flatnonzero(high - low > 1)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = values[mid] < targets[active]
        low[active[is_below]], high[active[~is_below]] = mid[is_below], mid[~is_below]
        active = active[high[active] - low[active] > 1]
    return high

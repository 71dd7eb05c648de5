"""NumPy helpers for ragged data and 64-bit hashing inside tasks."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MATRIX_COLUMNS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of lists laid end to end, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each maximal stretch over which no key changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal stretch of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def unique_per_list(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Of lists laid end to end, the distinct values of each in ascending order, and how many."""
    ordered = np.concatenate(
        [np.sort(own) for own in np.split(values, np.cumsum(lengths))]
    )
    owner = parent_indices(lengths)
    firsts, _ = runs(owner, ordered)
    return ordered[firsts], np.bincount(owner[firsts], minlength=len(lengths))


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's rank among the distinct keys, and the order that sorts the keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return ranks, order


def search_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the ascending array ``ordered``, and its index there if so."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[places] == values, places


def overlaps(items: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many distinct items each two of the lists, laid end to end in ``items``, share."""
    size = len(counts)
    cells = distinct(dense_ranks(items)[0] * size + parent_indices(counts))
    item, member = np.divmod(cells, size)
    is_shared = np.bincount(item) > 1
    entries = is_shared[item]
    column = (np.cumsum(is_shared) - 1)[item[entries]]
    row = member[entries]

    common = np.zeros((size, size))
    for first in range(0, np.count_nonzero(is_shared), _MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + _MATRIX_COLUMNS]))
        holds = np.zeros((size, column[part][-1] - first + 1), np.float32)
        holds[row[part], column[part] - first] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, np.bincount(member, minlength=size))
    return common


def label_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    before, roots = None, np.arange(len(linked))
    while not np.array_equal(before, roots):
        lowest = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1))
        before, roots = roots, lowest[lowest]
    return roots


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Arrow lists of the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of Arrow lists laid end to end, and the lists' lengths."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow byte strings of the bytes of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For every position in an array of bytes, the eight bytes from there on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of an array of bytes."""
    lane = uint64_windows(data)
    hashes = mix64(
        lane[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    step = 8 * concat_ranges(1, further)
    parts = (
        lane[starts[span] + step] & _LOW_BYTE_MASKS[np.minimum(lengths[span] - step, 8)]
    )
    placed = mix64(parts + step.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long] += np.add.reduceat(placed, lengths_to_offsets(further)[:-1])
    return mix64(hashes)


def hash_fixed_length_spans(
    lane: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """A 64-bit hash of each span of ``length`` bytes, given the ``lanes`` of the bytes."""
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(0, length, 8):
        hashes = (
            hashes + (lane[starts + step] & _LOW_BYTE_MASKS[min(length - step, 8)])
        ) * GOLDEN_GAMMA
        hashes ^= hashes >> 29
    return mix64(hashes)


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive hashes in ``codes``."""
    count = max(len(codes) - size + 1, 0)
    hashes = codes[:count]
    for step in range(1, size):
        hashes = hashes * GOLDEN_GAMMA + codes[step : step + count]
    return mix64(hashes)

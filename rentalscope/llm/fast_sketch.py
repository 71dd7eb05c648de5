"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. Each of the first t rounds hashes every element to a bin and a value. Each of
the next t rounds assigns all elements to a single bin, so no bin stays empty. A bin keeps the
minimum value from the first round that hits it. Two sketches match in a bin with probability equal
to the Jaccard similarity of their sets, with the same concentration as t independent MinHashes.

Later rounds cannot change a full sketch, so a set of n elements takes about n + t ln t hashes.
"""

import numpy as np

from rentalscope.llm import arrays

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_SETS_PER_STEP = 256


def sketch(
    elements: np.ndarray, sizes: np.ndarray, num_bins: int, seed: int = 0
) -> np.ndarray:
    """Return one row of ``num_bins`` values per set, given concatenated sets of 64-bit hashes."""
    sketches = np.full((len(sizes), num_bins), _EMPTY)
    offsets = arrays.lengths_to_offsets(sizes)
    salts = np.random.default_rng(seed).integers(0, _EMPTY, 2 * num_bins, np.uint64)
    for start in range(0, len(sizes), _SETS_PER_STEP):
        batch = slice(start, start + _SETS_PER_STEP)
        _fill_sketches(
            sketches[batch], elements, offsets[:-1][batch], sizes[batch], salts
        )
    return sketches


def _fill_sketches(
    sketches: np.ndarray,
    elements: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    salts: np.ndarray,
) -> None:
    """Fill ``sketches`` in place. Rounds are batched because small sets need many of them."""
    num_bins = sketches.shape[1]
    round_start = 0
    unfilled = np.flatnonzero(sizes)
    while len(unfilled):
        round_end = min(round_start + round_start // 2 + 1, 2 * num_bins)
        rounds = np.arange(round_start, round_end, dtype=np.uint64)[:, None]
        active_elements = elements[
            arrays.concat_ranges(starts[unfilled], sizes[unfilled])
        ]
        hashes = arrays.mix64(active_elements ^ salts[rounds])
        bin_idx = np.where(
            rounds < num_bins, (hashes >> 32) * num_bins >> 32, rounds % num_bins
        )
        flat_idx = np.repeat(unfilled * num_bins, sizes[unfilled]) + bin_idx.view(
            np.int64
        )
        values = (rounds << _VALUE_BITS) | (
            (hashes * arrays.GOLDEN_GAMMA) >> (64 - _VALUE_BITS)
        )
        np.minimum.at(sketches.reshape(-1), flat_idx.ravel(), values.ravel())
        round_start = round_end
        unfilled = unfilled[(sketches[unfilled] == _EMPTY).any(axis=1)]

"""Threshold retrieval from an inverted index by block-max WAND (Ding and Suel, 2011).

Cursor updates are vectorized across thousands of queries, so each step is one array operation.
Each segment of entries is searched separately, so even a query matching all takes few iterations.
"""

import numpy as np

from rentalscope.llm import arrays

# Tolerance for score comparisons, so that rounding errors never prune a valid result.
_SLACK = 1e-6
_SEGMENT_ENTRIES = 64
# Queries are batched until fully scoring every entry they touch would read this many postings.
_POSTINGS_AT_ONCE = 1 << 22


class BlockMaxIndex:
    """Finds every entry whose weights, summed over the terms of a query, reach ``threshold``.

    Each entry's most frequent terms, up to a total weight of ``credit``, are omitted from the
    posting lists, and the candidate threshold is lowered by ``credit``. This avoids scanning the
    longest lists without affecting the results, because every candidate is then fully scored.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
        credit: float,
        block_size: int = 8,
    ) -> None:
        """Build the index from parallel arrays of postings, with zero-based term and entry ids."""
        self._threshold = threshold
        self._needed = threshold - credit - _SLACK
        self._n_terms = terms.max(initial=0) + 1
        self._n_entries = entries.max(initial=0) + 1

        order = np.lexsort((terms, -np.bincount(terms)[terms], entries))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        self._entry_terms = terms
        self._entry_weights = weights
        self._entry_offsets = np.searchsorted(entries, np.arange(self._n_entries + 1))
        # Capping weights at the threshold loses no matches and keeps the cumulative sums precise.
        weights = np.minimum(weights, threshold)
        cum_weights = np.concatenate([[0], np.cumsum(weights)])
        indexed = np.flatnonzero(
            cum_weights[1:] - cum_weights[self._entry_offsets[entries]] > credit
        )

        # Terminate each posting list with a zero-weight sentinel past the last entry.
        all_terms = np.arange(self._n_terms)
        keys = np.concatenate(
            [
                self._key(terms[indexed], entries[indexed]),
                self._key(all_terms, self._n_entries),
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weights[indexed], np.zeros(self._n_terms)])[
            order
        ]
        posting_terms, self._entries = np.divmod(self._keys, self._n_entries + 1)
        list_starts = np.searchsorted(posting_terms, all_terms)
        self._list_max = np.maximum.reduceat(self._weights, list_starts)

        offset_in_list = np.arange(len(posting_terms)) - list_starts[posting_terms]
        block_starts, block_sizes = arrays.runs(
            posting_terms, offset_in_list // block_size
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_keys = self._keys[block_starts + block_sizes - 1]
        self._block_last = self._entries[block_starts + block_sizes - 1]

        # Record the first posting of each list in every segment where it has postings.
        heads, _ = arrays.runs(posting_terms, self._entries // _SEGMENT_ENTRIES)
        self._head_entries = self._entries[heads]
        self._head_offsets = np.searchsorted(
            posting_terms[heads], np.arange(self._n_terms + 1)
        )
        entry_sizes = np.diff(self._entry_offsets)[entries[indexed]]
        self._costs = np.bincount(terms[indexed], entry_sizes, self._n_terms)

    def search(self, queries: np.ndarray, terms: np.ndarray) -> list[np.ndarray]:
        """Return query, entry and score arrays for all matches. Terms are deduplicated per query."""
        query_keys = arrays.distinct(queries * self._n_terms + terms)
        query_starts, _ = arrays.runs(query_keys // self._n_terms)
        cum_costs = np.concatenate(
            [[0], np.cumsum(self._costs[query_keys % self._n_terms])]
        )[query_starts]
        batch_starts = query_starts[arrays.runs(cum_costs // _POSTINGS_AT_ONCE)[0]]
        results = map(self._results, np.split(query_keys, batch_starts[1:]))
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def _results(self, query_keys: np.ndarray) -> list[np.ndarray]:
        """Fully score the candidates for a batch of queries and keep those reaching the threshold."""
        query, entry = self._candidates(*np.divmod(query_keys, self._n_terms))
        sizes = self._entry_offsets[entry + 1] - self._entry_offsets[entry]
        postings = arrays.concat_ranges(self._entry_offsets[entry], sizes)
        candidate = arrays.parent_indices(sizes)
        lookup_keys = query[candidate] * self._n_terms + self._entry_terms[postings]
        matched_weights = (
            self._entry_weights[postings]
            * arrays.search_sorted(query_keys, lookup_keys)[0]
        )
        scores = np.bincount(candidate, matched_weights, len(query))
        return [column[scores >= self._threshold] for column in (query, entry, scores)]

    def _key(self, term: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return term * (self._n_entries + 1) + entry

    def _candidates(self, query: np.ndarray, term: np.ndarray) -> list[np.ndarray]:
        """Return (query, entry) pairs whose indexed terms score at least ``threshold - credit``."""
        sentinel = self._n_entries
        n_segments = self._n_entries // _SEGMENT_ENTRIES + 1
        head_counts = self._head_offsets[term + 1] - self._head_offsets[term]
        entry = self._head_entries[
            arrays.concat_ranges(self._head_offsets[term], head_counts)
        ]
        term = np.repeat(term, head_counts)
        segment = entry // _SEGMENT_ENTRIES
        search_id = np.repeat(query, head_counts) * n_segments + segment
        end = np.minimum((segment + 1) * _SEGMENT_ENTRIES, sentinel)
        candidates = [(search_id[:0], entry[:0])]
        while len(active := np.flatnonzero(entry < end)):
            active = active[
                np.argsort(self._key(search_id[active], entry[active]), kind="stable")
            ]
            search_id = search_id[active]
            term = term[active]
            entry = entry[active]
            end = end[active]
            starts, sizes = arrays.runs(search_id)
            group = arrays.parent_indices(sizes)

            # The pivot is the first entry whose cumulative upper bound reaches the required score.
            cum_bounds = np.cumsum(self._list_max[term])
            group_offsets = cum_bounds[starts] - self._list_max[term[starts]]
            pivot_idx = np.maximum(
                np.searchsorted(cum_bounds, group_offsets + self._needed), starts
            )
            pivot = np.where(
                pivot_idx < starts + sizes, entry.take(pivot_idx, mode="clip"), -1
            )
            leading = np.flatnonzero(entry <= pivot[group])
            lead_group = group[leading]
            lead_term = term[leading]

            # Block maxima bound the score of every entry from the pivot to the nearest block end.
            block = np.searchsorted(
                self._block_keys, self._key(lead_term, pivot[lead_group])
            )
            may_match = (
                np.bincount(lead_group, self._block_max[block], len(starts))
                >= self._needed
            )
            skip_to = entry.copy()
            skip_to[leading] = np.minimum(self._block_last[block] + 1, sentinel)
            target = np.where(may_match, pivot, np.minimum.reduceat(skip_to, starts))

            posting = np.searchsorted(
                self._keys, self._key(lead_term, target[lead_group])
            )
            hits = self._entries[posting] == pivot[lead_group]
            partial_scores = np.bincount(
                lead_group, self._weights[posting] * hits, len(starts)
            )
            is_candidate = (partial_scores >= self._needed) & (pivot >= 0)
            candidates.append(
                (search_id[starts[is_candidate]] // n_segments, pivot[is_candidate])
            )

            entry[leading] = self._entries[posting + hits]
            entry[pivot[group] < 0] = sentinel
        return [np.concatenate(column) for column in zip(*candidates, strict=True)]

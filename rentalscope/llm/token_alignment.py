"""Token alignment and token id co-occurrence counts for two tokenizers.

Both are needed to distill or port a model to another vocabulary. A group ends wherever a token of
A and a token of B end at the same byte offset. Each A token is linked to every B token in its group.

Texts are encoded once and never shuffled. Id pair counts are pre-aggregated before the shuffle, and
the size of the pair table is bounded by the two vocabularies, regardless of corpus size.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    broadcast_with_code,
    ensure_unique_ids,
    map_sized_batches,
    map_text_batches,
    staged,
    select_texts,
)
from rentalscope.llm.galloping import BoundaryIntersection
from rentalscope.llm.symbols import PackedTexts
from rentalscope.llm.tokenizer_pair import ID_BITS, TokenizerPair
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import scratch_space

GROUP_COLUMNS = ("id_bytes", "a_ids", "a_closes", "b_ids", "b_closes")
OVERLAP_COLUMNS = ("overlap_starts", "overlap_ends")
SCORE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

# If one side of a group has more tokens than this, its ids are deduplicated before linking.
_MAX_UNCOMPACTED_GROUP_SIZE = 16
# Bytes of packed ids per kernel call. Unpacking and linking them takes about 50x as much memory.
_SLICE_BYTES = 1 << 17


def align(
    documents: DataFrame, tokenizers: TokenizerPair, overlaps: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` with its tokens and groups packed into binary columns.

    ``a_ids`` and ``b_ids`` hold the token ids of the space-prefixed text, as little-endian integers
    of ``id_bytes`` bytes. ``a_closes`` and ``b_closes`` are bitmaps in ``numpy.packbits`` layout,
    with one bit per token, set for the last token of each group. If ``overlaps`` is true,
    ``overlap_starts`` and ``overlap_ends`` hold, as 32-bit integers, the range of B tokens that
    share at least one byte with each A token.

    Null or empty texts have no tokens, nor do texts that either tokenizer cannot encode losslessly.
    Texts may be of any length. Missing and duplicate ids are handled by ``ensure_unique_ids``,
    other columns are ignored, and empty input returns no rows.
    """
    broadcast_tokenizers = broadcast_with_code(documents.sparkSession, tokenizers)

    def align_batch(batch: pa.RecordBatch) -> list:
        a, b = broadcast_tokenizers.value.encode(batch[TEXT])
        boundaries = BoundaryIntersection(a.ends, a.counts, b.ends, b.counts)
        columns = [
            batch[DOC_ID],
            np.full(len(batch), broadcast_tokenizers.value.id_bytes, np.int8),
        ]
        for tokens, is_group_end in zip((a, b), boundaries.closes(), strict=True):
            flags_by_doc = np.split(is_group_end, np.cumsum(tokens.counts)[:-1])
            columns.append(
                _pack_integers(
                    tokens.ids, tokens.counts, broadcast_tokenizers.value.id_bytes
                )
            )
            columns.append([np.packbits(flags).tobytes() for flags in flags_by_doc])
        if overlaps:
            b_offsets = np.repeat(arrays.lengths_to_offsets(b.counts)[:-1], a.counts)
            columns += [
                _pack_integers(bounds - b_offsets, a.counts, 4)
                for bounds in boundaries.overlaps()
            ]
        return columns

    binary_fields = [
        f"{name} binary" for name in GROUP_COLUMNS[1:] + OVERLAP_COLUMNS * overlaps
    ]
    schema = ", ".join([f"{DOC_ID} bigint, id_bytes tinyint", *binary_fields])
    return map_text_batches(
        select_texts(ensure_unique_ids(documents)), align_batch, schema
    )


def count_links(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each (``a_id``, ``b_id``) pair.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    """

    def count_batch(_: pa.RecordBatch, groups: Groups) -> list:
        doc_indices, pair_keys, _ = groups.links()
        deduplicated_keys = arrays.distinct(doc_indices << 2 * ID_BITS | pair_keys) % (
            1 << 2 * ID_BITS
        )
        unique_keys, doc_counts = np.unique(deduplicated_keys, return_counts=True)
        return [*np.int32(np.divmod(unique_keys, 1 << ID_BITS)), doc_counts]

    schema = "a_id int, b_id int, documents bigint"
    partial_counts = map_groups(alignments.select(*GROUP_COLUMNS), count_batch, schema)
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", F.col("documents") == max_count)


def score_links(
    alignments: DataFrame, counts: DataFrame, broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Replace the group columns with ``SCORE_COLUMNS``, using the output of ``count_links``.

    The scores are each document's token, group and link counts, the number of its links that are
    best for their A id, and the sum of its links' counts. Pairs missing from ``counts`` count as 0.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast, at 17 bytes each. Rarer pairs
    are looked up with a shuffle join, which gives the same result. Other columns pass through.
    """
    passthrough_columns = alignments.drop(*GROUP_COLUMNS, *SCORE_COLUMNS).columns
    rows = alignments.select(
        F.struct(*passthrough_columns).alias("row"), *GROUP_COLUMNS
    )
    pair_key = F.shiftleft(F.col("a_id").cast("bigint"), ID_BITS) + F.col("b_id")
    with scratch_space(alignments.sparkSession) as scratch_dir:
        counts = staged(
            counts.select(pair_key.alias("pair"), "documents", "is_best"), scratch_dir
        )
        threshold = _find_count_threshold(counts, broadcast_pairs)
        is_common = F.col("documents") >= threshold
        scored = _score_common_pairs(rows, counts.where(is_common).toArrow())
        if threshold:
            scored = _add_rare_pair_scores(
                staged(scored, scratch_dir), counts.where(~is_common), scratch_dir
            )
        return staged(scored.select("row.*", *SCORE_COLUMNS))


def map_groups(
    alignments: DataFrame,
    kernel: Callable[[pa.RecordBatch, "Groups"], list],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to small batches of ``align`` output and their unpacked groups."""

    def apply_kernel(batch: pa.RecordBatch) -> list:
        return kernel(batch, Groups.of(batch))

    return map_sized_batches(alignments, apply_kernel, schema, "a_ids", _SLICE_BYTES)


class Groups(NamedTuple):
    """The concatenated groups of a batch of documents, with per-document token and group counts."""

    a_ids: np.ndarray
    a_sizes: np.ndarray
    b_ids: np.ndarray
    b_sizes: np.ndarray
    n_a: np.ndarray
    n_groups: np.ndarray
    n_b: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Groups":
        """Unpack a non-empty batch of ``align`` output."""
        a_ids, a_sizes, n_a, n_groups = _unpack_side(batch, "a")
        b_ids, b_sizes, n_b, _ = _unpack_side(batch, "b")
        return cls(a_ids, a_sizes, b_ids, b_sizes, n_a, n_groups, n_b)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the links as arrays of document index, packed id pair and occurrence count."""
        a_ids, a_group, a_counts = _compact_group_tokens(self.a_ids, self.a_sizes)
        b_ids, b_group, b_counts = _compact_group_tokens(self.b_ids, self.b_sizes)
        b_starts, b_sizes = arrays.runs(b_group)
        fanout = b_sizes[a_group]
        a_idx = arrays.parent_indices(fanout)
        b_idx = arrays.concat_ranges(b_starts[a_group], fanout)
        doc_indices = arrays.parent_indices(self.n_groups)[a_group[a_idx]]
        return (
            doc_indices,
            a_ids[a_idx] << ID_BITS | b_ids[b_idx],
            a_counts[a_idx] * b_counts[b_idx],
        )

    def as_text(self) -> pa.Array:
        """Format each document's groups as ``a1,a2|b1;a3|b2,b3``, or empty if it has no tokens."""
        sizes = np.column_stack([self.a_sizes, self.b_sizes]).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = self.a_ids, self.b_ids
        text = pa.array(ids).cast(pa.string())
        for lengths, separator in (
            (sizes, ","),
            (np.full(len(sizes) // 2, 2), "|"),
            (self.n_groups, ";"),
        ):
            text = pc.binary_join(
                arrays.to_list_array(text, arrays.lengths_to_offsets(lengths)),
                separator,
            )
        return text


def _pack_integers(values: np.ndarray, lengths: np.ndarray, width: int) -> pa.Array:
    packed = arrays.to_binary_array(
        values.astype(f"<u{width}"), width * arrays.lengths_to_offsets(lengths)
    )
    return packed.cast(pa.binary())


def _unpack_side(batch: pa.RecordBatch, side: str) -> list[np.ndarray]:
    """Return one tokenizer's ids and group sizes, and the token and group counts per document."""
    ids = PackedTexts(batch[f"{side}_ids"])
    flags = PackedTexts(batch[f"{side}_closes"])
    width = batch["id_bytes"][0].as_py()
    set_bits = np.flatnonzero(np.unpackbits(flags.data).view(bool))
    group_counts = np.diff(np.searchsorted(set_bits, 8 * flags.offsets))
    padding = np.repeat((8 * flags.offsets - ids.offsets // width)[:-1], group_counts)
    sizes = np.diff(set_bits - padding, prepend=-1)
    return [
        ids.data.view(f"<u{width}").astype(np.int64),
        sizes,
        ids.lengths // width,
        group_counts,
    ]


def _compact_group_tokens(ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return one side's token ids, group indices and counts, deduplicating ids in large groups.

    In a long repetitive span the tokenizers may never share a boundary. The resulting group has too
    many links to enumerate, but few distinct ids.
    """
    group_indices = arrays.parent_indices(sizes)
    counts = np.ones(len(ids), np.int64)
    if not len(large_groups := np.flatnonzero(sizes > _MAX_UNCOMPACTED_GROUP_SIZE)):
        return [ids, group_indices, counts]
    positions = arrays.concat_ranges(
        np.searchsorted(group_indices, large_groups), sizes[large_groups]
    )
    keys = group_indices[positions] << ID_BITS | ids[positions]
    _, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts[positions] = 0
    counts[positions[first_indices]] = key_counts
    return [column[counts > 0] for column in (ids, group_indices, counts)]


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return a count threshold met by at most ``max_pairs`` pairs, or 0 if all pairs fit."""
    bit_length = F.length(F.bin("documents")).alias("bits")
    for bits, num_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        max_pairs -= num_pairs
        if max_pairs < 0:
            return 1 << bits
    return 0


def _score_common_pairs(rows: DataFrame, common_counts: pa.Table) -> DataFrame:
    """Compute partial scores from ``common_counts`` and list unmatched pairs in ``rare_links``."""
    # Append a sentinel entry, which unmatched pairs (index -1) resolve to.
    values = [
        np.append(common_counts[name].to_numpy(), False)
        for name in ("is_best", "documents")
    ]
    lookup = rows.sparkSession.sparkContext.broadcast(
        (pd.Index(common_counts["pair"].to_numpy()), values)
    )

    def score_batch(batch: pa.RecordBatch, groups: Groups) -> list:
        pair_index, metrics = lookup.value
        doc_indices, pair_keys, occurrences = groups.links()
        positions = pair_index.get_indexer(pair_keys)
        bounds = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        summands = [
            occurrences,
            *[occurrences * metric[positions] for metric in metrics],
        ]
        totals = [
            np.diff(arrays.lengths_to_offsets(summand)[bounds]) for summand in summands
        ]
        unmatched = np.flatnonzero(positions < 0)
        links = pa.StructArray.from_arrays(
            [pair_keys[unmatched], occurrences[unmatched]], ["pair", "uses"]
        )
        rare_links = arrays.to_list_array(links, np.searchsorted(unmatched, bounds))
        return [
            batch["row"],
            groups.n_a,
            groups.n_b,
            groups.n_groups,
            *totals,
            rare_links,
        ]

    score_fields = ", ".join(f"{name} bigint" for name in SCORE_COLUMNS)
    rare_links_field = "rare_links array<struct<pair bigint, uses bigint>>"
    schema = f"{rows.select('row').schema.toDDL()}, {score_fields}, {rare_links_field}"
    return map_groups(rows, score_batch, schema)


def _add_rare_pair_scores(
    scored: DataFrame, rare_counts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add the contribution of ``rare_links`` to the partial scores in ``scored``."""
    scored = scored.withColumn(DOC_ID, F.col("row")[DOC_ID])
    exploded = scored.select(DOC_ID, F.inline("rare_links"))
    links = exploded.groupBy(DOC_ID, "pair").agg(F.sum("uses").alias("uses"))
    lookup = Lookup(
        rare_counts, ["pair"], ["documents", "is_best"], "documents", scratch_dir
    )
    occurrences = F.col("uses")
    rare_scores = (lookup.attach(links, DOC_ID).groupBy(DOC_ID)).agg(
        F.sum(F.when(F.col("is_best"), occurrences)).alias("more_n_best"),
        F.sum(occurrences * F.col("documents")).alias("more_count_sum"),
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"more_{name}")
        for name in ("n_best", "count_sum")
    }
    return scored.join(rare_scores, DOC_ID, "left").withColumns(totals)

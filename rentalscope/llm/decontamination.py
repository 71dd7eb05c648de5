"""Detect benchmark contamination in a training corpus with BM25 retrieval and overlap verification.

An item's terms are its word 5-grams, plus its whole question or answer if shorter than five words.
Each training text is a query made of all its n-grams. Block-max WAND retrieves every item whose
score reaches its per-item threshold, and the question and answer overlap is then verified. The
threshold is a lower bound on the score of any match that can pass verification, so no leak is missed.

The corpus is read once and never shuffled: a Bloom filter prunes each query to the terms that may
be in the index. The pruned queries are then run against one size-bounded index shard at a time.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.bloom import BloomFilter
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    broadcast_with_code,
    ensure_unique_ids,
    map_sized_batches,
    map_text_batches,
    staged,
    select_texts,
    anti_join_on_id,
)
from rentalscope.llm.symbols import PackedTexts, Words
from rentalscope.llm.wand import BlockMaxIndex
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint_with_metrics, scratch_space

_GRAM_WORDS = 5
# Two phrases with fewer words than this co-occur in a text by chance too often.
_TELLING_PART = 4
# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# As fractions of an item's threshold: the minimum score, allowing for rounding error, and the
# score credited up front for the item's most frequent terms.
_REACHED, _CREDIT = 1 - 1e-9, 0.4

_ITEMS = (
    "item_key bigint, item_id bigint, question_words bigint, words bigint, "
    "grams array<struct<term bigint, start bigint, size bigint>>"
)
_LEAKS = (
    f"{DOC_ID} bigint, item_id bigint, score double, question_overlap double, "
    "answer_overlap double, longest_run bigint"
)


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question (the first half) and an answer (the rest)."""
    words = F.regexp_extract_all(TEXT, F.lit(r"\S+"), 0)
    half = F.ceil(F.size(words) / 2).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, half), " ").alias("question"),
        F.array_join(F.slice(words, half + 1, half), " ").alias("answer"),
    )


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Words are lowercased runs of letters and digits, or single characters in scripts without
    spaces. An item's word overlaps if the document contains a 5-gram that covers it, or the whole
    of a shorter question or answer that covers it. The item has leaked if at least ``min_words``
    overlap, and they cover ``min_overlap`` of the question or of the answer, or include
    ``min_run`` consecutive words. Items shorter than ``min_words`` must overlap completely. If
    neither the question nor the answer has at least four words, they are not matched separately.
    """

    min_overlap: float = 0.5
    min_words: int = 8
    min_run: int = 13


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_words: int = 500_000,
) -> DataFrame:
    """Return one row per document and benchmark item that has leaked into it.

    Items have an ``item_id``, a ``question`` and an ``answer``. The result has ``doc_id``,
    ``item_id``, the BM25 ``score`` normalized by the item's self-score, ``question_overlap``,
    ``answer_overlap`` and ``longest_run``.

    A null question or answer is treated as empty and has no overlap, and an item without words
    never matches. Items are deduplicated, and ``item_id`` may be null. Each index shard holds about
    ``shard_words`` words, at roughly 200 bytes each.

    Null and duplicate document ids are resolved by ``ensure_unique_ids``, and other columns are
    ignored. Texts are never truncated. Null or empty texts and an empty table produce no rows.
    """
    texts = select_texts(ensure_unique_ids(documents))
    spark, shard_results = texts.sparkSession, []
    with scratch_space(spark) as scratch_dir:
        short_sizes = range(1, _GRAM_WORDS)
        size_metrics = {
            str(size): F.bool_or(F.array_contains("grams.size", size))
            for size in short_sizes
        }
        items, metrics = checkpoint_with_metrics(
            _tokenize_items(items),
            scratch_dir,
            items=F.count("*"),
            words=F.sum("words"),
            **size_metrics,
        )
        n_words = metrics["words"] or 1
        postings = staged(
            _build_postings(items, metrics["items"], n_words, rules), scratch_dir
        )
        ngram_sizes = [
            _GRAM_WORDS,
            *[size for size in short_sizes if metrics[str(size)]],
        ]
        queries = staged(
            _build_queries(
                texts, ngram_sizes, BloomFilter.of(postings, "term", n_words)
            ),
            scratch_dir,
        )

        n_shards = math.ceil(n_words / shard_words)
        for shard_id in range(n_shards):
            in_shard = F.pmod("item_key", F.lit(n_shards)) == shard_id
            tables = (
                items.filter(in_shard).toArrow(),
                postings.filter(in_shard).toArrow(),
            )
            shard = broadcast_with_code(spark, _IndexShard(rules, *tables))
            leaks = map_sized_batches(
                queries, lambda batch: shard.value.leaks(batch), _LEAKS, "terms"
            )
            shard_results.append(staged(leaks))
            shard.destroy()
    return reduce(DataFrame.union, shard_results)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return anti_join_on_id(
        ensure_unique_ids(documents), find_contamination(documents, items, rules)
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize each distinct item into terms with positions: n-grams in order, then short parts."""
    question, answer = (
        F.coalesce(column, F.lit("")) for column in ("question", "answer")
    )
    distinct_items = items.select(
        F.col("item_id").cast("bigint"),
        F.make_valid_utf8(question).alias("question"),
        F.concat_ws(" ", question, answer).alias(TEXT),
    ).distinct()

    def tokenize(batch: pa.RecordBatch) -> list:
        words = Words.terms(batch[TEXT])
        question_lengths = Words.terms(batch["question"]).lengths
        # Each item has three kinds of terms: its n-grams, its whole question and its whole answer.
        sizes = np.array(
            [
                np.minimum(words.lengths, _GRAM_WORDS),
                question_lengths,
                words.lengths - question_lengths,
            ]
        )
        first_positions = np.array(
            [0 * question_lengths, 0 * question_lengths, question_lengths]
        )
        is_short = (sizes[1:] < sizes[0]) & (sizes[1:].max(axis=0) >= _TELLING_PART)
        counts = np.array([words.lengths - sizes[0] + 1, *is_short]) * (sizes > 0)

        start = arrays.concat_ranges(first_positions.T.ravel(), counts.T.ravel())
        size = np.repeat(sizes.T.ravel(), counts.T.ravel())
        terms_per_item = counts.sum(axis=0)
        positions = np.repeat(words.offsets[:-1], terms_per_item) + start
        term = np.zeros(len(start), np.int64)
        for n in np.unique(size):
            term[size == n] = arrays.hash_ngrams(words.codes, n)[
                positions[size == n]
            ].view(np.int64)
        ngrams = pa.StructArray.from_arrays(
            [term, start, size], ["term", "start", "size"]
        )
        ngram_lists = arrays.to_list_array(
            ngrams, arrays.lengths_to_offsets(terms_per_item)
        )
        return [
            batch["item_key"],
            batch["item_id"],
            question_lengths,
            words.lengths,
            ngram_lists,
        ]

    keyed_items = distinct_items.withColumn("item_key", F.xxhash64("*"))
    return map_text_batches(keyed_items, tokenize, _ITEMS).filter("words > 0")


def _build_postings(
    items: DataFrame, n_items: int, n_words: int, rules: ContaminationRules
) -> DataFrame:
    """Compute the BM25 weight of each term in each item, normalized by the item's threshold."""
    item_length = F.col("words")
    question_length = F.col("question_words")
    min_part_length = F.least(
        F.nullifzero(question_length), F.nullifzero(item_length - question_length)
    )
    min_match_length = F.least(
        rules.min_overlap * min_part_length, F.lit(rules.min_run)
    )
    required_words = F.greatest(
        F.least(item_length, F.lit(rules.min_words)), min_match_length, F.lit(1)
    ).alias("needed")
    occurrences = items.select(
        "item_key", item_length, required_words, F.inline("grams")
    )
    term_freqs = occurrences.groupBy("item_key", "words", "needed", "term").agg(
        F.count("*").alias("tf"), F.sum("size").alias("covers")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    term_stats = Lookup(doc_freqs, ["term"], ["df"], weight="df").attach(
        term_freqs, "item_key"
    )

    tf, df, coverage = map(F.col, ("tf", "df", "covers"))
    length_norm = _K1 * (1 - _B + _B * item_length * n_items / n_words)
    weight = (
        F.log1p((n_items - df + 0.5) / (df + 0.5)) * tf * (_K1 + 1) / (tf + length_norm)
    )

    # Lower-bound a leak's score by covering the required words with the lowest per-word weights.
    item_window = Window.partitionBy("item_key")
    weight_per_word = weight / coverage
    remaining_words = F.col("needed") - (
        F.sum(coverage).over(item_window.orderBy(weight_per_word, "term")) - coverage
    )
    contribution = weight_per_word * F.greatest(
        F.least(remaining_words, coverage), F.lit(0)
    )
    weighted = term_stats.select(
        "item_key", "term", weight.alias("weight"), contribution.alias("part")
    )
    return weighted.withColumn(
        "weight", F.col("weight") / F.sum("part").over(item_window)
    ).drop("part")


def _build_queries(
    texts: DataFrame, ngram_sizes: list[int], term_filter: BloomFilter
) -> DataFrame:
    """Return each text's distinct ``terms`` that pass the Bloom filter, sorted and packed as bytes."""
    broadcast_filter = broadcast_with_code(texts.sparkSession, term_filter)

    def extract_query_terms(batch: pa.RecordBatch) -> list:
        words, candidates = Words.terms(batch[TEXT]), []
        for size in ngram_sizes:
            ngrams = arrays.hash_ngrams(words.codes, size)
            positions = broadcast_filter.value.passing(ngrams)
            text_idx = np.searchsorted(words.offsets, positions, "right") - 1
            in_bounds = positions + size <= words.offsets[text_idx + 1]
            candidates.append(
                [text_idx[in_bounds], ngrams[positions[in_bounds]].view(np.int64)]
            )
        text_idx, terms = np.hstack(candidates)
        order = np.lexsort((terms, text_idx))
        unique_idx = order[arrays.runs(text_idx[order], terms[order])[0]]
        query_rows, counts = np.unique(text_idx[unique_idx], return_counts=True)
        packed = arrays.to_binary_array(
            terms[unique_idx], 8 * arrays.lengths_to_offsets(counts)
        )
        return [batch[DOC_ID].take(query_rows), packed.cast(pa.binary())]

    return map_text_batches(
        texts, extract_query_terms, f"{DOC_ID} bigint, terms binary"
    )


class _IndexShard:
    """A shard of the benchmark items and their inverted index, broadcast to the executors."""

    def __init__(
        self, rules: ContaminationRules, items: pa.Table, postings: pa.Table
    ) -> None:
        items = items.sort_by("item_key")
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        self._words = items["words"].to_numpy()
        self._asking = items["question_words"].to_numpy()
        ngrams = items["grams"].combine_chunks()
        self._grams = np.array(
            [field.to_numpy() for field in ngrams.flatten().flatten()]
        )
        self._offsets = arrays.lengths_to_offsets(ngrams.value_lengths().to_numpy())

        item_idx = np.searchsorted(
            items["item_key"].to_numpy(), postings["item_key"].to_numpy()
        )
        self._vocabulary, term_idx = np.unique(
            postings["term"].to_numpy(), return_inverse=True
        )
        weights = postings["weight"].to_numpy()
        self._own_scores = np.bincount(item_idx, weights)
        self._index = BlockMaxIndex(term_idx, item_idx, weights, _REACHED, _CREDIT)

    def leaks(self, queries: pa.RecordBatch) -> list:
        """Retrieve candidate items for a batch of queries and return the verified leaks as columns."""
        packed = PackedTexts(queries["terms"])
        doc_ids = queries[DOC_ID].to_numpy()
        terms = packed.data.view(np.int64)
        offsets = packed.offsets // 8
        in_vocabulary, term_idx = arrays.search_sorted(self._vocabulary, terms)
        query_idx = arrays.parent_indices(np.diff(offsets))
        hit_queries, hit_items, scores = self._index.search(
            query_idx[in_vocabulary], term_idx[in_vocabulary]
        )
        normalized_scores = np.minimum(scores / self._own_scores[hit_items], 1)
        leaks = [
            (doc_ids[query], self._item_ids[item], score, *overlaps)
            for query, item, score in zip(
                hit_queries, hit_items, normalized_scores, strict=True
            )
            if (
                overlaps := self._verify(
                    item, terms[offsets[query] : offsets[query + 1]]
                )
            )
        ]
        return [[leak[column] for leak in leaks] for column in range(6)]

    def _verify(
        self, item_idx: int, query_terms: np.ndarray
    ) -> tuple[float, float, int] | None:
        """Return question overlap, answer overlap and longest run if the item leaked, else None."""
        terms, starts, sizes = self._grams[
            :, self._offsets[item_idx] : self._offsets[item_idx + 1]
        ]
        n_words, rules, (is_matched, _) = (
            self._words[item_idx],
            self._rules,
            arrays.search_sorted(query_terms, terms),
        )
        covered = np.zeros(n_words, bool)
        covered[arrays.concat_ranges(starts[is_matched], sizes[is_matched])] = True
        if covered.sum() < min(rules.min_words, n_words):
            return None
        run_starts, run_ends = arrays.find_true_runs(
            is_matched[: n_words - sizes[0] + 1]
        )
        longest_run = int((run_ends - run_starts + sizes[0] - 1).max(initial=0))
        parts = np.split(covered, [self._asking[item_idx]])
        overlaps = [float(part.sum() / max(len(part), 1)) for part in parts]
        is_leak = max(overlaps) >= rules.min_overlap or longest_run >= rules.min_run
        return (*overlaps, longest_run) if is_leak else None

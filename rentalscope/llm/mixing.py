"""Sample a corpus to match target token shares using iterative proportional fitting (raking).

Spark aggregates token counts by source, language and topic, or by any other columns. The resulting
contingency table is raked to the targets of all margins, and each cell's rate is the sampling
probability of its documents. Small tables are raked in memory and large ones with Spark; both
give the same result.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    ensure_unique_ids,
    map_text_batches,
    staged,
)
from rentalscope.llm.raking import rake, rake_by_joins
from rentalscope.llm.symbols import Words
from rentalscope.llm.topics import TERM_VECTOR, compute_term_vectors, with_topics
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint_with_metrics, scratch_space

log = logging.getLogger(__name__)

_RESIDUAL_WARNING_THRESHOLD = 1e-6


@dataclass(frozen=True)
class MarginTarget:
    """Target token shares for the values of one column. Nulls are treated as ``""``.

    Values listed in ``shares`` get the configured share. Unlisted values split the remainder in
    proportion to their token counts raised to ``exponent``: 1 keeps the natural distribution and 0
    makes it uniform. Each value gets its own target, regardless of cardinality. An unlisted value
    with too few tokens for its share is sampled in full, and the shortfall is redistributed among
    the other unlisted values. Shares are normalized to sum to 1 over the values that have tokens.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def value(self) -> Column:
        return F.coalesce(F.col(self.column).cast("string"), F.lit(""))

    def named_share(self, value: Column) -> Column:
        """Return the share configured for ``value`` in ``shares``, or null if it is unlisted."""
        names = F.lit(list(self.shares)).cast("array<string>")
        shares = F.lit([float(share) for share in self.shares.values()]).cast(
            "array<double>"
        )
        return F.try_element_at(F.map_from_arrays(names, shares), value)


def build_document_profiles(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Return the id, source, language, topic and token (word) count of each document.

    An existing ``topic`` column is used as is, including nulls. Otherwise the corpus is clustered
    into ``topics`` topics, and texts with no words get topic 0. Missing and duplicate ids are
    handled by ``ensure_unique_ids``. Other columns are ignored, and empty input returns no rows.
    """
    has_topic = "topic" in documents.columns
    label_cols = ["source", "lang", *["topic"] * has_topic]

    def profile_batch(batch: pa.RecordBatch) -> list:
        words = Words.terms(batch[TEXT])
        topic_data = batch["topic"] if has_topic else compute_term_vectors(words)
        return [
            batch[DOC_ID],
            batch["source"],
            batch["lang"],
            topic_data,
            words.lengths,
        ]

    input_df = ensure_unique_ids(documents).select(
        DOC_ID, TEXT, *[F.col(c).cast("string") for c in label_cols]
    )
    topic_field = "topic string" if has_topic else f"{TERM_VECTOR} binary"
    schema = (
        f"{DOC_ID} bigint, source string, lang string, {topic_field}, tokens bigint"
    )
    profiles = map_text_batches(input_df, profile_batch, schema)
    with scratch_space(input_df.sparkSession) as scratch_dir:
        return staged(
            profiles
            if has_topic
            else with_topics(staged(profiles, scratch_dir), topics)
        )


def sample_to_targets(
    profiles: DataFrame,
    margins: Sequence[MarginTarget],
    token_share: float = 0.5,
    seed: int = 0,
    local_bytes: int = 32 << 20,
) -> DataFrame:
    """Fit a ``Mixture`` and sample from it, logging a warning for margins that miss their targets.

    Each margin's residual is added to every row as ``<column>_residual``.
    """
    mixture = Mixture.fit(profiles, margins, token_share, local_bytes)
    residuals = mixture.residuals()
    for column, residual in residuals.items():
        if residual > _RESIDUAL_WARNING_THRESHOLD:
            log.warning(
                "Targets conflict: %s is off by %.3g%% of the mix",
                column,
                100 * residual,
            )
    residual_cols = {
        f"{column}_residual": F.lit(residual) for column, residual in residuals.items()
    }
    return mixture.sample(profiles, seed).withColumns(residual_cols)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with one row in ``cells`` per combination of margin values."""

    margins: Sequence[MarginTarget]
    cells: DataFrame

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        margins: Sequence[MarginTarget],
        token_share: float = 0.5,
        local_bytes: int = 32 << 20,
    ) -> "Mixture":
        """Fit rates that sample ``token_share`` of the ``tokens`` in ``profiles``, in expectation.

        Sampling is without replacement, so the sample shrinks if a margin's explicit ``shares``
        cannot be met otherwise. Conflicting margins are averaged; see ``report``. Null and negative
        token counts are treated as zero. The cells are raked in memory if their estimated size is
        at most ``local_bytes``, and with Spark otherwise.
        """
        keys = _keys(margins)
        cell_counts = profiles.groupBy(*_values(margins)).agg(
            F.sum(_non_negative_tokens()).alias("tokens"), F.count("*").alias("n")
        )
        row_bytes = sum((F.octet_length(key) + 20 for key in keys), F.lit(24))
        with scratch_space(profiles.sparkSession) as scratch_dir:
            cells, metrics = checkpoint_with_metrics(
                cell_counts.filter("tokens > 0").withColumn("cell", F.xxhash64("*")),
                scratch_dir,
                size=F.sum(row_bytes),
                tokens=F.sum("tokens"),
            )
            margin_totals = [
                _MarginTotals(cells, *pair, scratch_dir)
                for pair in zip(margins, keys, strict=True)
            ]
            budget = min(
                [
                    token_share * (metrics["tokens"] or 0),
                    *(t.limit for t in margin_totals),
                ]
            )
            for totals in margin_totals:
                cells = totals.targets(budget).attach(cells, "cell")
            if (metrics["size"] or 0) <= local_bytes:
                return cls(margins, _rake_in_memory(cells, keys))
            return cls(
                margins,
                rake_by_joins(staged(cells, scratch_dir), keys, budget, scratch_dir),
            )

    def sample(self, profiles: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``profiles`` with a sampling ``probability`` and a ``selected`` flag on each row.

        Cells with no tokens are never sampled. The random draw depends only on ``doc_id`` and the
        seed, so it is consistent across task retries, duplicate rows and all rows with a null id.
        Existing columns with the output names are overwritten, and empty input returns no rows.
        """
        rate_lookup = Lookup(self.cells, _keys(self.margins), ["rate"], weight="n")
        keyed_df = profiles.select(
            F.struct("*").alias("row"), DOC_ID, *_values(self.margins)
        )
        probability = F.coalesce("rate", F.lit(0.0))
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), DOC_ID), 11) / 2.0**53
        )
        row = F.col("row").withField("probability", probability)
        flagged_row = row.withField("selected", uniform_draw < probability).alias("row")
        return rate_lookup.attach(keyed_df, DOC_ID).select(flagged_row).select("row.*")

    def report(self) -> DataFrame:
        """Return ``tokens``, ``target`` and ``expected`` totals per ``margin`` and ``value``."""
        margin_structs = [
            F.struct(
                F.lit(margin.column).alias("margin"),
                F.col(key).alias("value"),
                F.col(f"{key}_target").alias("target"),
            )
            for margin, key in zip(self.margins, _keys(self.margins), strict=True)
        ]
        exploded_df = self.cells.select(
            "tokens", "rate", F.inline(F.array(*margin_structs))
        )
        return exploded_df.groupBy("margin", "value").agg(
            F.sum("tokens").alias("tokens"),
            F.max("target").alias("target"),
            F.sum(F.col("tokens") * F.col("rate")).alias("expected"),
        )

    def residuals(self) -> dict[str, float]:
        """Return, per margin, the fraction of the sample to reallocate to meet all its targets."""
        misallocated_tokens = F.sum(F.abs(F.col("expected") - F.col("target"))) / 2
        residual = F.zeroifnull(F.try_divide(misallocated_tokens, F.sum("target")))
        residual_by_margin = dict(
            self.report().groupBy("margin").agg(residual).collect()
        )
        return {
            margin.column: residual_by_margin.get(margin.column, 0.0)
            for margin in self.margins
        }


class _MarginTotals:
    """Token totals for each value of a margin, where ``key`` is the margin's column in ``cells``.

    ``limit`` is the largest sample size at which the margin's explicit shares can be met.
    """

    def __init__(
        self, cells: DataFrame, margin: MarginTarget, key: str, scratch_dir: str
    ) -> None:
        value_totals = cells.groupBy(key).agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("n")
        )
        self._key = key
        self._space = scratch_dir
        self._values = staged(value_totals, scratch_dir)
        listed_share = margin.named_share(F.col(key))
        unlisted_tokens = F.when(listed_share.isNull(), F.col("tokens"))
        self._weight = F.pow(unlisted_tokens, F.lit(margin.exponent))
        listed_share_sum, listed_limit, unlisted_token_sum, self._weights = (
            self._values.agg(
                F.sum(listed_share),
                F.min(F.try_divide("tokens", listed_share)),
                F.sum(unlisted_tokens),
                F.sum(self._weight),
            ).first()
        )
        remaining_share = (
            max(1 - math.fsum(margin.shares.values()), 0) if unlisted_token_sum else 0
        )
        total_share = (listed_share_sum or 0) + remaining_share or 1
        self._named = listed_share / total_share
        self._left = remaining_share / total_share
        self.limit = total_share * min(
            listed_limit or math.inf,
            unlisted_token_sum / remaining_share if remaining_share else math.inf,
        )

    def targets(self, budget: float) -> Lookup:
        """Return a lookup of each value's available and target tokens for a given ``budget``."""
        capped_target = F.least(
            "tokens", self._level(budget * self._left) * self._weight
        )
        output_cols = {
            f"{self._key}_supply": F.col("tokens"),
            f"{self._key}_target": F.coalesce(budget * self._named, capped_target),
        }
        return Lookup(
            self._values.withColumns(output_cols),
            [self._key],
            [*output_cols],
            "n",
            self._space,
        )

    def _level(self, target_tokens: float) -> float:
        """Return the tokens per unit weight at which unlisted values supply ``target_tokens``.

        Uses water-filling: each value is capped at its available tokens. Capping a value raises
        the level for the rest, which may saturate more of them.
        """
        level = target_tokens / (self._weights or 1)
        prev_saturated_count = 0
        while True:
            is_saturated = F.col("tokens") <= level * self._weight
            saturated_count, saturated_tokens, remaining_weight = self._values.agg(
                F.count_if(is_saturated),
                F.sum(F.when(is_saturated, F.col("tokens"))),
                F.sum(F.when(~is_saturated, self._weight)),
            ).first()
            if saturated_count <= prev_saturated_count or not remaining_weight:
                return level
            level = (target_tokens - saturated_tokens) / remaining_weight
            prev_saturated_count = saturated_count


def _rake_in_memory(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``cells`` to the driver and add the ``rate`` column computed by ``rake``."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    codes = [
        table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        for key in keys
    ]
    targets = [
        table[f"{key}_target"].to_numpy()[np.unique(code, return_index=True)[1]]
        for key, code in zip(keys, codes, strict=True)
    ]
    rates = pa.array(rake(table["tokens"].to_numpy(), codes, targets))
    return cells.sparkSession.createDataFrame(table.append_column("rate", rates))


def _keys(margins: Sequence[MarginTarget]) -> list[str]:
    return [f"value_{i}" for i in range(len(margins))]


def _values(margins: Sequence[MarginTarget]) -> list[Column]:
    return [
        margin.value().alias(key)
        for margin, key in zip(margins, _keys(margins), strict=True)
    ]


def _non_negative_tokens() -> Column:
    return F.greatest(F.col("tokens").cast("double"), F.lit(0.0))

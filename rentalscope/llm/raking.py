"""Iterative proportional fitting (Deming and Stephan, 1940), in memory or with Spark.

Each value of each margin has a scale factor. A cell's sampling rate is the product of the factors
of its values. Each iteration scales the margins to their targets one at a time. Rates are capped at
1 and floored at 1% of the lowest overall target rate among the cell's values.

Targets can conflict, for example when all texts in a language come from a single source. The
residual then stops decreasing, and the margins are averaged: each cell gets the mean of its rates
after each step of the last iteration. When the targets are consistent, these rates are all equal.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint_with_metrics

# Convergence tolerance for the total residual, as a fraction of the token budget.
_TOLERANCE = 1e-9
# Treat the targets as infeasible if this share of the residual remains after this many iterations.
_STALLED_SHARE, _STALLED_SWEEPS = 0.98, 5
_MIN_SHARE = 0.01
_MAX_SCALE_FACTOR = 1e30


def rake(
    tokens: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the sampling rate of each cell in memory.

    For each margin, ``codes`` holds each cell's value index and ``targets`` holds each value's
    target token count. The shortfall of a fully sampled cell is redistributed to the other cells
    that share its values.
    """
    margins = list(zip(codes, targets, strict=True))
    budget = targets[0].sum()
    target_rates = [
        target[code] / np.bincount(code, tokens)[code] for code, target in margins
    ]
    min_rate = _MIN_SHARE * np.min(target_rates, axis=0)
    raw_rate = np.ones(len(tokens))
    residuals = []
    while not _has_converged(residuals, budget):
        residuals.append(0.0)
        rates = np.zeros(len(tokens))
        for code, target in margins:
            expected_tokens = tokens * np.clip(raw_rate, min_rate, 1)
            residual = target - np.bincount(code, expected_tokens, len(target))
            is_adjustable = np.where(
                residual[code] > 0, raw_rate < 1, raw_rate > min_rate
            )
            adjustable_tokens = np.bincount(
                code, expected_tokens * is_adjustable, len(target)
            )
            adjustment = np.divide(
                residual,
                adjustable_tokens,
                out=np.zeros(len(residual)),
                where=adjustable_tokens > 0,
            )
            raw_rate = np.minimum(raw_rate * (1 + adjustment[code]), _MAX_SCALE_FACTOR)
            rates += np.clip(raw_rate, min_rate, 1)
            residuals[-1] += np.abs(residual).sum()
    rates /= len(margins)
    return _adjust_to_budget(
        rates, budget - tokens @ rates, tokens @ (rates * (1 - rates))
    )


def rake_by_joins(
    cells: DataFrame, keys: Sequence[str], budget: float, scratch_dir: str
) -> DataFrame:
    """Add a ``rate`` column to a staged ``cells`` table of any size; the Spark version of ``rake``.

    Each row has a ``cell`` id, ``tokens`` and, for each key, the value, that value's token total in
    ``<key>_supply`` and its target in ``<key>_target``. Each step writes only one margin's factors.
    """
    tokens = F.col("tokens")
    target_rates = [F.col(f"{key}_target") / F.col(f"{key}_supply") for key in keys]
    min_rate = _MIN_SHARE * F.array_min(F.array(*target_rates))
    factor_lookups = {}
    residuals = []

    def join_factors() -> DataFrame:
        df = cells.withColumns(
            {f"{key}_factor": F.lit(1.0) for key in set(keys) - set(factor_lookups)}
        )
        for lookup in factor_lookups.values():
            df = lookup.attach(df, "cell")
        return df

    def raw_rate_after(num_steps: int) -> Column:
        factor_cols = [
            f"{key}_{'factor' if i < num_steps else 'before'}"
            for i, key in enumerate(keys)
        ]
        return math.prod(map(F.col, factor_cols))

    def clip_rate(raw_rate: Column) -> Column:
        return F.least(F.greatest(raw_rate, min_rate), F.lit(1.0))

    def build_step_aggs(key: str) -> list[Column]:
        raw_rate = raw_rate_after(len(keys))
        prev_factor = F.max(f"{key}_factor")
        expected_tokens = tokens * clip_rate(raw_rate)
        residual = F.max(f"{key}_target") - F.sum(expected_tokens)
        tokens_below_cap, tokens_above_floor = (
            F.sum(F.when(cond, expected_tokens))
            for cond in (raw_rate < 1, raw_rate > min_rate)
        )
        adjustment = F.zeroifnull(
            F.try_divide(
                residual,
                F.when(residual > 0, tokens_below_cap).otherwise(tokens_above_floor),
            )
        )
        return [
            F.least(prev_factor * (1 + adjustment), F.lit(_MAX_SCALE_FACTOR)).alias(
                f"{key}_factor"
            ),
            prev_factor.alias(f"{key}_before"),
            F.abs(residual).alias("gap"),
            F.count("*").alias("cells"),
        ]

    aggs_by_key = {key: build_step_aggs(key) for key in keys}
    while not _has_converged(residuals, budget):
        residuals.append(0.0)
        for key, aggs in aggs_by_key.items():
            observation = Observation()
            factors_df = join_factors().groupBy(key).agg(*aggs)
            factors_df = factors_df.observe(observation, F.sum("gap").alias("gap"))
            factor_lookups[key] = Lookup(
                factors_df,
                [key],
                [f"{key}_factor", f"{key}_before"],
                "cells",
                scratch_dir,
            )
            residuals[-1] += observation.get["gap"]

    rate = F.col("rate")
    mean_rate = sum(clip_rate(raw_rate_after(i + 1)) for i in range(len(keys))) / len(
        keys
    )
    rates_df, metrics = checkpoint_with_metrics(
        join_factors().select(*cells.columns, mean_rate.alias("rate")),
        drawn=F.sum(tokens * rate),
        slack=F.sum(tokens * rate * (1 - rate)),
    )
    return rates_df.withColumn(
        "rate", _adjust_to_budget(rate, budget - metrics["drawn"], metrics["slack"])
    )


def _has_converged(residuals: Sequence[float], budget: float) -> bool:
    """Return whether the per-iteration residuals are within tolerance or have stalled."""
    if (
        len(residuals) > _STALLED_SWEEPS
        and residuals[-1] > _STALLED_SHARE * residuals[-1 - _STALLED_SWEEPS]
    ):
        return True
    return bool(residuals) and residuals[-1] <= _TOLERANCE * budget


def _adjust_to_budget[Rates: (np.ndarray, Column)](
    rates: Rates, shortfall: float, slack: float
) -> Rates:
    """Distribute any token shortfall or excess from averaging over the partially sampled cells."""
    adjustment = min(max(shortfall / slack, -1.0), 1.0) if slack else 0.0
    return rates + adjustment * rates * (1 - rates)

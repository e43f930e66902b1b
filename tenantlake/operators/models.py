"""Models that predict step durations and run failure risk from historical events.

Both are additive models with one effect per level of a few factors, such as tenant and hour.
Fitting uses only grouped sums, so it scales with both the number of tenants and of events.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    regexp_replace,
    when,
)

from tenantlake.functions.columns import timestamp_ntz_lit
from tenantlake.operators.events import (
    BRONZE_TO_SILVER,
    deduplicate_events,
    has_failed,
    has_succeeded,
)
from tenantlake.operators.keyed import join_per_key
from tenantlake.session import materialize

Factor = tuple[str, ...]


@dataclass(frozen=True)
class LinkFunction:
    """A GLM link: its inverse, the information weight per observation and the intercept estimator."""

    expected: Callable[[Column], Column]
    information: Callable[[Column], Column]
    intercept: Callable[[float, int], float]


LINEAR = LinkFunction(
    expected=lambda score: score,
    information=lambda expected: lit(1.0),
    intercept=lambda total, count: total / max(count, 1),
)
LOGISTIC = LinkFunction(
    expected=lambda score: 1 / (1 + exp(-score)),
    information=lambda expected: lit(0.25),
    intercept=lambda total, count: math.log((total + 1) / (count - total + 1)),
)


@dataclass(frozen=True)
class EffectsModel:
    """An intercept and one table of additive effects per factor. Unseen levels have zero effect."""

    link: LinkFunction
    intercept: float
    effects: dict[Factor, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``expected`` and each factor's effect. ``df`` must contain the factor columns."""
        score = lit(self.intercept)
        for factor, effects_df in self.effects.items():
            df = join_per_key(df, effects_df, factor).fillna(
                0.0, _effect_column_name(factor)
            )
            score += col(_effect_column_name(factor))
        return df.withColumn("expected", self.link.expected(score))


def fit_effects(
    df: DataFrame,
    label: Column,
    factors: Sequence[Factor],
    link: LinkFunction,
    shrinkage: float = 1.0,
    sweeps: int = 1,
) -> EffectsModel:
    """Fit each factor in turn to the residuals of the others (ridge backfitting).

    ``shrinkage`` is the L2 penalty that pulls the effects of rare levels towards zero.
    """
    factor_columns = list(dict.fromkeys(name for factor in factors for name in factor))
    stats_df = df.groupBy(*factor_columns).agg(
        F.sum(label).alias("total"), F.count("*").alias("count")
    )
    stats_df = materialize(stats_df, "training")
    total, count = stats_df.agg(F.sum("total"), F.sum("count")).first()
    model = EffectsModel(link, link.intercept(total or 0.0, count or 0), {})

    expected = col("expected")
    weight = col("count")
    information = weight * link.information(expected)
    for factor in [*factors] * sweeps:
        current_effect = (
            col(_effect_column_name(factor)) if factor in model.effects else lit(0.0)
        )
        partial_residual = (
            col("total") - weight * expected + information * current_effect
        )
        effect = (F.sum(partial_residual) / (F.sum(information) + shrinkage)).alias(
            _effect_column_name(factor)
        )
        effects_df = model.predict(stats_df).groupBy(*factor).agg(effect)
        model.effects[factor] = materialize(effects_df, "effects")
    return model


def predict_durations(
    events_df: DataFrame, score_from: datetime, slow_factor: float = 3.0
) -> DataFrame:
    """Predict the duration of each successful step from ``score_from`` on and flag slow steps.

    The model is trained on earlier steps and fits log duration by step type, tenant and hour.
    """
    seconds = col("duration_seconds")
    valid_df = events_df.filter(
        has_succeeded() & (seconds > 0) & (seconds < float("inf"))
    )
    # Strip the warehouse id so the details identify a step's tables consistently across tenants.
    features_df = valid_df.withColumns(
        {
            "tables": regexp_replace("details", r"\Awarehouse_id: [^,]*", ""),
            "hour": hour("event_time"),
        }
    )
    required_columns = ["tenant_id", "event_type", "duration_seconds", "tables", "hour"]
    is_recent = col("event_time") >= timestamp_ntz_lit(score_from)
    factors = [("event_type",), ("tenant_id",), ("event_type", "tables"), ("hour",)]
    training_df = deduplicate_events(features_df.filter(~is_recent), *required_columns)
    model = fit_effects(training_df, log(seconds), factors, LINEAR)

    # Clamp the exponent to avoid overflow to infinity or underflow to zero.
    expected_seconds = exp(greatest(lit(-700.0), least("expected", lit(700.0))))
    return model.predict(
        deduplicate_events(features_df.filter(is_recent), *required_columns)
    ).select(
        "event_id",
        "tenant_id",
        "event_type",
        seconds,
        expected_seconds.alias("expected_seconds"),
        (seconds > slow_factor * expected_seconds).alias("is_slow"),
    )


def predict_failure_risks(events_df: DataFrame, score_from: datetime) -> DataFrame:
    """Predict the failure probability of each load run started at or after ``score_from``.

    The model is trained on earlier runs and fits the log odds of failure by tenant and start hour.
    """
    run_keys = ["run_id", "tenant_id"]
    load_time = when(col("event_type") == BRONZE_TO_SILVER, col("event_time"))
    runs_df = (
        events_df.dropna(subset=run_keys)
        .filter(load_time.isNotNull() | has_failed())
        .groupBy(*run_keys)
        .agg(
            F.min(load_time).alias("started_at"),
            (count_if(has_failed()) > 0).alias("failed"),
        )
        .withColumn("hour", hour("started_at"))
    )
    is_recent = col("started_at") >= timestamp_ntz_lit(score_from)
    label = col("failed").cast("double")
    factors = [("tenant_id",), ("hour",)]
    model = fit_effects(runs_df.filter(~is_recent), label, factors, LOGISTIC, sweeps=2)
    scored_df = model.predict(runs_df.filter(is_recent))
    return scored_df.select(
        *run_keys, "started_at", "failed", col("expected").alias("risk")
    )


def _effect_column_name(factor: Factor) -> str:
    return "_".join(["effect", *factor])

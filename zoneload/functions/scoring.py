"""Column expressions that derive load, z-score, severity tier and criticality index from head counts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

from zoneload.config import (
    CRITICAL,
    MONTH_NAMES,
    STANDARD_MODEL,
    TIERS,
    LoadModel,
    Tier,
)
from zoneload.functions.combine import sum_columns, case_when

# A standard deviation this small relative to the mean is floating-point noise; dividing by it creates false outliers.
NOISE_RATIO = 1e-12


def record_score(
    feed: Column, counts: Mapping[str, Column], model: LoadModel = STANDARD_MODEL
) -> Column:
    """Return a record's age-weighted head count. ``counts`` maps each age bucket to its typed count column."""
    return case_when(
        (
            feed == name,
            sum_columns(counts[bucket] * weight for bucket, weight in weights.items()),
        )
        for name, weights in model.age_weights.items()
    )


def feed_weight(feed: Column, model: LoadModel = STANDARD_MODEL) -> Column:
    """Return the weight applied to a feed's score when computing demand."""
    return case_when(
        (feed == name, weight) for name, weight in model.feed_weights.items()
    )


def damped_load(
    demand: Column, record_count: Column, model: LoadModel = STANDARD_MODEL
) -> Column:
    """Compute monthly load as total demand damped by the record count."""
    return demand / (record_count / model.damping_records + model.base_divisor)


def month_weight(label: Column, model: LoadModel = STANDARD_MODEL) -> Column:
    """Return the recency weight for a month label such as ``November`` or ``Nov``, or 1 for any other label."""
    weights = zip(MONTH_NAMES, model.month_weights)
    return case_when(
        (label.isin(name, name[:3]), weight) for name, weight in weights
    ).otherwise(1.0)


def has_negligible_variance(mean: Column, stddev: Column) -> Column:
    """Check whether the standard deviation is only floating-point noise relative to the mean."""
    return stddev <= F.abs(mean) * NOISE_RATIO


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the number of standard deviations above the mean, or 0 if the variance is negligible."""
    return when(has_negligible_variance(mean, stddev), 0.0).otherwise(
        try_divide(value - mean, stddev)
    )


def severity(z: Column) -> Column:
    """Return the severity tier name for a z-score."""
    return _map_tier(z, lambda tier: tier.severity)


def tier_rank(z: Column) -> Column:
    """Return the rank of a z-score's tier, where 1 is the most severe."""
    return _map_tier(z, lambda tier: TIERS.index(tier) + 1)


def marker_style(z: Column) -> dict[str, Column]:
    """Return the radius, opacity, colour and label of the map marker for a z-score."""
    return {
        name: _map_tier(z, operator.attrgetter(name))
        for name in ("radius", "opacity", "color", "label")
    }


def _map_tier(z: Column, get_value: Callable[[Tier], object]) -> Column:
    return case_when((z >= tier.lowest_z, get_value(tier)) for tier in TIERS)


def is_high_impact(z: Column) -> Column:
    """Check whether a z-score is in the Critical or Extreme tier."""
    return z >= CRITICAL.lowest_z


def criticality_index(z: Column, max_z: Column) -> Column:
    """Return ``z`` as a percentage of ``max_z``. Null unless ``max_z`` is positive, to avoid reversing the order."""
    return when(max_z > 0, try_divide(z, max_z) * 100)


def round_index(index: Column) -> Column:
    """Round to two decimal places using half-even rounding."""
    return rint(index * 100) / 100


def zero_if_tiny(value: Column) -> Column:
    """Replace magnitudes below 1e-9 with 0 to remove floating-point rounding error."""
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)

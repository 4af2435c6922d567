"""The feeds, weights and tiers that define service load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

AGE_BUCKETS = ("infant", "child", "adult")

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class Feed:
    """A service record type and its mapping from age bucket to count column."""

    name: str
    count_columns: Mapping[str, str]

    @property
    def standard_header(self) -> tuple[str, ...]:
        return ("date", "state", "district", "pincode", *self.count_columns.values())

    @property
    def score_total(self) -> str:
        """Name of the feed's total score column in the monthly tables."""
        return f"{self.name[0].upper()}t"

    @property
    def record_total(self) -> str:
        """Name of the feed's record count column in the monthly tables."""
        return f"Count_{self.name[0].upper()}"


FEEDS = (
    Feed(
        "enrolment",
        {"infant": "age_0_5", "child": "age_5_17", "adult": "age_18_greater"},
    ),
    Feed("biometric", {"child": "bio_age_5_17", "adult": "bio_age_17_"}),
    Feed("demographics", {"child": "demo_age_5_17", "adult": "demo_age_17_"}),
)

# One (feed, age bucket, count column) tuple for each of the seven service types.
SERVICES = tuple(
    (feed.name, bucket, column)
    for feed in FEEDS
    for bucket, column in feed.count_columns.items()
)

# Effort per person by feed and age, effort per feed, and recency weights from January to December.
AGE_WEIGHTS = {
    "enrolment": {"infant": 1.5, "child": 1.2, "adult": 1.0},
    "biometric": {"child": 1.5, "adult": 1.2},
    "demographics": {"child": 1.5, "adult": 1.2},
}
FEED_WEIGHTS = {"enrolment": 1.0, "demographics": 1.2, "biometric": 1.5}
MONTH_WEIGHTS = (0.04, 0.06, 0.08, 0.10, 0.13, 0.18, 0.24, 0.32, 0.42, 0.56, 0.75, 1.00)


@dataclass(frozen=True)
class LoadModel:
    """Parameters for computing service load from head counts.

    A record's *score* is its age-weighted head count, and its *demand* is that score times the feed weight.
    Monthly *load* is the month's demand divided by ``base_divisor + records / damping_records``, so many small
    records contribute less than a few large ones. A pincode's ``EMA_i`` is the sum of its monthly loads
    weighted by ``month_weights``.
    """

    age_weights: Mapping[str, Mapping[str, float]] = field(
        default_factory=AGE_WEIGHTS.copy
    )
    feed_weights: Mapping[str, float] = field(default_factory=FEED_WEIGHTS.copy)
    month_weights: tuple[float, ...] = MONTH_WEIGHTS
    base_divisor: float = 3.0
    damping_records: float = 3.0

    def __post_init__(self) -> None:
        if len(self.month_weights) != len(MONTH_NAMES):
            raise ValueError(
                "month_weights needs one weight for each month from January to December"
            )


STANDARD_MODEL = LoadModel()


@dataclass(frozen=True)
class Tier:
    """A z-score range with its severity name for reports and its map marker style."""

    severity: str
    lowest_z: float
    radius: float
    opacity: float
    color: str
    label: str


# Severity tiers and their marker styles, most severe first.
EXTREME = Tier("Extreme", 3.0, 4.0, 0.8, "#ff0033", "Underserved")
CRITICAL = Tier("Critical", 2.0, 3.0, 0.7, "#ff6600", "Moderately Served")
HIGH = Tier("High", 1.0, 2.0, 0.6, "#ffff00", "Adequately Served")
MODERATE = Tier("Moderate", float("-inf"), 1.0, 0.4, "#00ffff", "Well Served")
TIERS = (EXTREME, CRITICAL, HIGH, MODERATE)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Months are indexed as ``year * 12 + month - 1``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @classmethod
    def of_months(cls, first_month: int, last_month: int) -> Period:
        """Build a period of whole months from index ``first_month`` to ``last_month``, inclusive."""
        start, end = (
            date(month // 12, month % 12 + 1, 1)
            for month in (first_month, last_month + 1)
        )
        return cls(start, end - timedelta(days=1))

    @property
    def first_month(self) -> int:
        return date_to_month_index(self.first_day)

    @property
    def last_month(self) -> int:
        return date_to_month_index(self.last_day)


def date_to_month_index(day: date) -> int:
    """Convert a date to its month index."""
    return day.year * 12 + day.month - 1


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))

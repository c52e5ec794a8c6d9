"""Business parameters and their defaults, passed to jobs as arguments."""

from dataclasses import dataclass
from datetime import date

# IDs of the themes that represent a licensed third-party franchise.
LICENSED_THEME_IDS = (18, 65, 67, 494, 504, 579, 591, 598, 605, 688, 700)

# Assumed retirement rate of licensed sets relative to original sets.
LICENSED_UPLIFT = 1.3

# A figure with more pieces than this is classified as premium.
PREMIUM_FIGURE_PIECES = 10

# A quote is late if it arrives more than this many hours after the price was observed.
LATE_QUOTE_HOURS = 168

# A set with a risk at or above this threshold is predicted to retire.
HIGH_RISK = 0.5


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds that a set's metric must strictly exceed for the set to belong to a segment."""

    complexity: float = 1.5
    figure_density: float = 0.05
    transparent_ratio: float = 0.25


@dataclass(frozen=True)
class RiskCalendar:
    """Reference dates and prediction horizon for a retirement-risk analysis.

    Models are trained on the sets on sale on ``training_day`` and their outcomes within
    ``horizon_months``. They score the sets on sale on ``scoring_day``. Retirement history is
    complete through ``history_end``.
    """

    training_day: date = date(2024, 1, 1)
    scoring_day: date = date(2026, 1, 1)
    history_end: date = date(2025, 12, 31)
    horizon_months: int = 18

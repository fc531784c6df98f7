"""Business parameters and their defaults. Jobs take the parameters they depend on as arguments."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from tillwise.errors import SettingsError


class ReplayPhase(NamedTuple):
    """A replay period. Recency is measured relative to its end date."""

    name: str
    end: date


@dataclass(frozen=True)
class SplitCalendar:
    """Dates that define the train/holdout split and the replay phases.

    Lines before ``split_date`` train the model; the rest form the holdout and are replayed in two phases.
    ``as_of`` is the reference date for the recency feature.
    """

    split_date: date = date(2025, 7, 1)
    as_of: date = date(2025, 9, 30)
    first_phase_end: date = date(2025, 9, 30)
    second_phase_end: date = date(2025, 12, 31)
    first_phase_name: str = "simulation_jul_sep"
    second_phase_name: str = "simulation_oct_dec"

    @property
    def phases(self) -> tuple[ReplayPhase, ReplayPhase]:
        """The two replay phases in chronological order."""
        if not self.split_date <= self.first_phase_end <= self.second_phase_end:
            raise SettingsError(
                "the split date and the two phase ends must be in calendar order"
            )
        return ReplayPhase(self.first_phase_name, self.first_phase_end), ReplayPhase(
            self.second_phase_name, self.second_phase_end
        )


@dataclass(frozen=True)
class RetailerVocabulary:
    """A retailer's three market labels, and the lowercase keywords that identify online channels in profiles."""

    exclusive_market: str = "EXCLUSIVE"
    selective_market: str = "SELECTIVE"
    house_market: str = "HOUSE"
    online_words: tuple[str, ...] = ("estore", "online", "e-store")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting and comparing segmentation models."""

    min_clusters: int = 4
    max_clusters: int = 11
    n_starts: int = 10
    max_iterations: int = 300
    seed: int = 42

    def __post_init__(self) -> None:
        if not 2 <= self.min_clusters <= self.max_clusters:
            raise SettingsError(
                "cluster counts must satisfy 2 <= min_clusters <= max_clusters"
            )
        if self.n_starts < 1 or self.max_iterations < 1:
            raise SettingsError("n_starts and max_iterations must be at least 1")

    @property
    def cluster_counts(self) -> range:
        """The candidate cluster counts."""
        return range(self.min_clusters, self.max_clusters + 1)


@dataclass(frozen=True)
class EconomicAssumptions:
    """Assumptions for estimating lifetime value and revenue at risk from purchase behaviour."""

    margin: float = 0.35
    horizon_years: float = 3.0
    profile_months: int = 9
    dormant_after_days: int = 90
    declining_below_trend: float = -5.0
    churn_discount_ratio: float = 0.25


@dataclass(frozen=True)
class SignalThresholds:
    """Thresholds that trigger the early warning signals.

    A card is flagged as fading after ``silent_days`` of inactivity, and as accelerating if its curiosity score exceeds
    ``curious_score`` and its ticket count doubles in ``doubling_days``. A full-price purchase is flagged if the card's
    discount rate exceeds ``bargain_rate``, and a second purchase if it occurs within ``return_days``.
    """

    silent_days: int = 60
    curious_score: float = 60.0
    doubling_days: int = 30
    bargain_rate: float = 0.20
    return_days: int = 30


@dataclass(frozen=True)
class TrailingWindows:
    """Trailing windows of ``window_months`` full months, ending in each month from ``first_month`` to ``last_month``.

    Month fields accept any day of the month. The window length should match the model's training period.
    """

    window_months: int = 9
    first_month: date = date(2025, 9, 1)
    last_month: date = date(2025, 12, 1)

    def __post_init__(self) -> None:
        if self.window_months < 1 or not self.month_nos:
            raise SettingsError(
                "a window needs at least one month, and first_month must not lie after last_month"
            )

    @property
    def month_nos(self) -> range:
        """The index of each window's last month, in months since January of year 0."""
        first_index, last_index = (
            12 * day.year + day.month - 1 for day in (self.first_month, self.last_month)
        )
        return range(first_index, last_index + 1)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream. By default it processes all available files and stops.

    With ``interval_seconds`` it keeps running and polls for new files at that interval. A micro-batch is limited by
    ``max_files_per_batch`` if set, otherwise by ``max_bytes_per_batch``, but always includes at least one file.
    """

    max_files_per_batch: int | None = None
    interval_seconds: int | None = None
    max_bytes_per_batch: int = 64 << 20


# Reporting periods for the migration log, mapped to their inclusive end dates.
DEFAULT_SCOPES = {"jul_sep": date(2024, 9, 30), "jul_dec": date.max}
DEFAULT_CALENDAR = SplitCalendar()
DEFAULT_WINDOWS = TrailingWindows()
DEFAULT_VOCABULARY = RetailerVocabulary()
DEFAULT_TRAINING_CONFIG = TrainingConfig()
DEFAULT_ECONOMICS = EconomicAssumptions()
DEFAULT_SIGNAL_THRESHOLDS = SignalThresholds()
DEFAULT_TRIGGER_CONFIG = TriggerConfig()

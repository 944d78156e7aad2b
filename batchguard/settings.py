"""Settings for the anomaly detector and the error injection used to evaluate it."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from batchguard.functions.arithmetic import as_fraction

# Batch sizes compared in experiments and reports.
BATCH_SIZES = (100, 1_000, 10_000)


class ErrorKind(IntEnum):
    """Kinds of error that can be injected into a batch."""

    NULLS = 0
    PLACEHOLDERS = 1
    NOISE = 2
    NUMERIC_SWAP = 3
    TEXT_SWAP = 4
    TYPOS = 5

    @property
    def label(self) -> str:
        """The name used in reports."""
        return self.name.lower()

    @classmethod
    def parse(cls, value: int | str) -> "ErrorKind":
        """Parse an error kind from its numeric value or label."""
        for kind in cls:
            if str(value) in (str(kind.value), kind.label):
                return kind
        choices = ", ".join(f"{kind.value} ({kind.label})" for kind in cls)
        raise ValueError(f"unknown error kind {value!r}; choose from {choices}")


@dataclass(frozen=True)
class CorruptionSettings:
    """Settings that control which errors are injected and how often.

    Attributes:
        kinds: Error kinds, by number or label. One is sampled for each corrupted batch.
        probability: Probability that a batch is corrupted.
        max_row_share: Maximum fraction of rows selected in a corrupted batch. At least one row is
            always selected.
        seed: Random seed for all sampling.
    """

    kinds: Sequence[int | str] = tuple(ErrorKind)
    probability: float = 0.4
    max_row_share: float = 0.1
    seed: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "kinds", tuple(ErrorKind.parse(kind) for kind in self.kinds)
        )
        _require(len(self.kinds) > 0, "name at least one error kind")
        _require(0 <= self.probability <= 1, "probability must lie between 0 and 1")
        _require(
            0 < self.max_row_share <= 1, "max_row_share must be above 0 and at most 1"
        )


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters.

    Attributes:
        num_trees: Number of trees per forest.
        sample_share: Fraction of the history sampled for each tree, with a minimum of two rows.
        max_samples: Maximum sample size per tree, which also bounds the size of the forest.
        contamination: Fraction of the history allowed to score above the threshold.
        seed: Random seed for all sampling.
    """

    num_trees: int = 100
    sample_share: float = 0.2
    max_samples: int | None = None
    contamination: float = 0.01
    seed: int = 1

    def __post_init__(self) -> None:
        _require(self.num_trees >= 1, "num_trees must be at least 1")
        _require(
            0 < self.sample_share <= 1, "sample_share must be above 0 and at most 1"
        )
        _require(
            self.max_samples is None or self.max_samples >= 2,
            "max_samples must be at least 2",
        )
        _require(
            0 <= self.contamination < 1, "contamination must be at least 0 and below 1"
        )

    def sample_size(self, n_history: int) -> int:
        """Return the per-tree sample size for a history of ``n_history`` rows."""
        uncapped_size = max(2, int(n_history * as_fraction(self.sample_share)))
        return min(uncapped_size, self.max_samples or uncapped_size)


@dataclass(frozen=True)
class ScoringVariants:
    """Extra outputs from each step's forest, so runs that differ only in scoring can reuse it.

    Attributes:
        vectors: Additional profile vector columns to score, producing the ``other_scores`` array.
        contaminations: Additional contamination rates, producing the ``other_thresholds`` array.
    """

    vectors: Sequence[str] = ()
    contaminations: Sequence[float] = ()

    def __post_init__(self) -> None:
        for contamination in self.contaminations:
            _require(
                0 <= contamination < 1, "contamination must be at least 0 and below 1"
            )


@dataclass(frozen=True)
class HistoryWindow:
    """The window of preceding batches that a batch is scored against.

    Attributes:
        warm_up: Minimum number of preceding batches required to score a batch.
        limit: Maximum number of recent batches to use; ``None`` uses the full history.
    """

    warm_up: int = 11
    limit: int | None = 199

    def __post_init__(self) -> None:
        _require(self.warm_up >= 2, "warm_up must be at least 2")
        _require(
            self.limit is None or self.limit >= self.warm_up,
            "limit must cover the warm-up",
        )


@dataclass(frozen=True)
class ExperimentSettings:
    """User-configurable experiment settings, other than batch size and error kinds.

    Attributes:
        warm_up: Zero-based index of the last batch that is used for training but not scored.
        probability: Probability that a batch is corrupted.
        contamination: Fraction of the history allowed to score above the threshold.
        exact_distinct: Whether distinct counts are exact or approximate (about 5% error).
        seed: Random seed for all sampling.
    """

    warm_up: int = HistoryWindow.warm_up - 1
    probability: float = CorruptionSettings.probability
    contamination: float = ForestSettings.contamination
    exact_distinct: bool = True
    seed: int = 1

    def __post_init__(self) -> None:
        max_warm_up = HistoryWindow.limit - 1
        _require(
            1 <= self.warm_up <= max_warm_up,
            f"warm_up must lie between 1 and {max_warm_up}",
        )
        _require(0 <= self.probability <= 1, "probability must lie between 0 and 1")
        _require(
            0 <= self.contamination < 1, "contamination must be at least 0 and below 1"
        )

    @property
    def history(self) -> HistoryWindow:
        """The training window for each step."""
        return HistoryWindow(warm_up=self.warm_up + 1)

    @property
    def forest(self) -> ForestSettings:
        """The isolation forest settings for each step."""
        return ForestSettings(contamination=self.contamination, seed=self.seed)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)

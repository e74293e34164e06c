"""The provider's operating rules: coach capacity, decision thresholds and fairness tolerances."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from staycourse.columns import MISSING
from staycourse.functions.sql import literal, lookup

SEED = 42
CAPACITY = 0.25

MAX_RECALL_GAP = 0.05
SIGNIFICANCE = 0.05
MIN_POSITIVES = 100
MIN_BATCH_POSITIVES = 50

# Published aggregates must cover at least this many learners.
MIN_CELL_SIZE = 10


@dataclass(frozen=True)
class Thresholds:
    """Minimum risk scores for flagging a learner: a global threshold and optional per-group overrides."""

    single: float | None
    by_group: Mapping[str, float] = field(default_factory=dict)

    def of_group(self, group_column: str = "gender") -> str:
        """Return a SQL expression for a row's group threshold, falling back to the global threshold."""
        return lookup(
            f"coalesce({group_column}, {literal(MISSING)})", self.by_group, self.single
        )

    def single_flag(self) -> str:
        return f"risk_score >= {literal(self.single)}"

    def mitigated_flag(self, group_column: str = "gender") -> str:
        return f"risk_score >= {self.of_group(group_column)}"

    def rules(self) -> dict[str, str]:
        """Return both decision rules as SQL predicates, keyed by name."""
        return {"single": self.single_flag(), "mitigated": self.mitigated_flag()}


# Operating thresholds of the deployed model.
DEPLOYED_THRESHOLDS = Thresholds(0.5932, {"F": 0.5462, "M": 0.6329})

"""Contest rules and settings for the multi-lineup portfolio strategy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Default contest: required players per position and the maximum total salary.
QUOTAS = {"PG": 2, "SG": 2, "SF": 2, "PF": 2, "C": 1}
SALARY_CAP = 60_000
# Default portfolio: lineups per slate and the percentage of value a player retains after a pick.
PORTFOLIO_SIZE = 25
DECAY_PCT = 95

POSITIONS = tuple(QUOTAS)


@dataclass(frozen=True)
class Rules:
    """Constraints for a valid lineup. Ties are broken by comparing ids in `quotas` order."""

    quotas: Mapping[str, int] = field(default_factory=QUOTAS.copy)
    cap: int = SALARY_CAP
    decay_pct: int = DECAY_PCT

    def __post_init__(self):
        if not self.quotas or min(self.quotas.values()) < 1:
            raise ValueError("Every position needs a quota of at least one player.")
        if self.cap < 0 or not 0 <= self.decay_pct <= 100:
            raise ValueError(
                "The cap cannot be negative, and decay_pct is a percentage."
            )

    @property
    def size(self) -> int:
        return sum(self.quotas.values())


DEFAULT_RULES = Rules()

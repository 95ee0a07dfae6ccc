"""Column roles of the quote data.

A customer asks for a series of quotes; each quote combines seven policy
options ``A``..``G`` with a cost. The constants below name the key, the
order column, the customer attributes and the declared option levels, so the
operators can be written once against these roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "customer_ID"
ORDER = "shopping_pt"
STATE = "state"
COST = "cost"

# Declared levels of each policy option, in option order.
OPTION_LEVELS: dict[str, tuple[int, ...]] = {
    "A": (0, 1, 2),
    "B": (0, 1),
    "C": (1, 2, 3, 4),
    "D": (1, 2, 3),
    "E": (0, 1),
    "F": (0, 1, 2, 3),
    "G": (1, 2, 3, 4),
}
OPTIONS: tuple[str, ...] = tuple(OPTION_LEVELS)

# Ordinal letters of car_value, lowest first; a letter's code is its 1-based position.
CAR_VALUE_LETTERS = "abcdefghi"

# The ten customer attributes that describe a customer besides the state.
ATTRIBUTES: tuple[str, ...] = (
    "group_size",
    "homeowner",
    "car_age",
    "car_value",
    "risk_factor",
    "age_oldest",
    "age_youngest",
    "married_couple",
    "C_previous",
    "duration_previous",
)

# Predictors of the risk-class imputer.
RISK_PREDICTORS: tuple[str, ...] = ("homeowner", "married_couple", "age_oldest", "group_size")
RISK_TARGET = "risk_factor"

# Columns dropped from a cleaned history: not used by the models.
UNUSED_HISTORY_COLUMNS: tuple[str, ...] = ("location", "day", "time", "quoted_at", "received_at")

# Columns filled with 0 where the customer had no previous policy.
PREVIOUS_POLICY_COLUMNS: tuple[str, ...] = ("C_previous", "duration_previous")

# Seed and training share of the 70/30 customer split.
SPLIT_SEED = 12456
SPLIT_TRAIN_SHARE = 0.7


def count_columns(option_levels: dict[str, tuple[int, ...]] = OPTION_LEVELS) -> list[str]:
    """Names of the option-level count columns, ``A_0`` .. ``G_4``."""
    return [f"{o}_{v}" for o, levels in option_levels.items() for v in levels]


@dataclass(frozen=True)
class QuoteSpec:
    """Column roles for one table of entities and their quote histories."""

    key: str = KEY
    order: str = ORDER
    state: str = STATE
    cost: str = COST
    attributes: tuple[str, ...] = ATTRIBUTES
    option_levels: dict[str, tuple[int, ...]] = field(default_factory=lambda: dict(OPTION_LEVELS))

    @property
    def options(self) -> tuple[str, ...]:
        return tuple(self.option_levels)

    @property
    def counts(self) -> list[str]:
        return count_columns(self.option_levels)

    @property
    def numeric_features(self) -> list[str]:
        """The 11 numbers that start every option model's feature vector."""
        return [self.order, *self.attributes]

    @property
    def option_features(self) -> list[str]:
        """Numbers then counts: the 33 leading slots of an option model's features."""
        return [*self.numeric_features, *self.counts]

    @property
    def cost_predictors(self) -> list[str]:
        """The 18 predictors of the cost formula, in formula order."""
        return [*self.options, *self.numeric_features]

    @property
    def customer_columns(self) -> list[str]:
        """Column order of a customer table."""
        return [
            self.key,
            self.state,
            self.order,
            *self.attributes,
            *self.counts,
            *self.options,
            self.cost,
        ]


DEFAULT_SPEC = QuoteSpec()

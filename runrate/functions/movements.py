"""Classify ledger entries as new, expansion, contraction or churn MRR."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

# Ledger event types for each MRR movement. Matching is case- and whitespace-sensitive.
GAINS = {"new": ("new",), "expansion": ("upgrade", "reactivation")}
LOSSES = {"contraction": ("downgrade",), "churn": ("churn",)}

MOVEMENTS = (*GAINS, *LOSSES)
MOVEMENT_COLUMNS = tuple(f"{movement}_mrr" for movement in MOVEMENTS)
GAIN_TYPES = tuple(
    event_type for event_types in GAINS.values() for event_type in event_types
)
LOSS_TYPES = tuple(
    event_type for event_types in LOSSES.values() for event_type in event_types
)


def is_movement(movement: str) -> Column:
    """Check whether an entry's event type and ``delta_mrr`` sign match the given movement."""
    event_type = col("event_type")
    delta = col("delta_mrr")
    if movement in GAINS:
        return event_type.isin(*GAINS[movement]) & (delta > 0)
    return event_type.isin(*LOSSES[movement]) & (delta < 0)


def classify_movement() -> Column:
    """Return an entry's movement, or null for a wrong sign, null amount or unknown event type."""
    return coalesce(*[when(is_movement(movement), movement) for movement in MOVEMENTS])


def movement_amounts() -> dict[str, Column]:
    """Map each movement column to ``abs(delta_mrr)`` if the row's ``movement`` matches, else 0."""
    return {
        column: expr(f"if(movement = '{movement}', abs(delta_mrr), 0)")
        for movement, column in zip(MOVEMENTS, MOVEMENT_COLUMNS)
    }

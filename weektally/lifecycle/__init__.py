"""Week-over-week lifecycle analysis of individual connections."""

from weektally.lifecycle.retention import (
    cohort_retention,
    connection_movements,
    connection_spells,
)
from weektally.lifecycle.tiers import (
    tier_mix_projection,
    tier_transitions,
    trial_conversion,
)

__all__ = [
    "cohort_retention",
    "connection_movements",
    "connection_spells",
    "tier_mix_projection",
    "tier_transitions",
    "trial_conversion",
]

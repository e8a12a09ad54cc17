"""Column expressions shared by the operators (built-in Spark functions only)."""

from caretrail.functions.numeric import (
    pct_half_up,
    ratio_half_up,
    round_double_half_up,
)
from caretrail.functions.stays import (
    HIGH_RISK_DIAGNOSES,
    length_of_stay,
    los_category,
    is_weekend_admission,
    risk_category,
    base_risk_score,
)

__all__ = [
    "pct_half_up",
    "ratio_half_up",
    "round_double_half_up",
    "HIGH_RISK_DIAGNOSES",
    "length_of_stay",
    "los_category",
    "is_weekend_admission",
    "risk_category",
    "base_risk_score",
]

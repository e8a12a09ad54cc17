"""Stay features, readmission flags and the rule-based risk score as expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Principal diagnoses that add risk points; matched as exact text.
HIGH_RISK_DIAGNOSES = (
    "Sepsis",
    "Acute kidney injury",
    "Stroke",
    "Myocardial infarction",
    "Acute coronary syndrome",
)

# Risk rules: points for a long stay, for a high-risk diagnosis, and for age.
LONG_STAY_DAYS = 7
LONG_STAY_POINTS = 20
HIGH_RISK_DIAGNOSIS_POINTS = 25
AGE_THRESHOLD_YEARS = 65
AGE_POINTS = 15

# Risk bands: at least 40 is high, at least 20 medium, otherwise low.
HIGH_RISK_FROM = 40
MEDIUM_RISK_FROM = 20

# Stay-length bands: up to 3 days short, up to 7 medium, otherwise long.
SHORT_STAY_MAX = 3
MEDIUM_STAY_MAX = 7


def length_of_stay(admission: str = "admission_date", discharge: str = "discharge_date") -> Column:
    """Signed days from admission to discharge; null when either date is null."""
    return F.datediff(F.col(discharge), F.col(admission))


def is_weekend_admission(admission: str = "admission_date") -> Column:
    """True for a Saturday or Sunday admission, false otherwise (null included)."""
    return F.coalesce(F.dayofweek(F.col(admission)).isin(1, 7), F.lit(False))


def los_category(los: str = "length_of_stay") -> Column:
    """'short', 'medium' or 'long'; a null length falls into 'long'."""
    c = F.col(los)
    return (
        F.when(c <= SHORT_STAY_MAX, "short")
        .when(c <= MEDIUM_STAY_MAX, "medium")
        .otherwise("long")
    )


def base_risk_score(los: str = "length_of_stay", diagnosis: str = "diagnosis") -> Column:
    """Points for a stay over seven days plus points for a high-risk diagnosis."""
    long_stay = F.when(F.col(los) > LONG_STAY_DAYS, LONG_STAY_POINTS).otherwise(0)
    risky = F.when(
        F.col(diagnosis).isin(*HIGH_RISK_DIAGNOSES), HIGH_RISK_DIAGNOSIS_POINTS
    ).otherwise(0)
    return (long_stay + risky).cast("int")


def risk_category(score: str = "base_risk_score") -> Column:
    """'high', 'medium' or 'low' by score band."""
    s = F.col(score)
    return (
        F.when(s >= HIGH_RISK_FROM, "high")
        .when(s >= MEDIUM_RISK_FROM, "medium")
        .otherwise("low")
    )


def readmitted_within(gap_days: str, horizon_days: int, min_gap_days: int | None = None) -> Column:
    """1 when the gap to the next admission is known and at most the horizon
    (and, when ``min_gap_days`` is given, at least that many days, so that
    overlapping or back-to-back stays can be left out)."""
    gap = F.col(gap_days)
    cond = gap <= horizon_days
    if min_gap_days is not None:
        cond = cond & (gap >= min_gap_days)
    return F.when(cond, 1).otherwise(0).cast("int")


def completed_years(birth: str, on: str) -> Column:
    """Whole years from a birth date to a date (age on that day).

    A year is completed on the birthday's month and day; someone born on
    29 February completes it on 1 March in common years.
    """
    b, d = F.col(birth), F.col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")

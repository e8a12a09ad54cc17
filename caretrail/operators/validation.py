"""Rule-based validation of encounters: tagging, splitting and rule reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a clean stay must carry.
REQUIRED_FIELDS = ("patient_mrn", "encounter_id", "admission_date", "diagnosis")

# Quarantine reasons, in the order the rules are applied.
MISSING_REQUIRED_FIELDS = "missing_required_fields"
INVALID_DATE_LOGIC = "invalid_date_logic"
QUARANTINE_REASONS = (MISSING_REQUIRED_FIELDS, INVALID_DATE_LOGIC)


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def dates_in_order(admission: str = "admission_date", discharge: str = "discharge_date") -> Column:
    """Discharge on or after admission; a null date (an open stay) fails."""
    return F.coalesce(F.col(discharge) >= F.col(admission), F.lit(False))


def quarantine_reason() -> Column:
    """The first failing rule's reason, or null for a clean stay."""
    return F.when(any_null(REQUIRED_FIELDS), MISSING_REQUIRED_FIELDS).when(
        ~dates_in_order(), INVALID_DATE_LOGIC
    )


def tag_quarantine_reason(df: DataFrame, name: str = "quarantine_reason") -> DataFrame:
    return df.withColumn(name, quarantine_reason())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows with ``quarantine_reason``)."""
    tagged = tag_quarantine_reason(df)
    clean = tagged.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    rejected = tagged.filter(F.col("quarantine_reason").isNotNull())
    return clean, rejected


@dataclass(frozen=True)
class Rule:
    """A named data-quality rule: a SQL condition that must hold, or a list of
    columns that must be non-null.  A condition that is null fails."""

    name: str
    condition: str | None = None
    required: tuple[str, ...] = ()

    def passes(self) -> Column:
        if self.condition is not None:
            return F.coalesce(F.expr(self.condition), F.lit(False))
        return ~any_null(self.required)


# The default rules, in the order they are applied.
DEFAULT_RULES = (
    Rule("required_fields", required=REQUIRED_FIELDS),
    Rule("date_logic", condition="discharge_date >= admission_date"),
)


def apply_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Adds ``failed_rules`` (names of every failing rule, in rule order),
    ``failed_rule`` (the first, or null) and ``passed``."""
    flags = F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in rules])
    failed = F.filter(flags, lambda x: x.isNotNull())
    return (
        df.withColumn("failed_rules", failed)
        .withColumn("failed_rule", F.try_element_at(F.col("failed_rules"), F.lit(1)))
        .withColumn("passed", F.size("failed_rules") == 0)
    )

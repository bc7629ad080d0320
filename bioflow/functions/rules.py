"""Data rules, process specifications and banding rules as Spark columns.

Every rule is a plain ``Column`` so it stays inside whole-stage code
generation and can be pushed towards the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drop rules of the silver reading layer: (rule name, column, low, high), inclusive.
DROP_RULES = (
    ("valid_temperature", "temperature", 30.0, 42.0),
    ("valid_ph", "ph", 5.0, 9.0),
    ("valid_do", "dissolved_oxygen", 0.0, 100.0),
)

# Tight process specification: (flag name, column, low, high), inclusive.
PROCESS_SPEC = (
    ("within_spec_temp", "temperature", 36.9, 37.1),
    ("within_spec_ph", "ph", 6.95, 7.05),
    ("within_spec_do", "dissolved_oxygen", 40.0, 50.0),
)

# Agitation limits of the reactor status view (rpm, inclusive).
AGITATION_SPEC = (115.0, 125.0)

# Contamination alert bands: score below 0.3 Low, below 0.7 Medium, else High.
RISK_BANDS = (("Low", 0.3, "Monitor"), ("Medium", 0.7, "Investigate"), ("High", None, "Immediate Action"))

# Equipment health: at least 85 Operational, at least 70 Warning, else Critical.
HEALTHY_SCORE = 85.0
WARNING_SCORE = 70.0


def is_number(c: Column) -> Column:
    """True when the value is present and not NaN (Spark orders NaN above every number)."""
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def in_range(c: Column, low: float, high: float) -> Column:
    """Inclusive range check that is false, never NULL, for NULL or NaN."""
    return F.coalesce(is_number(c) & c.between(F.lit(low), F.lit(high)), F.lit(False))


def out_of_range(c: Column, low: float, high: float) -> Column:
    """A present value outside the range; NaN counts as outside, NULL does not."""
    return F.coalesce(c.isNotNull() & ~(is_number(c) & c.between(F.lit(low), F.lit(high))), F.lit(False))


def passes_drop_rules(rules: Sequence[tuple] = DROP_RULES) -> Column:
    cond = F.lit(True)
    for _, col, low, high in rules:
        cond = cond & in_range(F.col(col), low, high)
    return cond


def failed_rule_names(rules: Sequence[tuple] = DROP_RULES) -> Column:
    """Names of the failed drop rules, in rule order."""
    return F.array_compact(F.array(*[
        F.when(~in_range(F.col(col), low, high), F.lit(name)) for name, col, low, high in rules
    ]))


def spec_flag_columns(spec: Sequence[tuple] = PROCESS_SPEC) -> dict[str, Column]:
    flags = {name: in_range(F.col(col), low, high) for name, col, low, high in spec}
    all_met = F.lit(True)
    for flag in flags.values():
        all_met = all_met & flag
    flags["all_specs_met"] = all_met
    return flags


def all_specs_met(spec: Sequence[tuple] = PROCESS_SPEC) -> Column:
    return spec_flag_columns(spec)["all_specs_met"]


def risk_band(score: Column) -> Column:
    """Low / Medium / High for an alert score; NULL stays NULL."""
    return (F.when(score < 0.3, F.lit("Low"))
            .when(score < 0.7, F.lit("Medium"))
            .when(score.isNotNull(), F.lit("High")))


def risk_action(score: Column) -> Column:
    return (F.when(score < 0.3, F.lit("Monitor"))
            .when(score < 0.7, F.lit("Investigate"))
            .when(score.isNotNull(), F.lit("Immediate Action")))


def health_status(score: Column) -> Column:
    """Operational / Warning / Critical; a NULL score falls through to Critical."""
    return (F.when(score >= HEALTHY_SCORE, F.lit("Operational"))
            .when(score >= WARNING_SCORE, F.lit("Warning"))
            .otherwise(F.lit("Critical")))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours between two timestamps."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3.6e9)


def epoch_hours(ts: Column) -> Column:
    """Hours since the epoch, the x axis of per-hour rates."""
    return F.unix_micros(ts) / F.lit(3.6e9)


GROWTH_CUTS = (24.0, 96.0, 144.0)


def growth_phase(age_hours: Column, cuts: Sequence[float] = GROWTH_CUTS) -> Column:
    lag_end, exp_end, stat_end = cuts
    return (F.when(age_hours < lag_end, F.lit("lag"))
            .when(age_hours < exp_end, F.lit("exponential"))
            .when(age_hours < stat_end, F.lit("stationary"))
            .when(age_hours.isNotNull(), F.lit("death")))


def growth_factor(age_hours: Column, cuts: Sequence[float] = GROWTH_CUTS) -> Column:
    lag_end, exp_end, stat_end = cuts
    return (F.when(age_hours < lag_end, F.lit(0.1))
            .when(age_hours < exp_end, (age_hours - lag_end) / F.lit(exp_end - lag_end))
            .when(age_hours < stat_end, F.lit(1.0))
            .when(age_hours.isNotNull(), F.lit(1.0) - F.lit(0.3) * (age_hours - stat_end) / F.lit(24.0)))


def is_blank(c: Column) -> Column:
    """NULL or only blanks."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def contains_ci(c: Column, text: str) -> Column:
    """Case-insensitive literal substring test (``%`` and ``_`` are ordinary characters)."""
    return F.lower(c).contains(text.lower())


def no_filter(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")

"""The additive risk scorecard, its labelling rule and key-derived randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.loans import DEFAULT_SCORE_THRESHOLD, NOISE_PERCENT, SCORECARD_POINTS


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def scorecard_rules(
    prior: str = "previous_loan_defaults_on_file",
    ratio: str = "loan_percent_income",
    rate: str = "loan_int_rate",
    income: str = "person_income",
    home: str = "person_home_ownership",
    intent: str = "loan_intent",
) -> list[tuple[str, int, Column]]:
    """Each rule as (name, points, condition). A NULL or NaN input never fires.

    Conditions are NULL-safe booleans: they are false, never NULL.
    """
    conds = {
        "prior_default": F.col(prior) == F.lit("Yes"),
        "high_ratio": ~F.isnan(F.col(ratio)) & (F.col(ratio) > F.lit(0.4)),
        "high_rate": ~F.isnan(F.col(rate)) & (F.col(rate) > F.lit(15.0)),
        "low_income": F.col(income) < F.lit(30000),
        "renter": F.col(home) == F.lit("RENT"),
        "personal_or_medical": F.col(intent).isin("PERSONAL", "MEDICAL"),
    }
    return [(name, pts, F.coalesce(conds[name], F.lit(False))) for name, pts in SCORECARD_POINTS]


def rule_score(**cols: str) -> Column:
    """Sum of the points of every rule a row satisfies (0 to 125)."""
    total = F.lit(0)
    for _, pts, cond in scorecard_rules(**cols):
        total = total + F.when(cond, F.lit(pts)).otherwise(F.lit(0))
    return total.cast("int")


def rules_fired(**cols: str) -> Column:
    """Number of scorecard rules that give points."""
    total = F.lit(0)
    for _, _, cond in scorecard_rules(**cols):
        total = total + cond.cast("int")
    return total.cast("int")


def md5_bucket(salt: str, key: Column) -> Column:
    """First 32 bits of md5('<salt>:' || key) as an unsigned integer (BIGINT).

    NULL when the key is NULL. This gives partition-independent pseudo-random
    draws that any SQL engine can reproduce.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def noise_percentile(key: Column, salt: str = "noise") -> Column:
    """Hash-derived draw in 0..99 used for label noise."""
    return F.pmod(md5_bucket(salt, key), F.lit(100))


def threshold_label(score: Column, noise: Column) -> Column:
    """1 when the score exceeds the threshold, else 1 with 15% probability, else 0."""
    return (
        F.when(score > F.lit(DEFAULT_SCORE_THRESHOLD), F.lit(1))
        .when(noise < F.lit(NOISE_PERCENT), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def income_ratio(amount: Column, income: Column) -> Column:
    """Amount divided by income, rounded half up to two decimals; NULL for zero income."""
    return F.round(F.try_divide(amount.cast("double"), income.cast("double")), 2)


def exact_ratio_cents(amount: Column, income: Column) -> Column:
    """amount / income rounded to two decimals with halves away from zero, computed exactly.

    Integer arithmetic avoids binary rounding of ties such as 8100 / 20000.
    """
    a = F.abs(amount.cast("bigint"))
    i = F.abs(income.cast("bigint"))
    cents = F.floor((F.lit(200) * a + i) / (F.lit(2) * i))
    sign = F.signum(amount.cast("double")) * F.signum(income.cast("double"))
    return F.when(i != 0, sign * cents / F.lit(100.0))


def is_finite(c: Column) -> Column:
    """NULL-safe: true when the value is present and neither NaN nor infinite."""
    return F.coalesce(_finite(c), F.lit(False))

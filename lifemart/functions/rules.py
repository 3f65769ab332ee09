"""Row-level business rules as native Spark expressions.

All rules are ``Column`` expressions so they run inside whole-stage codegen;
none of them needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lifemart import config
from lifemart.functions.dates import as_date

AMOUNT = DecimalType(38, 6)


def in_codes(c: Column, codes) -> Column:
    return c.isin(list(codes))


def not_in_codes(c: Column, codes) -> Column:
    """True when the code is present and outside the set (NULL codes are neither)."""
    return c.isNotNull() & ~c.isin(list(codes))


def annual_premium(premium: Column, pay_mode: Column) -> Column:
    """Annualised premium: premium * 12 / pay mode, NULL when the mode is missing or zero."""
    return F.when(pay_mode.isNotNull() & (pay_mode != 0), premium * F.lit(12) / pay_mode).cast(AMOUNT)


def adjusted_ape(days: Column, pay_mode: Column, premium: Column, ape: Column) -> Column:
    """APE credited to the writer of a coverage that may have ended early.

    ``days`` runs from policy start to the earlier of policy end and rider
    deletion. A sale that lasted a year or has not ended earns its full APE;
    one cancelled within 21 days earns nothing; in between, annual payers earn
    the APE and monthly, quarterly and half-yearly payers earn the premiums
    actually due so far.
    """
    periods = (
        F.when(pay_mode == 1, F.floor(days / F.lit(31)) + 1)
        .when(pay_mode == 3, F.floor(days / F.lit(92)) + 1)
        .when(pay_mode == 6, F.floor(days / F.lit(183)) + 1)
    )
    return (
        F.when(days.isNull() | (days >= 365), ape)
        .when(days <= 21, F.lit(0))
        .when(pay_mode == 12, ape)
        .when(pay_mode.isin(1, 3, 6), premium * periods)
        .otherwise(F.lit(0))
        .cast(AMOUNT)
    )


def single_premium_credit(days: Column, premium: Column) -> Column:
    """Single-premium plans are credited a tenth of the premium unless cancelled within 21 days."""
    return F.when(days.isNotNull() & (days <= 21), F.lit(0)).otherwise(premium * F.lit(Decimal("0.1"))).cast(AMOUNT)


def declared_relationship(code: Column) -> Column:
    """Label of the declared insured-to-owner relationship code; unknown codes give NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in config.RELATIONSHIP_LABELS.items() for x in kv])
    return F.try_element_at(mapping, code)


def inferred_relationship(same_person: Column, age_gap: Column, owner_sex: Column, insured_sex: Column) -> Column:
    """Relationship guessed from the owner-minus-insured age gap and the two sexes.

    A missing sex on one side counts as different from a known one.
    """
    differ = ~F.upper(owner_sex).eqNullSafe(F.upper(insured_sex))
    return (
        F.when(same_person | age_gap.isNull(), F.lit("Self"))
        .when(age_gap.between(18, 40), F.lit("Child"))
        .when(age_gap > 40, F.lit("Others"))
        .when(age_gap < -17, F.lit("Parent"))
        .when(differ, F.lit("Spouse"))
        .otherwise(F.lit("Others"))
    )


def ended_by(ended_on: Column, as_of) -> Column:
    return ended_on.isNotNull() & (ended_on <= as_date(as_of))


def in_force_at(status: Column, ended_on: Column, as_of) -> Column:
    """In force at ``as_of``: a live status, or an ended status whose end date lies after ``as_of``."""
    return in_codes(status, config.IN_FORCE) | (
        in_codes(status, config.ENDED_LATER_IN_FORCE) & ended_on.isNotNull() & (ended_on > as_date(as_of))
    )


def flag(cond: Column) -> Column:
    """0/1 integer flag; NULL conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def quality_ratio(bad: Column, issued: Column) -> Column:
    """1 - bad / issued, and 1 when nothing was issued."""
    return F.when(issued > 0, F.lit(1.0) - bad.cast("double") / issued.cast("double")).otherwise(F.lit(1.0))

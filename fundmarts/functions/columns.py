"""Column functions shared by the models.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation; none is a Python UDF.

Guarded divisions follow three conventions that the models use deliberately:

* ``div0(a, b)``: ``a / b`` if ``b != 0``, else 0.
* ``pos0(a, b)``: ``a / b`` if ``b > 0``, else 0.
* ``posn(a, b)``: ``a / b`` if ``b > 0``, else NULL.

A NULL divisor takes the else branch; a NULL numerator over a valid divisor is
NULL. Ratios are doubles computed from exact decimal operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Liquidity class of each known instrument type; anything else is 'other'.
LIQUID_TYPES = ("equity", "futures")
SEMI_LIQUID_TYPES = ("corporate_bond", "government_bond", "sovereign_bond", "leveraged_loan")
ILLIQUID_TYPES = ("private_equity", "venture_capital", "real_estate", "real_estate_debt", "infrastructure")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def fiscal_quarter(d: Column | str) -> Column:
    """Fiscal quarter label of a date for a fiscal year starting 1 July.

    July-September is 'Q1', October-December 'Q2', January-March 'Q3' and
    April-June 'Q4'; NULL for a NULL date.
    """
    q = F.quarter(_col(d))
    return F.concat(F.lit("Q"), ((q + 1) % 4 + 1).cast("string"))


def fiscal_year(d: Column | str) -> Column:
    """Fiscal year number: the calendar year, plus one from July on."""
    return F.year(F.add_months(_col(d), 6))


def date_diff_days(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole days (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def div0(a: Column | str, b: Column | str) -> Column:
    b = _col(b)
    return F.when(b != 0, as_double(a) / as_double(b)).otherwise(F.lit(0.0))


def pos0(a: Column | str, b: Column | str) -> Column:
    b = _col(b)
    return F.when(b > 0, as_double(a) / as_double(b)).otherwise(F.lit(0.0))


def posn(a: Column | str, b: Column | str) -> Column:
    b = _col(b)
    return F.when(b > 0, as_double(a) / as_double(b))


def calculate_return(current: Column | str, previous: Column | str) -> Column:
    """Change of ``current`` over ``previous``; NULL when previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, as_double(cur - prev) / as_double(prev))


def calculate_tvpi(distributions: Column | str, nav: Column | str, paid_in: Column | str) -> Column:
    """Total value to paid-in: (distributions + nav) / paid_in, NULL unless paid_in > 0."""
    return posn(_col(distributions) + _col(nav), paid_in)


def calculate_dpi(distributions: Column | str, paid_in: Column | str) -> Column:
    """Distributions to paid-in, NULL unless paid_in > 0."""
    return posn(distributions, paid_in)


def liquidity_class(instrument_type: Column | str) -> Column:
    """Liquidity bucket of an instrument type, by exact case-sensitive match."""
    t = _col(instrument_type)
    return (
        F.when(t.isin(*LIQUID_TYPES), F.lit("liquid"))
        .when(t.isin(*SEMI_LIQUID_TYPES), F.lit("semi_liquid"))
        .when(t.isin(*ILLIQUID_TYPES), F.lit("illiquid"))
        .otherwise(F.lit("other"))
    )


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def compounded(r: Column | str, frame) -> Column:
    """Compounded return over a window frame: product of (1 + r) minus 1.

    NULL returns are skipped; the result is NULL when the frame holds no
    return, or when any return in it is -1 or less (a total loss or worse).
    """
    r = as_double(r)
    growth = F.product(F.when(r.isNotNull(), F.lit(1.0) + r)).over(frame)
    n = F.count(r).over(frame)
    losses = F.count(F.when(r <= -1, F.lit(1))).over(frame)
    return F.when((n > 0) & (losses == 0), growth - F.lit(1.0))

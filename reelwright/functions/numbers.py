"""Numeric parsing and the catalogue's money and rating rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName, as_column

MONEY_DECIMALS = 4
ROI_MIN_BUDGET_MUSD = 10

_MONEY_UNITS = 10.0**MONEY_DECIMALS
_DECIMAL_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent. Returns null for anything else.

    A plain cast would also accept ``NaN``, ``1d`` and hexadecimal forms.
    """
    text = as_column(text)
    number = F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def zero_to_null(number: ColumnOrName) -> Column:
    """Replace 0, the source's sentinel for a missing value, with null."""
    number = as_column(number)
    return F.when(number != 0, number)


def to_millions(dollars: ColumnOrName) -> Column:
    """Convert dollars to millions, rounded half-up to four decimals."""
    return F.round(as_column(dollars) / 1e6, MONEY_DECIMALS)


def known_millions(dollars: ColumnOrName) -> Column:
    """Convert dollars to millions, treating 0 as null. Small amounts such as $30 round to 0.0 and stay non-null."""
    return to_millions(zero_to_null(dollars))


def to_money_units(millions: ColumnOrName) -> Column:
    """Scale millions to fixed-point units. Integer-valued doubles sum exactly, in any order."""
    return F.rint(as_column(millions) * _MONEY_UNITS)


def from_money_units(units: ColumnOrName) -> Column:
    return as_column(units) / _MONEY_UNITS


def money_total(millions: ColumnOrName) -> Column:
    """Aggregate: sum amounts in millions exactly, so equal totals compare equal regardless of partitioning."""
    return from_money_units(F.sum(to_money_units(millions)))


def money_mean(millions: ColumnOrName) -> Column:
    """Aggregate: compute the mean of amounts in millions from their exact sum."""
    return from_money_units(F.avg(to_money_units(millions)))


def rating(
    vote_average: ColumnOrName = "vote_average", vote_count: ColumnOrName = "vote_count"
) -> Column:
    """Return the vote average, or null if the vote count is 0. A null count keeps the average."""
    return F.when(~as_column(vote_count).eqNullSafe(0), as_column(vote_average))


def profit() -> Column:
    """Return ``revenue_musd`` minus ``budget_musd``, or null if either is null."""
    return F.col("revenue_musd") - F.col("budget_musd")


def roi(min_budget: float = ROI_MIN_BUDGET_MUSD) -> Column:
    """Return ``revenue_musd / budget_musd``, or null below ``min_budget``, where the ratio isn't meaningful."""
    return F.when(
        F.col("budget_musd") >= min_budget, F.try_divide("revenue_musd", "budget_musd")
    )


def fraction_where(condition: Column) -> Column:
    """Aggregate: compute the fraction of rows that satisfy ``condition``."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Aggregate: check for at least two distinct values. Floating-point variance is rarely exactly 0."""
    return F.min(column) < F.max(column)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: compute the Pearson correlation, or null if either column is constant.

    ``x`` and ``y`` must be null in the same rows.
    """
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )

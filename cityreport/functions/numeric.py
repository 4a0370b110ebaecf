"""Numeric helpers: zero-filling, safe ratios and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIGURE_SQL = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    """IFNULL(x, 0), keeping x's type."""
    return F.coalesce(_col(c), F.lit(0))


def figure(c: Column | str) -> Column:
    """A money figure as decimal(38,6), zero when absent."""
    return F.coalesce(_col(c).cast(FIGURE_SQL), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact decimal quotient of two integer counts; NULL for a zero divisor."""
    return F.try_divide(
        _col(numerator).cast("decimal(20,0)"), _col(denominator).cast("decimal(20,0)")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Exact quotient of two counts, rounded half away from zero to ``scale`` places."""
    return F.round(exact_ratio(numerator, denominator), scale)

"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.money import integer_half_up

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HUNDREDTH_HOUR = 36_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone is.

    Works on epoch microseconds, so 1970 and 2100 outliers are handled like
    ordinary rows, and NULL stays NULL.
    """
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def hours_between_half_up(later, earlier) -> Column:
    """``later - earlier`` in hours, rounded half away from zero to 2 decimals.

    Exact: the rounding is done on integer microseconds, never on a double.
    """
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros_to_hours_half_up(micros)


def micros_to_hours_half_up(micros: Column) -> Column:
    """Integer microseconds to hours, rounded half away from zero to 2 decimals."""
    hundredths = integer_half_up(micros, F.lit(MICROS_PER_HUNDREDTH_HOUR))
    return hundredths.cast("double") / 100.0

"""Calendar features: month, weekday and holiday flags as column expressions.

The federal holiday rule is fixed by the product: five fixed dates that are
never moved to an observed weekday, and six floating Mondays or Thursdays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fixed-date holidays of the baseline model, as (month, day): New Year's Day,
#: Independence Day and Christmas Day.
FIXED_HOLIDAYS = [(1, 1), (7, 4), (12, 25)]

#: Fixed-date federal holidays, as (name, month, day).
FEDERAL_FIXED = [
    ("new_year", 1, 1),
    ("juneteenth", 6, 19),
    ("independence", 7, 4),
    ("veterans", 11, 11),
    ("christmas", 12, 25),
]

#: Floating federal holidays, as (name, month, weekday with Monday 0, n-th
#: occurrence in the month; -1 means the last one).
FEDERAL_FLOATING = [
    ("mlk", 1, 0, 3),
    ("presidents", 2, 0, 3),
    ("memorial", 5, 0, -1),
    ("labor", 9, 0, 1),
    ("columbus", 10, 0, 2),
    ("thanksgiving", 11, 3, 4),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nth_weekday(date: str | Column, month: int, weekday: int, n: int) -> Column:
    """The date is the n-th given weekday of the given month."""
    d = _col(date)
    day = F.dayofmonth(d)
    return ((F.month(d) == month) & (F.weekday(d) == weekday)
            & (day >= 7 * n - 6) & (day <= 7 * n))


def is_last_weekday(date: str | Column, month: int, weekday: int) -> Column:
    """The date is the last given weekday of the given month."""
    d = _col(date)
    return ((F.month(d) == month) & (F.weekday(d) == weekday)
            & (F.datediff(F.last_day(d), d) < 7))


def _floating(date: Column, month: int, weekday: int, n: int) -> Column:
    if n < 0:
        return is_last_weekday(date, month, weekday)
    return is_nth_weekday(date, month, weekday, n)


def holiday_name(date: str | Column) -> Column:
    """Name of the federal holiday on ``date``, null on other days."""
    d = _col(date)
    md = F.month(d) * 100 + F.dayofmonth(d)
    expr = None
    for name, m, day in FEDERAL_FIXED:
        cond = md == m * 100 + day
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for name, m, wd, n in FEDERAL_FLOATING:
        expr = expr.when(_floating(d, m, wd, n), F.lit(name))
    return expr


def is_federal_holiday(date: str | Column) -> Column:
    """1 on a federal holiday, else 0 (also 0 for a null date)."""
    return F.when(holiday_name(date).isNotNull(), 1).otherwise(0)


def is_fixed_holiday(date: str | Column) -> Column:
    """1 on January 1, July 4 and December 25, else 0 (0 for a null date)."""
    d = _col(date)
    md = F.month(d) * 100 + F.dayofmonth(d)
    return F.when(md.isin([m * 100 + day for m, day in FIXED_HOLIDAYS]), 1).otherwise(0)


#: The federal holiday rule in SQL over a date expression ``{d}``, giving the
#: holiday name or null; used to state holiday results in plain SQL.
FEDERAL_HOLIDAY_NAME_SQL = """CASE
  WHEN month({d}) = 1 AND day({d}) = 1 THEN 'new_year'
  WHEN month({d}) = 6 AND day({d}) = 19 THEN 'juneteenth'
  WHEN month({d}) = 7 AND day({d}) = 4 THEN 'independence'
  WHEN month({d}) = 11 AND day({d}) = 11 THEN 'veterans'
  WHEN month({d}) = 12 AND day({d}) = 25 THEN 'christmas'
  WHEN month({d}) = 1 AND isodow({d}) = 1 AND day({d}) BETWEEN 15 AND 21 THEN 'mlk'
  WHEN month({d}) = 2 AND isodow({d}) = 1 AND day({d}) BETWEEN 15 AND 21 THEN 'presidents'
  WHEN month({d}) = 5 AND isodow({d}) = 1 AND day({d}) >= 25 THEN 'memorial'
  WHEN month({d}) = 9 AND isodow({d}) = 1 AND day({d}) BETWEEN 1 AND 7 THEN 'labor'
  WHEN month({d}) = 10 AND isodow({d}) = 1 AND day({d}) BETWEEN 8 AND 14 THEN 'columbus'
  WHEN month({d}) = 11 AND isodow({d}) = 4 AND day({d}) BETWEEN 22 AND 28 THEN 'thanksgiving'
END"""


def federal_holiday_name_sql(date_expr: str) -> str:
    return FEDERAL_HOLIDAY_NAME_SQL.replace("{d}", date_expr)

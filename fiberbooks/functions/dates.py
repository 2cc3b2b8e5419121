"""Month arithmetic. A month number counts months since year 0, so ranges of months are ranges of integers."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_add, dayofmonth, lit, trunc

from fiberbooks import rules
from fiberbooks.functions.text import ColumnOrName, as_column


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(column).cast("date"), "month")


def month_number(day: ColumnOrName | date) -> Column:
    """Convert a date to its month number (months since year 0)."""
    day = lit(day) if isinstance(day, date) else day
    return F.year(day) * 12 + F.month(day) - 1


def day_of_month_number(month: ColumnOrName, day: int = 1) -> Column:
    """Convert a month number to a date on the given day of that month, the first by default."""
    return add_months(lit(date(2000, 1, day)), as_column(month) - 2000 * 12)


def closing_month(day: ColumnOrName) -> Column:
    """Return the month number of the first closing day on or after the date."""
    return month_number(day) + (dayofmonth(day) > rules.CLOSING_DAY).cast("int")


def closing_day(day: ColumnOrName) -> Column:
    """Return the first closing day on or after the date."""
    return day_of_month_number(closing_month(day), rules.CLOSING_DAY)


def last_whole_month(day: ColumnOrName) -> Column:
    """Return the month number of the last complete month as of the end of the given day."""
    return month_number(date_add(day, 1)) - 1


def shift_months(day: date, months: int) -> date:
    """Shift a Python date by whole months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))

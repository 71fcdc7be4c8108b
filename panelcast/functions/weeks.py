"""Helpers for Monday-to-Sunday weeks and day-first dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    datediff,
    lit,
    regexp_replace,
    to_date,
    trunc,
    when,
)

# Hyphen-separated day, month and year, as in 8-3-2020 or 08-03-2020, optionally surrounded by
# Unicode whitespace. Year 0000 is rejected.
DAY_FIRST_LABEL = r"(?U)\A\s*+([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4})\s*+\z"
LABEL_FORMAT = "dd-MM-yyyy"


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date or a timestamp without time zone."""
    return trunc(to_date(day), "week")


def add_weeks(week: Column | str, count: Column | int) -> Column:
    return date_add(week, lit(count).cast("int") * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of weeks from ``start`` to ``end``, both Mondays."""
    return (datediff(end, start) / 7).cast("int")


def parse_date_label(label: Column) -> Column:
    """Parse a day-first date label, ignoring surrounding whitespace. Return null if invalid."""
    year_first = regexp_replace(label, DAY_FIRST_LABEL, "$3-$2-$1")
    return when(label.rlike(DAY_FIRST_LABEL), year_first.try_cast("date"))


def format_date_label(day: Column | str) -> Column:
    return date_format(day, LABEL_FORMAT)

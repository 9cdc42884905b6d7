"""Column expressions for parsing user input from the chart form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    upper,
    when,
)

from quotelake.functions.prices import METRICS

# Sentinel value the form submits when no second currency is selected.
NO_CURRENCY = "NO_THANKS"

# The accepted date formats: year/month/day, year-month-day and year month day.
DATE_PATTERN = r"\A(?!0000)\d{4}(/\d{1,2}/|-\d{1,2}-|\s+\d{1,2}\s+)\d{1,2}\z"


def parse_date_text(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is blank, in an unsupported format or not a valid date."""
    return when(
        text.rlike(DATE_PATTERN), regexp_replace(text, r"\D+", "-").try_cast("date")
    )


def within_bounds(date: Column, start: Column, end: Column) -> Column:
    """Check whether ``date`` is within an inclusive range; a null bound leaves that side unbounded."""
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def parse_ticker(field: Column) -> Column:
    """Return the uppercase ticker from a currency field, or null if none was selected."""
    return nullif(upper(field), lit(NO_CURRENCY))


def parse_metrics(names: Column) -> Column:
    """Return the distinct daily metrics in ``names`` in first-seen order, ignoring unknown names."""
    valid_metrics = array_distinct(F.filter(names, lambda name: name.isin(*METRICS)))
    return coalesce(valid_metrics, array().cast("array<string>"))

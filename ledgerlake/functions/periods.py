"""Helpers for period headers such as ``Q1_2024``: formatting, parsing, sorting and dates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    last_day,
    least,
    left,
    length,
    lit,
    make_date,
    nullifzero,
    pmod,
    struct,
    substring_index,
    when,
)

from ledgerlake.functions.text import string_array_literal

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

# Sort order of periods within a year: the first for statement rows, the second everywhere else.
STATEMENT_PERIOD_ORDER = ("Q1", "H1", "Q2", "Q3", "H2", "Q4", "FY")
PERIOD_ORDER = ("Q1", "Q2", "H1", "Q3", "Q4", "H2", "FY")

UNLISTED_RANK = 99
MILLIS_PER_DAY = 86_400_000


def rank_in(value: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``order``; unlisted values sort last."""
    position = array_position(string_array_literal(order), value).cast("int")
    return coalesce(nullifzero(position), lit(UNLISTED_RANK))


def period_header(period: Column, year: Column) -> Column:
    """Format a period and year as a ``<period>_<year>`` header."""
    return concat(period, lit("_"), year.cast("string"))


def quarter_header(quarter: Column, year: Column) -> Column:
    """Format a quarter number and year as a ``Q<quarter>_<year>`` header."""
    return period_header(concat(lit("Q"), quarter.cast("string")), year)


def header_period(header: Column) -> Column:
    """Extract the period from a header by stripping the year suffix."""
    year_length = length(substring_index(header, "_", -1))
    return left(header, length(header) - year_length - 1)


def header_year(header: Column) -> Column:
    """Extract the year from a header."""
    return substring_index(header, "_", -1).try_cast("int")


def header_sort_key(header: Column) -> Column:
    """Build a struct that sorts headers chronologically, with the header as its last field."""
    return struct(
        header_year(header).alias("year"),
        rank_in(header_period(header), PERIOD_ORDER).alias("period"),
        header.alias("header"),
    )


def quarter_index(period: Column, year: Column) -> Column:
    """Return a sequential fiscal quarter index, treating a full year as its Q4."""
    return year.cast("bigint") * 4 + least(rank_in(period, QUARTERS), lit(4)) - 1


def quarter_index_header(index: Column) -> Column:
    """Convert a ``quarter_index`` value back to a quarter header."""
    return quarter_header(pmod(index, lit(4)) + 1, floor(index / 4))


def calendar_period_end(period: Column, year: Column) -> Column:
    """Return the last day of a calendar period, defaulting to year end for unknown periods.

    An out-of-range year returns null instead of raising an error.
    """
    month = (
        when(period == "Q1", 3)
        .when(period.isin("Q2", "H1"), 6)
        .when(period == "Q3", 9)
        .otherwise(12)
    )
    return when(year.between(0, 9999), last_day(make_date(year, month, lit(1))))


def year_month(date: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return substring_index(date.cast("string"), "-", 2)


def utc_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_millis / MILLIS_PER_DAY).try_cast("int"))

"""Date and time expressions for ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert these timestamps to the session time zone, which shifts
values that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    year,
)


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def posting_month() -> Column:
    """Truncate ``job_posted_date`` to the month, aliased as ``month_start_date``."""
    return month_start("job_posted_date").alias("month_start_date")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across years."""
    return year(date_col) * 12 + month(date_col)


def hour_start(timestamp: Column | str) -> Column:
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)").cast("double")


def year_label(date_col: Column | str) -> Column:
    """Return the year as a string, e.g. ``2023``."""
    return year(date_col).cast("string")


def month_label(date_col: Column | str) -> Column:
    """Return the year and month as a string, e.g. ``2023-01``."""
    return concat(
        year_label(date_col), lit("-"), lpad(month(date_col).cast("string"), 2, "0")
    )


def quarter_name(date_col: Column | str) -> Column:
    """Return the quarter as a string, e.g. ``Q-1``."""
    return concat(lit("Q-"), quarter(date_col).cast("string"))


def year_quarter(date_col: Column | str) -> Column:
    """Return the year and quarter as a string, e.g. ``2023-Q1``."""
    return concat(year_label(date_col), lit("-Q"), quarter(date_col).cast("string"))

"""Calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_timestamp(ts) -> Column:
    """Wall-clock UTC time of an instant, as a timestamp without time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit("UTC"), c)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_timestamp(ts))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def parse_day(text) -> Column:
    """Date of a ``YYYY-MM-DD`` text, null when it is not a valid date."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_end_utc(day) -> Column:
    """The instant a UTC calendar day ends, as a timestamp without time zone."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_add(c, 1).cast("timestamp_ntz")

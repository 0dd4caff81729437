"""Parsing of delivered article ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is usable when, without surrounding white space, it is an optional
# sign followed by ASCII digits; anything else (``n/a``, ``#12``, ``12.0``,
# ``12x``, empty) does not parse.
ID_PATTERN = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$"


def parse_id(col) -> Column:
    """64-bit integer value of a raw text id, or null when it does not parse.

    ``try_cast`` returns null for values outside the 64-bit range, so an
    overlong digit string is rejected rather than wrapped.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, ID_PATTERN, 1)
    return F.when(c.rlike(ID_PATTERN), digits.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )

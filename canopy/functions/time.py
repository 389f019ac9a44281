"""Parsing of text times into TIMESTAMP_NTZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from canopy.functions._columns import as_column

#: The accepted default shapes: date and time to the minute, optional seconds, optional
#: fraction of 1 to 6 digits, the whole value, nothing around it.
DEFAULT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"


def parse_timestamp(col: Column | str, fmt: str | None = None) -> Column:
    """Parse text to a TIMESTAMP_NTZ wall-clock time; text that does not fit gives null.

    Without ``fmt`` the value must be ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd HH:mm:ss`` or that
    with a 1- to 6-digit fraction, with valid calendar values. The shape is checked first
    and the cast then validates the calendar, so the result does not depend on the
    session zone. With ``fmt`` (a Spark datetime pattern) only that shape parses.
    """
    c = as_column(col)
    if fmt is None:
        return F.when(c.rlike(DEFAULT_TIME_SHAPE), c.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def to_timestamp_ntz(col: Column | str, data_type, fmt: str | None = None) -> Column:
    """Bring a column of any time-like type to TIMESTAMP_NTZ: text is parsed, times pass."""
    c = as_column(col)
    if isinstance(data_type, TimestampNTZType):
        return c
    if isinstance(data_type, TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(data_type, StringType):
        return parse_timestamp(c, fmt)
    return c.try_cast("timestamp_ntz")

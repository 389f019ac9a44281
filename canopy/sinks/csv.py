"""CSV sink: header line, no index, quoted fields with doubled inner quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from canopy.sources.csv import TIME_FORMAT

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a CSV file set at ``path``, replacing an earlier one by default.

    Null and the empty string are both written as an empty field, so both read back as
    null; times keep milliseconds. Fields with a comma, quote or line break are quoted.
    Each partition becomes one part file, so the write stays parallel. In a table of one column
    an empty field would be an empty line, which readers skip, so it is written as ``""``.
    """
    options = CSV_WRITE_OPTIONS
    if len(df.columns) == 1:
        c, t = df.columns[0], df.schema[0].dataType
        text = F.date_format(f"`{c}`", TIME_FORMAT) if isinstance(t, (TimestampType, TimestampNTZType)) \
            else F.col(f"`{c}`").cast("string")
        df, options = df.select(F.coalesce(text, F.lit("")).alias(c)), options | {"emptyValue": '""'}
    df.write.mode(mode).options(**options).csv(path)
    return path

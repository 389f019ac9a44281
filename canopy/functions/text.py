"""Text column functions: HTML cleaning and plant-name normalisation.

All but entity decoding are JVM expressions inside whole-stage code generation. Entity
decoding follows the HTML5 rules of Python's standard library through one Arrow-batched
pandas UDF, and only values that contain '&' travel to Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from canopy.functions._columns import as_column

#: A tag: '<', then anything but '>' or a line feed, then the nearest '>'. Within one line
#: this is the same span as the shortest '<.*?>' match; a '\r' does not end the line.
TAG_PATTERN = r"<[^>\n]*>"

#: Runs of cased characters (upper, lower or title case) and runs of everything else.
#: Title-casing capitalises the first character of each cased run.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
CASED_RUN_PATTERN = rf"[{_CASED}]+|[^{_CASED}]+"


def strip_html_tags(col: Column | str) -> Column:
    """Delete every '<...>' span that lies within one line, adding nothing in its place."""
    return F.regexp_replace(as_column(col), TAG_PATTERN, "")


def _make_entity_decoder():
    """Build the decoding UDF from a nested function so that it ships by value to workers."""
    import pandas as pd

    def decode(values: pd.Series) -> pd.Series:
        import html

        return values.map(lambda v: html.unescape(v) if isinstance(v, str) else v)

    return F.pandas_udf(decode, StringType())


_entity_decoder = None


def _decoder():
    global _entity_decoder
    if _entity_decoder is None:
        _entity_decoder = _make_entity_decoder()
    return _entity_decoder


def decode_html_entities(col: Column | str) -> Column:
    """Decode HTML character references once, as HTML5 decodes them in text.

    Named references (with ';', or without it for the legacy names HTML5 allows), decimal
    and hexadecimal references, with the HTML5 replacements for 128-159 and invalid code
    points. Values without '&' are passed through in the JVM; the UDF receives nulls for
    them, so Arrow carries only the values that need decoding.
    """
    c = as_column(col)
    needs = c.contains("&")
    return F.when(needs, _decoder()(F.when(needs, c))).otherwise(c)


def clean_html(col: Column | str) -> Column:
    """Strip tags, then decode entities: one pass of the text cleaner."""
    return decode_html_entities(strip_html_tags(col))


def prefix_before_delimiter(col: Column | str, delimiter: str) -> Column:
    """The text before the first occurrence of ``delimiter`` (plain, case-sensitive), or all of it."""
    return F.substring_index(as_column(col), delimiter, 1)


def title_case(col: Column | str) -> Column:
    """Capitalise the first character of each run of cased letters and lower-case the rest.

    Any uncased character (digit, apostrophe, space, slash, ideograph) ends a run, so
    ``a1b x/y`` gives ``A1B X/Y``, where ``initcap`` alone would give ``A1b X/y``.
    """
    runs = F.regexp_extract_all(as_column(col), F.lit(CASED_RUN_PATTERN), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def normalize_name(col: Column | str) -> Column:
    """A raw plant name's common name: cut at ' -', then at '-', then title-case. No trimming."""
    return title_case(prefix_before_delimiter(prefix_before_delimiter(col, " -"), "-"))

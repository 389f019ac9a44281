"""Column functions used across the cleansing and modelling steps."""

from canopy.functions.text import (
    clean_html,
    decode_html_entities,
    normalize_name,
    prefix_before_delimiter,
    strip_html_tags,
    title_case,
)
from canopy.functions.time import parse_timestamp, to_timestamp_ntz

__all__ = [
    "clean_html",
    "decode_html_entities",
    "normalize_name",
    "parse_timestamp",
    "prefix_before_delimiter",
    "strip_html_tags",
    "title_case",
    "to_timestamp_ntz",
]

"""Column functions against hand-made cases and against Python's own string rules."""

from __future__ import annotations

import datetime as dt
import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.functions import (
    decode_html_entities,
    normalize_name,
    parse_timestamp,
    prefix_before_delimiter,
    strip_html_tags,
    title_case,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def test_strip_html_tags_cases(spark):
    values = ["<p>a</p>", "<<a>>", "a<b\nc>d", "a<b\rc>d", "1 < 2 and 3 > 0", "keep it < 2 and 3 > days", None, ""]
    assert apply(spark, strip_html_tags, values) == ["a", ">", "a<b\nc>d", "ad", "1  0", "keep it  days", None, ""]


def test_decode_html_entities_cases(spark):
    values = ["&amp;lt;", "&apos;", "&copy 2", "&#150;", "&nbsp;", "&bogus;", "no entity", None, "&lt;b&gt;x"]
    assert apply(spark, decode_html_entities, values) == [
        "&lt;", "'", "© 2", "–", "\u00a0", "&bogus;", "no entity", None, "<b>x"]


def test_title_case_cases(spark):
    values = ["o'neil's fern", "a1b x/y", "ANA  béla ", None, "", "ǆemal", "x²y"]
    assert apply(spark, title_case, values) == ["O'Neil'S Fern", "A1B X/Y", "Ana  Béla ", None, "", "ǅemal", "X²Y"]


def test_normalize_name_cases(spark):
    values = ["Silver Fern - Moraceae", "silver fern-Moraceae", "a-b - c", "-lead", "Fig  - Moraceae",
              " Jade Ivy - X", "Ruby Moss (Xaceae)", None]
    assert apply(spark, normalize_name, values) == [
        "Silver Fern", "Silver Fern", "A", "", "Fig ", " Jade Ivy", "Ruby Moss (Xaceae)", None]


def test_prefix_before_delimiter_cases(spark):
    values = ["Fig  - X", "no delimiter", " -start", None]
    assert apply(spark, lambda c: prefix_before_delimiter(c, " -"), values) == ["Fig ", "no delimiter", "", None]


def test_parse_timestamp_default_shapes(spark):
    values = ["2024-03-05 10:20", "2024-03-05 10:20:33", "2024-03-05 10:20:33.1", "2024-03-05 10:20:33.123456",
              "2024-03-05 10:20:33.1234567", " 2024-03-05 10:20", "0000-00-00 00:00:00", "2024/03/05 10:20:00",
              "-", "", "2024-02-30 10:00", None]
    assert apply(spark, parse_timestamp, values) == [
        dt.datetime(2024, 3, 5, 10, 20), dt.datetime(2024, 3, 5, 10, 20, 33),
        dt.datetime(2024, 3, 5, 10, 20, 33, 100000), dt.datetime(2024, 3, 5, 10, 20, 33, 123456),
        None, None, None, None, None, None, None, None]


def test_parse_timestamp_explicit_format(spark):
    values = ["2024/03/05 10:20:00", "2024-03-05 10:20:00"]
    out = apply(spark, lambda c: parse_timestamp(c, "yyyy/MM/dd HH:mm:ss"), values)
    assert out == [dt.datetime(2024, 3, 5, 10, 20), None]


pieces = st.sampled_from(list("aZé <>/&;#x1\n\r") + ["&amp;", "&lt;", "&#150;", "&copy", "&nbsp;", "&#x41;"])
texts = st.lists(pieces, max_size=15).map("".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_strip_and_decode_match_python(spark, values):
    stripped = apply(spark, strip_html_tags, values)
    assert stripped == [re.sub("<.*?>", "", v) for v in values]
    decoded = apply(spark, decode_html_entities, values)
    assert decoded == [html.unescape(v) for v in values]


words = st.text(alphabet=st.sampled_from(list("abcXYZ éÉß1'/- ")), max_size=20)


@settings(max_examples=20, deadline=None)
@given(st.lists(words, min_size=1, max_size=20))
def test_title_and_normalize_match_python(spark, values):
    assert apply(spark, title_case, values) == [v.title() for v in values]
    expected = [v.split(" -")[0].split("-")[0].title() for v in values]
    assert apply(spark, normalize_name, values) == expected
    twice = apply(spark, lambda c: normalize_name(normalize_name(c)), values)
    assert twice == expected


def python_parse(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?", text):
        return None
    for fmt in ("%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


stamp_pieces = st.tuples(
    st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
    st.integers(0, 61), st.text(alphabet="0123456789", max_size=8), st.sampled_from(["-", "/"]),
    st.sampled_from(["", " "]), st.integers(0, 2),
)


def render(piece):
    y, mo, d, h, mi, s, frac, sep, pad, shape = piece
    text = f"{y:04d}{sep}{mo:02d}{sep}{d:02d} {h:02d}:{mi:02d}"
    if shape >= 1:
        text += f":{s:02d}"
    if shape == 2:
        text += f".{frac}"
    return pad + text


@settings(max_examples=20, deadline=None)
@given(st.lists(stamp_pieces.map(render), min_size=1, max_size=30))
def test_parse_timestamp_matches_python(spark, values):
    assert apply(spark, parse_timestamp, values) == [python_parse(v) for v in values]


def test_times_must_fill_the_whole_value(spark):
    values = ["2024-03-05 10:20", "2024-03-05 10:20\n", "2024-03-05 10:20\r\n", " 2024-03-05 10:20", "2024-03-05 10:20 "]
    rows = spark.createDataFrame([(v,) for v in values], "t string").select(parse_timestamp("t").alias("t")).collect()
    assert [r.t is not None for r in rows] == [True, False, False, False, False]

"""Generated strings: the numeric-text and normalisation expressions agree with
plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from collision_analytics.functions.text import decimal_number, normalized_text, whole_number

BLANKS = " \t\n\r\f\v"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def whole_rule(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if INT_MIN <= value <= INT_MAX else None


def decimal_rule(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t\n\r\f\v]*", text)
    return float(m.group(1)) if m else None


def normalized_rule(text):
    if text is None:
        return None
    folded = " ".join(text.split()).upper()
    return folded or None


pieces = st.sampled_from(["0", "7", "12", "+", "-", ".", " ", "\t", "NA", "x", "1e3", "99999999999", "é", " "])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_numeric_text_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", whole_number("v").alias("w"), decimal_number("v").alias("d")).collect()
    for r in rows:
        assert r.w == whole_rule(r.v), r.v
        assert r.d == decimal_rule(r.v), r.v


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_normalized_text_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", normalized_text("v").alias("n")).collect():
        assert r.n == normalized_rule(r.v), r.v

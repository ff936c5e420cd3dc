"""Generated inputs against plain-Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locusqc.functions.consequence import consequence_best
from locusqc.functions.fields import field_is_valid

INT_RULE = re.compile(r"[+-]?[0-9]+")
DOUBLE_RULE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf")


def int_ok(text: str, bits: int) -> bool:
    if text == "":
        return True
    if not INT_RULE.fullmatch(text):
        return False
    return -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def double_ok(text: str) -> bool:
    return text == "" or DOUBLE_RULE.fullmatch(text) is not None


number_text = st.one_of(
    st.integers(min_value=-(2**65), max_value=2**65).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.text(alphabet="0123456789+-.eE NaInf", max_size=8),
    st.sampled_from(["N/A", "None", "nan", "1.", ".5", "-", "1.0.0", " 11", "5.0", "Inf", "-Inf", "NaN", "+Inf"]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=60))
def test_number_spellings(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = df.select(
        "raw",
        field_is_valid(F.col("raw"), T.IntegerType()).alias("i"),
        field_is_valid(F.col("raw"), T.LongType()).alias("l"),
        field_is_valid(F.col("raw"), T.DoubleType()).alias("d"),
    ).collect()
    for r in got:
        assert r["i"] == int_ok(r["raw"], 32), r["raw"]
        assert r["l"] == int_ok(r["raw"], 64), r["raw"]
        assert r["d"] == double_ok(r["raw"]), r["raw"]


DICTIONARY = {"a": 0.5, "b": 0.9, "c": 0.9, " d": 0.7, "E": 0.1}


def best_by_hand(text):
    if text is None or text == "N/A":
        return 0.0, ""
    stripped = text
    while stripped and ord(stripped[0]) <= 0x20:
        stripped = stripped[1:]
    while stripped and ord(stripped[-1]) <= 0x20:
        stripped = stripped[:-1]
    stripped = stripped.rstrip(",")
    tokens = stripped.split(",")
    best_score, best_term = None, None
    for token in tokens:
        score = DICTIONARY.get(token, 0.0)
        if best_score is None or score > best_score:
            best_score, best_term = score, token
    return best_score, best_term


consequence_text = st.one_of(
    st.none(),
    st.just("N/A"),
    st.lists(st.sampled_from(["a", "b", "c", " d", "d", "E", "e", "", " ", "x y"]), max_size=6).map(",".join),
    st.text(alphabet="abc,E \t\n", max_size=12),
)


@SETTINGS
@given(st.lists(consequence_text, min_size=1, max_size=40))
def test_consequence_against_hand_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, vep_terms string")
    terms = F.create_map(*[x for k, v in DICTIONARY.items() for x in (F.lit(k), F.lit(v))])
    got = df.select("i", consequence_best(F.col("vep_terms"), terms).alias("b")).collect()
    for r in got:
        assert (r["b"]["score"], r["b"]["term"]) == best_by_hand(texts[r["i"]]), repr(texts[r["i"]])

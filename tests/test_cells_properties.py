"""Cleaning and typing cells agrees with the plain-Python rules on generated text."""

import brute_csv
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from starloom.functions.cells import clean, to_decimal, to_int

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=12)
NUMBERISH = st.builds(
    lambda sign, a, dot, b, e, pad: f"{pad}{sign}{a}{dot}{b}{e}{pad}",
    st.sampled_from(["", "-", "+", "--"]), st.one_of(DIGITS, st.just(""), st.just("1_000")),
    st.sampled_from(["", ".", ","]), st.one_of(DIGITS, st.just("")),
    st.one_of(st.just(""), st.builds(lambda s, d: f"e{s}{d}", st.sampled_from(["", "-", "+"]), DIGITS)),
    st.sampled_from(["", " ", "\t", " ", "\n"]),
)
TEXTS = st.one_of(NUMBERISH, NUMBERISH, st.text(max_size=6), st.sampled_from(["NaN", "inf", "0x1p3", "1d", "_1", "1__0"]))


@settings(max_examples=3, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=100, max_size=200))
def test_cells_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean("t").alias("c"))
    rows = df.select("t", "c", to_int("c").alias("i"), to_decimal("c", 10, 2).alias("p"),
                     to_decimal("c", 3, 1).alias("r")).collect()
    for r in rows:
        c = brute_csv.clean(r.t)
        assert r.c == c, repr(r.t)
        assert r.i == brute_csv.to_int(c)[0], repr(r.t)
        assert r.p == brute_csv.to_decimal(c, 10, 2)[0], repr(r.t)
        assert r.r == brute_csv.to_decimal(c, 3, 1)[0], repr(r.t)

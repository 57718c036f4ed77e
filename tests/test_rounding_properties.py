"""The two roundings against Python's exact decimal arithmetic and its round(), on random values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.functions.rounding import mean_half_away, round_binary

hundredths = st.integers(min_value=-50_000, max_value=50_000).map(lambda i: i / 100)
groups = st.lists(st.lists(hundredths, min_size=1, max_size=7), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(groups)
def test_mean_rounds_exact_decimal_mean_half_away_from_zero(spark, values):
    rows = [(g, v) for g, vs in enumerate(values) for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(mean_half_away(F.col("v"), 2).alias("m")).collect()}
    for g, vs in enumerate(values):
        exact = sum(Decimal(str(v)) for v in vs) / len(vs)
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == want, (vs, got[g], want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_binary_rounding_matches_python_round(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: (r["a"], r["b"]) for r in df.select("i", round_binary(F.col("v"), 2).alias("a"), round_binary(F.col("v"), 4).alias("b")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (round(v, 2) + 0.0, round(v, 4) + 0.0), v

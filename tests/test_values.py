"""Value text: shortest round-trip decimals in plain notation, checked against Python's repr."""

import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from plantlog.functions import values
from plantlog.functions.values import double_text


def _significant(text: str) -> int:
    return len(text.lstrip("-").replace(".", "").strip("0"))


def _shortest_plain(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    if v == 0:
        return "0"
    s = format(Decimal(repr(v)), "f")
    return s.rstrip("0").rstrip(".") if "." in s else s


def test_random_doubles_round_trip_with_fewest_digits(spark):
    rng = random.Random(11)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(20000)]
    values += [round(rng.uniform(-1e6, 1e6), rng.randint(0, 6)) * 10.0 ** rng.randint(-12, 14) for _ in range(20000)]
    values += [1e23, 2e23, 8.41e21, 5e-324, 2.0**60, 2.0**53 + 2, 9.2e18, 1e7, 1e-3, 9.999e-4, 123456789.0, -0.0, float("nan")]
    values = [v for v in values if not math.isinf(v)]
    df = spark.createDataFrame(list(enumerate(values)), "i BIGINT, v DOUBLE")
    got = dict(df.select("i", double_text(F.col("v")).alias("t")).collect())
    for i, v in enumerate(values):
        text = got[i]
        want = _shortest_plain(v)
        assert "E" not in text and "e" not in text, (v, text)
        if math.isnan(v):
            assert text == "NaN"
            continue
        assert float(text) == v, (v, text)
        assert _significant(text) == _significant(want), (v, text, want)


def test_fixed_renderings(spark):
    rows = [(100.0, "100"), (25.5, "25.5"), (1.2, "1.2"), (-0.0, "0"), (12345678.9, "12345678.9"), (1.5e10, "15000000000"), (1.234e-5, "0.00001234")]
    df = spark.createDataFrame(rows, "v DOUBLE, want STRING")
    for r in df.select(double_text(F.col("v")).alias("t"), "want").collect():
        assert r.t == r.want


def test_usual_values_skip_the_search_for_digits(spark):
    """Values with at most 16 digits between 0.001 and ten million only lose trailing zeros; the rest is searched for as before."""
    usual = [100.0, 25.5, 0.001, 0.002, 0.0120, 62.404, 9999999.0, 9999999.999, 62.40399932861328, 1234567.125]
    others = [1e7, 9.99e-4, 0.1 + 0.2, 1e-5, 2.0**60]
    df = spark.createDataFrame([(v, v in usual) for v in usual + others], "v DOUBLE, usual BOOLEAN")
    for r in df.select("v", "usual", values.is_usual(F.col("v")).alias("found"), double_text(-F.col("v")).alias("t")).collect():
        assert (r.found, r.t) == (r.usual, "-" + _shortest_plain(r.v)), r.v

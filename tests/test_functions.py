"""Exact ratios, calendar buckets and text expressions against plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from costline.functions import pct, per, spread_nulls, title_case, utc_date, week_ending
from costline.functions.text import normalize_key


def _expected(a, b, scale, mult):
    if a is None or b is None or b == 0:
        return None
    exact = Decimal(mult) * a * Decimal(10) ** scale
    num, den = abs(exact), abs(b)
    steps = (2 * num + den) // (2 * den)
    sign = -1 if (a < 0) != (b < 0) else 1
    return (sign * steps).scaleb(-scale).quantize(Decimal(1).scaleb(-scale))


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"),
                    places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=200, max_size=200))
def test_pct_and_per_are_exact(spark, pairs):
    pairs += [(Decimal("1249996"), Decimal("100000000")), (Decimal("122.50"), Decimal("1000")),
              (Decimal("-122.50"), Decimal("1000")), (Decimal("1"), Decimal("0")),
              (Decimal("0.05"), Decimal("-0.10")), (Decimal("2"), Decimal("3"))]
    df = spark.createDataFrame(pairs, "a decimal(22,2), b decimal(24,2)")
    got = df.select("a", "b", pct("a", "b").alias("p"), per("a", "b").alias("r")).collect()
    for r in got:
        assert r.p == _expected(r.a, r.b, 1, 100), (r.a, r.b)
        assert r.r == _expected(r.a, r.b, 2, 1), (r.a, r.b)
    assert dict(df.select(pct("a", "b")).dtypes).popitem()[1] == "decimal(20,1)"


def test_pct_null_rules(spark):
    df = spark.createDataFrame([(None, Decimal(1)), (Decimal(1), None), (Decimal(1), Decimal(0))],
                               "a decimal(12,2), b decimal(12,2)")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [None, None, None]


def test_half_away_from_zero_ties():
    assert _expected(Decimal("12.25"), Decimal("100"), 1, 100) == Decimal("12.3")
    assert _expected(Decimal("-12.25"), Decimal("100"), 1, 100) == Decimal("-12.3")
    assert Decimal("3.285").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("3.29")


def test_week_ending_and_utc_date(spark):
    days = [dt.date(2024, 3, 17) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_ending("d")).collect()]
    assert got == [dt.date(2024, 3, 17)] + [dt.date(2024, 3, 24)] * 7
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert ts.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_title_case_and_keys(spark):
    # Made-up names for the test.
    cases = {"ann marie lee": "Ann Marie Lee", "ann.lee": "Ann.Lee", "o'BRIEN-smith": "O'Brien-Smith",
             "émile zola": "Émile Zola", "3rd street": "3rd Street", "": "", None: None,
             "lucía55": "Lucía55"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    assert got == cases
    df = spark.createDataFrame([("  Home   DEPOT\t",), ("home depot",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_key("s")).collect()] == [
        "home depot", "home depot", None]


def _py_title(s: str) -> str:
    out, run = [], ""
    for ch in s + "\0":
        if ch != "\0" and ch.isalnum():
            run += ch
            continue
        if run:
            out.append(run[0].upper() + run[1:].lower())
            run = ""
        if ch != "\0":
            out.append(ch)
    return "".join(out)


_TEXT = st.text(alphabet="abcXYZ019 .-'_@éÉøÅçñ\t ", max_size=30)


@settings(max_examples=1, deadline=None)
@given(st.lists(_TEXT, min_size=300, max_size=300))
def test_title_case_and_keys_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", title_case("s").alias("t"), normalize_key("s").alias("k")).collect()
    for r in got:
        assert r.t == _py_title(r.s), r.s
        assert r.k == " ".join(r.s.split()).lower(), r.s


def test_spread_nulls_match_nothing_and_differ(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", None), ("3", None), (None, None)], "id string, k string")
    keys = [r[0] for r in rows.select(spread_nulls("k", "id")).collect()]
    assert keys[0] == "a" and len(set(keys)) == 4 and not {"1", "2", "3"} & set(keys)

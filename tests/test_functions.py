"""Column functions: title case, money, dates, times and codes."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import functions as F

from roteiro.functions import parse
from roteiro.functions.text import city_key, null_tokens, state_key, title_case

TITLE_SAMPLES = [
    "GUINÉ-BISSAU", "santa bárbara d'oeste", "KM 47A", "mãe-d'água", "ßtraße", "ǆemal ǅ", "ﬁsh AND chips",
    "  são   josé  ", "RIO DE JANEIRO", "o'neil-mcdonald 3rd", "ÁÉÍÓÚ âêô", "x1y2z", "", "'quoted' “curly”",
    "l'été–à la mer", "UF/Estado/Província estrangeira",
]


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in TITLE_SAMPLES] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    for s in TITLE_SAMPLES:
        assert got[s] == s.title(), s
    assert got[None] is None


def test_title_case_is_idempotent_and_case_blind(spark):
    # Case-blindness holds where upper- and lower-casing round-trip ("ß" upper-cases to "SS").
    samples = [s for s in TITLE_SAMPLES if s.upper().lower() == s.lower()]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    rows = df.select(title_case("s").alias("t"), title_case(title_case("s")).alias("tt"),
                     title_case(F.upper("s")).alias("tu"), title_case(F.lower("s")).alias("tl")).collect()
    for r in rows:
        assert r.t == r.tt
        assert r.tu == r.tl


def test_place_keys(spark):
    df = spark.createDataFrame([("  são paulo ", " sp "), (None, None)], "c string, u string")
    r = df.select(city_key("c").alias("c"), state_key("u").alias("u")).collect()
    assert (r[0].c, r[0].u) == ("São Paulo", "SP")
    assert (r[1].c, r[1].u) == (None, None)


def test_money(spark):
    cases = {"1234,56": decimal.Decimal("1234.56"), "-5": decimal.Decimal("-5.00"), "12,5": decimal.Decimal("12.50"),
             "1.234,56": None, "12,": None, "": None, "12,345": None, " 12": None, "12\n": None, "abc": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse.money("s").alias("v")).collect()}
    assert got == cases


def test_dates(spark):
    cases = {"05/01/2023": datetime.date(2023, 1, 5), "29/02/2024": datetime.date(2024, 2, 29), "29/02/2023": None,
             "30/02/2023": None, "32/05/2023": None, "1/2/2023": None, "2023-02-01": None, " 05/01/2023": None,
             "01/13/2023": None, "00/01/2023": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse.date("s").alias("d")).collect()}
    assert got == cases


def test_times(spark):
    cases = {"9:05": "09:05:00", "9:05:00": None, "13:40": "13:40:00", "13:40:59": "13:40:59", "24:00": None, "12:60": None,
             "1340": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse.time_text("s").alias("t")).collect()}
    assert got == cases
    strict = {r.s: r.ok for r in df.select("s", parse.time_ok("s", strict=True).alias("ok")).collect()}
    assert strict["9:05"] is False and strict["13:40"] is True


def test_codes_and_flags(spark):
    df = spark.createDataFrame([("000123", " sim "), ("12a", "NÃO"), ("99999999999999999999", "talvez")], "c string, f string")
    rows = df.select(parse.code("c", "bigint").alias("c"), parse.yes_no("f").alias("f")).collect()
    assert [(r.c, r.f) for r in rows] == [(123, True), (None, False), (None, None)]


def test_null_tokens(spark):
    df = spark.createDataFrame([("N/A",), ("",), ("NaN",), ("valor",), ("n/a ",)], "s string")
    assert [r.v for r in df.select(null_tokens("s").alias("v")).collect()] == [None, None, None, "valor", "n/a "]

"""Rounding of measures and reading of offsets, on small made-up values."""

from pyspark.sql import functions as F

from skyledger.functions.text import measure_value
from skyledger.functions.urls import url_offset


def test_measures_round_once(spark):
    rows = {"2.49999999999": 2, "-2.5": -3, "2.5": 3, ".5": 1, ".4": 0, "7.": 7, " 12.00 ": 12, "NA": None, "": None, "+3": 3, "1e3": None}
    got = {r[0]: r[1] for r in spark.createDataFrame([(k,) for k in rows], "t string").select("t", measure_value("t")).collect()}
    assert got == rows


def test_offsets_of_urls_with_odd_characters(spark):
    rows = {"http://a.invalid/x?q=a b&offset=5": 5, "x?offset=1&offset=2": 1, "x?myoffset=3": None, "x?a|b&offset=7#offset=8": 7, "x#?offset=1": None, "x?offset=a": None}
    got = {r[0]: r[1] for r in spark.createDataFrame([(k,) for k in rows], "u string").select("u", url_offset(F.col("u"))).collect()}
    assert got == rows

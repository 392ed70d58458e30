"""Column helpers on edge cases: accents, repeated delimiters, padding, NULLs, day boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import blank_to_null, days_between, month_start, quarter_start, seconds_between, title_case


def test_title_case_edge_cases(spark):
    # made-up place names
    rows = [("são JOSÉ--do  rio/preto",), ("  vila ",), ("d'oeste",), ("",), (None,),
            ("ÁGUA / KA",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["São José--Do  Rio/Preto", "  Vila ", "D'oeste", "", None, "Água / Ka"]


def test_blank_to_null_trims_spaces_only(spark):
    df = spark.createDataFrame([(" ok ",), ("   ",), ("",), ("\tx\t",), (None,)], "s string")
    got = [r.t for r in df.select(blank_to_null("s").alias("t")).collect()]
    assert got == ["ok", None, None, "\tx\t", None]


def test_calendar_days_ignore_time_of_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    r = df.select(days_between("a", "b").alias("d"), month_start("b").alias("m"),
                  quarter_start(F.lit(dt.date(2020, 5, 17))).alias("q")).first()
    assert (r.d, r.m, r.q) == (1, dt.date(2020, 1, 1), dt.date(2020, 4, 1))


def test_seconds_keep_fractions(spark):
    times = spark.sql("""SELECT * FROM VALUES (timestamp_ntz'2020-03-08 01:00:00.9', timestamp_ntz'2020-03-08 04:00:01.1'),
                         (timestamp_ntz'2020-01-02', timestamp_ntz'2020-01-01 12:00:00.5'), (NULL, timestamp_ntz'2020-01-01') AS t(a, b)""")
    assert [r[0] for r in times.select(seconds_between("a", "b")).collect()] == [10800.2, -43199.5, None]

"""Date expressions against plain Python date arithmetic."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlake.functions.dates import completed_years, parse_yyyymmdd


def python_age(birth: dt.date, on: dt.date) -> int:
    # a birthday on 29 February is reached on 1 March in common years
    had_birthday = (on.month, on.day) >= (birth.month, birth.day)
    return on.year - birth.year - (0 if had_birthday else 1)


def test_completed_years_matches_python(spark):
    rnd = random.Random(9)
    start = dt.date(1920, 1, 1)
    pairs = [(start + dt.timedelta(days=rnd.randint(0, 36000)), start + dt.timedelta(days=rnd.randint(20000, 40000)))
             for _ in range(3000)]
    pairs += [(dt.date(1960, 2, 29), dt.date(2027, 2, 28)), (dt.date(1960, 2, 29), dt.date(2027, 3, 1)),
              (dt.date(1960, 2, 29), dt.date(2028, 2, 29)), (dt.date(2000, 12, 31), dt.date(2026, 12, 31))]
    df = spark.createDataFrame(pairs, "b date, o date")
    got = [(r["b"], r["o"], r["age"]) for r in df.select("b", "o", completed_years("b", F.col("o")).alias("age")).collect()]
    for b, o, age in got:
        assert age == python_age(b, o), (b, o, age)


def test_yyyymmdd_accepts_only_real_eight_digit_dates(spark):
    cases = {"20240229": dt.date(2024, 2, 29), "20230229": None, "20231301": None, "2023-01-01": None,
             "NULL": None, "": None, "2023010": None, "202301011": None, "19991231": dt.date(1999, 12, 31)}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "d string")
    got = {r["d"]: r["p"] for r in df.select("d", parse_yyyymmdd("d").alias("p")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None

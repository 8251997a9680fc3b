"""Population selection: exact samples, subsets and age in completed years."""

import datetime as dt

import pytest

from cohortlake.operators import population

D = dt.date


def test_sample_is_exact_distinct_and_stable_across_partitionings(spark):
    pool = spark.createDataFrame([(f"p{i:04d}",) for i in range(500)], "patient string")
    a = sorted(r[0] for r in population.sample_patients(pool.repartition(1), 25, 7).collect())
    b = sorted(r[0] for r in population.sample_patients(pool.repartition(13), 25, 7).collect())
    c = sorted(r[0] for r in population.sample_patients(pool, 25, 8).collect())
    assert a == b and len(a) == 25 and len(set(a)) == 25
    assert a != c


def test_sample_fails_on_a_short_pool(spark):
    pool = spark.createDataFrame([("p1",), ("p2",)], "patient string")
    with pytest.raises(population.PopulationError):
        population.checked_sample(pool, 3, 1)


def test_age_in_completed_years_with_leap_day_births(spark):
    patients = spark.createDataFrame(
        [("leap", D(1960, 2, 29)), ("today", D(1981, 12, 31)), ("tomorrow", D(1982, 1, 1)), ("none", None)],
        "Id string, BIRTHDATE date")
    ages = dict(population.filter_age(patients, 0, 200, "2027-02-28").collect())
    assert ages["leap"] == 66  # turns 67 on 1 March 2027
    ages = dict(population.filter_age(patients, 45, 45, "2026-12-31").collect())
    assert ages == {"today": 45}


def test_subset_keeps_repeats_and_passes_keyless_tables(spark):
    tables = {
        "patients": spark.createDataFrame([("a",), ("b",)], "Id string"),
        "conditions": spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "PATIENT string, CODE string"),
        "organizations": spark.createDataFrame([("o1",)], "Id string"),
    }
    ids = spark.createDataFrame([("a",)], "patient string")
    out = population.subset_tables(tables, ids)
    assert out["patients"].count() == 1 and out["conditions"].count() == 2
    assert out["organizations"].count() == 1


def test_attribute_guards(spark):
    patients = spark.createDataFrame([("a", "F", None), ("b", "M", "x"), ("c", None, "y")],
                                     "Id string, GENDER string, STATE string")
    attrs = population.attribute_table(patients, ["GENDER", "STATE"])
    assert [r[0] for r in population.keep_by_attribute(attrs, "GENDER", "==", "F").collect()] == ["a"]
    kept = sorted(r[0] for r in population.keep_by_attribute(attrs, "STATE", "is not nil").collect())
    assert kept == ["b", "c"]

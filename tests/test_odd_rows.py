"""Repeated organisations and encounters without class or start. All rows are made up for the test."""

import datetime as dt

from cohortlake.operators import cdm, eras
from cohortlake.operators.cdm import CdmSource
from cohortlake.schemas import EXTRACT_SCHEMAS
from tests.fixtures import study_tables


def test_repeated_organisations_share_an_id(spark):
    orgs = spark.createDataFrame([(i, i.upper(), None, None, None, 1) for i in "aab"], EXTRACT_SCHEMAS["organizations"])
    people = spark.createDataFrame([("p", "b", "P", None, None, 1), ("q", None, "Q", None, None, 1)], EXTRACT_SCHEMAS["providers"])
    assert sorted(r.care_site_id for r in cdm.care_site(orgs).collect()) == [1, 1, 2]
    assert {r.provider_source_value: r.care_site_id for r in cdm.provider(people, orgs).collect()} == {"p": 2, "q": None}


def test_encounters_without_class_or_start_stay_visit_details(spark):
    day = dt.datetime(2010, 1, 1, 8)
    rows = [("e1", day, "wellness"), ("e2", day, None), ("e3", None, "wellness"), ("e4", None, None)]
    encounters = spark.createDataFrame([(i, s, s, "a", None, None, None, c, "E", None, None) for i, s, c in rows],
                                       EXTRACT_SCHEMAS["encounters"])
    got = eras.visit_detail(CdmSource(study_tables(spark) | {"encounters": encounters})).collect()
    assert sorted((r.visit_detail_id, r.parent_visit_id) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_tables_made_of_visits_share_one_join_to_the_patients(spark):
    src = CdmSource(study_tables(spark))
    builders = (cdm.cost, cdm.visit_occurrence, eras.visit_detail, eras.payer_plan_period)
    expected = [sorted(map(str, build(src).collect())) for build in builders]
    src.known_visits = src.known_visits.drop("Id", "PATIENT").checkpoint()
    src.visit_rows = None
    assert [sorted(map(str, build(src).collect())) for build in builders] == expected

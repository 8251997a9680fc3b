"""Model mappers on made-up edge cases: visit hops, unknown links, codes and values."""

import datetime as dt
from decimal import Decimal

from cohortlake.operators import cdm
from cohortlake.operators.cdm import CdmSource
from cohortlake.schemas import EXTRACT_SCHEMAS, RAW_VOCABULARY_SCHEMAS
from tests.fixtures import concept_row

T = dt.datetime


def tables(spark):
    # made-up encounters, codes and lab values for the test
    concepts = [concept_row(1, "V1", "Visit"), concept_row(2, "V2", "Visit"),
                concept_row(10, "IP", "Visit"), concept_row(11, "OLD", "Visit", standard=None),
                concept_row(20, "100", "SNOMED"), concept_row(21, "200", "SNOMED", standard=None),
                concept_row(30, "1988-5", "LOINC"), concept_row(40, "mg/L", "UCUM")]
    rel = [(1, 10, "Maps to", "19700101", "20991231", None), (1, 11, "Maps to", "19700101", "20991231", None)]
    patients = [("a", dt.date(1950, 1, 1), None, "F", None, None, None, None, None)]
    encounters = [("e1", T(2020, 1, 1), T(2020, 1, 2), "a", None, None, None, "ambulatory", "V1",
                   Decimal("100.00"), Decimal("150.00")),
                  ("e2", T(2020, 2, 1), None, "a", None, None, None, "inpatient", "V2", None, None),
                  ("e3", T(2020, 3, 1), None, "zz", None, None, None, "inpatient", "V9", None, None)]
    conditions = [(dt.date(2020, 1, 1), None, "a", "e1", "100", "x"),
                  (dt.date(2020, 1, 2), None, "a", "nowhere", "200", "x"),
                  (dt.date(2020, 1, 3), None, "a", None, "300", "x"),
                  (dt.date(2020, 1, 4), None, "zz", "e1", "100", "x")]
    observations = [(T(2020, 1, 1), "a", "e1", "lab", "1988-5", " 7 ", "mg/L", "numeric"),
                    (T(2020, 1, 1), "a", "e1", "lab", "1988-5", "3.2d", "mg/L", "TEXT"),
                    (T(2020, 1, 1), "a", "e1", "lab", "1988-5", "-1.5e2", None, None),
                    (T(2020, 1, 1), "a", "e1", "survey", "1988-5", "Never", None, "text")]
    s = spark.createDataFrame
    return {"patients": s(patients, EXTRACT_SCHEMAS["patients"]),
            "encounters": s(encounters, EXTRACT_SCHEMAS["encounters"]),
            "conditions": s(conditions, EXTRACT_SCHEMAS["conditions"]),
            "observations": s(observations, EXTRACT_SCHEMAS["observations"]),
            "concept": s(concepts, RAW_VOCABULARY_SCHEMAS["concept"]),
            "concept_relationship": s(rel, RAW_VOCABULARY_SCHEMAS["concept_relationship"])}


def test_visit_hops_give_one_row_per_edge(spark):
    v = cdm.visit_occurrence(CdmSource(tables(spark)))
    got = sorted((r["visit_occurrence_id"], r["visit_source_concept_id"], r["visit_concept_id"]) for r in v.collect())
    # e1: two 'Maps to' edges, one to a non-standard target; e2: no edge; e3: unknown patient
    assert got == [(1, 1, 0), (1, 1, 10), (2, 2, 2)]


def test_conditions_unknown_links_and_codes(spark):
    rows = cdm.condition_rows(CdmSource(tables(spark))).collect()
    got = sorted((r["condition_source_value"], r["condition_concept_id"], r["visit_occurrence_id"]) for r in rows)
    assert got == [("100", 20, 1), ("200", 0, None), ("300", 0, None)]


def test_measurement_values_and_type_split(spark):
    src = CdmSource(tables(spark))
    meas = {(r["value_as_number"], r["unit_concept_id"]) for r in cdm.measurement_rows(src).collect()}
    # ' 7 ' parses after trimming; '3.2d' (TYPE 'TEXT' stays a measurement) does not; no unit gives 0
    assert meas == {(7.0, 40), (None, 40), (-150.0, 0)}
    obs = cdm.observation_rows(src).collect()
    assert [(r["value_as_string"], r["value_as_number"]) for r in obs] == [("Never", None)]


def test_cost_allows_negative_patient_share(spark):
    rows = cdm.cost(CdmSource(tables(spark))).collect()
    by_id = {r["cost_event_id"]: r for r in rows}
    assert by_id[1]["paid_by_patient"] == Decimal("-50.00")
    assert by_id[2]["paid_by_patient"] is None and set(by_id) == {1, 2}

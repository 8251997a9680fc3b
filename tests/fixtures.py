"""Small hand-built clinical tables with known answers.

All patients, codes and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cohortlake.schemas import EXTRACT_SCHEMAS, RAW_VOCABULARY_SCHEMAS

D = dt.date
T = dt.datetime


def concept_row(cid, code, vocab, cls="Clinical Finding", name=None, standard="S",
                start="19700101", end="20991231", invalid=None):
    return (cid, name or code, "Domain", vocab, cls, standard, code, start, end, invalid)


def study_tables(spark) -> dict:
    """Four patients: a, b, c with the disease (b through a descendant), d without."""
    concepts = [
        concept_row(100, "69896004", "SNOMED", name="Rheumatoid arthritis"),
        concept_row(101, "RA-CHILD", "SNOMED", name="Seropositive rheumatoid arthritis"),
        concept_row(200, "73211009", "SNOMED", name="Diabetes mellitus"),
        concept_row(300, "64859006", "SNOMED", name="Osteoporosis"),
        concept_row(400, "49601007", "SNOMED", name="Cardiovascular disease"),
        concept_row(500, "1988-5", "LOINC", name="C reactive protein"),
        concept_row(600, "6851", "RxNorm", cls="Ingredient", name="Methotrexate"),
        concept_row(601, "MTX-TAB", "RxNorm", name="Methotrexate 2.5 MG Oral Tablet"),
        concept_row(700, "327361", "RxNorm", cls="Ingredient", name="adalimumab"),
        concept_row(701, "ADA-PEN", "RxNorm", name="adalimumab 40 MG Pen"),
        concept_row(800, "F", "Gender", name="FEMALE"),
    ]
    ancestor = [(100, 100, 0, 0), (100, 101, 1, 1), (101, 101, 0, 0), (200, 200, 0, 0),
                (300, 300, 0, 0), (400, 400, 0, 0), (600, 600, 0, 0), (600, 601, 1, 1),
                (700, 700, 0, 0), (700, 701, 1, 1)]
    patients = [(p, D(1950, 1, 1), None, "F", "white", "nonhispanic", "Town", "ST", "00000")
                for p in "abcd"]
    conditions = [
        (D(2010, 1, 10), None, "a", None, "69896004", "RA"),
        (D(2012, 5, 1), None, "a", None, "69896004", "RA"),
        (D(2005, 3, 1), None, "a", None, "73211009", "Diabetes"),
        (D(2011, 3, 1), None, "a", None, "73211009", "Diabetes"),
        (D(2015, 6, 1), D(2016, 6, 1), "b", None, "RA-CHILD", "RA child"),
        (D(2018, 1, 1), None, "c", None, "69896004", "RA"),
        (D(2019, 1, 1), None, "c", None, "UNKNOWN-CODE", "unknown"),
        (D(2001, 1, 1), None, "d", None, "73211009", "Diabetes"),
    ]
    medications = [
        (T(2010, 1, 20, 9), None, "a", None, "MTX-TAB", "mtx", 1, None),
        (T(2011, 1, 1, 9), None, "a", None, "MTX-TAB", "mtx", 1, None),
        (T(2010, 1, 20, 9), None, "a", None, "ADA-PEN", "ada", 1, None),
        (T(2015, 5, 30, 9), None, "b", None, "MTX-TAB", "mtx", 1, None),
        (T(2020, 1, 1, 9), None, "d", None, "MTX-TAB", "mtx", 1, None),
    ]
    observations = [
        (T(2010, 1, 5, 8), "a", None, "laboratory", "1988-5", "12.5", "mg/L", "numeric"),
        (T(2010, 2, 9, 8), "a", None, "laboratory", "1988-5", "high", "mg/L", None),
        (T(2015, 7, 1, 8), "b", None, "laboratory", "1988-5", "5", "mg/L", "text"),
        (T(2020, 2, 1, 8), "d", None, "laboratory", "1988-5", "3.0", "mg/L", "numeric"),
    ]
    return {
        "patients": spark.createDataFrame(patients, EXTRACT_SCHEMAS["patients"]),
        "encounters": spark.createDataFrame([], EXTRACT_SCHEMAS["encounters"]),
        "conditions": spark.createDataFrame(conditions, EXTRACT_SCHEMAS["conditions"]),
        "medications": spark.createDataFrame(medications, EXTRACT_SCHEMAS["medications"]),
        "procedures": spark.createDataFrame([], EXTRACT_SCHEMAS["procedures"]),
        "observations": spark.createDataFrame(observations, EXTRACT_SCHEMAS["observations"]),
        "concept": spark.createDataFrame(concepts, RAW_VOCABULARY_SCHEMAS["concept"]),
        "concept_relationship": spark.createDataFrame([], RAW_VOCABULARY_SCHEMAS["concept_relationship"]),
        "concept_ancestor": spark.createDataFrame(ancestor, RAW_VOCABULARY_SCHEMAS["concept_ancestor"]),
        "drug_strength": spark.createDataFrame([], RAW_VOCABULARY_SCHEMAS["drug_strength"]),
    }

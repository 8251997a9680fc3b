"""Deep and cyclic hierarchies, many labels, written results and quarantined copies."""

import os

import pytest

from cohortlake.llm.staging import stage
from cohortlake.operators import quality, vocabulary
from cohortlake.plans import jobs

CONCEPT = "concept_id long, standard_concept string"
LINK = "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"


def closure(spark, links):
    ids = sorted({x for link in links for x in link})
    return vocabulary.ancestor_closure(spark.createDataFrame([(i, "S") for i in ids], CONCEPT),
                                       spark.createDataFrame([(a, b, "Is a", None) for a, b in links], LINK))


def test_closure_has_no_depth_limit(spark):
    n = 66
    got = closure(spark, [(k + 1, k) for k in range(n)])
    assert got.count() == (n + 1) * (n + 2) // 2
    assert got.agg({"max_levels_of_separation": "max"}).first()[0] == n


def test_closure_rejects_a_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        closure(spark, [(1, 2), (2, 3), (3, 1), (4, 1)]).count()


def test_quarantined_and_clean_rows_add_up(spark):
    patients = spark.createDataFrame([("a",)], "Id string")
    rows = [("a", "x"), ("a", "x"), ("a", "x"), ("a", "y"), ("gone", "x"), ("gone", "x")]
    events = spark.createDataFrame(rows, "PATIENT string, CODE string")
    clean, held, _ = quality.quarantine_table("procedures_like", events, patients, None)
    assert clean.count() + held.agg({"n_rows": "sum"}).first()[0] == len(rows)


def test_rows_without_defects_pass_on_as_they_lie(spark):
    patients = spark.createDataFrame([("a",)], "Id string")
    codes = [str(k * 7919 % 1000) for k in range(1000)]
    rows = [("a", "twice"), *[("a", c) for c in codes], ("gone", "x"), (None, "x"), ("a", "twice")]
    events = spark.createDataFrame(rows, "PATIENT string, CODE string").coalesce(1)
    clean, held, counts = quality.quarantine_table("procedures_like", events, patients, None,
                                                   materialise=lambda df: stage(df, "defects"))
    assert [r.CODE for r in clean.collect()] == [*codes, "twice"]
    assert sorted((r.CODE, r.n_rows) for r in held.collect()) == [("twice", 1), ("x", 1), ("x", 1)]
    assert {r.reason: r.n_rows for r in counts.collect()} == {"unknown_patient": 2, "repeated_row": 1}


def test_study_results_are_written_as_csv(spark, sf0001, tmp_path):
    rows = jobs.comorbidity_prevalence(spark, sf0001, out=str(tmp_path))
    path = tmp_path / "comorbidity_prevalence.csv"
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    with open(path / parts[0]) as file:
        assert file.readline().strip().split(",") == rows.columns

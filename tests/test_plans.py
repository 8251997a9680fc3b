"""Plan shape: lookups are broadcast, scans read only the columns used."""

import os

from cohortlake.operators import cdm, quality
from cohortlake.operators.cdm import CdmSource
from cohortlake.sources.tables import TableFolder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_condition_mapping_broadcasts_the_vocabulary_and_prunes_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = cdm.condition_rows(CdmSource(TableFolder(spark, folder)))
    plan = plan_text(rows)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    conditions_scans = [line for line in plan.splitlines() if "conditions.parquet" in line]
    assert conditions_scans and all("DESCRIPTION" not in line for line in conditions_scans)


def test_measurement_mapping_skips_unused_observation_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = plan_text(cdm.measurement_rows(CdmSource(TableFolder(spark, folder))))
    scans = [line for line in plan.splitlines() if "observations.parquet" in line]
    assert scans and all("CATEGORY" not in line for line in scans)


def test_counting_repeated_rows_moves_marks_and_no_texts(spark):
    notes = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "code string, note string")
    report = quality.duplicate_rows_report({"notes": notes}, id_tables=())
    moves = [line for line in plan_text(report).splitlines() if "hashpartitioning" in line]
    assert moves and not any("code" in line for line in moves)
    assert tuple(report.first()) == ("notes", 3, 2, 1, None)
